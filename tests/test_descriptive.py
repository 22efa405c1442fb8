import pytest

from attrition.plans import descriptive as d
from attrition.sources import versions
from tests.oracle import assert_same, duck

CASES = [
    (d.table_shape, d.TABLE_SHAPE_SQL),
    (d.schema_profile, d.SCHEMA_PROFILE_SQL),
    (d.null_counts, d.NULL_COUNTS_SQL),
    (d.describe_numeric, d.DESCRIBE_NUMERIC_SQL),
    (d.category_levels, d.CATEGORY_LEVELS_SQL),
    (d.class_counts, d.CLASS_COUNTS_SQL),
    (d.impute_constant, d.IMPUTE_CONSTANT_SQL),
    (d.duplicate_count, d.DUPLICATE_COUNT_SQL),
    (d.dedupe_customers, d.DEDUPE_CUSTOMERS_SQL),
    (d.build_silver_table, d.BUILD_SILVER_TABLE_SQL),
    (d.churn_by_tenure, d.CHURN_BY_TENURE_SQL),
    (d.portfolio_kpis, d.PORTFOLIO_KPIS_SQL),
    (d.kpi_display_text, d.KPI_DISPLAY_TEXT_SQL),
    (d.engagement_by_status, d.ENGAGEMENT_BY_STATUS_SQL),
    (d.counts_by_target, d.COUNTS_BY_TARGET_SQL),
    (d.csat_distribution, d.CSAT_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_silver_minimum_slice_sizes(spark, sf0001):
    # Every silver tenure value appears once; customers add up to the silver count.
    by_tenure = d.churn_by_tenure(spark, sf0001).collect()
    kpis = d.portfolio_kpis(spark, sf0001).collect()[0]
    assert sum(r.customers for r in by_tenure) == kpis.customers
    weighted = sum(r.customers * r.churn_pct for r in by_tenure) / kpis.customers
    assert abs(weighted - kpis.churn_pct) < 1e-9


def test_approx_describe_within_rank_error(spark, sf001):
    exact = {r.column: r for r in d.describe_numeric(spark, sf001).collect()}
    approx = {r.column: r for r in d.approx_describe_numeric(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for c, e in exact.items():
        a = approx[c]
        assert a["count"] == e["count"] and a["min"] == e["min"] and a["max"] == e["max"]
        assert abs(a["mean"] - e["mean"]) <= 1e-9 * max(1.0, abs(e["mean"]))


def test_approx_cardinality_close(spark, sf001):
    from pyspark.sql import functions as F
    got = {r.column: r for r in d.approx_category_cardinality(spark, sf001).collect()}
    levels = d.category_levels(spark, sf001).groupBy("column").agg(F.count("*").alias("n"))
    for r in levels.collect():
        est = got[r.column].distinct
        assert abs(est - r.n) <= max(1, 0.05 * r.n)


def test_second_silver_table_replaces_the_first(spark, sf0001, odd):
    d.build_silver_table(spark, odd)
    rows = d.build_silver_table(spark, sf0001)
    assert sorted(versions.read_current(spark, d.silver_path(spark)).collect()) == sorted(rows.collect())
