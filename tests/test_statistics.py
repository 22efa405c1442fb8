import math

import pytest

from attrition.operators import association
from attrition.functions.stats import chi2_upper_tail
from attrition.plans import statistics as s
from tests.oracle import assert_same, duck

CASES = [
    (s.numeric_histograms, s.NUMERIC_HISTOGRAMS_SQL, 1e-9),
    (s.box_stats, s.BOX_STATS_SQL, 1e-9),
    (s.box_stats_by_target, s.BOX_STATS_BY_TARGET_SQL, 1e-9),
    (s.iqr_outliers, s.IQR_OUTLIERS_SQL, 1e-9),
    (s.contingency_table, s.CONTINGENCY_TABLE_SQL, 1e-9),
    (s.cramers_v, s.CRAMERS_V_SQL, 1e-9),
    (s.skewness_ranking, s.SKEWNESS_RANKING_SQL, 1e-6),
    (s.correlation_matrix, s.CORRELATION_MATRIX_SQL, 1e-7),
]


@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, rel):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql, rel=rel, abs_tol=1e-9)


# (V, degrees of freedom, published p-value) of seven features over 7,955 rows.
PUBLISHED = [
    (0.00815, 1, 0.46735), (0.02309, 2, 0.12003), (0.01205, 4, 0.88553),
    (0.01314, 5, 0.92721), (0.02732, 6, 0.43020), (0.02494, 7, 0.66625),
    (0.04556, 14, 0.28322),
]


@pytest.mark.parametrize("v,dof,p", PUBLISHED)
def test_chi2_tail_reproduces_published_p_values(v, dof, p):
    assert abs(chi2_upper_tail(v * v * 7955, dof) - p) < 5e-4


def test_chi2_tail_known_values():
    assert math.isclose(chi2_upper_tail(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi2_upper_tail(5.991464547107979, 2), 0.05, rel_tol=1e-9)
    assert chi2_upper_tail(0.0, 3) == 1.0


def test_yates_correction_on_two_by_two(spark):
    from attrition.operators.association import chi_square_cells
    rows = [("a", "x", 0)] * 10 + [("a", "x", 1)] * 20 + [("a", "y", 0)] * 30 + [("a", "y", 1)] * 15
    cells = spark.createDataFrame(rows, "column string, level string, churn long") \
        .groupBy("column", "level", "churn").count().withColumnRenamed("count", "customers")
    out = chi_square_cells(cells).select("statistic", "dof", "status").distinct().collect()
    assert len(out) == 1 and out[0].dof == 1 and out[0].status == "ok"
    assert math.isclose(out[0].statistic, 6.752232, rel_tol=1e-6)


def test_single_level_column_is_skipped(spark):
    from attrition.operators.association import association_scan, contingency_cells
    df = spark.createDataFrame([("x", 1, 0), ("x", 2, 1), ("x", 1, 1), ("x", 2, 0)],
                               "const string, two long, churn long")
    scan = {r.column: r for r in association_scan(
        __import__("attrition.operators.association", fromlist=["x"]).chi_square_cells(
            contingency_cells(df, ["const", "two"]))).collect()}
    assert scan["const"].status == "skipped" and scan["const"].p_value is None
    assert scan["two"].status == "ok" and scan["two"].levels == 2


def test_scan_screen_and_after_log_laws(spark, sf001):
    scan = s.association_scan(spark, sf001).collect()
    assert len(scan) == 19 and all(r.status == "ok" for r in scan)
    assert all(0 <= r.v <= 1 for r in scan)
    screen = {r.feature: r for r in s.feature_screen(spark, sf001).collect()}
    for r in scan:
        assert screen[r.column].drop == (r.p_value > 0.05)
    flagged = {r.column for r in s.skewness_ranking(spark, sf001).collect() if r.highly_skewed}
    after = s.skewness_after_log(spark, sf001).collect()
    assert {r.column for r in after} == flagged
    corr = s.correlation_screen(spark, sf001).collect()
    assert sorted(r.rank for r in corr) == list(range(1, 20))


def test_histogram_edges_match_numpy(spark):
    import numpy as np
    from attrition.operators.distributions import histograms
    vals = [round(0.10 + 0.01 * i, 2) for i in range(81)]
    long = spark.createDataFrame([("x", v) for v in vals], "column string, value double")
    got = [r.rows for r in histograms(long).orderBy("bin").collect()]
    want, _ = np.histogram(vals, bins=30)
    assert got == list(want)
    const = spark.createDataFrame([("c", 5.0), ("c", 5.0)], "column string, value double")
    rows = {r.bin: r for r in histograms(const).collect()}
    assert rows[15].rows == 2 and math.isclose(rows[0].lower, 4.5)


def test_correlations_with_missing_values_and_a_constant_column(spark):
    rows = [(1.0, 2.0, 0.1), (2.0, None, 0.1), (3.0, 5.0, 0.1), (4.0, 4.0, 0.1), (None, 9.0, 0.1), (6.0, 8.0, 0.1)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.r for r in association.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got["a", "b"] == pytest.approx(df.toPandas().corr().loc["a", "b"])
    assert got["c", "c"] is None and got["a", "c"] is None
