"""Batch reports that gather several views into one long table
(section, item, detail, value): the dashboard overview over the silver
table, and the first look at the raw export.

Each report materialises its input once (the silver table is written to the
shared folder and read back; the raw export is read as it is) and then runs
its sections as separate small aggregations over that copy, so the cleaning
shuffles run once however many sections read the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.text import display_name
from attrition.operators import association, profiling, reporting
from attrition.plans.descriptive import raw_table, silver_table
from attrition.plans.scoring import LINEAR_MODEL, linear_importance
from attrition.schema import LABEL, NUMERIC_COLUMNS
from attrition.session import new_output_path
from attrition.sources.sinks import write_and_verify

TOP_DRIVERS = 10
PREVIEW_ROWS = 5


def _section(df: DataFrame, section: str, item, detail, value) -> DataFrame:
    """One report section in the shared long layout."""
    def col(x):
        return x if isinstance(x, F.Column) else (F.lit(None) if x is None else F.col(x))
    return df.select(F.lit(section).alias("section"), col(item).cast("string").alias("item"),
                     col(detail).cast("string").alias("detail"),
                     col(value).cast("double").alias("value"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs, churn by tenure, engagement by status, the satisfaction
    distribution and the ten strongest drivers of the active (linear) model,
    all over one written copy of the silver table."""
    silver = write_and_verify(silver_table(spark, tables_dir),
                              new_output_path(spark, "dashboard-silver"))
    kpis = reporting.portfolio_kpis(silver)
    drivers = linear_importance(spark, tables_dir).where(F.col("rank") <= TOP_DRIVERS)
    return _union([
        _section(kpis, "kpi", F.lit("customers"), None, "customers"),
        _section(kpis, "kpi", F.lit("churn_pct"), None, "churn_pct"),
        _section(kpis, "kpi", F.lit("mean_csat"), None, "mean_csat"),
        _section(reporting.churn_by_tenure(silver), "churn_by_tenure", "tenure_months",
                 "customers", "churn_pct"),
        _section(reporting.engagement_by_status(silver), "engagement", "metric", "status",
                 "mean"),
        _section(reporting.csat_distribution(silver), "csat_distribution", "csat_score", None,
                 "customers"),
        _section(drivers, "global_drivers", display_name("term"),
                 F.concat_ws(" | ", F.lit(LINEAR_MODEL), F.col("rank").cast("string"),
                             F.col("effect")), "weight"),
    ])


def raw_eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A few rows, shape, missing values per column, label balance, Pearson correlation of
    every numeric pair (over the rows where both are present) and churn rate per contract type."""
    raw = raw_table(spark, tables_dir)
    text = [F.col(c).cast("string").alias(c) for c in raw.columns]
    preview = raw.select(*text).limit(PREVIEW_ROWS).withColumn("row", F.monotonically_increasing_id() + 1) \
        .unpivot("row", raw.columns, "column", "cell")
    shape = profiling.table_shape(raw)
    balance = profiling.class_counts(raw)
    corr = association.correlation_matrix(raw, NUMERIC_COLUMNS) \
        .where(F.col("col_a") < F.col("col_b"))
    by_contract = raw.groupBy("contract_type").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.avg(F.col(LABEL).cast("double")) * 100.0).alias("churn_pct"))
    return _union([
        _section(preview, "preview", "column", "cell", "row"),
        _section(shape, "shape", F.lit("rows"), None, "rows"),
        _section(shape, "shape", F.lit("columns"), None, "columns"),
        _section(profiling.null_counts(raw), "missing", "column", F.col("share"), "missing"),
        _section(balance, "label_balance", LABEL, F.col("share"), "rows"),
        _section(corr, "correlation", "col_a", "col_b", "r"),
        _section(by_contract, "churn_by_contract", "contract_type", "customers", "churn_pct"),
    ])
