"""Profiling and dashboard jobs over the raw export and the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.missing import is_missing, sql_is_missing
from attrition.operators import cleaning, profiling, reporting
from attrition.plans.sqltext import with_clean
from attrition.schema import KEY, NUMERIC_COLUMNS, RAW_SCHEMA, TEXT_FEATURES
from attrition.session import new_output_path, shared_dir
from attrition.sources.sinks import write_and_verify
from attrition.sources.tables import read_table
from attrition.sources.versions import publish


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "churn_raw")


def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.silver_rows(raw_table(spark, tables_dir))


def silver_path(spark: SparkSession) -> str:
    """The versioned silver table."""
    return f"{shared_dir(spark)}/attrition-out/silver"


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_rows(raw_table(spark, tables_dir))


# --- raw export profile -------------------------------------------------------

def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the raw export."""
    return profiling.table_shape(raw_table(spark, tables_dir))


TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 32::INTEGER AS columns FROM churn_raw"


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and count of non-missing values of every raw column."""
    return profiling.schema_profile(raw_table(spark, tables_dir))


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS \"column\", {i}::INTEGER AS position, "
    f"'{f.dataType.simpleString()}' AS type, "
    f"count(*) FILTER (WHERE NOT {sql_is_missing(f.name, f.dataType)})::BIGINT AS non_missing "
    f"FROM churn_raw"
    for i, f in enumerate(RAW_SCHEMA))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per raw column, for columns that have some."""
    return profiling.null_counts(raw_table(spark, tables_dir))


NULL_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{f.name}' AS \"column\", "
    f"count(*) FILTER (WHERE {sql_is_missing(f.name, f.dataType)})::BIGINT AS missing, "
    f"count(*) FILTER (WHERE {sql_is_missing(f.name, f.dataType)}) / count(*) AS share "
    f"FROM churn_raw" for f in RAW_SCHEMA) + ") WHERE missing > 0"


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the numeric columns."""
    return profiling.describe_numeric(raw_table(spark, tables_dir), NUMERIC_COLUMNS)


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """describe_numeric with sketch-based quartiles (rank error below 1% of count)."""
    return profiling.describe_numeric(raw_table(spark, tables_dir), NUMERIC_COLUMNS,
                                      approx_accuracy=10000)


def _describe_sql() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        v = f'"{c}"::DOUBLE'
        parts.append(
            f"SELECT '{c}' AS \"column\", count(v)::BIGINT AS count, avg(v) AS mean, "
            f"CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, "
            f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
            f"quantile_cont(v, 0.75) AS q75, max(v) AS max "
            f"FROM (SELECT {v} AS v FROM churn_raw) WHERE v IS NOT NULL AND NOT isnan(v)")
    return " UNION ALL ".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql()


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct levels of each text column with their counts."""
    return profiling.category_levels(raw_table(spark, tables_dir), TEXT_FEATURES)


CATEGORY_LEVELS_SQL = "SELECT \"column\", level, rows, (count(*) OVER (PARTITION BY \"column\"))::BIGINT AS n_levels FROM (" + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", \"{c}\" AS level, count(*)::BIGINT AS rows FROM churn_raw "
        f"WHERE NOT {sql_is_missing(c, T.StringType())} GROUP BY \"{c}\"" for c in TEXT_FEATURES) + ")"


def approx_category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values (HyperLogLog++) of the key and the text columns."""
    return profiling.approx_distinct_counts(raw_table(spark, tables_dir),
                                            (KEY,) + TEXT_FEATURES)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per churn label of the raw export and their share."""
    return profiling.class_counts(raw_table(spark, tables_dir))


CLASS_COUNTS_SQL = """
SELECT churn, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share
FROM churn_raw GROUP BY churn
"""


def impute_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint types after filling missing ones with 'No_complaint'."""
    raw = raw_table(spark, tables_dir)
    filled = raw.select(
        F.when(is_missing("complaint_type", T.StringType()), F.lit("No_complaint"))
        .otherwise(F.col("complaint_type")).alias("complaint_type"))
    return filled.groupBy("complaint_type").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


IMPUTE_CONSTANT_SQL = f"""
SELECT CASE WHEN {sql_is_missing('complaint_type', T.StringType())} THEN 'No_complaint'
       ELSE complaint_type END AS complaint_type, count(*)::BIGINT AS rows
FROM churn_raw GROUP BY 1
"""


# --- cleaning -------------------------------------------------------------------

def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows, rows repeating another one but for the id, and groups."""
    return cleaning.duplicate_summary(raw_table(spark, tables_dir))


DUPLICATE_COUNT_SQL = with_clean(
    "SELECT sum(copies)::BIGINT AS rows_checked, sum(copies - 1)::BIGINT AS duplicate_rows, "
    "count(*)::BIGINT AS groups FROM clean")


def dedupe_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean rows (all 32 columns and copies) and list them by key."""
    stored = write_and_verify(clean_table(spark, tables_dir),
                              new_output_path(spark, "clean_rows"))
    return stored.select(KEY, "copies")


DEDUPE_CUSTOMERS_SQL = with_clean("SELECT customer_id, copies::BIGINT AS copies FROM clean")


def build_silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw export and publish it as the silver table.

    The new table counts from the moment it is written and checked; the one before it
    can be restored (see ``attrition.sources.versions``).
    """
    return publish(silver_table(spark, tables_dir), silver_path(spark))


BUILD_SILVER_TABLE_SQL = with_clean("SELECT * FROM silver")


# --- dashboard metrics over the silver table ---------------------------------------

def churn_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate in percent per month of tenure."""
    return reporting.churn_by_tenure(silver_table(spark, tables_dir))


CHURN_BY_TENURE_SQL = with_clean(
    "SELECT tenure_months, count(*)::BIGINT AS customers, 100 * avg(churn::DOUBLE) AS churn_pct "
    "FROM silver GROUP BY tenure_months")


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer count, churn rate in percent and mean satisfaction."""
    return reporting.portfolio_kpis(silver_table(spark, tables_dir))


PORTFOLIO_KPIS_SQL = with_clean(
    "SELECT count(*)::BIGINT AS customers, 100 * avg(churn::DOUBLE) AS churn_pct, "
    "avg(csat_score) AS mean_csat FROM silver")


def kpi_display_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPIs formatted as the dashboard shows them."""
    return reporting.kpi_display_text(reporting.portfolio_kpis(silver_table(spark, tables_dir)))


KPI_DISPLAY_TEXT_SQL = with_clean(
    "SELECT replace(format('{:,}', count(*)), ',', ' ') AS customers_text, "
    "printf('%.1f %%', 100 * avg(churn::DOUBLE)) AS churn_text, "
    "printf('%.2f / 5', avg(csat_score)) AS csat_text FROM silver")


def engagement_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean logins, active days and features used, retained versus churned."""
    return reporting.engagement_by_status(silver_table(spark, tables_dir))


ENGAGEMENT_BY_STATUS_SQL = with_clean(" UNION ALL ".join(
    f"SELECT CASE churn WHEN 0 THEN '{reporting.STATUS_RETAINED}' ELSE '{reporting.STATUS_CHURNED}' END AS status, "
    f"'{name}' AS metric, avg({c}::DOUBLE) AS mean FROM silver WHERE churn IN (0, 1) GROUP BY churn"
    for c, name in reporting.ENGAGEMENT_METRICS.items()))

COUNTS_BY_TARGET_COLUMNS = ("contract_type", "payment_failures", "price_increase_last_3m",
                            "discount_applied", "weekly_active_days")


def counts_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per level and churn label for five dashboard columns."""
    return reporting.counts_by_level_and_label(silver_table(spark, tables_dir),
                                               COUNTS_BY_TARGET_COLUMNS)


COUNTS_BY_TARGET_SQL = with_clean(" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c}::VARCHAR AS level, churn, count(*)::BIGINT AS customers "
    f"FROM silver GROUP BY {c}, churn" for c in COUNTS_BY_TARGET_COLUMNS))


def csat_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per satisfaction score, ordered by score."""
    return reporting.csat_distribution(silver_table(spark, tables_dir))


CSAT_DISTRIBUTION_SQL = with_clean(
    "SELECT csat_score, count(*)::BIGINT AS customers FROM silver GROUP BY csat_score "
    "ORDER BY csat_score")

