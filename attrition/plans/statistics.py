"""Distribution, association and correlation jobs over the clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from attrition.operators import association, distributions
from attrition.operators.quantiles import long_values
from attrition.plans.descriptive import clean_table
from attrition.plans.sqltext import with_clean
from attrition.schema import (CATEGORICAL_COLUMNS, CONTINUOUS_COLUMNS, KEY, LABEL,
                              NUMERIC_COLUMNS)

BY_TARGET_COLUMNS = ("support_tickets", "csat_score", "nps_score", "avg_resolution_time",
                     "last_login_days_ago", "usage_growth_rate")


def _long_sql(columns, source: str = "clean", extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", \"{c}\"::DOUBLE AS value{extra} FROM {source}"
        for c in columns)


def numeric_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins per numeric column of the clean rows."""
    return distributions.histograms(long_values(clean_table(spark, tables_dir), NUMERIC_COLUMNS))


NUMERIC_HISTOGRAMS_SQL = with_clean(f""",
long AS ({_long_sql(NUMERIC_COLUMNS)}),
rng AS (
  SELECT "column",
    CASE WHEN max(value) = min(value) THEN min(value) - 0.5 ELSE min(value) END AS s,
    CASE WHEN max(value) = min(value) THEN 1.0 / 30 ELSE (max(value) - min(value)) / 30 END AS w
  FROM long GROUP BY "column"),
guess AS (
  SELECT l."column", l.value, r.s, r.w,
    least(greatest(floor((l.value - r.s) / r.w), 0), 29)::INTEGER AS g
  FROM long l JOIN rng r USING ("column")),
placed AS (
  SELECT "column",
    CASE WHEN value < s + g * w THEN g - 1
         WHEN g < 29 AND value >= s + (g + 1) * w THEN g + 1 ELSE g END AS bin
  FROM guess),
counts AS (SELECT "column", bin, count(*) AS n FROM placed GROUP BY ALL)
SELECT r."column", b.bin::INTEGER AS bin, r.s + b.bin * r.w AS lower,
       r.s + (b.bin + 1) * r.w AS upper, coalesce(c.n, 0)::BIGINT AS rows
FROM rng r CROSS JOIN (SELECT range::INTEGER AS bin FROM range(30)) b
LEFT JOIN counts c ON c."column" = r."column" AND c.bin = b.bin
""".replace("WITH \n", "WITH ", 1))


def _box_sql(keys: str, source: str) -> str:
    k = f"{keys}, " if keys else ""
    return f"""
q AS (
  SELECT "column", {k}quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM {source} GROUP BY "column"{', ' + keys if keys else ''}),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f."column", {', '.join('f.' + x for x in keys.split(', ')) + ', ' if keys else ''}
  q1, median, q3, iqr,
  min(value) FILTER (WHERE value >= lo) AS lower_whisker,
  max(value) FILTER (WHERE value <= hi) AS upper_whisker,
  count(*) FILTER (WHERE value < lo OR value > hi)::BIGINT AS outliers
FROM f JOIN {source} l ON l."column" = f."column"{''.join(f' AND l.{x} = f.{x}' for x in keys.split(', ')) if keys else ''}
GROUP BY ALL
"""


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per numeric column of the clean rows."""
    return distributions.box_stats(long_values(clean_table(spark, tables_dir), NUMERIC_COLUMNS))


BOX_STATS_SQL = with_clean(f", long AS ({_long_sql(NUMERIC_COLUMNS)}),"
                           + _box_sql("", "long"))


def box_stats_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics per churn label for six columns."""
    long = long_values(clean_table(spark, tables_dir), BY_TARGET_COLUMNS, keys=[LABEL])
    return distributions.box_stats(long, ["column", LABEL])


BOX_STATS_BY_TARGET_SQL = with_clean(
    f", long AS ({_long_sql(BY_TARGET_COLUMNS, extra=', churn')}),"
    + _box_sql("churn", "long"))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean value strictly beyond its column's box-plot fences."""
    clean = clean_table(spark, tables_dir)
    stats = distributions.box_stats(long_values(clean, NUMERIC_COLUMNS))
    keyed = long_values(clean, NUMERIC_COLUMNS, keys=[KEY])
    return distributions.outlier_rows(keyed, distributions.fences(stats), KEY)


IQR_OUTLIERS_SQL = with_clean(f""",
long AS ({_long_sql(NUMERIC_COLUMNS, extra=', customer_id')}),
f AS (
  SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY "column")
SELECT l.customer_id, l."column", l.value,
  CASE WHEN l.value < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM long l JOIN f USING ("column")
WHERE l.value < q1 - 1.5 * (q3 - q1) OR l.value > q3 + 1.5 * (q3 - q1)
""")


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return association.contingency_cells(clean_table(spark, tables_dir), CATEGORICAL_COLUMNS)


def contingency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level by churn-label counts of every categorical column, zeros included."""
    return _cells(spark, tables_dir)


_CELLS_SQL = f""",
long AS ({' UNION ALL '.join(f"SELECT '{c}' AS \"column\", \"{c}\"::VARCHAR AS level, churn FROM clean" for c in CATEGORICAL_COLUMNS)}),
levels AS (SELECT DISTINCT "column", level FROM long),
labels AS (SELECT DISTINCT churn FROM clean),
counts AS (SELECT "column", level, churn, count(*) AS n FROM long GROUP BY ALL),
cells AS (
  SELECT l."column", l.level, b.churn, coalesce(c.n, 0)::BIGINT AS customers
  FROM levels l CROSS JOIN labels b
  LEFT JOIN counts c ON c."column" = l."column" AND c.level = l.level AND c.churn = b.churn)
"""

CONTINGENCY_TABLE_SQL = with_clean(_CELLS_SQL + "SELECT * FROM cells")


def chi_square_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of each categorical column against churn, per cell."""
    return association.chi_square_cells(_cells(spark, tables_dir)).select(
        "column", "level", LABEL, "observed", "expected", "statistic", "dof", "p_value", "status")


def cramers_v(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cramér's V and its strength per tested categorical column."""
    cells = association.chi_square_cells(_cells(spark, tables_dir))
    return association.cramers_v(association.per_column_tests(cells))


CRAMERS_V_SQL = with_clean(_CELLS_SQL + """,
tot AS (
  SELECT *, sum(customers) OVER (PARTITION BY "column", level) AS lt,
         sum(customers) OVER (PARTITION BY "column", churn) AS ct,
         sum(customers) OVER (PARTITION BY "column") AS n
  FROM cells),
shape AS (
  SELECT "column", count(DISTINCT level) AS r, count(DISTINCT churn) AS c FROM cells
  GROUP BY "column"),
e AS (SELECT t.*, s.r, s.c, (s.r - 1) * (s.c - 1) AS dof, lt * ct::DOUBLE / n AS expected
      FROM tot t JOIN shape s USING ("column")),
stat AS (
  SELECT "column", any_value(n) AS n, any_value(r) AS r, any_value(c) AS c,
    sum(power(abs(customers - expected)
      - CASE WHEN dof = 1 THEN least(0.5, abs(customers - expected)) ELSE 0 END, 2)
      / expected) AS statistic
  FROM e GROUP BY "column")
SELECT "column", n::BIGINT AS n, sqrt(statistic / (n * (least(r, c) - 1))) AS v,
  CASE WHEN sqrt(statistic / (n * (least(r, c) - 1))) < 0.10 THEN 'weak'
       WHEN sqrt(statistic / (n * (least(r, c) - 1))) <= 0.30 THEN 'moderate'
       ELSE 'strong' END AS strength
FROM stat WHERE r >= 2 AND c >= 2
""")


def association_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test and Cramér's V for every categorical column."""
    return association.association_scan(association.chi_square_cells(_cells(spark, tables_dir)))


def feature_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice on which categorical features show no link with churn."""
    return association.feature_screen(association_scan(spark, tables_dir))


def skewness_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted skewness of the continuous columns, highest first."""
    return association.skewness_ranking(clean_table(spark, tables_dir), CONTINUOUS_COLUMNS)


SKEWNESS_RANKING_SQL = with_clean(f""",
sk AS ({' UNION ALL '.join(f"SELECT '{c}' AS \"column\", CASE WHEN count(\"{c}\") < 3 THEN NULL WHEN var_pop(\"{c}\") = 0 THEN 0.0 ELSE skewness(\"{c}\"::DOUBLE) END AS skewness FROM clean" for c in CONTINUOUS_COLUMNS)})
SELECT "column", skewness, abs(skewness) > 1 AS highly_skewed,
  (row_number() OVER (ORDER BY skewness DESC NULLS LAST, "column"))::INTEGER AS rank
FROM sk
""")


def skewness_after_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness of the highly skewed columns before and after ln(1 + x).

    The flagged columns are fitted state: one row per continuous column at most.
    """
    clean = clean_table(spark, tables_dir)
    ranking = association.skewness_ranking(clean, CONTINUOUS_COLUMNS)
    flagged = [r["column"] for r in ranking.where("highly_skewed").select("column").collect()]
    return association.skewness_after_log(clean, flagged)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns of the clean rows."""
    return association.correlation_matrix(clean_table(spark, tables_dir), NUMERIC_COLUMNS)


CORRELATION_MATRIX_SQL = with_clean(", pairs AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop(\"{a}\"::DOUBLE) > 0 AND "
    f"var_pop(\"{b}\"::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(\"{a}\"::DOUBLE, \"{b}\"::DOUBLE))) END AS r FROM clean"
    for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS) + ") SELECT * FROM pairs")


def correlation_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by correlation with churn, with their redundant partners."""
    return association.correlation_screen(correlation_matrix(spark, tables_dir))


