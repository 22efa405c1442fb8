"""Dashboard metrics over the silver table: KPIs, churn by tenure, engagement,
counts per level and label, and the satisfaction distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.schema import LABEL

# Dashboard labels of the two customer statuses.
STATUS_RETAINED = "Fidèle"
STATUS_CHURNED = "Résilié"
# Dashboard labels of the engagement metrics, by source column.
ENGAGEMENT_METRICS = {
    "monthly_logins": "Connexions / Mois",
    "weekly_active_days": "Jours Actifs / Semaine",
    "features_used": "Fonctionnalités Utilisées",
}


def status_label(label: str = LABEL):
    """'Fidèle' for 0, 'Résilié' for 1, null for anything else."""
    c = F.col(label)
    return F.when(c == 0, F.lit(STATUS_RETAINED)).when(c == 1, F.lit(STATUS_CHURNED))


def portfolio_kpis(silver: DataFrame, label: str = LABEL) -> DataFrame:
    return silver.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        (F.avg(F.col(label).cast("double")) * 100.0).alias("churn_pct"),
        F.avg("csat_score").alias("mean_csat"),
    )


def churn_by_tenure(silver: DataFrame, label: str = LABEL) -> DataFrame:
    return silver.groupBy("tenure_months").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        (F.avg(F.col(label).cast("double")) * 100.0).alias("churn_pct"),
    )


def engagement_by_status(silver: DataFrame, label: str = LABEL) -> DataFrame:
    """Mean of each engagement column per status, in long form."""
    wide = (silver.withColumn("status", status_label(label)).where(F.col("status").isNotNull())
            .groupBy("status")
            .agg(*[F.avg(F.col(c).cast("double")).alias(name)
                   for c, name in ENGAGEMENT_METRICS.items()]))
    return wide.unpivot("status", list(ENGAGEMENT_METRICS.values()), "metric", "mean")


def counts_by_level_and_label(df: DataFrame, columns: Sequence[str],
                              label: str = LABEL) -> DataFrame:
    """Rows per (column, level as text, label) that occur, in one shuffle."""
    long = df.select(label, *[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot(label, list(columns), "column", "level")
    return long.groupBy("column", "level", label).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"))


def csat_distribution(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("csat_score").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
            .orderBy("csat_score"))


def kpi_display_text(kpis: DataFrame) -> DataFrame:
    """KPIs as the dashboard prints them: '7 955', '10.2 %', '3.45 / 5'.

    Numbers are rounded half-to-even from the exact double value.
    """
    return kpis.select(
        F.replace(F.format_number(F.col("customers"), 0), F.lit(","), F.lit(" "))
        .alias("customers_text"),
        F.concat(F.replace(F.format_number(F.col("churn_pct"), 1), F.lit(","), F.lit("")),
                 F.lit(" %")).alias("churn_text"),
        F.concat(F.replace(F.format_number(F.col("mean_csat"), 2), F.lit(","), F.lit("")),
                 F.lit(" / 5")).alias("csat_text"),
    )
