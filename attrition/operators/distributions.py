"""Distributions of numeric columns: equal-width histograms, box-plot
statistics and the values beyond the box-plot fences.

All columns are handled together in long form (column, value), so each
statistic is one shuffle whatever the number of columns, and per-value work
runs on distinct (column, value) counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.operators.quantiles import quantiles_wide, value_counts

BINS = 30


def histograms(long: DataFrame, bins: int = BINS) -> DataFrame:
    """``bins`` equal-width bins from min to max per column, empty bins included.

    A constant column spans min - 0.5 to max + 0.5. A value v falls in the bin
    with lower <= v < upper (lower = start + i x width); the maximum falls in
    the last bin. The bin is first estimated by division, then corrected
    against the two edges, so values lying on an edge land as the rule says.
    """
    vc = value_counts(long, ["column"])
    rng = vc.groupBy("column").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    rng = rng.select(
        "column",
        F.when(F.col("_max") == F.col("_min"), F.col("_min") - 0.5).otherwise(F.col("_min"))
        .alias("_start"),
        F.when(F.col("_max") == F.col("_min"), F.lit(1.0 / bins))
        .otherwise((F.col("_max") - F.col("_min")) / bins).alias("_width"))

    def edge(i):
        return F.col("_start") + i * F.col("_width")

    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("_start")) / F.col("_width")),
                               F.lit(0)), F.lit(bins - 1)).cast("int")
    placed = vc.join(F.broadcast(rng), "column").withColumn("_g", guess).withColumn(
        "bin",
        F.when(F.col("value") < edge(F.col("_g")), F.col("_g") - 1)
        .when((F.col("_g") < bins - 1) & (F.col("value") >= edge(F.col("_g") + 1)),
              F.col("_g") + 1)
        .otherwise(F.col("_g")).cast("int"))
    counts = placed.groupBy("column", "bin").agg(F.sum("_w").alias("rows"))
    grid = rng.select("column", "_start", "_width",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin",
        (F.col("_start") + F.col("bin") * F.col("_width")).alias("lower"),
        (F.col("_start") + (F.col("bin") + 1) * F.col("_width")).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def box_stats(long: DataFrame, keys: Sequence[str] = ("column",)) -> DataFrame:
    """Quartiles, IQR, whiskers (furthest values within 1.5 IQR) and outlier
    count per group of ``keys``."""
    keys = list(keys)
    vc = value_counts(long, keys)
    q = quantiles_wide(long, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, counts=vc)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")) \
        .withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    v = F.col("value")
    whiskers = vc.join(F.broadcast(q.select(*keys, "_lo", "_hi")), keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_w")).otherwise(0))
        .cast("bigint").alias("outliers"))
    return q.join(whiskers, keys).select(*keys, "q1", "median", "q3", "iqr", "lower_whisker",
                                         "upper_whisker", "outliers")


def fences(stats: DataFrame, keys: Sequence[str] = ("column",)) -> DataFrame:
    return stats.select(*keys, (F.col("q1") - 1.5 * F.col("iqr")).alias("low_fence"),
                        (F.col("q3") + 1.5 * F.col("iqr")).alias("high_fence"))


def outlier_rows(long_keyed: DataFrame, fence_table: DataFrame, key: str) -> DataFrame:
    """Every (key, column, value) strictly beyond its column's fences.

    ``fence_table`` has one row per column, so it is broadcast to the scan.
    """
    j = long_keyed.join(F.broadcast(fence_table), "column")
    return j.where((F.col("value") < F.col("low_fence")) | (F.col("value") > F.col("high_fence"))) \
        .select(key, "column", "value",
                F.when(F.col("value") < F.col("low_fence"), F.lit("low")).otherwise(F.lit("high"))
                .alias("side"))
