"""Profiling the raw export: shape, types, missing values, descriptive
statistics, levels and label balance.

Every per-column statistic is computed for all columns in one aggregation or
one unpivot followed by one shuffle, never one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.missing import is_missing
from attrition.operators.quantiles import long_values, quantiles_wide
from attrition.schema import LABEL


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")) \
        .select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Type and non-missing count of every column, from one aggregation."""
    fields = list(df.schema)
    counts = df.agg(*[F.count_if(~is_missing(f.name, f.dataType)).alias(f"c{i}")
                      for i, f in enumerate(fields)])
    meta = df.sparkSession.createDataFrame(
        [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "column string, position int, type string")
    long = counts.unpivot([], [f"c{i}" for i in range(len(fields))], "_c", "non_missing") \
        .select(F.substring("_c", 2, 10).cast("int").alias("position"),
                F.col("non_missing").cast("bigint").alias("non_missing"))
    return meta.join(F.broadcast(long), "position").select("column", "position", "type",
                                                           "non_missing")


def null_counts(df: DataFrame, only_with_missing: bool = True) -> DataFrame:
    """Missing values per column and their share of all rows."""
    fields = list(df.schema)
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in fields])
    long = agg.unpivot("_n", [f.name for f in fields], "column", "missing").select(
        "column", F.col("missing").cast("bigint").alias("missing"),
        F.try_divide(F.col("missing").cast("double"), F.col("_n").cast("double")).alias("share"))
    return long.where(F.col("missing") > 0) if only_with_missing else long


def describe_numeric(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None
                     ) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per column.

    Quartiles are exact and interpolated (position p x (count - 1)), computed
    by the distributed ``exact_quantiles``; with ``approx_accuracy`` they come
    from ``percentile_approx`` sketches instead, for very large tables.
    """
    long = long_values(df, columns)
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    probs = (0.25, 0.5, 0.75)
    if approx_accuracy:
        q = long.groupBy("column").agg(
            F.percentile_approx("value", list(probs), approx_accuracy).alias("_q")) \
            .select("column", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))
    else:
        q = quantiles_wide(long, ["column"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    return (moments.join(q, "column", "left")
            .select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
            .orderBy(order))


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every non-missing level of each text column with its row count."""
    long = df.select(*columns).unpivot([], list(columns), "column", "level")
    long = long.where(~is_missing("level", T.StringType()))
    counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    per_column = counts.groupBy("column").agg(F.count(F.lit(1)).cast("bigint").alias("n_levels"))
    return counts.join(F.broadcast(per_column), "column").select("column", "level", "rows",
                                                                 "n_levels")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01
                           ) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-missing values, with exact missing counts."""
    aggs = []
    for c in columns:
        miss = is_missing(c, T.StringType())
        aggs.append(F.approx_count_distinct(F.when(~miss, F.col(c)), rsd).alias(f"d_{c}"))
        aggs.append(F.count_if(miss).alias(f"m_{c}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"d_{c}").cast("bigint").alias("distinct"),
                     F.col(f"m_{c}").cast("bigint").alias("missing")) for c in columns]
    return wide.select(F.inline(F.array(*rows)))


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value and their share; the total comes from a window
    over the few aggregated rows, not from a second scan."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.col("rows") / total).alias("share"))
