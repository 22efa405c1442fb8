"""Running totals over sorted values without one task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 128


def add_running_totals(df: DataFrame, keys: Sequence[str], value: str, totals: dict[str, str]) -> DataFrame:
    """``df`` with running totals of some columns within each group of ``keys``, in order of ``value``.

    ``totals`` maps a new column to the one it adds up, over the rows with a value up to and
    including the row's own. ``df`` holds each value of a group once. The values are cut into
    ranges at their quantiles; totals run within a range, from where the ranges before it end.
    """
    keys = list(keys)
    cuts = df.groupBy(*keys).agg(
        F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 4 * RANGES).alias("_cuts"))
    df = df.join(F.broadcast(cuts), keys).withColumn(
        "_range", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range of each group.
    starts = df.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_sum_{new}") for new, c in totals.items()]).select(
        *keys, "_range", *[F.coalesce(F.sum(f"_sum_{new}").over(before), F.lit(0)).alias(f"_start_{new}") for new in totals])
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(F.broadcast(starts), [*keys, "_range"]).withColumns(
        {new: F.col(f"_start_{new}") + F.sum(c).over(inside) for new, c in totals.items()}).drop(
        "_range", *[f"_start_{new}" for new in totals])
