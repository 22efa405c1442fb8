"""How far distributions have moved from a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.operators.running import add_running_totals


def largest_share_gap(baseline: DataFrame, groups: DataFrame) -> DataFrame:
    """(field, group, drift): the largest difference, over all x, between the shares of values <= x.

    ``baseline`` has ``field``, ``value`` and ``rows``, ``groups`` also a ``group``; both hold
    each value once. The baseline's share is looked up at and just below each value of a
    group, which covers every x between them. A field without a baseline has moved as far as it can, by 1.
    """
    values = baseline.withColumn("group", F.lit(None).cast(groups.schema["group"].dataType)) \
        .unionByName(groups.select("field", "value", "rows", "group")).groupBy("field", "value").agg(
            F.coalesce(F.sum(F.when(F.col("group").isNull(), F.col("rows"))), F.lit(0)).alias("_base"),
            F.collect_list(F.when(F.col("group").isNotNull(), F.struct("group", "rows"))).alias("_groups"))
    sizes = values.groupBy("field").agg(F.sum("_base").alias("_base_all"))
    values = add_running_totals(values, ["field"], "value", {"_base_upto": "_base"}).join(F.broadcast(sizes), "field")
    each = values.select("*", F.explode("_groups").alias("_each")).select(
        "field", "value", "_base", "_base_all", "_base_upto", "_each.group", "_each.rows")
    each = add_running_totals(each, ["field", "group"], "value", {"_upto": "rows"})
    totals = groups.groupBy("field", "group").agg(F.sum("rows").alias("_all"))

    def gap(less_base, less):
        share = F.when(F.col("_base_all") > 0, (F.col("_base_upto") - less_base) / F.col("_base_all")).otherwise(0.0)
        return F.abs((F.col("_upto") - less) / F.col("_all") - share)

    return each.join(F.broadcast(totals), ["field", "group"]).groupBy("field", "group").agg(
        F.max(F.greatest(gap(F.lit(0), F.lit(0)), gap(F.col("_base"), F.col("rows")))).alias("drift"))


def moved_share(baseline: DataFrame, groups: DataFrame) -> DataFrame:
    """(field, group, drift): half the sum, over all levels, of the difference between their shares.

    Takes the same tables as :func:`largest_share_gap`, with any type of ``value``. The shares
    that both sides have in common are summed over the levels of the group alone; what is
    missing to 1 has moved.
    """
    base_all = baseline.groupBy("field").agg(F.sum("rows").alias("_base_all"))
    base = baseline.join(F.broadcast(base_all), "field").select(
        "field", "value", (F.col("rows") / F.col("_base_all")).alias("_base"))
    totals = groups.groupBy("field", "group").agg(F.sum("rows").alias("_all"))
    common = F.least(F.coalesce("_base", F.lit(0.0)), F.col("rows") / F.col("_all"))
    return groups.join(F.broadcast(totals), ["field", "group"]).join(base, ["field", "value"], "left") \
        .groupBy("field", "group").agg(F.greatest(F.lit(0.0), 1 - F.sum(common)).alias("drift"))
