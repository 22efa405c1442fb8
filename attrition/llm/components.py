"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of steps.

    ``links`` has long columns ``a`` and ``b``; nodes that are their own root are left out.
    Every round ties each node's larger neighbours, then its smaller ones, to the smallest of
    them, which halves the paths. The links never leave the executors.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
