"""Cleaning the raw export: dropping incomplete rows and merging copies.

Copies are merged with a grouping on every non-key column, which Spark runs as
a partial (map-side) aggregation: a group holding a large share of the rows is
reduced to one row per input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.missing import any_missing
from attrition.schema import KEY, SILVER_COLUMNS


def drop_missing_rows(df: DataFrame) -> DataFrame:
    """Rows with no missing value in any column."""
    return df.where(~any_missing(df.schema))


def merge_copies(df: DataFrame, key: str = KEY, count_as: str | None = None) -> DataFrame:
    """One row per set of rows equal in every column but ``key``.

    The merged row keeps the smallest key (string order); with ``count_as`` it
    also counts the rows merged. Text is compared exactly as stored.
    """
    others = [c for c in df.columns if c != key]
    aggs = [F.min(key).alias(key)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    merged = df.groupBy(*others).agg(*aggs)
    order = [key] + others + ([count_as] if count_as else [])
    return merged.select(*order)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Raw rows without missing values, copies differing only in key merged.

    All 32 columns are kept, plus ``copies``: the number of raw rows merged.
    """
    return merge_copies(drop_missing_rows(raw), count_as="copies")


def silver_rows(raw: DataFrame) -> DataFrame:
    """The silver table: complete rows, the key, the label and the 19 model
    features in raw units, with rows equal in all non-key columns merged."""
    kept = drop_missing_rows(raw).select(*SILVER_COLUMNS)
    return merge_copies(kept).select(*SILVER_COLUMNS)


def duplicate_summary(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Rows checked, rows repeating another row (ignoring ``key``) and groups."""
    complete = drop_missing_rows(raw)
    others = [c for c in complete.columns if c != key]
    groups = complete.groupBy(*others).agg(F.count(F.lit(1)).alias("_size"))
    return groups.agg(
        F.sum("_size").cast("bigint").alias("rows_checked"),
        F.sum(F.col("_size") - 1).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).cast("bigint").alias("groups"),
    ).select(
        F.coalesce("rows_checked", F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        "groups",
    )
