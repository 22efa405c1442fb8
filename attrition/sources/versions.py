"""Tables that are replaced as a whole, with a way back.

Each version is a dataset of its own under the table's folder. A small log beside
them says which one counts, so readers change over in one step, only after the new
version is written and checked. Nothing is overwritten or deleted: restoring an
earlier version is one more line in the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources.sinks import write_and_verify
from attrition.sources.tables import read_if_exists

LOG_SCHEMA = "number long, version string, published_at timestamp"


def history(spark: SparkSession, path: str) -> DataFrame:
    """(number, version, published_at) of every change of the table at ``path``; the last one counts."""
    log = read_if_exists(spark, f"{path}/log", LOG_SCHEMA)
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def current_version(spark: SparkSession, path: str) -> str | None:
    """The version that counts now, or None if nothing was published yet."""
    last = history(spark, path).orderBy(F.desc("number"), F.desc("published_at"), "version").first()
    return last["version"] if last else None


def restore(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Make ``version`` count from now on, and read it."""
    rows = spark.read.parquet(f"{path}/{version}")
    number = history(spark, path).agg(F.coalesce(F.max("number"), F.lit(0)) + 1)
    number.toDF("number").select("number", F.lit(version).alias("version"), F.current_timestamp().alias("published_at")) \
        .coalesce(1).write.mode("append").parquet(f"{path}/log")
    return rows


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``, check it, and make it count."""
    version = f"version-{uuid.uuid4().hex[:12]}"
    rows = write_and_verify(df, f"{path}/{version}")
    restore(df.sparkSession, path, version)
    return rows


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its current version holds it."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing published at {path}")
    return spark.read.parquet(f"{path}/{version}")
