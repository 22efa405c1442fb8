"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "attrition",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffles at run time,
    the session time zone is pinned to UTC, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it.

    It is ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``). Jobs write their tables and cut lineage
    there; nothing is written to a machine-local temporary folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a path all executors can reach")
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/attrition-out/{name}-{uuid.uuid4().hex[:12]}"


def split_long_expressions(spark: SparkSession) -> None:
    """Have expressions with a term for each feature compiled in parts.

    The JVM runs generated methods of more than 8,000 bytes without compiling them,
    which is several times slower.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return the copy.

    Used before iterative work (model training epochs) so that a lost executor
    recomputes from the written copy, not from the whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_collect(df: DataFrame, limit: int, what: str) -> list:
    """Collect fitted state to the driver, refusing more than ``limit`` rows.

    Used only for small state (levels, model names, terms, trees) whose size
    does not grow with the data; exceeding the bound is an error rather than
    a silent driver-memory risk.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what}: more than {limit} rows; refusing to collect to the driver")
    return rows
