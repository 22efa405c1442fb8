"""Writing job outputs as whole datasets and checking them by reading back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_and_verify(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` as one dataset and return it read back.

    The rows written are counted during the write itself (an ``Observation``,
    so the plan runs once); the stored copy is then counted from its files and
    must hold the same number of rows. Later steps read the stored copy.
    """
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(path)
    written = obs.get["rows"]
    back = df.sparkSession.read.format(fmt).schema(df.schema).load(path)
    stored = back.count()
    if stored != written:
        raise RuntimeError(f"{path}: wrote {written} rows but read back {stored}")
    return back
