"""Helpers around DataFrames that several corpus operators need."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.session import new_output_path

#: Rows of a two-column table that may be broadcast (a few tens of MB).
BROADCAST_ROWS = 1_000_000
#: Bytes of one Arrow batch. Spark's own limit lets 10,000 long texts fill tens of MB,
#: several times over in the JVM and in Python.
BATCH_BYTES = 4 << 20


def limit_batches(df: DataFrame) -> DataFrame:
    """``df``, after Arrow batches are limited to ``BATCH_BYTES`` for the rest of its session."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{BATCH_BYTES}b")
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The copy cuts lineage, so a lost executor costs a re-read rather than a
    re-computation, and its file sizes let the optimiser choose its joins.
    """
    path = new_output_path(df.sparkSession, name)
    limit_batches(df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(small: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast if it has at most ``limit`` rows.

    A larger table is returned as it is and joined by a shuffle.
    """
    return F.broadcast(small) if small.limit(limit + 1).count() <= limit else small


def keep_columns(df: DataFrame, new: Sequence[str]) -> list[str]:
    """The columns of ``df`` that no new column replaces; names compare without case."""
    taken = {name.lower() for name in new}
    return [c for c in df.columns if c.lower() not in taken]


def add_columns(df: DataFrame, fields: Sequence[tuple[str, T.DataType]],
                compute: Callable[[pa.RecordBatch], Sequence[pa.Array]]) -> DataFrame:
    """Add columns that ``compute`` derives from each Arrow batch of ``df``.

    A column of ``df`` with the name of a new one is replaced.
    """
    keep = keep_columns(df, [name for name, _ in fields])
    schema = T.StructType([df.schema[c] for c in keep]
                          + [T.StructField(name, kind, True) for name, kind in fields])
    names = schema.names

    def run(batches):
        for batch in batches:
            new = compute(batch)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *new], names=names)

    return limit_batches(df).mapInArrow(run, schema)


def set_aside(df: DataFrame, *uses: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with the columns ``uses`` and all others in one, and a function that puts these back.

    So no name that an operator uses on its way can meet one of the caller's. The function
    returns the columns of ``df`` in their order and then the new ones; a column of ``df``
    with the name of a new one is replaced.
    """
    wanted = {name.lower() for name in uses}
    own = [c for c in df.columns if c.lower() in wanted]
    others = [c for c in df.columns if c.lower() not in wanted]
    slim = df.select(*own, F.struct(*[F.col(f"`{c}`") for c in others]).alias("__others")) if others else df

    def put_back(out: DataFrame) -> DataFrame:
        new = [c for c in out.columns if c not in own and c != "__others"]
        taken = {c.lower() for c in new}
        kept = [F.col(f"__others.`{c}`") if c in others else F.col(c) for c in df.columns
                if c.lower() not in taken and (c in others or c in out.columns)]
        return out.select(*kept, *new)

    return slim, put_back
