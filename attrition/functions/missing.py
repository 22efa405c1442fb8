"""What counts as a missing value, as column predicates.

A value is missing when it is null, NaN (floating columns), or for text one of
the exact missing-value tokens of ``attrition.schema.MISSING_TOKENS``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.schema import MISSING_TOKENS


def is_missing(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return c.isNull() | c.isin(*MISSING_TOKENS)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(schema: T.StructType, columns: Iterable[str] | None = None) -> Column:
    names = set(columns) if columns is not None else None
    preds = [is_missing(f.name, f.dataType) for f in schema
             if names is None or f.name in names]
    return reduce(lambda a, b: a | b, preds, F.lit(False))


def missing_as_null(name: str, dtype: T.DataType) -> Column:
    """The column with every missing value turned into null."""
    return F.when(is_missing(name, dtype), F.lit(None).cast(dtype)).otherwise(F.col(name))


def sql_is_missing(name: str, dtype: T.DataType) -> str:
    """The same predicate as SQL text (used by the reference SQL of the queries)."""
    q = f'"{name}"'
    if isinstance(dtype, T.StringType):
        tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
        return f"({q} IS NULL OR {q} IN ({tokens}))"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"({q} IS NULL OR isnan({q}))"
    return f"({q} IS NULL)"


def sql_any_missing(schema: T.StructType) -> str:
    return " OR ".join(sql_is_missing(f.name, f.dataType) for f in schema)
