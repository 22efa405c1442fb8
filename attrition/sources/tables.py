"""Scans of the customer tables with declared schemas.

Parquet scans keep Catalyst's predicate pushdown and column pruning: callers
select and filter after ``read_table`` and only the needed columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from attrition.schema import MISSING_TOKENS, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` as Parquet with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def _is_missing_path(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        return None


def _typed(name: str, kind: T.DataType) -> Column:
    """A CSV field as ``kind``. Whole numbers may be written like 3.0."""
    text = F.when(~F.col(name).isin(*MISSING_TOKENS), F.col(name))
    if isinstance(kind, T.LongType):
        number = text.try_cast("double")
        whole = F.when(number == F.floor(number), F.floor(number))
        return F.coalesce(text.try_cast(kind), whole, text.cast(kind))
    return text.cast(kind)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export in UTF-8 with a header line as a table of ``schema``.

    Columns are found by their names, in any order; others in the file are ignored.
    An empty field or a missing-value token is null. All other text comes back as
    written, with its spaces, quotes, backslashes and line breaks; quotes inside a
    quoted field are doubled. A number column that holds anything else is an error.

    A field may hold line breaks, so a file cannot be split: a large export should come
    as a folder of several files, each with the header and the same order of columns.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8",
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                         maxCharsPerColumn=-1, mode="FAILFAST")
    return raw.select(*[_typed(f.name, f.dataType).alias(f.name) for f in schema])


def read_first_export(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read the CSV export at the first of ``paths`` that exists.

    Only a missing path moves on to the next one; any other error is raised.
    """
    for path in paths:
        try:
            return read_csv_export(spark, path, schema)
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
    raise FileNotFoundError(f"none of the paths exists: {list(paths)}")
