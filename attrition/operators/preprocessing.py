"""Fitting and applying the feature preprocessing: filling, scaling, levels.

Every fit is an aggregation whose result is a small table (one row per column,
or per column level); the fitted values are then applied as plain column
expressions, so encoding a table is a projection without a shuffle. The only
state brought to the driver is that small fitted table, through
``bounded_collect``, which refuses to gather more than a fixed number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.missing import missing_as_null
from attrition.operators import quantiles
from attrition.operators.encoding import Term
from attrition.session import bounded_collect

MAX_LEVELS = 100_000


def _nullify_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema}
    return df.select(*[missing_as_null(c, types[c]).alias(c) for c in columns])


# --- median filling -------------------------------------------------------------------

def fit_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, fill_value, filled): the interpolated median of each column's
    non-missing values and how many values are missing.

    The median is exact, computed by ``quantiles.exact_quantiles`` without
    gathering a column into one task.
    """
    clean = _nullify_missing(df, columns)
    long = quantiles.long_values(clean, columns)
    med = quantiles.exact_quantiles(long, ["column"], "value", [0.5]) \
        .select("column", F.col("quantile").alias("fill_value"))
    missing = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]) \
        .unpivot([], list(columns), "column", "filled")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    return missing.join(med, "column", "left") \
        .select("column", "fill_value", F.col("filled").cast("bigint").alias("filled"),
                order.alias("_order"))


# --- most-frequent filling ------------------------------------------------------------

def fit_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, fill_value, filled): each column's most frequent non-missing
    text, the smallest in code-point order on a tie, and its missing count.

    Two aggregations find the top count and then the smallest value holding
    it, so no task sees more than one column's distinct values per partition.
    """
    clean = _nullify_missing(df, columns)
    long = clean.select(*[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot([], list(columns), "column", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.groupBy("column").agg(F.max("rows").alias("rows"))
    mode = counts.join(top, ["column", "rows"]).groupBy("column") \
        .agg(F.min("value").alias("fill_value"))
    missing = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]) \
        .unpivot([], list(columns), "column", "filled")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    return missing.join(mode, "column", "left") \
        .select("column", "fill_value", F.col("filled").cast("bigint").alias("filled"),
                order.alias("_order"))


def fill_values(fit: DataFrame) -> dict:
    """The fitted fill values as {column: value}."""
    return {r["column"]: r["fill_value"]
            for r in bounded_collect(fit.select("column", "fill_value"), MAX_LEVELS, "fills")}


def apply_fills(df: DataFrame, fills: dict, as_double: Sequence[str] = ()) -> DataFrame:
    """``df`` with each missing value of a filled column replaced by its fill
    value. Columns of ``as_double`` are written as double (a median may be
    fractional); other columns keep their type. Present values are unchanged."""
    types = {f.name: f.dataType for f in df.schema}
    cols = []
    for c in df.columns:
        if c not in fills:
            cols.append(F.col(c))
            continue
        value = missing_as_null(c, types[c])
        target = T.DoubleType() if c in as_double else types[c]
        fill = F.lit(fills[c]).cast(target) if fills[c] is not None else F.lit(None).cast(target)
        cols.append(F.coalesce(value.cast(target), fill).alias(c))
    return df.select(*cols)


# --- standardisation ------------------------------------------------------------------

def fit_scaling(df: DataFrame, columns: Sequence[str], log: bool = False) -> DataFrame:
    """(column, center, scale[, no_log]) in one aggregation pass.

    center is the mean and scale the population deviation (1 when it is 0)
    of the column, or with ``log`` of ln(1 + x) over the values above -1;
    no_log then counts the present values that have no logarithm.
    """
    aggs, out = [], []
    for c in columns:
        x = F.col(c).cast("double")
        v = F.when(x > -1, F.log1p(x)) if log else x
        aggs += [F.avg(v).alias(f"{c}__m"), F.stddev_pop(v).alias(f"{c}__s")]
        if log:
            aggs.append(F.count_if(x.isNotNull() & ~F.isnan(x) & (x <= -1)).alias(f"{c}__n"))
    wide = df.agg(*aggs)
    for i, c in enumerate(columns):
        sd = F.col(f"{c}__s")
        fields = [F.lit(c).alias("column"), F.col(f"{c}__m").alias("center"),
                  F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale")]
        if log:
            fields.append(F.col(f"{c}__n").cast("bigint").alias("no_log"))
        fields.append(F.lit(i + 1).alias("_order"))
        out.append(F.struct(*fields))
    return wide.select(F.explode(F.array(*out)).alias("s")).select("s.*")


# --- indicator levels -----------------------------------------------------------------

def level_text(col: str, dtype: T.DataType) -> F.Column:
    """A level as text: integers plain, doubles like '3.0', text as stored."""
    return F.col(col).cast("string")


def fit_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, level, position, rows): the distinct values of each column,
    numbers sorted by value and text in code-point order.

    The level counts are a partial aggregation; the ranking window then runs
    over the counts, one row per level, never over the data rows.
    """
    types = {f.name: f.dataType for f in df.schema}
    parts = []
    for c in columns:
        numeric = isinstance(types[c], T.NumericType)
        parts.append(F.struct(
            F.lit(c).alias("column"), level_text(c, types[c]).alias("level"),
            (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num")))
    long = df.select(F.explode(F.array(*parts)).alias("s")).select("s.*") \
        .where(F.col("level").isNotNull())
    counts = long.groupBy("column", "level", "num").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column").orderBy(F.col("num").asc_nulls_last(), F.col("level"))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    return counts.select(
        "column", "level", (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.col("rows").cast("bigint").alias("rows"), order.alias("_order"))


# --- term tables ----------------------------------------------------------------------

def scale_terms(fit: DataFrame, transform: str, prefix: str) -> list[Term]:
    rows = bounded_collect(fit.orderBy("_order"), MAX_LEVELS, "scaling fit")
    return [Term(None, prefix + r["column"], r["column"], transform,
                 center=r["center"], scale=r["scale"]) for r in rows]


def level_terms(levels: DataFrame, prefix: str = "cat__") -> list[Term]:
    rows = bounded_collect(levels.orderBy("_order", "position"), MAX_LEVELS, "levels")
    return [Term(None, f"{prefix}{r['column']}_{r['level']}", r["column"], "one_hot",
                 level=r["level"]) for r in rows]


def numbered(terms: Sequence[Term]) -> list[Term]:
    """The terms with positions 0, 1, ... in the given order."""
    return [Term(i, t.term, t.source_column, t.transform, t.level, t.center, t.scale,
                 t.weight) for i, t in enumerate(terms)]


def terms_frame(spark, terms: Sequence[Term]) -> DataFrame:
    """A term list as a DataFrame (position, term, source_column, transform,
    level, center, scale)."""
    schema = ("position int, term string, source_column string, transform string, "
              "level string, center double, scale double")
    return spark.createDataFrame(
        [(t.position, t.term, t.source_column, t.transform, t.level, t.center, t.scale)
         for t in terms], schema)
