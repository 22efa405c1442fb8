"""Feature preparation jobs: filling, scaling, indicator levels, the two
encoding recipes, class weights and the stratified split.

Recipe A encodes every raw row: the 19 numbers median-filled and
standardised, then one indicator block per text column after mode filling.
Recipe B encodes the silver rows as the models are trained: three scaled
numbers, two numbers taken through ln(1 + x) and scaled, then indicator
blocks for 14 categorical columns. It is fitted as a term table and applied by
``encoding.encode``, a projection. Recipe A has free text among its columns, so
its levels stay in a table that rows are joined to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.operators import encoding, preprocessing as pp, sampling
from attrition.operators.encoding import Term
from attrition.operators.indicators import indicator_vectors, write_levels
from attrition.functions.missing import sql_is_missing
from attrition.plans.descriptive import raw_table, silver_table
from attrition.plans.sqltext import with_clean
from attrition.schema import (DROPPED_FOR_SILVER, KEY, LABEL, NUMERIC_FEATURES, RAW_SCHEMA,
                              RECIPE_B_CATEGORICAL, RECIPE_B_LOG_NUMERIC, RECIPE_B_NUMERIC,
                              TEXT_FEATURES)
from attrition.session import new_output_path
from attrition.sources.sinks import write_and_verify
from attrition.sources.tables import table_path

SEED = 42
TEST_FRACTION = 0.2


# --- filling --------------------------------------------------------------------------

def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of each numeric feature over all raw rows and the values filled;
    writes the raw table with its numeric gaps filled."""
    raw = raw_table(spark, tables_dir)
    fit = pp.fit_medians(raw, NUMERIC_FEATURES).cache()
    filled = pp.apply_fills(raw, pp.fill_values(fit), as_double=NUMERIC_FEATURES)
    write_and_verify(filled, new_output_path(spark, "raw_median_filled"))
    return fit.orderBy("_order").drop("_order")


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of each text feature over all raw rows and the
    values filled; writes the raw table with its text gaps filled."""
    raw = raw_table(spark, tables_dir)
    fit = pp.fit_modes(raw, TEXT_FEATURES).cache()
    write_and_verify(pp.apply_fills(raw, pp.fill_values(fit)),
                     new_output_path(spark, "raw_mode_filled"))
    return fit.orderBy("_order").drop("_order")


def _median_filled_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_table(spark, tables_dir)
    fills = pp.fill_values(pp.fit_medians(raw, NUMERIC_FEATURES))
    return pp.apply_fills(raw, fills, as_double=NUMERIC_FEATURES)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each median-filled numeric feature."""
    fit = pp.fit_scaling(_median_filled_raw(spark, tables_dir), NUMERIC_FEATURES)
    return fit.orderBy("_order").drop("_order")


def log_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of ln(1 + x) for revenue and idle days
    over the silver rows, with the count of values that have no logarithm."""
    fit = pp.fit_scaling(silver_table(spark, tables_dir), RECIPE_B_LOG_NUMERIC, log=True)
    return fit.orderBy("_order").drop("_order")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator levels of the 14 categorical features of recipe B."""
    levels = pp.fit_levels(silver_table(spark, tables_dir), RECIPE_B_CATEGORICAL)
    return levels.orderBy("_order", "position").drop("_order")


# --- recipes --------------------------------------------------------------------------

def fit_recipe_b(rows: DataFrame) -> list[Term]:
    """The recipe B term table fitted on ``rows`` (silver columns)."""
    scaled = pp.scale_terms(pp.fit_scaling(rows, RECIPE_B_NUMERIC), "scale", "num__")
    logged = pp.scale_terms(pp.fit_scaling(rows, RECIPE_B_LOG_NUMERIC, log=True),
                            "log_scale", "num_log__")
    levels = pp.level_terms(pp.fit_levels(rows, RECIPE_B_CATEGORICAL))
    return pp.numbered(scaled + logged + levels)


@dataclass(frozen=True)
class RecipeA:
    """Fitted recipe A: fill values of all 30 features, the 19 scaled terms, and the table of levels."""
    fills: dict
    scaling: list[Term]
    levels: DataFrame


def fit_recipe_a(raw: DataFrame, path: str) -> RecipeA:
    """Recipe A fitted on ``raw``; its levels are written under ``path``."""
    fills = pp.fill_values(pp.fit_medians(raw, NUMERIC_FEATURES))
    fills.update(pp.fill_values(pp.fit_modes(raw, TEXT_FEATURES)))
    filled = pp.apply_fills(raw, fills, as_double=NUMERIC_FEATURES)
    scaled = pp.scale_terms(pp.fit_scaling(filled, NUMERIC_FEATURES), "scale", "num__")
    return RecipeA(fills, pp.numbered(scaled), write_levels(filled, TEXT_FEATURES, path))


def encode_recipe_a(raw: DataFrame, recipe: RecipeA, keep: Sequence[str], out: str) -> DataFrame:
    """``keep`` columns of ``raw`` and the recipe A vector ``out``, sparse where that is shorter.

    A level that the recipe does not know, and a number column without any value, add nothing.
    """
    filled = pp.apply_fills(raw, recipe.fills, as_double=NUMERIC_FEATURES)
    fields = encoding.numeric_fields_of(filled)
    numbers = {t.term: F.coalesce(F.expr(encoding.encoded_sql(t, fields)), F.lit(0.0)) for t in recipe.scaling}
    rows = filled.select(*keep, *TEXT_FEATURES, *[value.alias(name) for name, value in numbers.items()])
    return indicator_vectors(rows, recipe.levels, TEXT_FEATURES, list(numbers), out).select(*keep, out)


def preprocess_recipe_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row as its recipe A feature vector, with key and label."""
    raw = raw_table(spark, tables_dir)
    encoded = encode_recipe_a(raw, fit_recipe_a(raw, new_output_path(spark, "recipe_a")), [KEY, LABEL], "vector")
    return encoded.select(KEY, LABEL, vector_to_array("vector").alias("features"))


def preprocess_recipe_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver customer as its recipe B feature vector, with the label."""
    silver = write_and_verify(silver_table(spark, tables_dir), new_output_path(spark, "silver"))
    return encoding.encode(silver, fit_recipe_b(silver), [KEY, LABEL])


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name and source column of every recipe B feature."""
    terms = fit_recipe_b(silver_table(spark, tables_dir))
    return pp.terms_frame(spark, terms).select("position", F.col("term").alias("name"),
                                               "source_column")


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of every column of the raw table in recipe A and recipe B.

    Roles follow from the columns that the stored table has: one that the recipes do not
    name is reported as 'unused' rather than left out.
    """
    columns = spark.read.parquet(table_path(tables_dir, "churn_raw")).columns
    rows: list[tuple] = []

    def block(recipe: str, role: str, names: Sequence[str]) -> None:
        rows.extend((recipe, c, role, i) for i, c in enumerate(names) if c in columns)

    block("a", "key", [KEY])
    block("a", "label", [LABEL])
    block("a", "numeric", NUMERIC_FEATURES)
    block("a", "categorical", TEXT_FEATURES)
    block("b", "key", [KEY])
    block("b", "label", [LABEL])
    block("b", "numeric", RECIPE_B_NUMERIC)
    block("b", "log_numeric", RECIPE_B_LOG_NUMERIC)
    block("b", "categorical", RECIPE_B_CATEGORICAL)
    block("b", "dropped", DROPPED_FOR_SILVER)
    named = {(r[0], r[1]) for r in rows}
    for recipe in ("a", "b"):
        block(recipe, "unused", [c for c in columns if (recipe, c) not in named])
    return spark.createDataFrame(rows, "recipe string, column string, role string, order int")


# --- class weights and split ----------------------------------------------------------

def class_weights(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, rows, weight) with weight n / (classes x class rows)."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        label, F.col("rows").cast("bigint").alias("rows"),
        (F.sum("rows").over(everything) /
         (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"))


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balancing row weights of the silver rows."""
    return class_weights(silver_table(spark, tables_dir))


def split_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver rows with their seeded stratified split column."""
    return sampling.stratified_split(silver_table(spark, tables_dir), KEY, LABEL,
                                     seed=SEED, test_fraction=TEST_FRACTION)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the silver customers keeping churn shares."""
    return split_silver(spark, tables_dir).select(KEY, "split")


def negative_over_positive(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, rows, weight): negatives / positives for class 1, 1 otherwise."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    everything = Window.partitionBy()
    neg = F.coalesce(F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(everything), F.lit(0))
    pos = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(everything)
    weight = F.when(F.col(label) == 1, F.when(pos > 0, neg / pos)).otherwise(F.lit(1.0))
    return counts.select(label, "rows", weight.cast("double").alias("weight"))


def positive_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree weight of the churn class on the training rows."""
    train = split_silver(spark, tables_dir).where(F.col("split") == "train")
    return negative_over_positive(train)


# --- reference SQL (DuckDB) -----------------------------------------------------------

_TYPES = {f.name: f.dataType for f in RAW_SCHEMA}


def _present(c: str) -> str:
    return f'CASE WHEN NOT {sql_is_missing(c, _TYPES[c])} THEN "{c}" END'


IMPUTE_MEDIAN_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS \"column\", quantile_cont({_present(c)}, 0.5) AS fill_value, "
    f"count(*) FILTER (WHERE {sql_is_missing(c, _TYPES[c])})::BIGINT AS filled FROM churn_raw)"
    for c in NUMERIC_FEATURES)

IMPUTE_MODE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", (SELECT v FROM (SELECT {_present(c)} AS v FROM churn_raw) "
    f"WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS fill_value, "
    f"(SELECT count(*) FILTER (WHERE {sql_is_missing(c, _TYPES[c])}) FROM churn_raw)::BIGINT "
    f"AS filled"
    for c in TEXT_FEATURES)

STANDARD_SCALE_SQL = "WITH med AS (" + IMPUTE_MEDIAN_SQL + "), filled AS (SELECT " + ", ".join(
    f"coalesce(({_present(c)})::DOUBLE, (SELECT fill_value FROM med WHERE \"column\" = '{c}')) "
    f'AS "{c}"' for c in NUMERIC_FEATURES) + " FROM churn_raw) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg(\"{c}\") AS center, "
    f"CASE WHEN stddev_pop(\"{c}\") = 0 THEN 1.0 ELSE stddev_pop(\"{c}\") END AS scale "
    f"FROM filled" for c in NUMERIC_FEATURES)

LOG_SCALE_SQL = with_clean(" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg(v) AS center, "
    f"CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale, "
    f"count(*) FILTER (WHERE \"{c}\" <= -1)::BIGINT AS no_log "
    f"FROM (SELECT \"{c}\", CASE WHEN \"{c}\" > -1 THEN ln(1 + \"{c}\") END AS v FROM silver)"
    for c in RECIPE_B_LOG_NUMERIC))

ONE_HOT_ENCODE_SQL = with_clean(" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(\"{c}\" AS VARCHAR) AS level, "
    f"(row_number() OVER (ORDER BY \"{c}\") - 1)::INTEGER AS position, count(*)::BIGINT AS rows "
    f"FROM silver GROUP BY \"{c}\""
    for c in RECIPE_B_CATEGORICAL))

FEATURE_NAMES_SQL = "WITH lv AS (" + ONE_HOT_ENCODE_SQL + ") SELECT (row_number() OVER (ORDER BY " \
    "o, p) - 1)::INTEGER AS position, name, source_column FROM (" + " UNION ALL ".join(
    [f"SELECT {i} AS o, 0 AS p, 'num__{c}' AS name, '{c}' AS source_column"
     for i, c in enumerate(RECIPE_B_NUMERIC)]
    + [f"SELECT {3 + i} AS o, 0 AS p, 'num_log__{c}' AS name, '{c}' AS source_column"
       for i, c in enumerate(RECIPE_B_LOG_NUMERIC)]
    + [f"SELECT {5 + i} AS o, position AS p, 'cat__{c}_' || level AS name, '{c}' AS source_column "
       f"FROM lv WHERE \"column\" = '{c}'" for i, c in enumerate(RECIPE_B_CATEGORICAL)]) + ")"

BALANCED_WEIGHTS_SQL = with_clean("""SELECT churn, count(*)::BIGINT AS rows,
  sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight FROM silver GROUP BY churn""")
