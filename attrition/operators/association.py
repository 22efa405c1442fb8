"""Association of features with the label: contingency tables, chi-square
tests, Cramér's V, skewness and Pearson correlation.

Every column is tested in the same job: the table is unpivoted once to
(column, level, label) and counted with one shuffle. Level and label totals
come from aggregations joined back on their keys, so a column with very many
levels is spread over many tasks rather than sent to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.stats import adjusted_skewness, chi2_p_value
from attrition.schema import LABEL

SIGNIFICANCE = 0.05


def strength_of(v):
    return (F.when(v < 0.10, F.lit("weak")).when(v <= 0.30, F.lit("moderate"))
            .when(v > 0.30, F.lit("strong")))


def contingency_cells(df: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """(column, level, label, customers) for every level of each column and
    every label value present, absent pairs as 0.

    The label values of each column are gathered into a small array per column
    (a class label has few values) and joined to the column's levels on the
    column name, so the zero cells are filled without a cross join.
    """
    long = df.select(F.col(label), *[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot(label, list(columns), "column", "level")
    counts = long.groupBy("column", "level", label).agg(F.count(F.lit(1)).alias("_n"))
    labels = counts.groupBy("column").agg(F.array_sort(F.collect_set(label)).alias("_labels"))
    levels = counts.select("column", "level").distinct()
    grid = levels.join(F.broadcast(labels), "column") \
        .select("column", "level", F.explode("_labels").alias(label))
    return grid.join(counts, ["column", "level", label], "left").select(
        "column", "level", F.col(label).cast("bigint").alias(label),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("customers"))


def chi_square_cells(cells: DataFrame, label: str = LABEL) -> DataFrame:
    """Expected counts and the chi-square test per column, on each cell.

    Yates' continuity correction applies when the table has one degree of
    freedom. Columns with fewer than two levels or label values are
    'skipped' with null statistic, dof and p-value.
    """
    level_tot = cells.groupBy("column", "level").agg(F.sum("customers").alias("_lt"))
    label_tot = cells.groupBy("column", label).agg(F.sum("customers").alias("_ct"))
    shape = cells.groupBy("column").agg(
        F.sum("customers").alias("n"),
        F.count_distinct("level").alias("r"),
        F.count_distinct(label).alias("c"))
    full = cells.join(level_tot, ["column", "level"]) \
        .join(F.broadcast(label_tot), ["column", label]) \
        .join(F.broadcast(shape), "column") \
        .withColumn("expected", F.col("_lt") * F.col("_ct").cast("double") / F.col("n")) \
        .withColumn("_dof", ((F.col("r") - 1) * (F.col("c") - 1)).cast("int"))
    diff = F.abs(F.col("customers") - F.col("expected"))
    k = F.when(F.col("_dof") == 1, F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
    full = full.withColumn("_term", F.pow(diff - k, 2) / F.col("expected"))
    tests = full.groupBy("column").agg(F.sum("_term").alias("_stat"),
                                       F.first("_dof").alias("_dof"),
                                       F.first("r").alias("r"), F.first("c").alias("c"),
                                       F.first("n").alias("n"))
    ok = (F.col("r") >= 2) & (F.col("c") >= 2)
    tests = tests.select(
        "column", "r", "c", "n",
        F.when(ok, F.col("_stat")).alias("statistic"),
        F.when(ok, F.col("_dof")).alias("dof"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("skipped")).alias("status"))
    tests = tests.withColumn("p_value", chi2_p_value("statistic", "dof"))
    return full.select("column", "level", label, F.col("customers").alias("observed"),
                       "expected").join(F.broadcast(tests), "column")


def cramers_v(tests: DataFrame) -> DataFrame:
    """V = sqrt(statistic / (n (min(r, c) - 1))) per tested column."""
    v = F.sqrt(F.col("statistic") / (F.col("n") * (F.least("r", "c") - 1)))
    return tests.where(F.col("status") == "ok").select(
        "column", F.col("n").cast("bigint").alias("n"), v.alias("v")) \
        .withColumn("strength", strength_of(F.col("v")))


def per_column_tests(cells: DataFrame) -> DataFrame:
    """One row per column of ``chi_square_cells`` output."""
    return cells.select("column", "r", "c", "n", "statistic", "dof", "status", "p_value") \
        .dropDuplicates(["column"])


def association_scan(cells: DataFrame) -> DataFrame:
    tests = per_column_tests(cells)
    ok = F.col("status") == "ok"
    v = F.sqrt(F.col("statistic") / (F.col("n") * (F.least("r", "c") - 1)))
    return tests.select(
        "column", F.col("r").cast("bigint").alias("levels"), "dof",
        F.when(ok, F.col("p_value")).alias("p_value"),
        F.when(ok, v).alias("v")) \
        .withColumn("strength", strength_of(F.col("v"))) \
        .withColumn("significant", F.col("p_value") < SIGNIFICANCE) \
        .join(tests.select("column", "status"), "column") \
        .select("column", "levels", "dof", "p_value", "v", "strength", "significant", "status")


def feature_screen(scan: DataFrame) -> DataFrame:
    """Advice to drop a feature whose chi-square p-value exceeds 0.05."""
    return scan.select(F.col("column").alias("feature"), "p_value",
                       F.when(F.col("status") == "ok", F.col("p_value") > SIGNIFICANCE)
                       .alias("drop"))


def skewness_ranking(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adjusted skewness per column, ranked highest first; |skew| > 1 flagged."""
    wide = df.agg(*[adjusted_skewness(c).alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "column", "skewness")
    order = Window.orderBy(F.col("skewness").desc_nulls_last(), F.col("column"))
    return long.select("column", "skewness",
                       (F.abs("skewness") > 1).alias("highly_skewed"),
                       F.row_number().over(order).cast("int").alias("rank"))


def skewness_after_log(df: DataFrame, flagged: Sequence[str]) -> DataFrame:
    """Skewness of each flagged column before and after ln(1 + x); values at
    or below -1 have no logarithm and are left out of the second figure."""
    if not flagged:
        return df.sparkSession.createDataFrame(
            [], "column string, skew_before double, skew_after double, improved boolean")
    aggs = []
    for c in flagged:
        aggs.append(adjusted_skewness(c).alias(f"b_{c}"))
        logged = F.when(F.col(c) > -1, F.log1p(F.col(c).cast("double")))
        aggs.append(adjusted_skewness(logged).alias(f"a_{c}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"b_{c}").alias("skew_before"),
                     F.col(f"a_{c}").alias("skew_after")) for c in flagged]
    return wide.select(F.inline(F.array(*rows))) \
        .withColumn("improved", F.abs("skew_after") < F.abs("skew_before"))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, diagonal included.

    Two passes: the first finds each column's mean and whether it has missing
    values; the second sums centred cross products for each unordered pair (one
    plain sum per pair, so the aggregation stays small and numerically
    stable). Columns with missing values fall back to co-moments over the rows
    where both values are present. r is null for a constant column. The wide
    expressions are passed as SQL text, one call for the whole projection.
    """
    cols = list(columns)
    val = {c: f"CAST({_q(c)} AS DOUBLE)" for c in cols}
    first = df.selectExpr(
        "count(1) AS _n",
        *[f"avg({val[c]}) AS m{i}" for i, c in enumerate(cols)],
        *[f"count(CASE WHEN {val[c]} IS NOT NULL AND NOT isnan({val[c]}) THEN 1 END) AS k{i}"
          for i, c in enumerate(cols)],
        *[f"min(nanvl({val[c]}, NULL)) = max(nanvl({val[c]}, NULL)) AS same{i}"
          for i, c in enumerate(cols)]).collect()[0]
    complete = all(first[f"k{i}"] == first["_n"] for i in range(len(cols)))
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    if complete:
        cen = [f"({val[c]} - CAST({float(first[f'm{i}'])!r} AS DOUBLE))"
               if first[f"m{i}"] is not None else "CAST(NULL AS DOUBLE)"
               for i, c in enumerate(cols)]
        wide = df.selectExpr(*[f"sum({cen[i]} * {cen[j]}) AS s{i}_{j}" for i, j in pairs])

        def parts(i, j):
            return f"s{i}_{j}", f"s{i}_{i}", f"s{j}_{j}"
    else:
        aggs = []
        for i, j in pairs:
            x = f"nanvl({val[cols[i]]}, NULL)"
            y = f"nanvl({val[cols[j]]}, NULL)"
            aggs += [f"regr_sxy({y}, {x}) AS s{i}_{j}", f"regr_sxx({y}, {x}) AS x{i}_{j}",
                     f"regr_syy({y}, {x}) AS y{i}_{j}"]
        wide = df.selectExpr(*aggs)

        def parts(i, j):
            return f"s{i}_{j}", f"x{i}_{j}", f"y{i}_{j}"
    structs = []
    for i, j in pairs:
        sxy, sxx, syy = parts(i, j)
        if first[f"same{i}"] or first[f"same{j}"]:
            sxx = "CAST(NULL AS DOUBLE)"
        r = (f"CASE WHEN {sxx} > 0 AND {syy} > 0 "
             f"THEN greatest(-1.0D, least(1.0D, {sxy} / sqrt({sxx} * {syy}))) END")
        structs.append(f"named_struct('col_a', '{cols[i]}', 'col_b', '{cols[j]}', 'r', {r})")
        if i != j:
            structs.append(f"named_struct('col_a', '{cols[j]}', 'col_b', '{cols[i]}', 'r', {r})")
    return wide.selectExpr(f"inline(array({', '.join(structs)}))")


def correlation_screen(matrix: DataFrame, label: str = LABEL, threshold: float = 0.80
                       ) -> DataFrame:
    """Features ranked by |r| with the label, and the features each is redundant with."""
    feats = matrix.where((F.col("col_a") != label) & (F.col("col_b") != label))
    redundant = feats.where((F.col("col_a") != F.col("col_b")) & (F.abs("r") >= threshold)) \
        .groupBy("col_a").agg(F.array_sort(F.collect_list("col_b")).alias("redundant_with"))
    with_label = matrix.where((F.col("col_b") == label) & (F.col("col_a") != label)) \
        .select(F.col("col_a").alias("feature"), F.col("r").alias("r_churn"))
    order = Window.orderBy(F.abs("r_churn").desc_nulls_last(), F.col("feature"))
    return with_label.join(redundant.withColumnRenamed("col_a", "feature"), "feature", "left") \
        .select("feature", "r_churn", F.row_number().over(order).cast("int").alias("rank"),
                F.coalesce("redundant_with", F.array().cast("array<string>"))
                .alias("redundant_with"))
