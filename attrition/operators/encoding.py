"""Encoding profiles with a fitted term table and scoring linear models.

A fitted encoder is a small table of terms, one per feature-vector position:
(position, term, source_column, transform, level, center, scale[, weight]).
``scale`` terms encode (x - center) / scale, ``log_scale`` terms
(ln(1 + x) - center) / scale, ``one_hot`` terms 1 when the field equals the
level (numbers compared as numbers) and 0 otherwise. The same table serves
the encoders fitted here and saved models, and with a ``weight`` per term it is
a linear model in log-odds.

Applying terms is a projection generated as SQL text: it stays inside
whole-stage code generation, needs no shuffle, and works on streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.session import bounded_collect, split_long_expressions

MAX_TERMS = 100_000
INTERCEPT = "intercept"


@dataclass(frozen=True)
class Term:
    position: int | None
    term: str
    source_column: str | None
    transform: str
    level: str | None = None
    center: float | None = None
    scale: float | None = None
    weight: float | None = None


def dlit(x: float | None) -> str:
    """A double literal that round-trips exactly."""
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def slit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def load_terms(terms: DataFrame, model_name: str | None = None) -> list[Term]:
    """The terms of one model, ordered by position (the intercept first)."""
    if model_name is not None:
        terms = terms.where(F.col("model_name") == model_name)
    cols = [c for c in ("position", "term", "source_column", "transform", "level", "center",
                        "scale", "weight") if c in terms.columns]
    rows = bounded_collect(terms.select(*cols), MAX_TERMS, "model terms")
    out = [Term(**r.asDict()) for r in rows]
    return sorted(out, key=lambda t: (-1 if t.position is None else t.position))


def feature_terms(terms: Sequence[Term]) -> list[Term]:
    """The terms that hold a place in the feature vector, in position order.

    A term without a position is not part of the vector and is ignored.
    """
    return [t for t in terms if t.transform != INTERCEPT and t.position is not None]


def intercept_of(terms: Sequence[Term]) -> float:
    for t in terms:
        if t.transform == INTERCEPT:
            return float(t.weight or 0.0)
    return 0.0


def encoded_sql(t: Term, numeric_fields: set[str]) -> str:
    """SQL for the encoded value of one term.

    An indicator whose field or level is unknown is 0; a scaled term with an
    unknown field, center or scale is null.
    """
    if t.source_column is None:
        return "0.0D" if t.transform == "one_hot" else "CAST(NULL AS DOUBLE)"
    if t.transform == "one_hot" and t.level is None:
        return "0.0D"
    x = f"CAST(`{t.source_column}` AS DOUBLE)"
    if t.transform == "scale":
        return f"(({x} - {dlit(t.center)}) / {dlit(t.scale)})"
    if t.transform == "log_scale":
        return f"(CASE WHEN {x} > -1 THEN (ln(1 + {x}) - {dlit(t.center)}) / {dlit(t.scale)} END)"
    if t.transform == "one_hot":
        if t.source_column in numeric_fields:
            cond = f"{x} = {dlit(float(t.level))}"
        else:
            cond = f"`{t.source_column}` = {slit(t.level)}"
        return f"(CASE WHEN {cond} THEN 1.0D ELSE 0.0D END)"
    raise ValueError(f"unknown transform {t.transform!r} of term {t.term!r}")


def numeric_fields_of(df: DataFrame) -> set[str]:
    from pyspark.sql.types import NumericType
    return {f.name for f in df.schema if isinstance(f.dataType, NumericType)}


def encode(df: DataFrame, terms: Sequence[Term], keep: Sequence[str],
           out: str = "features") -> DataFrame:
    """``keep`` columns plus the encoded vector as array<double>, in term order."""
    split_long_expressions(df.sparkSession)
    nums = numeric_fields_of(df)
    feats = feature_terms(terms)
    vec = "array(" + ", ".join(encoded_sql(t, nums) for t in feats) + ")"
    return df.selectExpr(*[f"`{c}`" for c in keep], f"{vec} AS `{out}`")


def balanced_sum(parts: Sequence[str]) -> str:
    """Sum of SQL terms as a balanced tree, so a long sum stays shallow."""
    if not parts:
        return "0.0D"
    if len(parts) == 1:
        return parts[0]
    mid = len(parts) // 2
    return f"({balanced_sum(parts[:mid])} + {balanced_sum(parts[mid:])})"


def linear_margin_sql(terms: Sequence[Term], numeric_fields: set[str]) -> str:
    parts = [dlit(intercept_of(terms))]
    parts += [f"coalesce({dlit(t.weight)} * {encoded_sql(t, numeric_fields)}, 0.0D)"
              for t in feature_terms(terms)]
    return balanced_sum(parts)


def score_linear(df: DataFrame, terms: Sequence[Term], keep: Sequence[str],
                 threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus margin (log-odds), probability and predicted class.

    A term whose weight or encoded value is unknown adds nothing to the
    margin. predicted is 1 when the probability is at least ``threshold``.
    """
    split_long_expressions(df.sparkSession)
    margin = linear_margin_sql(terms, numeric_fields_of(df))
    scored = df.selectExpr(*[f"`{c}`" for c in keep], f"{margin} AS margin")
    return scored.withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("margin")))) \
        .withColumn("predicted", (F.col("probability") >= threshold).cast("bigint"))


def top_linear_contributions(df: DataFrame, terms: Sequence[Term], key: str, k: int = 10
                             ) -> DataFrame:
    """(key, rank, term, contribution) of the k terms with the largest absolute
    weight x encoded value per row, ties by smaller position.

    Contributions are sorted inside each row (``sort_array`` of structs), so
    the top-k needs no shuffle and no window.
    """
    nums = numeric_fields_of(df)
    structs = []
    for t in feature_terms(terms):
        c = f"coalesce({dlit(t.weight)} * {encoded_sql(t, nums)}, 0.0D)"
        structs.append(f"named_struct('o', -abs({c}), 'position', {t.position}, "
                       f"'term', {slit(t.term)}, 'contribution', {c})")
    top = f"slice(sort_array(array({', '.join(structs)})), 1, {k})"
    return df.selectExpr(f"`{key}`", f"posexplode({top}) AS (_i, _c)").selectExpr(
        f"`{key}`", "CAST(_i + 1 AS INT) AS rank", "_c.term AS term",
        "_c.contribution AS contribution")


def raising_fields_sql(terms: Sequence[Term], numeric_fields: set[str]) -> str:
    """SQL for the fields whose terms together raise the log-odds, largest first, ties by name."""
    fields: dict[str, list[str]] = {}
    for t in feature_terms(terms):
        if t.source_column is not None:
            fields.setdefault(t.source_column, []).append(
                f"coalesce({dlit(t.weight)} * {encoded_sql(t, numeric_fields)}, 0.0D)")
    structs = ", ".join(f"named_struct('o', -{balanced_sum(parts)}, 'field', {slit(field)})"
                        for field, parts in fields.items())
    return f"transform(sort_array(filter(array({structs}), x -> x.o < 0)), x -> x.field)" if structs \
        else "CAST(array() AS array<string>)"


# Direction labels of a contribution to churn risk.
PUSHES_CHURN = "Pousse au Churn (Risque)"
FAVOURS_RETENTION = "Favorise la Rétention (Sécurité)"


def direction(contribution: str = "contribution") -> F.Column:
    """Above zero pushes towards churn; zero or below favours retention."""
    return F.when(F.col(contribution) > 0, F.lit(PUSHES_CHURN)).otherwise(F.lit(FAVOURS_RETENTION))
