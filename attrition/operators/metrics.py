"""Evaluation of held-out predictions: accuracy, confusion matrix,
classification report, ROC-AUC, log loss, model comparison and selection.

Scores arrive in long form (model, key, label, probability, predicted), so
every model is evaluated in the same job. Ranking work for the AUC runs on
counts per distinct score, cut into score ranges, never on a window holding
all of a model's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODEL = "model_name"

# Order in which candidate models are preferred when their AUC ties.
CANDIDATE_ORDER = ("logreg_balanced", "forest_balanced", "boosted_weighted", "mlp_64_32",
                   "knn_5_smote", "dropout_net")

# Retention actions shown for each risk level.
ACTION_AT_RISK = ("Contact proactif par l'équipe Customer Success, analyse des points de "
                  "friction et proposition d'une offre de rétention.")
ACTION_HEALTHY = ("Poursuivre l'accompagnement standard, inclure dans les boucles de feedback "
                  "et identifier des opportunités d'up-sell.")


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Scores with exact repeats removed."""
    return scores.dropDuplicates()


def accuracy(scores: DataFrame, label: str = "churn", pred: str = "predicted",
             model: str = MODEL) -> DataFrame:
    s = scores.where(F.col(pred).isNotNull())
    return s.groupBy(model).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((F.col(pred) == F.col(label)).cast("double")).alias("accuracy"))


def confusion_counts(scores: DataFrame, label: str = "churn", pred: str = "predicted",
                     model: str = MODEL) -> DataFrame:
    """Four cells per model (actual, predicted in 0/1), zero cells present.

    One aggregation with conditional counts; the four cells are then emitted
    by ``inline`` from each model's row.
    """
    s = scores.where(F.col(pred).isNotNull())
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    wide = s.groupBy(model).agg(*[
        F.count_if((F.col(label) == a) & (F.col(pred) == p)).alias(f"c{a}{p}") for a, p in cells])
    structs = ", ".join(f"named_struct('actual', CAST({a} AS BIGINT), 'predicted', "
                        f"CAST({p} AS BIGINT), 'rows', CAST(c{a}{p} AS BIGINT))" for a, p in cells)
    return wide.selectExpr(f"`{model}`", f"inline(array({structs}))")


def classification_report(scores: DataFrame, label: str = "churn", pred: str = "predicted",
                          model: str = MODEL) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means."""
    cm = confusion_counts(scores, label, pred, model)
    wide = cm.groupBy(model).agg(*[
        F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("rows")))
        .alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)])

    def div(a, b):
        return f"coalesce(try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)), 0.0D)"

    exprs = []
    for c, o in ((1, 0), (0, 1)):
        tp, fp, fn = f"c{c}{c}", f"c{o}{c}", f"c{c}{o}"
        p, r = div(tp, f"({tp} + {fp})"), div(tp, f"({tp} + {fn})")
        exprs += [f"{p} AS p{c}", f"{r} AS r{c}", f"{tp} + {fn} AS s{c}"]
    wide = wide.selectExpr(f"`{model}`", *exprs)
    wide = wide.selectExpr("*", f"{div('2 * p0 * r0', '(p0 + r0)')} AS f0",
                           f"{div('2 * p1 * r1', '(p1 + r1)')} AS f1")
    w = f"{div('1', '(s0 + s1)')}"
    rows = [
        "named_struct('label', '0', 'precision', p0, 'recall', r0, 'f1', f0, 'support', s0)",
        "named_struct('label', '1', 'precision', p1, 'recall', r1, 'f1', f1, 'support', s1)",
        "named_struct('label', 'macro avg', 'precision', (p0 + p1) / 2, 'recall', (r0 + r1) / 2,"
        " 'f1', (f0 + f1) / 2, 'support', s0 + s1)",
        f"named_struct('label', 'weighted avg', 'precision', (p0 * s0 + p1 * s1) * {w},"
        f" 'recall', (r0 * s0 + r1 * s1) * {w}, 'f1', (f0 * s0 + f1 * s1) * {w},"
        " 'support', s0 + s1)",
    ]
    return wide.selectExpr(f"`{model}`", f"inline(array({', '.join(rows)}))") \
        .withColumn("support", F.col("support").cast("bigint"))


def churn_class_comparison(scores: DataFrame, label: str = "churn", pred: str = "predicted",
                           model: str = MODEL) -> DataFrame:
    """Class-1 precision, recall and F1 per model, in long form."""
    rep = classification_report(scores, label, pred, model).where(F.col("label") == "1")
    return rep.unpivot(model, ["precision", "recall", "f1"], "metric", "score")


def roc_auc(scores: DataFrame, label: str = "churn", prob: str = "probability",
            model: str = MODEL, buckets: int = 256) -> DataFrame:
    """Exact area under the ROC curve per model, ties counting one half.

    AUC = sum over distinct scores s of pos(s) x (neg below s + neg(s) / 2),
    divided by positives x negatives. Positive and negative counts per
    distinct score are a partial aggregation; the running count of negatives
    below each score is taken over score ranges (a small table), then within
    each range by a window partitioned by (model, range). Ranges are cut at
    quantiles of the distinct scores, so each holds about as many of them
    however closely the scores lie together.
    """
    s = scores.where(F.col(prob).isNotNull() & ~F.isnan(prob)) \
        .withColumn("_s", F.col(prob) + F.lit(0.0))
    per_score = s.groupBy(model, "_s").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    splits = [i / buckets for i in range(1, buckets)]
    bounds = per_score.groupBy(model).agg(F.percentile_approx("_s", splits, 4 * buckets).alias("_bounds"))
    per_score = per_score.join(F.broadcast(bounds), model) \
        .withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col("_s")))).drop("_bounds")
    per_bucket = per_score.groupBy(model, "_b").agg(F.sum("_neg").alias("_bneg"))
    wb = Window.partitionBy(model).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_below_b", F.coalesce(F.sum("_bneg").over(wb), F.lit(0)))
    wi = Window.partitionBy(model, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(per_bucket.select(model, "_b", "_below_b"), [model, "_b"]) \
        .withColumn("_below", F.col("_below_b") + F.coalesce(F.sum("_neg").over(wi), F.lit(0)))
    agg = ranked.groupBy(model).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_u"))
    return agg.select(model, "positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
                      .alias("auc"))


def approx_roc_auc(scores: DataFrame, label: str = "churn", prob: str = "probability",
                   model: str = MODEL, bins: int = 128) -> DataFrame:
    """ROC-AUC from a curve binned at ``bins`` quantiles of each class's scores.

    Scores in one range count as tied. A range holds at most 1 / ``bins`` of each
    class, and scores equal to a cut have a range of their own, so the result
    differs from the exact AUC by at most 1 / (2 x ``bins``), up to the error of
    the quantile sketch.
    """
    s = scores.where(F.col(prob).isNotNull() & ~F.isnan(prob))
    positive, score = F.col(label) == 1, F.col(prob)
    splits = [i / bins for i in range(1, bins)]
    cuts = [F.coalesce(F.percentile_approx(F.when(side, score), splits, 10_000), F.array().cast("array<double>"))
            for side in (positive, ~positive)]
    bounds = s.groupBy(model).agg(F.array_union(*cuts).alias("_bounds"))
    place = F.size(F.filter("_bounds", lambda b: b < score)) + F.size(F.filter("_bounds", lambda b: b <= score))
    per_bin = s.join(F.broadcast(bounds), model).groupBy(model, place.alias("_b")).agg(
        F.count_if(positive).alias("_pos"), F.count_if(~positive).alias("_neg"))
    w = Window.partitionBy(model).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    agg = per_bin.groupBy(model).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_u"))
    return agg.select(model, "positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
                      .alias("auc"))


def log_loss(scores: DataFrame, label: str = "churn", prob: str = "probability",
             model: str = MODEL, eps: float = 1e-15) -> DataFrame:
    s = scores.where(F.col(prob).isNotNull() & ~F.isnan(prob))
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    loss = F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p))
    return s.groupBy(model).agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                F.avg(loss).alias("log_loss"))


def rank_models(auc: DataFrame, order: Sequence[str] = CANDIDATE_ORDER,
                model: str = MODEL, metric: str = "auc") -> DataFrame:
    """Rank by ``metric`` descending, ties by candidate order (then name), nulls last."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col(model))
    pref = F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))
    w = Window.orderBy(F.col(metric).desc_nulls_last(), pref, F.col(model))
    ranked = auc.select(model, metric, F.row_number().over(w).cast("int").alias("rank"))
    return ranked.withColumn("selected", (F.col("rank") == 1) & F.col(metric).isNotNull())


def risk_level(prob: str = "probability", threshold: float = 0.5, strict: bool = False):
    p = F.col(prob)
    at_risk = p > threshold if strict else p >= threshold
    return F.when(at_risk, F.lit("at_risk")).when(p.isNotNull(), F.lit("healthy"))


def risk_decisions(scores: DataFrame, prob: str = "probability", threshold: float = 0.5
                   ) -> DataFrame:
    """Risk level and recommended action per scored row (0.5 exactly is at risk)."""
    risk = risk_level(prob, threshold)
    return scores.select(MODEL, "customer_id", prob, risk.alias("risk")).withColumn(
        "action", F.when(F.col("risk") == "at_risk", F.lit(ACTION_AT_RISK))
        .when(F.col("risk") == "healthy", F.lit(ACTION_HEALTHY)))


def model_agreement(scores: DataFrame, models: Sequence[str], key: str = "customer_id",
                    pred: str = "predicted", model: str = MODEL) -> DataFrame:
    """How often each pair of models makes the same call on shared customers.

    Each customer's calls are pivoted into one row (one column per model), and
    all pairs are counted in one aggregation, so no per-customer pairs of rows
    are produced.
    """
    models = sorted(models)
    s = scores.where(F.col(pred).isNotNull())
    wide = s.groupBy(key).pivot(model, models).agg(F.first(pred))
    col = {m: f"`{m}`" for m in models}
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1:]]
    aggs, structs = [], []
    for n, (a, b) in enumerate(pairs):
        both = f"{col[a]} IS NOT NULL AND {col[b]} IS NOT NULL"
        aggs += [f"count_if({both}) AS n{n}", f"count_if({both} AND {col[a]} = {col[b]}) AS a{n}",
                 f"count_if({both} AND {col[a]} = 1 AND {col[b]} = 1) AS r{n}"]
        structs.append(
            f"named_struct('model_a', '{a}', 'model_b', '{b}', 'customers', CAST(n{n} AS BIGINT),"
            f" 'agree', CAST(a{n} AS BIGINT), 'both_at_risk', CAST(r{n} AS BIGINT),"
            f" 'agreement', try_divide(CAST(a{n} AS DOUBLE), CAST(n{n} AS DOUBLE)))")
    if not pairs:
        return scores.sparkSession.createDataFrame(
            [], "model_a string, model_b string, customers bigint, agree bigint, "
                "both_at_risk bigint, agreement double")
    return wide.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(structs)}))")
