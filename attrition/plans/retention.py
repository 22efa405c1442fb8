"""Jobs that keep the churn model in use: whom to call, when to retrain, and which model to trust."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.operators import encoding, learners, metrics
from attrition.operators.drift import largest_share_gap, moved_share
from attrition.operators.encoding import Term
from attrition.operators.ranking import add_rank
from attrition.plans.descriptive import silver_table
from attrition.plans.features import class_weights, fit_recipe_b, split_silver
from attrition.plans.models import weight_sum
from attrition.plans.scoring import LINEAR_MODEL, distinct_requests, valid_silver
from attrition.schema import KEY, LABEL, MODEL_TERMS_SCHEMA, PROFILE_FIELDS, RECIPE_B_LOG_NUMERIC, RECIPE_B_NUMERIC
from attrition.session import cut_lineage, new_output_path, shared_dir
from attrition.sources.sinks import write_and_verify
from attrition.sources.tables import read_table
from attrition.sources.versions import publish

CURRENT, CANDIDATE = "current", "candidate"


# --- call list ----------------------------------------------------------------------

def plan_retention_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retention team's call list, as a written table.

    Every remaining customer whom the linear model calls at risk, ranked by the monthly
    revenue at stake, with the profile fields that push them towards leaving.
    """
    terms = encoding.load_terms(read_table(spark, tables_dir, "model_terms"), LINEAR_MODEL)
    customers = valid_silver(spark, tables_dir).where(F.col(LABEL) == 0)
    reasons = encoding.raising_fields_sql(terms, encoding.numeric_fields_of(customers))
    scored = encoding.score_linear(customers.withColumn("reasons", F.expr(reasons)), terms,
                                   [KEY, "monthly_fee", "reasons"])
    at_risk = scored.where("predicted = 1").select(
        KEY, "probability", "monthly_fee", (F.col("probability") * F.col("monthly_fee")).alias("revenue_at_risk"), "reasons")
    path = new_output_path(spark, "call_list")
    ranked = add_rank(at_risk, [F.desc("revenue_at_risk"), F.col(KEY)], f"{path}/ranges")
    return write_and_verify(ranked.select(KEY, F.col("rank").cast("bigint").alias("rank"), "probability", "monthly_fee",
                                          "revenue_at_risk", "reasons"), f"{path}/calls")


# --- drift of profiles --------------------------------------------------------------

_CONTINUOUS = (*RECIPE_B_NUMERIC, *RECIPE_B_LOG_NUMERIC)


def _set_values(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, field, number, text, rows): how often each set value of a profile field occurs."""
    cells = []
    for name in PROFILE_FIELDS:
        is_text = isinstance(rows.schema[name].dataType, T.StringType)
        # Adding 0.0 makes -0.0 the same number as 0.0.
        number = F.lit(None).cast("double") if is_text else F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")) + 0.0
        cells.append(F.struct(F.lit(name).alias("field"), number.alias("number"),
                              (F.col(name) if is_text else F.lit(None).cast("string")).alias("text")))
    return rows.select(*keys, F.explode(F.array(*cells)).alias("cell")).select(*keys, "cell.*") \
        .where("number is not null or text is not null") \
        .groupBy(*keys, "field", "number", "text").agg(F.count(F.lit(1)).alias("rows"))


def profile_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's incoming profiles have moved from the silver customers, field by field.

    Amounts and durations are compared by their cumulative shares, fields with few levels by
    the share of profiles that would have to change level. A rising drift says that the models
    judge customers unlike those they learned from.
    """
    month = F.trunc(F.to_utc_timestamp("requested_at", F.current_timezone()), "month")
    requests = distinct_requests(spark, tables_dir).withColumn("group", month)
    path = new_output_path(spark, "profile_values")
    incoming = write_and_verify(_set_values(requests, ["group"]), f"{path}/incoming")
    baseline = write_and_verify(_set_values(silver_table(spark, tables_dir), []), f"{path}/baseline")
    continuous = F.col("field").isin(*_CONTINUOUS)

    def numbers(df: DataFrame) -> DataFrame:
        return df.where(continuous).withColumnRenamed("number", "value").drop("text")

    def levels(df: DataFrame) -> DataFrame:
        return df.where(~continuous).withColumn("value", F.coalesce("text", F.col("number").cast("string"))).drop("number", "text")

    drift = largest_share_gap(numbers(baseline), numbers(incoming)).unionByName(moved_share(levels(baseline), levels(incoming)))
    sizes = incoming.groupBy("group", "field").agg(F.sum("rows").alias("requests"))
    return sizes.join(drift, ["group", "field"]).select(F.col("group").alias("month"), "field", "requests", "drift")


# --- retraining ---------------------------------------------------------------------

def promoted_model_path(spark: SparkSession) -> str:
    """The versioned table of terms that holds the linear model in use."""
    return f"{shared_dir(spark)}/attrition-out/promoted_model"


def train_linear_terms(train: DataFrame) -> list[Term]:
    """A class-balanced logistic regression on recipe B, as terms with weights."""
    terms = fit_recipe_b(train)
    rows = cut_lineage(learners.as_vectors(encoding.encode(train, terms, [KEY, LABEL]), LABEL))
    weighted = learners.attach_weights(rows, class_weights(rows), LABEL)
    model = learners.fit_logistic(weighted, weight_sum(weighted))
    weights = model.coefficients.toArray().tolist()
    return [Term(None, "(intercept)", None, encoding.INTERCEPT, weight=float(model.intercept))] + [
        Term(t.position, t.term, t.source_column, t.transform, t.level, t.center, t.scale, w) for t, w in zip(terms, weights)]


def terms_table(spark: SparkSession, terms: list[Term], model_name: str) -> DataFrame:
    """Terms as rows of the saved models' table."""
    return spark.createDataFrame([(model_name, t.position, t.term, t.source_column, t.transform, t.level, t.center, t.scale,
                                   t.weight) for t in terms], MODEL_TERMS_SCHEMA).coalesce(1)


def retrain_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the linear model on the latest export, and keep whichever model judges unseen customers better.

    Both models score the same test customers, and the higher ROC-AUC wins; on a tie, or without
    one, the current model stays. The table at ``promoted_model_path`` gets the current model as a
    version, then the new one if it wins, so the replaced model can be restored.
    """
    rows = write_and_verify(split_silver(spark, tables_dir), new_output_path(spark, "split_customers"))
    models = {CURRENT: encoding.load_terms(read_table(spark, tables_dir, "model_terms"), LINEAR_MODEL),
              CANDIDATE: train_linear_terms(rows.where("split = 'train'"))}
    test = rows.where("split = 'test'")
    scores = [encoding.score_linear(test, terms, [KEY, LABEL]).withColumn(metrics.MODEL, F.lit(name))
              for name, terms in models.items()]
    scores = write_and_verify(scores[0].unionByName(scores[1]), new_output_path(spark, "contenders"))
    classes = metrics.churn_class_comparison(scores).groupBy(metrics.MODEL).pivot("metric", ["precision", "recall", "f1"]) \
        .agg(F.coalesce(F.first("score"), F.lit(0.0)))
    found = {r[metrics.MODEL]: r for r in metrics.roc_auc(scores).join(classes, metrics.MODEL).collect()}
    auc = {name: found[name].auc if name in found else None for name in models}
    better = None not in auc.values() and auc[CANDIDATE] > auc[CURRENT]
    for name in (CURRENT, CANDIDATE) if better else (CURRENT,):
        publish(terms_table(spark, models[name], LINEAR_MODEL), promoted_model_path(spark))
    n = test.count()
    return spark.createDataFrame(
        [(name, n, auc[name], *((found[name][m] for m in ("precision", "recall", "f1")) if name in found else (0.0,) * 3),
          (name == CANDIDATE) == better) for name in models],
        "model string, test_rows long, roc_auc double, precision double, recall double, f1 double, promoted boolean")
