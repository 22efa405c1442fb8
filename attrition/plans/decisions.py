"""What the scores mean for the business: thresholds, offers, expected revenue, and how well live scores did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.operators import encoding, metrics, trees
from attrition.operators.running import add_running_totals
from attrition.plans.descriptive import raw_table, silver_table
from attrition.plans.evaluation import scores_table
from attrition.plans.scoring import LINEAR_MODEL, TREE_MODEL, distinct_requests, valid_silver
from attrition.schema import ALLOWED_NUMBERS, ALLOWED_TEXT, KEY, LABEL
from attrition.session import new_output_path
from attrition.sources.sinks import write_and_verify
from attrition.sources.tables import read_table
from attrition.streaming.requests import score_valid_requests

MONTHS_AHEAD = 12


# --- thresholds ---------------------------------------------------------------------

def choose_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts, caught churners, precision, recall and F1 at every threshold of every model.

    The threshold with the best F1 is marked, the higher one on a tie. Read next to the cost of
    a contact, the table tells where to draw the line.
    """
    scores = scores_table(spark, tables_dir).where("probability is not null and not isnan(probability)")
    counts = scores.groupBy("model_name", (F.col("probability") + 0.0).alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("left"))
    totals = counts.groupBy("model_name").agg(F.sum("n").alias("all"), F.sum("left").alias("all_left"))
    rows = add_running_totals(counts, ["model_name"], "threshold", {"n_upto": "n", "left_upto": "left"}) \
        .join(F.broadcast(totals), "model_name").select(
            "model_name", "threshold", "all_left", (F.col("all") - F.col("n_upto") + F.col("n")).alias("contacted"),
            (F.col("all_left") - F.col("left_upto") + F.col("left")).alias("caught"))
    rows = rows.withColumns({
        "precision": F.col("caught") / F.col("contacted"),
        "recall": F.when(F.col("all_left") > 0, F.col("caught") / F.col("all_left")).otherwise(0.0),
        "f1": 2 * F.col("caught") / (F.col("contacted") + F.col("all_left"))})
    best = rows.groupBy("model_name").agg(F.max(F.struct("f1", "threshold")).alias("top"))
    return rows.join(F.broadcast(best), "model_name").select(
        "model_name", "threshold", "contacted", "caught", "precision", "recall", "f1",
        (F.col("threshold") == F.col("top.threshold")).alias("best"))


CHOOSE_THRESHOLDS_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE probability IS NOT NULL AND NOT isnan(probability)),
c AS (SELECT model_name, probability AS threshold, count(*) AS n, count(*) FILTER (WHERE churn = 1) AS l FROM s GROUP BY ALL),
t AS (SELECT model_name, threshold, sum(n) OVER w AS contacted, sum(l) OVER w AS caught, sum(l) OVER (PARTITION BY model_name) AS all_left
      FROM c WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC)),
f AS (SELECT *, 2 * caught / (contacted + all_left) AS f1 FROM t)
SELECT model_name, threshold, contacted::BIGINT AS contacted, caught::BIGINT AS caught, caught / contacted AS precision,
  CASE WHEN all_left > 0 THEN caught / all_left ELSE 0 END AS recall, f1,
  row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1 AS best
FROM f
"""


# --- live quality -------------------------------------------------------------------

def live_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each month's live scores told customers who left from those who stayed.

    A customer counts once a month, by the last request, so heavy users weigh no more than others.
    """
    requests = distinct_requests(spark, tables_dir).where("customer_id is not null")
    terms = encoding.load_terms(read_table(spark, tables_dir, "model_terms"), LINEAR_MODEL)
    scored = score_valid_requests(requests, terms)
    month = F.trunc(F.to_utc_timestamp("requested_at", F.current_timezone()), "month")
    last = scored.groupBy(month.alias("month"), KEY).agg(
        F.max(F.struct("requested_at", "request_id", "probability", "predicted")).alias("last")).select("month", KEY, "last.*")
    known = raw_table(spark, tables_dir).groupBy(KEY).agg(F.max(LABEL).alias(LABEL))
    # Written once: the curve and the classes go through these rows several times.
    judged = write_and_verify(last.join(known, KEY), new_output_path(spark, "judged_requests"))
    auc = metrics.roc_auc(judged, model="month")
    classes = metrics.churn_class_comparison(judged, model="month").groupBy("month").pivot(
        "metric", ["precision", "recall", "f1"]).agg(F.first("score"))
    return auc.join(classes, "month").select(
        "month", (F.col("positives") + F.col("negatives")).alias("customers"), F.col("positives").alias("churners"),
        F.col("auc").alias("roc_auc"), *[F.coalesce(m, F.lit(0.0)).alias(m) for m in ("precision", "recall", "f1")])


# --- expected revenue ---------------------------------------------------------------

def staying_curve(customers: DataFrame) -> DataFrame:
    """(contract_type, tenure_months, stay): the share of a contract's customers who outlast each tenure.

    Of those who reached a tenure, some left in it; the shares that stayed are multiplied up to it.
    """
    counts = customers.groupBy("contract_type", "tenure_months").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("left"))
    by_contract = Window.partitionBy("contract_type")
    reached = F.sum("n").over(by_contract.orderBy(F.desc("tenure_months")))
    return counts.withColumn("stayed", 1 - F.col("left") / reached).select(
        "contract_type", "tenure_months", F.product("stayed").over(by_contract.orderBy("tenure_months")).alias("stay"))


def forecast_customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every remaining customer is expected to pay over the next twelve months."""
    silver = silver_table(spark, tables_dir)
    curve = staying_curve(silver)
    # As many entries as there are months of tenure.
    whole = curve.groupBy("contract_type").agg(F.array_sort(F.collect_list(F.struct("tenure_months", "stay"))).alias("curve"))
    later = F.transform(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD)), lambda k: F.element_at(
        F.filter("curve", lambda p: p["tenure_months"] <= F.col("tenure_months") + k), -1)["stay"] / F.col("stay"))
    ahead = curve.join(whole, "contract_type").where("stay > 0").select(
        "contract_type", "tenure_months", later.alias("later"))
    months = F.aggregate("later", F.lit(0.0), lambda total, share: total + share)
    return silver.where(F.col(LABEL) == 0).join(ahead, ["contract_type", "tenure_months"]).select(
        KEY, "contract_type", "tenure_months", F.element_at("later", MONTHS_AHEAD).alias("stay_12m"),
        (F.col("monthly_fee") * months).alias("expected_revenue"))


# --- offers -------------------------------------------------------------------------

def offers(customers: DataFrame) -> DataFrame:
    """Every change of contract, discount and fee that may be offered to each of ``customers``.

    Adds ``changed``, the number of fields that an offer changes, and ``old_fee``. The number of
    offers for a customer is bounded by the allowed values of the three fields.
    """
    def choices(values, allowed):
        return F.array_distinct(F.concat(F.array(values), F.filter(F.array(*map(F.lit, allowed[0])), allowed[1])))

    contracts = choices("contract_type", (ALLOWED_TEXT["contract_type"], lambda c: F.lit(True)))
    fees = choices("monthly_fee", ([int(f) for f in ALLOWED_NUMBERS["monthly_fee"]], lambda f: f < F.col("monthly_fee")))
    discounts = F.when(F.col("discount_applied") == "No", F.array(F.lit("No"), F.lit("Yes"))).otherwise(F.array("discount_applied"))
    out = customers.withColumns({"old_fee": F.col("monthly_fee"), "_contract": F.col("contract_type"), "_discount": F.col("discount_applied"),
                                 "_contracts": contracts, "_fees": fees, "_discounts": discounts})
    for field, options in (("contract_type", "_contracts"), ("monthly_fee", "_fees"), ("discount_applied", "_discounts")):
        out = out.withColumn(field, F.explode(options))
    changed = sum((F.col(new) != F.col(old)).cast("int") for new, old in (
        ("contract_type", "_contract"), ("discount_applied", "_discount"), ("monthly_fee", "old_fee")))
    return out.withColumn("changed", changed).drop("_contract", "_discount", "_contracts", "_fees", "_discounts").where("changed > 0")


def choose_retention_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every remaining customer whom the trees call at risk, the cheapest offer that makes them healthy.

    That is the one with the highest fee; then the fewest changes, the lowest new probability, and
    the first contract by name. A customer whom no offer keeps has none.
    """
    terms = encoding.load_terms(read_table(spark, tables_dir, "model_terms"), TREE_MODEL)
    ensemble = trees.load_trees(read_table(spark, tables_dir, "tree_nodes"), TREE_MODEL)
    customers = valid_silver(spark, tables_dir).where(F.col(LABEL) == 0)
    at_risk = trees.score_trees(customers, terms, ensemble, customers.columns).where("predicted = 1") \
        .drop("margin", "predicted").withColumnRenamed("probability", "old_probability")
    offer = ["contract_type", "discount_applied", "monthly_fee"]
    tried = trees.score_trees(offers(at_risk), terms, ensemble, [KEY, "old_fee", "changed", *offer]).where("predicted = 0")
    # Probabilities closer than 1e-9 count as equal.
    order = F.struct(-F.col("monthly_fee"), "changed", F.round("probability", 9), "contract_type")
    best = tried.groupBy(KEY).agg(F.min_by(F.struct(
        *offer, F.col("probability").alias("new_probability"), (F.col("old_fee") - F.col("monthly_fee")).alias("fee_given_up")), order).alias("best"))
    return at_risk.select(KEY, F.col("old_probability").alias("probability")).join(best, KEY, "left").select(
        KEY, "probability", "best.*")
