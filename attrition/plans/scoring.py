"""Scoring, explanation and importance jobs with the saved models
(model_terms for the encoder and linear model, tree_nodes for the boosted
ensemble), and the checks and defaults of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions.text import display_name
from attrition.operators import encoding, metrics, profiles, trees
from attrition.plans.descriptive import silver_table
from attrition.plans.sqltext import with_clean
from attrition.schema import KEY, PROFILE_FIELDS
from attrition.session import new_output_path
from attrition.sources.sinks import write_and_verify
from attrition.sources.tables import read_table

LINEAR_MODEL = "logreg_balanced"
TREE_MODEL = "boosted_weighted"

# Effect labels of a linear coefficient.
RAISES_RISK = "Augmente le Risque (Churn)"
RETAINS = "Fidélise le Client (Rétention)"


def valid_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers whose 19 fields break no rule of the scoring form."""
    return silver_table(spark, tables_dir).where(profiles.is_valid_profile())


def _terms(spark: SparkSession, tables_dir: str, model: str):
    return encoding.load_terms(read_table(spark, tables_dir, "model_terms"), model)


# --- linear model -------------------------------------------------------------------

def score_customers_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability, class and action for every valid silver customer."""
    scored = encoding.score_linear(valid_silver(spark, tables_dir),
                                   _terms(spark, tables_dir, LINEAR_MODEL), [KEY])
    return scored.select(KEY, "probability", "predicted",
                         F.when(F.col("predicted") == 1, F.lit(metrics.ACTION_AT_RISK))
                         .otherwise(F.lit(metrics.ACTION_HEALTHY)).alias("action"))


def explain_customers_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest contributions to each valid customer's log-odds."""
    top = encoding.top_linear_contributions(valid_silver(spark, tables_dir),
                                            _terms(spark, tables_dir, LINEAR_MODEL), KEY)
    return top.withColumn("direction", encoding.direction())


def risk_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted risk against actual churn per segment and contract type."""
    scored = encoding.score_linear(
        valid_silver(spark, tables_dir), _terms(spark, tables_dir, LINEAR_MODEL),
        [KEY, "customer_segment", "contract_type", "churn"])
    return scored.groupBy("customer_segment", "contract_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("predicted").cast("bigint").alias("at_risk"),
        F.avg("probability").alias("mean_probability"),
        (F.avg(F.col("churn").cast("double")) * 100.0).alias("churn_pct"))


def linear_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed coefficient of every encoded feature, by absolute size."""
    terms = read_table(spark, tables_dir, "model_terms") \
        .where((F.col("model_name") == LINEAR_MODEL) & F.col("position").isNotNull())
    order = Window.orderBy(F.abs("weight").desc(), F.col("position"))
    return terms.select("term", "position", "weight", F.abs("weight").alias("abs_weight"),
                        F.row_number().over(order).cast("int").alias("rank"),
                        F.when(F.col("weight") > 0, F.lit(RAISES_RISK)).otherwise(F.lit(RETAINS))
                        .alias("effect"))


# --- boosted trees -------------------------------------------------------------------

def score_customers_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, probability and class of the boosted ensemble per valid customer."""
    ens = trees.load_trees(read_table(spark, tables_dir, "tree_nodes"), TREE_MODEL)
    scored = trees.score_trees(valid_silver(spark, tables_dir),
                               _terms(spark, tables_dir, TREE_MODEL), ens, [KEY])
    return scored.select(KEY, "margin", "probability", "predicted")


def explain_customers_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest Shapley contributions to each valid customer's margin."""
    terms = _terms(spark, tables_dir, TREE_MODEL)
    ens = trees.load_trees(read_table(spark, tables_dir, "tree_nodes"), TREE_MODEL)
    encoded = encoding.encode(valid_silver(spark, tables_dir), terms, [KEY])
    top = trees.top_tree_contributions(encoded, terms, ens, KEY)
    return top.withColumn("direction", encoding.direction())


def tree_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean split gain of each encoded feature and its share."""
    return trees.split_importance(read_table(spark, tables_dir, "tree_nodes"),
                                  read_table(spark, tables_dir, "model_terms"), TREE_MODEL) \
        .select("term", "position", "splits", "mean_gain", "importance", "rank")


# --- feature names and global drivers ---------------------------------------------------

def feature_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable display name of every encoded feature."""
    terms = read_table(spark, tables_dir, "model_terms").where(F.col("transform") != "intercept") \
        .select("term").distinct()
    return terms.select("term", display_name("term").alias("display"))


def top_global_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most important features of the linear and the tree model."""
    lin = linear_importance(spark, tables_dir).select(
        F.lit(LINEAR_MODEL).alias("model_name"), "term", "position",
        F.col("weight").alias("value"), "effect")
    tree = tree_importance(spark, tables_dir).select(
        F.lit(TREE_MODEL).alias("model_name"), "term", "position",
        F.col("importance").alias("value"), F.lit(None).cast("string").alias("effect"))
    both = lin.unionByName(tree)
    order = Window.partitionBy("model_name").orderBy(F.abs("value").desc(), F.col("position"))
    return both.withColumn("rank", F.row_number().over(order).cast("int")) \
        .where(F.col("rank") <= 10) \
        .select("model_name", "rank", "term", display_name("term").alias("display"), "value",
                "effect")


# --- scoring requests -------------------------------------------------------------------

def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests with repeated deliveries (same request_id) removed."""
    return read_table(spark, tables_dir, "score_requests").dropDuplicates(["request_id"])


def validate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken form rule of every request, written to a quarantine table."""
    broken = profiles.broken_rule_rows(distinct_requests(spark, tables_dir), "request_id")
    return write_and_verify(broken, new_output_path(spark, "quarantine"))


def complete_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full 19-field profiles of every distinct request, defaults for unset fields."""
    done = profiles.complete_profiles(distinct_requests(spark, tables_dir))
    return done.select("request_id", *profiles.PROFILE_OUTPUT_ORDER)


# --- reference SQL -------------------------------------------------------------------------

def _duck(cond: str) -> str:
    return cond.replace("`", '"')


_VIOLATION = " OR ".join(f"coalesce({_duck(c)}, false)" for _, _, c in profiles.rule_checks())
_NUMERIC_SOURCES = ("tenure_months", "monthly_logins", "avg_resolution_time", "total_revenue",
                    "last_login_days_ago", "weekly_active_days", "features_used", "monthly_fee",
                    "payment_failures", "support_tickets", "csat_score", "escalations",
                    "referral_count")
_TEXT_SOURCES = tuple(f for f in PROFILE_FIELDS if f not in _NUMERIC_SOURCES)
_NUM = "CASE t.source_column " + " ".join(
    f"WHEN '{c}' THEN v.{c}::DOUBLE" for c in _NUMERIC_SOURCES) + " END"
_TXT = "CASE t.source_column " + " ".join(
    f"WHEN '{c}' THEN v.{c}" for c in _TEXT_SOURCES) + " END"


def _encoded_cte(model: str, source: str = "silver", key: str = "customer_id",
                 completed: bool = False) -> str:
    valid = f"valid AS (SELECT * FROM {source} WHERE NOT ({_VIOLATION}))"
    if completed:
        valid = (f"valid0 AS (SELECT * FROM {source} WHERE NOT ({_VIOLATION})),\n"
                 "valid AS (SELECT * REPLACE (" + ", ".join(
                     _default_sql(f) for f in profiles.PROFILE_OUTPUT_ORDER) + ") FROM valid0)")
    return f""",
{valid},
t AS (SELECT * FROM model_terms WHERE model_name = '{model}'),
enc AS (
  SELECT v.{key} AS customer_id, t.position, t.term, coalesce(t.weight, 0.0) AS weight,
    CASE t.transform
      WHEN 'scale' THEN ({_NUM} - t.center) / t.scale
      WHEN 'log_scale' THEN (ln(1 + {_NUM}) - t.center) / t.scale
      WHEN 'one_hot' THEN CASE WHEN ({_NUM} IS NOT NULL AND {_NUM} = TRY_CAST(t.level AS DOUBLE))
                                 OR ({_TXT} IS NOT NULL AND {_TXT} = t.level) THEN 1.0 ELSE 0.0 END
    END AS e,
    coalesce(coalesce(t.weight, 0.0) * CASE t.transform
      WHEN 'scale' THEN ({_NUM} - t.center) / t.scale
      WHEN 'log_scale' THEN (ln(1 + {_NUM}) - t.center) / t.scale
      WHEN 'one_hot' THEN CASE WHEN ({_NUM} IS NOT NULL AND {_NUM} = TRY_CAST(t.level AS DOUBLE))
                                 OR ({_TXT} IS NOT NULL AND {_TXT} = t.level) THEN 1.0 ELSE 0.0 END
    END, 0.0) AS contrib
  FROM valid v CROSS JOIN t WHERE t.position IS NOT NULL)
"""


SCORE_CUSTOMERS_LINEAR_SQL = with_clean(_encoded_cte(LINEAR_MODEL) + f""",
m AS (SELECT customer_id, coalesce((SELECT weight FROM t WHERE transform = 'intercept'), 0.0)
        + sum(contrib) AS margin FROM enc GROUP BY customer_id),
p AS (SELECT customer_id, 1 / (1 + exp(-margin)) AS probability FROM m)
SELECT customer_id, probability, (probability >= 0.5)::BIGINT AS predicted,
  CASE WHEN probability >= 0.5 THEN '{metrics.ACTION_AT_RISK.replace("'", "''")}'
       ELSE '{metrics.ACTION_HEALTHY.replace("'", "''")}' END AS action
FROM p
""")

EXPLAIN_CUSTOMERS_LINEAR_SQL = with_clean(_encoded_cte(LINEAR_MODEL) + f""",
c AS (SELECT customer_id, position, term, contrib AS contribution,
        row_number() OVER (PARTITION BY customer_id ORDER BY abs(contrib) DESC, position) AS rank
      FROM enc)
SELECT customer_id, rank::INTEGER AS rank, term, contribution,
  CASE WHEN contribution > 0 THEN '{encoding.PUSHES_CHURN}' ELSE '{encoding.FAVOURS_RETENTION}' END
    AS direction
FROM c WHERE rank <= 10
""")

RISK_BY_SEGMENT_SQL = with_clean(_encoded_cte(LINEAR_MODEL) + """,
m AS (SELECT customer_id, coalesce((SELECT weight FROM t WHERE transform = 'intercept'), 0.0)
        + sum(contrib) AS margin FROM enc GROUP BY customer_id),
p AS (SELECT v.customer_segment, v.contract_type, v.churn, 1 / (1 + exp(-m.margin)) AS probability
      FROM m JOIN valid v USING (customer_id))
SELECT customer_segment, contract_type, count(*)::BIGINT AS customers,
  count(*) FILTER (WHERE probability >= 0.5)::BIGINT AS at_risk,
  avg(probability) AS mean_probability, 100 * avg(churn::DOUBLE) AS churn_pct
FROM p GROUP BY ALL
""")

SCORE_CUSTOMERS_TREES_SQL = with_clean(_encoded_cte(TREE_MODEL) + f""",
n AS (SELECT * FROM tree_nodes WHERE model_name = '{TREE_MODEL}'),
walk AS (
  SELECT c.customer_id, n.tree_id, n.node_id FROM (SELECT DISTINCT customer_id FROM enc) c
  CROSS JOIN n WHERE n.node_id = 0
  UNION ALL
  SELECT w.customer_id, w.tree_id,
    CASE WHEN e.e < n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN enc e ON e.customer_id = w.customer_id AND e.term = n.term
  WHERE n.left_child IS NOT NULL OR n.right_child IS NOT NULL),
leaf AS (SELECT w.customer_id, sum(coalesce(n.value, 0.0)) AS total FROM walk w
         JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
         WHERE n.left_child IS NULL AND n.right_child IS NULL GROUP BY w.customer_id),
cust AS (SELECT DISTINCT customer_id FROM enc),
m AS (SELECT customer_id, coalesce((SELECT weight FROM t WHERE transform = 'intercept'), 0.0)
        + coalesce(total, 0.0) AS margin FROM cust LEFT JOIN leaf USING (customer_id))
SELECT customer_id, margin, 1 / (1 + exp(-margin)) AS probability,
  (1 / (1 + exp(-margin)) >= 0.5)::BIGINT AS predicted
FROM m
""").replace("WITH ", "WITH RECURSIVE ", 1)

LINEAR_IMPORTANCE_SQL = f"""
SELECT term, position, weight, abs(weight) AS abs_weight,
  (row_number() OVER (ORDER BY abs(weight) DESC, position))::INTEGER AS rank,
  CASE WHEN weight > 0 THEN '{RAISES_RISK}' ELSE '{RETAINS}' END AS effect
FROM model_terms WHERE model_name = '{LINEAR_MODEL}' AND position IS NOT NULL
"""

TREE_IMPORTANCE_SQL = f"""
WITH g AS (
  SELECT term, count(*) AS splits, avg(gain) AS mean_gain FROM tree_nodes
  WHERE model_name = '{TREE_MODEL}' AND left_child IS NOT NULL GROUP BY term),
j AS (
  SELECT t.term, t.position, coalesce(g.splits, 0)::BIGINT AS splits,
    coalesce(g.mean_gain, 0.0) AS mean_gain
  FROM model_terms t LEFT JOIN g USING (term)
  WHERE t.model_name = '{TREE_MODEL}' AND t.position IS NOT NULL),
i AS (SELECT *, coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0.0) AS importance FROM j)
SELECT term, position, splits, mean_gain, importance,
  (row_number() OVER (ORDER BY importance DESC, position))::INTEGER AS rank
FROM i
"""

_DISPLAY = ("list_reduce(list_transform(string_split(s, ''), lambda c, i: CASE WHEN i = 1 OR "
            "upper(string_split(s, '')[i - 1]) = lower(string_split(s, '')[i - 1]) "
            "THEN upper(c) ELSE lower(c) END), lambda a, b: a || b)")

FEATURE_DISPLAY_NAMES_SQL = f"""
WITH d AS (SELECT DISTINCT term FROM model_terms WHERE transform <> 'intercept'),
s AS (SELECT term, replace(regexp_replace(term, '^(cat__|num__|num_log__)', ''), '_', ' ') AS s
      FROM d)
SELECT term, {_DISPLAY} AS display FROM s
"""

VALIDATE_PROFILES_SQL = "WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests) " + \
    " UNION ALL ".join(
        f"SELECT request_id, '{field}' AS field, CAST(\"{field}\" AS VARCHAR) AS value, "
        f"'{rule}' AS rule FROM r WHERE {_duck(cond)}"
        for field, rule, cond in profiles.rule_checks())


def _default_sql(field: str) -> str:
    from attrition.schema import PROFILE_DEFAULTS
    v = PROFILE_DEFAULTS[field]
    if isinstance(v, str):
        return f"coalesce({field}, '{v}') AS {field}"
    if isinstance(v, float):
        return f"coalesce({field}, {v!r}::DOUBLE) AS {field}"
    return f"coalesce({field}, {v}::BIGINT) AS {field}"


COMPLETE_PROFILES_SQL = "SELECT request_id, " + ", ".join(
    _default_sql(f) for f in profiles.PROFILE_OUTPUT_ORDER) + \
    " FROM (SELECT DISTINCT ON (request_id) * FROM score_requests)"
