"""Jobs over held-out model predictions (the model_scores table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import metrics
from attrition.session import bounded_collect
from attrition.sources.tables import read_table

MAX_MODELS = 1000


def scores_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions with exact repeats removed."""
    return metrics.distinct_scores(read_table(spark, tables_dir, "model_scores"))


_DISTINCT = "WITH s AS (SELECT DISTINCT * FROM model_scores) "


def accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct held-out predictions per model."""
    return metrics.accuracy(scores_table(spark, tables_dir))


ACCURACY_BY_MODEL_SQL = _DISTINCT + """
SELECT model_name, count(*)::BIGINT AS rows, avg((predicted = churn)::INTEGER::DOUBLE) AS accuracy
FROM s WHERE predicted IS NOT NULL GROUP BY model_name
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by actual and predicted class per model, zero cells present."""
    return metrics.confusion_counts(scores_table(spark, tables_dir))


CONFUSION_MATRIX_SQL = _DISTINCT + """,
m AS (SELECT DISTINCT model_name FROM s WHERE predicted IS NOT NULL),
g AS (SELECT a::BIGINT AS actual, p::BIGINT AS predicted FROM range(2) t(a), range(2) u(p))
SELECT m.model_name, g.actual, g.predicted,
  (SELECT count(*) FROM s WHERE s.model_name = m.model_name AND s.churn = g.actual
     AND s.predicted = g.predicted)::BIGINT AS rows
FROM m CROSS JOIN g
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class with macro and weighted means."""
    return metrics.classification_report(scores_table(spark, tables_dir))


_REPORT_BASE = _DISTINCT + """,
c AS (
  SELECT model_name,
    count(*) FILTER (WHERE churn = 0 AND predicted = 0) AS c00,
    count(*) FILTER (WHERE churn = 0 AND predicted = 1) AS c01,
    count(*) FILTER (WHERE churn = 1 AND predicted = 0) AS c10,
    count(*) FILTER (WHERE churn = 1 AND predicted = 1) AS c11
  FROM s WHERE predicted IS NOT NULL GROUP BY model_name),
pr AS (
  SELECT model_name,
    coalesce(c00 / nullif(c00 + c10, 0), 0.0) AS p0, coalesce(c00 / nullif(c00 + c01, 0), 0.0) AS r0,
    coalesce(c11 / nullif(c11 + c01, 0), 0.0) AS p1, coalesce(c11 / nullif(c11 + c10, 0), 0.0) AS r1,
    c00 + c01 AS s0, c10 + c11 AS s1
  FROM c),
f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0,
    coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1 FROM pr)
"""

CLASSIFICATION_REPORT_SQL = _REPORT_BASE + """
SELECT model_name, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (s0 + s1)::BIGINT FROM f
UNION ALL SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1),
  (r0 * s0 + r1 * s1) / (s0 + s1), (f0 * s0 + f1 * s1) / (s0 + s1), (s0 + s1)::BIGINT FROM f
"""


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn-class precision, recall and F1 per model, long form."""
    return metrics.churn_class_comparison(scores_table(spark, tables_dir))


MODEL_COMPARISON_SQL = _REPORT_BASE + """
SELECT model_name, 'precision' AS metric, p1 AS score FROM f
UNION ALL SELECT model_name, 'recall', r1 FROM f
UNION ALL SELECT model_name, 'f1', f1 FROM f
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC-AUC of each model's held-out probabilities."""
    return metrics.roc_auc(scores_table(spark, tables_dir))


_AUC_BASE = _DISTINCT + """,
p AS (SELECT model_name, churn, probability + 0.0 AS prob FROM s
      WHERE probability IS NOT NULL AND NOT isnan(probability)),
r AS (SELECT model_name, churn, rank() OVER (PARTITION BY model_name ORDER BY prob) AS lo,
        count(*) OVER (PARTITION BY model_name, prob) AS ties FROM p),
a AS (
  SELECT model_name, count(*) FILTER (WHERE churn = 1) AS pos,
    count(*) FILTER (WHERE churn <> 1) AS neg,
    sum(CASE WHEN churn = 1 THEN lo + (ties - 1) / 2.0 END) AS rank_sum
  FROM r GROUP BY model_name)
"""

ROC_AUC_SQL = _AUC_BASE + """
SELECT model_name, pos::BIGINT AS positives, neg::BIGINT AS negatives,
  CASE WHEN pos > 0 AND neg > 0 THEN (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc
FROM a
"""


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC-AUC from a binned curve, for very large score tables."""
    return metrics.approx_roc_auc(scores_table(spark, tables_dir))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean binary cross-entropy of each model's probabilities."""
    return metrics.log_loss(scores_table(spark, tables_dir))


LOG_LOSS_SQL = _DISTINCT + """
SELECT model_name, count(*)::BIGINT AS rows,
  avg(CASE WHEN churn = 1 THEN -ln(least(greatest(probability, 1e-15), 1 - 1e-15))
      ELSE -ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15)) END) AS log_loss
FROM s WHERE probability IS NOT NULL AND NOT isnan(probability) GROUP BY model_name
"""


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model with the highest ROC-AUC, earlier candidates winning ties."""
    return metrics.rank_models(roc_auc(spark, tables_dir))


_ORDER = ", ".join(f"'{m}'" for m in metrics.CANDIDATE_ORDER)
BEST_MODEL_SQL = _AUC_BASE + f""",
auc AS (SELECT model_name,
  CASE WHEN pos > 0 AND neg > 0 THEN (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc
  FROM a),
ranked AS (
  SELECT model_name, auc, (row_number() OVER (ORDER BY auc DESC NULLS LAST,
    coalesce(list_position([{_ORDER}], model_name), 99), model_name))::INTEGER AS rank FROM auc)
SELECT model_name, auc, rank, rank = 1 AND auc IS NOT NULL AS selected FROM ranked
"""


def risk_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk level and recommended action per held-out probability."""
    return metrics.risk_decisions(scores_table(spark, tables_dir))


RISK_DECISIONS_SQL = _DISTINCT + f"""
SELECT model_name, customer_id, probability,
  CASE WHEN probability >= 0.5 THEN 'at_risk' WHEN probability IS NOT NULL THEN 'healthy' END AS risk,
  CASE WHEN probability >= 0.5 THEN '{metrics.ACTION_AT_RISK.replace("'", "''")}'
       WHEN probability IS NOT NULL THEN '{metrics.ACTION_HEALTHY.replace("'", "''")}' END AS action
FROM s
"""


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of models makes the same held-out churn call."""
    scores = scores_table(spark, tables_dir)
    names = [r[0] for r in bounded_collect(
        scores.select(metrics.MODEL).distinct(), MAX_MODELS, "model names")]
    return metrics.model_agreement(scores, names)


MODEL_AGREEMENT_SQL = _DISTINCT + """,
v AS (SELECT model_name, customer_id, predicted FROM s WHERE predicted IS NOT NULL)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*)::BIGINT AS customers,
  count(*) FILTER (WHERE a.predicted = b.predicted)::BIGINT AS agree,
  count(*) FILTER (WHERE a.predicted = 1 AND b.predicted = 1)::BIGINT AS both_at_risk,
  count(*) FILTER (WHERE a.predicted = b.predicted) / count(*) AS agreement
FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.model_name < b.model_name
GROUP BY ALL
"""
