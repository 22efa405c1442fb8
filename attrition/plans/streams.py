"""Jobs that keep request scores and hourly risk counts from the request stream."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.operators import encoding
from attrition.plans.scoring import LINEAR_MODEL, distinct_requests
from attrition.session import shared_dir
from attrition.sources.tables import read_table
from attrition.streaming import requests as rq
from attrition.streaming.customers import current_risk, start_customer_risk


def _linear_terms(spark: SparkSession, tables_dir: str):
    return encoding.load_terms(read_table(spark, tables_dir, "model_terms"), LINEAR_MODEL)


def _request_files(tables_dir: str) -> str:
    """A pattern for the request table, which may be one file or a folder of part files."""
    return f"{tables_dir.rstrip('/')}/score_requests.parque[t]"


def stream_place(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where the stream ``name`` over the requests of ``tables_dir`` keeps its output and progress.

    It is the same at every call, so a stream goes on where the last call stopped.
    """
    return f"{shared_dir(spark)}/attrition-out/{name}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the requests that have arrived since the last call, and return all scored rows."""
    base = stream_place(spark, "request_scores", tables_dir)
    q = rq.start_request_scoring(spark, _request_files(tables_dir), _linear_terms(spark, tables_dir),
                                 base, f"{base}/_checkpoint")
    q.awaitTermination()
    return rq.read_output(spark, f"{base}/scored", rq.SCORED_SCHEMA)


def stream_risk_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the requests that have arrived since the last call, and return the table of hours."""
    base = stream_place(spark, "hourly_risk", tables_dir)
    q = rq.start_hourly_risk_counts(spark, _request_files(tables_dir), _linear_terms(spark, tables_dir),
                                    base, f"{base}/_checkpoint")
    q.awaitTermination()
    return rq.read_output(spark, f"{base}/hourly", rq.HOURLY_SCHEMA)


def stream_customer_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update customers with the requests that have arrived since the last call, and return each
    customer's current risk with the moment since when they have been at risk."""
    base = stream_place(spark, "customer_risk_by_hour", tables_dir)
    q = start_customer_risk(spark, _request_files(tables_dir), _linear_terms(spark, tables_dir),
                            f"{base}/risk", f"{base}/_checkpoint")
    q.awaitTermination()
    return current_risk(spark, f"{base}/risk")


def score_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean predicted risk of scored requests per source, with the
    change from the previous month present for that source.

    The scores are the stream's (a stream run equals the batch run over the
    same rows), computed here in batch with the request's source kept.
    """
    scored = rq.score_valid_requests(distinct_requests(spark, tables_dir),
                                     _linear_terms(spark, tables_dir),
                                     keep=["request_id", "requested_at", "source"])
    monthly = scored.groupBy(F.trunc(F.to_utc_timestamp("requested_at", F.current_timezone()), "month").alias("month"), "source").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum("predicted").cast("bigint").alias("at_risk"),
        F.avg("probability").alias("mean_probability"))
    prev = F.lag("mean_probability").over(Window.partitionBy("source").orderBy("month"))
    return monthly.withColumn("change", F.col("mean_probability") - prev)


# --- reference SQL -------------------------------------------------------------------

def _scored_requests_sql(select: str) -> str:
    from attrition.plans.scoring import LINEAR_MODEL as M
    from attrition.plans.scoring import _encoded_cte
    head = ("WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests)"
            + _encoded_cte(M, source="r", key="request_id", completed=True))
    return head + f""",
m AS (SELECT customer_id AS request_id,
        coalesce((SELECT weight FROM t WHERE transform = 'intercept'), 0.0) + sum(contrib) AS margin
      FROM enc GROUP BY customer_id),
s AS (SELECT v.request_id, v.requested_at, v.customer_id, v.source,
        1 / (1 + exp(-m.margin)) AS probability, (1 / (1 + exp(-m.margin)) >= 0.5)::BIGINT AS predicted
      FROM m JOIN valid v USING (request_id))
{select}"""


STREAM_SCORE_REQUESTS_SQL = _scored_requests_sql(
    "SELECT request_id, requested_at, customer_id, probability, predicted FROM s")

STREAM_RISK_COUNTS_HOURLY_SQL = _scored_requests_sql(
    "SELECT date_trunc('hour', requested_at) AS hour_start, count(*)::BIGINT AS requests, "
    "sum(predicted)::BIGINT AS at_risk, avg(probability) AS mean_probability FROM s GROUP BY 1")

STREAM_CUSTOMER_RISK_SQL = _scored_requests_sql("""
, o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY requested_at, request_id) AS i
        FROM s WHERE customer_id IS NOT NULL),
z AS (SELECT customer_id, count(*) AS n, coalesce(max(i) FILTER (WHERE predicted = 0), 0) AS healthy FROM o GROUP BY 1)
SELECT customer_id, n::BIGINT AS requests, l.requested_at AS last_requested_at, l.probability, l.predicted,
  f.requested_at AS at_risk_since
FROM z JOIN o l USING (customer_id) LEFT JOIN o f ON f.customer_id = z.customer_id AND f.i = z.healthy + 1
WHERE l.i = n""")

SCORE_DRIFT_BY_MONTH_SQL = _scored_requests_sql("""SELECT * FROM (
  SELECT month, source, requests, at_risk, mean_probability,
    mean_probability - lag(mean_probability) OVER (PARTITION BY source ORDER BY month) AS change
  FROM (SELECT date_trunc('month', requested_at)::DATE AS month, source, count(*)::BIGINT AS requests,
          sum(predicted)::BIGINT AS at_risk, avg(probability) AS mean_probability
        FROM s GROUP BY ALL))""")
