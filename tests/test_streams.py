import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from attrition.operators import encoding
from attrition.plans import streams as st
from attrition.plans.scoring import LINEAR_MODEL
from attrition.sources.tables import read_table
from attrition.streaming import requests as rq
from attrition.streaming.customers import HOUR, current_risk, join_hours, start_customer_risk, summarise_hours
from tests.oracle import assert_same, duck

CASES = [
    (st.stream_score_requests, st.STREAM_SCORE_REQUESTS_SQL),
    (st.stream_risk_counts_hourly, st.STREAM_RISK_COUNTS_HOURLY_SQL),
    (st.stream_customer_risk, st.STREAM_CUSTOMER_RISK_SQL),
    (st.score_drift_by_month, st.SCORE_DRIFT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_restart_resumes_without_loss_or_repeats(spark, sf0001):
    """Split the requests into several files, stop the stream after the first
    micro-batch, restart it from its checkpoint, and compare with one batch run."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "requests")
    requests = read_table(spark, sf0001, "score_requests")
    # Files are written one after another in arrival order, as a feed delivers them.
    ordered = requests.withColumn("_t", F.unix_micros("received_at"))
    bounds = ordered.approxQuantile("_t", [i / 6 for i in range(1, 6)], 0.0)
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = ordered
        if lo is not None:
            part = part.where(F.col("_t") > lo)
        if hi is not None:
            part = part.where(F.col("_t") <= hi)
        part.drop("_t").coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
    terms = encoding.load_terms(read_table(spark, sf0001, "model_terms"), LINEAR_MODEL)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    q = rq.start_request_scoring(spark, src, terms, out, ck, max_files_per_trigger=1,
                                 available_now=False)
    deadline = time.time() + 120
    while q.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    partial = rq.read_output(spark, os.path.join(out, "scored"), rq.SCORED_SCHEMA).count()
    q2 = rq.start_request_scoring(spark, src, terms, out, ck, max_files_per_trigger=2)
    q2.awaitTermination()
    got = rq.read_output(spark, os.path.join(out, "scored"), rq.SCORED_SCHEMA)
    want = rq.score_valid_requests(requests.dropDuplicates(["request_id"]), terms) \
        .select(*rq.SCORED_COLUMNS)
    assert partial <= want.count()
    assert got.count() == want.count() == got.select("request_id").distinct().count()
    assert sorted(got.collect()) == sorted(want.collect())


def test_second_call_repeats_nothing(spark, sf0001):
    first = st.stream_score_requests(spark, sf0001).collect()
    assert sorted(st.stream_score_requests(spark, sf0001).collect()) == sorted(first)
    assert len({r.request_id for r in first}) == len(first)


def test_hours_are_utc_hours_in_every_session(spark, sf0001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        hours = st.stream_risk_counts_hourly(spark, sf0001).select(F.unix_seconds("hour_start").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours and all(r.s % 3600 == 0 for r in hours)


def test_customer_risk_does_not_depend_on_deliveries(spark, sf0001, tmp_path):
    """Shuffled requests, some delivered again in later files, with a stop in between."""
    requests = read_table(spark, sf0001, "score_requests")
    terms = encoding.load_terms(read_table(spark, sf0001, "model_terms"), LINEAR_MODEL)
    source, out, progress = (str(tmp_path / name) for name in ("requests", "out", "progress"))
    shuffled = requests.withColumn("file", F.pmod(F.xxhash64("request_id"), F.lit(4)))
    for file in range(4):
        again = requests.where(F.pmod(F.xxhash64("request_id", "customer_id"), F.lit(9)) == file)
        shuffled.where(F.col("file") == file).drop("file").unionByName(again).coalesce(1).write.mode("append").parquet(source)
        if file % 2:
            start_customer_risk(spark, source, terms, out, progress, max_files_per_trigger=1).awaitTermination()
    assert sorted(current_risk(spark, out).collect(), key=str) == sorted(
        st.stream_customer_risk(spark, sf0001).collect(), key=str)


def test_hours_join_to_the_run_at_risk_that_is_still_open(spark):
    """Made-up requests as (customer, minute, request id, predicted); those at the same minute go by id."""
    requests = [("a", 10, 1, 1), ("a", 70, 2, 0), ("a", 70, 3, 1), ("a", 200, 4, 1), ("b", 5, 5, 1), ("b", 300, 6, 0),
                ("c", 59, 7, 1), ("c", 61, 8, 1), ("d", 30, 10, 0), ("d", 30, 9, 1), ("d", 95, 11, 1)]
    rows = spark.createDataFrame(requests, "customer_id string, minute long, request_id long, predicted long").selectExpr(
        "customer_id", "minute * 60000000 AS time", "request_id", "predicted", "predicted * 0.9D AS probability")
    hours = rows.groupBy("customer_id", F.floor(F.col("time") / HOUR).alias("hour")).agg(
        F.collect_set(F.struct("time", "request_id", "predicted", "probability")).alias("found"))
    joined = join_hours(summarise_hours(hours))
    got = {r.customer_id: (r.requests, r.last_requested_at // 60_000_000, r.predicted, r.at_risk_since and r.at_risk_since // 60_000_000)
           for r in joined.collect()}
    assert got == {"a": (4, 200, 1, 70), "b": (2, 300, 0, None), "c": (2, 61, 1, 59), "d": (3, 95, 1, 95)}
