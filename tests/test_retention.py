"""Call list, drift and retraining against plain calculations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from attrition.operators import drift, encoding, metrics, running
from attrition.plans import retention as rt, scoring
from attrition.plans.descriptive import silver_table
from attrition.plans.features import split_silver
from attrition.schema import LABEL
from attrition.sources import versions
from attrition.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_call_list_holds_every_remaining_customer_at_risk(spark, request, tables):
    tables = request.getfixturevalue(tables)
    calls = rt.plan_retention_campaign(spark, tables).collect()
    remaining = {r.customer_id: r.monthly_fee for r in silver_table(spark, tables).where("churn = 0").collect()}
    at_risk = {r.customer_id: r.probability for r in scoring.score_customers_linear(spark, tables).where("predicted = 1").collect()
               if r.customer_id in remaining}
    order = sorted(at_risk, key=lambda c: (-at_risk[c] * remaining[c], c))
    assert [r.customer_id for r in sorted(calls, key=lambda r: r["rank"])] == order
    terms = {t.term: t.source_column for t in encoding.load_terms(read_table(spark, tables, "model_terms"), scoring.LINEAR_MODEL)}
    parts = encoding.top_linear_contributions(
        silver_table(spark, tables), encoding.load_terms(read_table(spark, tables, "model_terms"), scoring.LINEAR_MODEL),
        "customer_id", k=1000)
    sums = {}
    for r in parts.where(F.col("customer_id").isin(order[:20])).collect():
        fields = sums.setdefault(r.customer_id, Counter())
        fields[terms[r.term]] += r.contribution
    for r in calls:
        if r.customer_id in sums:
            raising = {f: x for f, x in sums[r.customer_id].items() if x > 1e-12}
            assert r.reasons == sorted(raising, key=lambda f: (-raising[f], f))


def share_gap(base, group):
    upto = [(sum(v <= x for v in side) / len(side) if side else 0) for x in {*base, *group} for side in (base, group)]
    return max((abs(a - b) for a, b in zip(upto[::2], upto[1::2])), default=0)


def test_distances_equal_plain_calculation(spark, monkeypatch):
    monkeypatch.setattr(running, "RANGES", 8)
    draw = random.Random(4)
    base = {f: [round(draw.gauss(0, 2), 1) for _ in range(n)] for f, n in (("a", 300), ("b", 5))}
    groups = {("a", "same"): base["a"] * 2, ("a", "far"): [100.0] * 4, ("a", "mixed"): [round(draw.gauss(1, 1), 1) for _ in range(90)],
              ("b", "x"): [0.0], ("c", "new"): [1.0, 2.0]}
    left = spark.createDataFrame([(f, v, n) for f, vs in base.items() for v, n in Counter(vs).items()], "field string, value double, rows long")
    right = spark.createDataFrame([(f, g, v, n) for (f, g), vs in groups.items() for v, n in Counter(vs).items()],
                                  "field string, group string, value double, rows long")
    for measure, plain in ((drift.largest_share_gap, share_gap), (drift.moved_share, lambda b, g: sum(
            abs((b.count(x) / len(b) if b else 0) - g.count(x) / len(g)) for x in {*b, *g}) / 2 if b else 1.0)):
        got = {(r.field, r.group): r.drift for r in measure(left, right).collect()}
        assert got == {key: pytest.approx(plain(base.get(key[0], []), vs), abs=1e-12) for key, vs in groups.items()}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_drift_of_profiles(spark, request, tables):
    tables = request.getfixturevalue(tables)
    rows = {(str(r.month), r.field): r for r in rt.profile_drift_by_month(spark, tables).collect()}
    requests = scoring.distinct_requests(spark, tables).toPandas()
    silver = silver_table(spark, tables).toPandas()
    months = requests["requested_at"].dt.strftime("%Y-%m-01")
    for field in ("tenure_months", "last_login_days_ago", "customer_segment", "csat_score"):
        base = silver[field].dropna().tolist()
        for month, values in requests[field].groupby(months):
            values = values.dropna().tolist()
            plain = share_gap(base, values) if field in ("tenure_months", "last_login_days_ago") else sum(
                abs(base.count(x) / len(base) - values.count(x) / len(values)) for x in {*base, *values}) / 2
            assert rows[month, field].requests == len(values)
            assert rows[month, field].drift == pytest.approx(plain, abs=1e-12)


def test_better_model_is_promoted_and_the_other_kept(spark, sf001):
    rows = {r.model: r for r in rt.retrain_and_promote(spark, sf001).collect()}
    current, candidate = rows["current"], rows["candidate"]
    assert current.test_rows == candidate.test_rows
    assert (candidate.roc_auc > current.roc_auc) == candidate.promoted != current.promoted
    path = rt.promoted_model_path(spark)
    test = split_silver(spark, sf001).where("split = 'test'")

    def auc(terms):
        scores = encoding.score_linear(test, encoding.load_terms(terms), [LABEL]).withColumn(metrics.MODEL, F.lit("m"))
        return metrics.roc_auc(scores).first().auc

    assert auc(versions.read_current(spark, path)) == pytest.approx(max(current.roc_auc, candidate.roc_auc))
    if candidate.promoted:
        replaced = versions.history(spark, path).orderBy(F.desc("number")).collect()[1].version
        assert auc(versions.restore(spark, path, replaced)) == pytest.approx(current.roc_auc)
