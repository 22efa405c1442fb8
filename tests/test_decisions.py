"""Thresholds, expected revenue, offers and live quality against plain calculations."""

import itertools

import pytest
from pyspark.sql import functions as F

from attrition.operators import running
from attrition.plans import decisions as d, scoring, streams
from attrition.plans.descriptive import raw_table, silver_table
from attrition.schema import ALLOWED_NUMBERS, ALLOWED_TEXT
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_thresholds(spark, request, monkeypatch, tables):
    monkeypatch.setattr(running, "RANGES", 7)
    tables = request.getfixturevalue(tables)
    assert_same(d.choose_thresholds(spark, tables), duck(tables), d.CHOOSE_THRESHOLDS_SQL)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_expected_revenue(spark, request, tables):
    tables = request.getfixturevalue(tables)
    silver = silver_table(spark, tables).collect()
    contracts = {}
    for r in silver:
        contracts.setdefault(r.contract_type, []).append((r.tenure_months, r.churn))

    def stay(contract, t):
        share, rows = 1.0, contracts[contract]
        for u in {u for u, _ in rows if u <= t}:
            share *= 1 - sum(c for v, c in rows if v == u) / sum(v >= u for v, _ in rows)
        return share

    got = {r.customer_id: r for r in d.forecast_customer_value(spark, tables).collect()}
    remaining = [r for r in silver if r.churn == 0]
    assert set(got) == {r.customer_id for r in remaining}
    for r in remaining[::40]:
        now = stay(r.contract_type, r.tenure_months)
        shares = [stay(r.contract_type, r.tenure_months + k) / now for k in range(1, 13)]
        assert got[r.customer_id].stay_12m == pytest.approx(shares[-1])
        assert got[r.customer_id].expected_revenue == pytest.approx(r.monthly_fee * sum(shares))


def test_offers_are_the_cheapest_that_work(spark, sf0001, tmp_path):
    got = {r.customer_id: r for r in d.choose_retention_offers(spark, sf0001).collect()}
    risk = {r.customer_id for r in scoring.score_customers_trees(spark, sf0001).where("predicted = 1").collect()}
    silver = {r.customer_id: r for r in silver_table(spark, sf0001).where("churn = 0").collect()}
    assert set(got) == risk & set(silver)
    # Every offer to some customers as a customer of its own, scored by the plain job.
    some, tries = sorted(got)[:12], []
    for c in some:
        old = silver[c].asDict()
        for contract, fee, discount in itertools.product(ALLOWED_TEXT["contract_type"], ALLOWED_NUMBERS["monthly_fee"], ("Yes", "No")):
            new = old | {"contract_type": contract, "monthly_fee": int(fee), "discount_applied": discount}
            if new != old and fee <= old["monthly_fee"] and not (discount == "No" and old["discount_applied"] == "Yes"):
                tries.append(new | {"customer_id": f"{c}/{len(tries)}"})
    raw = raw_table(spark, sf0001)
    full = spark.createDataFrame(tries, silver_table(spark, sf0001).schema)
    for f in raw.schema:
        if f.name not in full.columns:
            full = full.withColumn(f.name, F.lit("1").cast(f.dataType))
    full.select(*raw.columns).withColumn("city", F.col("customer_id")).write.parquet(f"{tmp_path}/churn_raw.parquet")
    for name in ("model_terms", "tree_nodes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    # Silver rows that are equal but for the id are merged, so offers are told apart by their fields.
    scored = {r.customer_id: r for r in scoring.score_customers_trees(spark, str(tmp_path)).collect()}
    offered = {t["customer_id"]: t for t in tries}
    for c in some:
        works = []
        for key, r in scored.items():
            if key.startswith(f"{c}/") and r.predicted == 0:
                t = offered[key]
                changed = sum(t[f] != silver[c][f] for f in ("contract_type", "monthly_fee", "discount_applied"))
                works.append((-t["monthly_fee"], changed, round(r.probability, 9), t["contract_type"], t["discount_applied"]))
        if works:
            fee, _, probability, contract, discount = min(works)
            assert (got[c].monthly_fee, got[c].contract_type, got[c].discount_applied) == (-fee, contract, discount)
            assert got[c].new_probability == pytest.approx(probability, abs=1e-8) and got[c].new_probability < 0.5
            assert got[c].fee_given_up == silver[c].monthly_fee + fee
        else:
            assert got[c].monthly_fee is None and got[c].new_probability is None


def test_live_quality_counts_a_customer_once_a_month(spark, sf0001):
    churn = {r.customer_id: r.churn for r in raw_table(spark, sf0001).collect()}
    last = {}
    for r in streams.stream_score_requests(spark, sf0001).where("customer_id is not null").collect():
        if r.customer_id in churn:
            key = r.requested_at.strftime("%Y-%m-01"), r.customer_id
            last[key] = max(last.get(key, (r.requested_at, -1)), (r.requested_at, r.request_id, r.probability, r.predicted))
    for r in d.live_model_quality(spark, sf0001).collect():
        rows = [(churn[c], p, called) for (month, c), (_, _, p, called) in last.items() if month == str(r.month)]
        left, stayed = [p for c, p, _ in rows if c], [p for c, p, _ in rows if not c]
        assert (r.customers, r.churners) == (len(rows), len(left))
        wins = sum((a > b) + (a == b) / 2 for a in left for b in stayed)
        assert r.roc_auc == (pytest.approx(wins / len(left) / len(stayed)) if left and stayed else None)
        caught = sum(c and called for c, _, called in rows)
        assert r.precision == pytest.approx(caught / max(1, sum(called for *_, called in rows)))
        assert r.recall == pytest.approx(caught / max(1, len(left)))


def test_live_scores_are_worked_out_once(spark, sf0001):
    # The result reads the judged requests back, not the requests and customers again.
    files = d.live_model_quality(spark, sf0001).inputFiles()
    assert files and all("judged_requests" in file for file in files)
