import itertools
import math

import numpy as np
import pytest
from attrition.plans import scoring as s
from tests.oracle import assert_same, duck

CASES = [
    (s.score_customers_linear, s.SCORE_CUSTOMERS_LINEAR_SQL),
    (s.explain_customers_linear, s.EXPLAIN_CUSTOMERS_LINEAR_SQL),
    (s.risk_by_segment, s.RISK_BY_SEGMENT_SQL),
    (s.score_customers_trees, s.SCORE_CUSTOMERS_TREES_SQL),
    (s.linear_importance, s.LINEAR_IMPORTANCE_SQL),
    (s.tree_importance, s.TREE_IMPORTANCE_SQL),
    (s.feature_display_names, s.FEATURE_DISPLAY_NAMES_SQL),
    (s.validate_profiles, s.VALIDATE_PROFILES_SQL),
    (s.complete_profiles, s.COMPLETE_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_display_names(spark):
    from attrition.functions.text import display_name
    df = spark.createDataFrame([("num_log__total_revenue",), ("cat__price_increase_last_3m_Yes",),
                                ("cat__csat_score_3.0",)], "term string")
    got = [r.d for r in df.select(display_name("term").alias("d")).collect()]
    assert got == ["Total Revenue", "Price Increase Last 3M Yes", "Csat Score 3.0"]


def test_top_drivers_are_the_ten_largest_of_each_model(spark, sf0001):
    found = {}
    for r in s.top_global_drivers(spark, sf0001).orderBy("model_name", "rank").collect():
        found.setdefault(r.model_name, []).append((r.term, r.value))
    linear = {r.term: (r.weight, r.position) for r in s.linear_importance(spark, sf0001).collect()}
    trees = {r.term: (r.importance, r.position) for r in s.tree_importance(spark, sf0001).collect()}
    for name, every in ((s.LINEAR_MODEL, linear), (s.TREE_MODEL, trees)):
        want = sorted(every, key=lambda t: (-abs(every[t][0]), every[t][1]))[:10]
        assert found[name] == [(t, every[t][0]) for t in want]
