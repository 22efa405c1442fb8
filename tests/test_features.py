import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from attrition.plans import features as f
from attrition.plans.descriptive import silver_table
from attrition.schema import NUMERIC_FEATURES, RECIPE_B_CATEGORICAL
from tests.oracle import assert_same, duck

CASES = [
    (f.impute_median, f.IMPUTE_MEDIAN_SQL),
    (f.impute_mode, f.IMPUTE_MODE_SQL),
    (f.standard_scale, f.STANDARD_SCALE_SQL),
    (f.log_scale, f.LOG_SCALE_SQL),
    (f.one_hot_encode, f.ONE_HOT_ENCODE_SQL),
    (f.feature_names, f.FEATURE_NAMES_SQL),
    (f.balanced_weights, f.BALANCED_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recipe_b_laws(spark, request, which):
    tables = request.getfixturevalue(which)
    enc = f.preprocess_recipe_b(spark, tables).toPandas()
    levels = f.one_hot_encode(spark, tables).toPandas()
    width = 5 + len(levels)
    assert enc["customer_id"].is_unique
    assert len(enc) == silver_table(spark, tables).count()
    x = np.array([np.array(v, dtype=float) for v in enc["features"]])
    assert x.shape[1] == width
    start = 5
    for c in RECIPE_B_CATEGORICAL:
        k = int((levels["column"] == c).sum())
        assert np.allclose(x[:, start:start + k].sum(axis=1), 1.0)
        start += k
    # The three scaled columns have mean 0 and population deviation 1 (or are constant).
    for j in range(3):
        col = x[:, j]
        assert abs(col.mean()) < 1e-9
        assert abs(col.std() - 1) < 1e-9 or col.std() < 1e-12


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recipe_a_laws(spark, request, which):
    tables = request.getfixturevalue(which)
    enc = f.preprocess_recipe_a(spark, tables).toPandas()
    raw_rows = spark.read.parquet(f"{tables}/churn_raw.parquet").count()
    assert len(enc) == raw_rows
    x = np.array([np.array(v, dtype=float) for v in enc["features"]])
    assert not np.isnan(x).any()
    for j in range(len(NUMERIC_FEATURES)):
        assert abs(x[:, j].mean()) < 1e-9
    # Every row has exactly one indicator set per text column: 11 ones in total.
    assert np.allclose(x[:, len(NUMERIC_FEATURES):].sum(axis=1), 11.0)


def test_new_columns_of_the_export_are_unused(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/churn_raw.parquet").withColumn("loyalty_card", F.lit(1)).write.parquet(f"{tmp_path}/churn_raw.parquet")
    roles = {(r.recipe, r.column): r.role for r in f.column_roles(spark, str(tmp_path)).collect()}
    assert len(roles) == 66 and roles["a", "loyalty_card"] == roles["b", "loyalty_card"] == "unused"


def test_positive_weight_is_negatives_over_positives(spark, sf0001):
    churn = {r.customer_id: r.churn for r in f.split_silver(spark, sf0001).where("split = 'train'").collect()}
    positive = sum(churn.values())
    got = {r.churn: (r.rows, r.weight) for r in f.positive_weight(spark, sf0001).collect()}
    assert got == {0: (len(churn) - positive, 1.0), 1: (positive, pytest.approx((len(churn) - positive) / positive))}


def test_column_roles_cover_each_column_once(spark, sf001):
    roles = f.column_roles(spark, sf001).toPandas()
    assert len(roles) == 64 and not roles.duplicated(["recipe", "column"]).any()
    assert set(roles["role"]) == {"key", "label", "numeric", "log_numeric", "categorical",
                                  "dropped"}
