import math

import pytest

from attrition.plans import training as t
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_training_history_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(t.training_history(spark, tables), duck(tables), t.TRAINING_HISTORY_SQL)


def test_loss_log_walk(spark):
    nan = float("nan")
    # run 1: best at epoch 2, then 10 epochs without a strictly lower loss (a tie at 5)
    run1 = [(1, "m", e, 1.0, v) for e, v in
            [(1, 0.9), (2, 0.5), (3, 0.6), (4, 0.7), (5, 0.5)] +
            [(e, 0.8) for e in range(6, 16)]]
    # run 2: a copy of epoch 1, a NaN loss and a gap in the epochs
    run2 = [(2, "m", 1, 1.0, 0.4), (2, "m", 1, 1.0, 0.4), (2, "m", 3, nan, 0.3),
            (2, "m", 7, 0.2, nan)]
    # run 3: no usable validation loss at all
    run3 = [(3, "m", 1, 0.5, nan), (3, "m", 2, 0.4, None)]
    df = spark.createDataFrame(run1 + run2 + run3, "run_id long, model_name string, epoch long, "
                                                   "train_loss double, val_loss double")
    got = {r.run_id: r for r in t.summarize_loss_log(df).collect()}
    assert got[1].best_epoch == 2 and got[1].stop_epoch == 12 and got[1].epochs == 15
    assert not got[1].diverged
    assert got[2].epochs == 3 and got[2].best_epoch == 3 and got[2].stop_epoch == 7
    assert got[2].diverged and math.isnan(got[2].best_train_loss)
    assert got[3].best_epoch is None and got[3].best_val_loss is None
    assert got[3].stop_epoch == 2 and got[3].diverged
