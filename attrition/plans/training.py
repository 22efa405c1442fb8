"""Training jobs: loss-log summaries and the model fits on encoded rows.

Every fit uses the same seeded stratified split of the silver customers and
the recipe B encoder fitted on the training rows only, so no statistic of a
test row reaches the model. Linear, forest and boosted models are MLlib
estimators working on the distributed rows; the fitted encoder and model are
saved together as one ``PipelineModel``-style folder under the shared output
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.sources.tables import read_table

# A run stops once this many logged epochs pass without a new best val_loss.
PATIENCE = 10


# --- loss logs ------------------------------------------------------------------------

def summarize_loss_log(epochs: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """One row per run: best epoch and losses, early-stopping epoch, divergence.

    Rows logged twice for the same (run_id, epoch) count once and epochs are
    ordered by number, not by logging time. The running best only changes on
    a strictly lower, non-NaN validation loss, so it is the prefix minimum of
    (val_loss, position) — an ordered window per run. A run's log is bounded
    by its epoch count, so a per-run window never holds more than one
    training run's epochs.
    """
    logged = epochs.dropDuplicates(["run_id", "epoch"])
    order = Window.partitionBy("run_id").orderBy("epoch")
    prefix = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usable = F.col("val_loss").isNotNull() & ~F.isnan("val_loss")
    walked = (logged
              .withColumn("_pos", F.row_number().over(order))
              .withColumn("_best", F.min(F.when(usable, F.struct(
                  F.col("val_loss").alias("loss"), F.col("_pos").alias("pos"),
                  F.col("epoch").alias("epoch"), F.col("train_loss").alias("train"))))
                  .over(prefix)))
    stop_at = F.col("_pos") - F.col("_best.pos") >= patience
    nan = (F.isnan("train_loss") | F.isnan("val_loss"))
    per_run = walked.groupBy("run_id").agg(
        F.min("model_name").alias("model_name"),
        F.count(F.lit(1)).alias("epochs"),
        F.max("epoch").alias("last_epoch"),
        F.min(F.when(usable, F.struct(F.col("val_loss").alias("loss"), F.col("epoch"),
                                      F.col("train_loss").alias("train")))).alias("_b"),
        F.min(F.when(stop_at, F.col("epoch"))).alias("_stop"),
        F.max(F.coalesce(nan, F.lit(False))).alias("diverged"),
    )
    return per_run.select(
        "run_id", "model_name", "epochs", "last_epoch",
        F.col("_b.epoch").alias("best_epoch"),
        F.col("_b.loss").alias("best_val_loss"),
        F.col("_b.train").alias("best_train_loss"),
        F.coalesce("_stop", "last_epoch").alias("stop_epoch"),
        "diverged",
    )


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of every network training run in the loss log."""
    return summarize_loss_log(read_table(spark, tables_dir, "training_epochs"))


TRAINING_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT ON (run_id, epoch) * FROM training_epochs),
w AS (
  SELECT *, min(CASE WHEN val_loss IS NOT NULL AND NOT isnan(val_loss)
                THEN {{'loss': val_loss, 'pos': pos}} END)
              OVER (PARTITION BY run_id ORDER BY epoch
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS pos FROM e)
),
b AS (
  SELECT run_id, arg_min(epoch, {{'loss': val_loss, 'epoch': epoch}}) AS best_epoch,
         min(val_loss) AS best_val_loss
  FROM e WHERE val_loss IS NOT NULL AND NOT isnan(val_loss) GROUP BY run_id
)
SELECT w.run_id, min(model_name) AS model_name, count(*)::BIGINT AS epochs,
       max(epoch) AS last_epoch, any_value(b.best_epoch) AS best_epoch,
       any_value(b.best_val_loss) AS best_val_loss,
       any_value((SELECT train_loss FROM e WHERE e.run_id = w.run_id
                  AND e.epoch = b.best_epoch)) AS best_train_loss,
       coalesce(min(CASE WHEN pos - best.pos >= {PATIENCE} THEN epoch END), max(epoch))
         AS stop_epoch,
       bool_or(coalesce(isnan(train_loss) OR isnan(val_loss), false)) AS diverged
FROM w LEFT JOIN b USING (run_id)
GROUP BY w.run_id
"""
