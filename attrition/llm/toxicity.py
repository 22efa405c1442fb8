"""Toxicity scores from character n-grams.

The classifier is linear. Its features are the shares of hashed n-grams in a text,
scaled by naive Bayes log-count ratios: n-grams that are more common in toxic texts
than in others count for more. The ratios come from every labelled text, the logistic
weights from a bounded sample of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.frames import add_columns, limit_batches, lookup
from attrition.llm.linear import (Calibration, Grams, Sparse, calibrate, fit_logistic,
                                  log_count_ratios)
from attrition.sources.tables import read_table

GRAMS = Grams(sizes=(4, 5), bits=20)
#: N-grams whose log-count ratio is nearer to 0 tell little and are left out.
LEAST_RATIO = 1.0
#: Labelled texts that the logistic weights are fitted on; more rows change them little.
FIT_ROWS = 4000


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    calibration: Calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(GRAMS.means(texts, self.weights))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of the documents that have a label.

    Labels without a value are left out; of several labels for one id the highest counts.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    return docs.select("doc_id", "text").join(lookup(known), "doc_id")


def class_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts over all toxic and all other texts of ``labelled``."""
    def count(batches):
        sums = np.zeros((2, 1 << GRAMS.bits), dtype=np.int64)
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for k in (0, 1):
                sums[k] += GRAMS.counts(batch.column("text").filter(pa.array(label == k)))
        slots = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots, pa.int64()), pa.array(sums[0][slots]), pa.array(sums[1][slots])],
            names=["slot", "clean", "toxic"])

    table = (limit_batches(labelled).select("text", "label").mapInArrow(count, "slot long, clean long, toxic long")
             .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    out = np.zeros((2, 1 << GRAMS.bits))
    for k, name in enumerate(("clean", "toxic")):
        out[k][table["slot"].to_numpy()] = table[name].to_numpy()
    return out[0], out[1]


def fit_toxicity(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on ``labelled`` (doc_id, text, label).

    Without labelled texts of both kinds every text gets the share of toxic ones.
    """
    ratios = log_count_ratios(*reversed(class_counts(labelled)))
    ratios[np.abs(ratios) < LEAST_RATIO] = 0
    shared = labelled.sparkSession.sparkContext.broadcast(ratios != 0)
    sample = (labelled.select("text", "label")
              .orderBy(F.xxhash64("doc_id", "text"), "label").limit(fit_rows))

    def features(batches):
        for batch in batches:
            rows = GRAMS.rows(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array([s.tobytes() for s, _ in rows], pa.binary()),
                 pa.array([v.tobytes() for _, v in rows], pa.binary()), batch.column("label")],
                names=["slots", "shares", "label"])

    found = sample.mapInArrow(features, "slots binary, shares binary, label int").toArrow()
    x = Sparse([(np.frombuffer(s.as_py(), np.int32), np.frombuffer(v.as_py(), np.float32))
                for s, v in zip(found["slots"], found["shares"])])
    y = found["label"].to_numpy().astype(float)
    weights, _ = fit_logistic(x, y, 1 << GRAMS.bits, scale=ratios)
    return ToxicityModel(weights, calibrate(x.dot(weights), y))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``docs``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, [("toxicity", T.DoubleType())],
                       lambda batch: [pa.array(shared.value.score(batch.column("text")))])


def held_out(doc_id, folds: int, fold: int):
    """Whether a document belongs to one of ``folds`` parts of the ids; null ids do not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from the labels.

    ``predicted`` is 1 from a score of 0.3, since a missed toxic text costs more than
    a look at a clean one.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"), 4, 2))
    model = fit_toxicity(labelled_texts(docs, labels, "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
