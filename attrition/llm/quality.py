"""Document quality by co-training.

Two classifiers look at different sides of a document: one at character n-grams of the
text, one at its metadata and layout. Each round, both score all unlabelled documents, and
each gives some of those it is surest about to the other as training rows. In the end both are calibrated on labelled
documents that neither was trained on, and their evidence is combined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.frames import add_columns, limit_batches, lookup, stored
from attrition.llm.linear import Calibration, Grams, Sparse, calibrate, fit_logistic, sigmoid
from attrition.llm.textbytes import Words, segments
from attrition.sources.tables import read_table

#: Labelled documents that the classifiers are fitted on.
FIT_ROWS = 3000
ROUNDS = 3
#: Share of the remaining unlabelled documents that a view is surest about in a round.
TAUGHT = 0.1
#: Of those, at most so many are drawn to teach the other view.
TAUGHT_ROWS = 1000

TEXT_GRAMS = Grams(sizes=(3,), bits=16, fold=False)
META_SIZE = 1 << 12


def metadata(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Slots of each document's language, source, length, and line and word sizes (all in steps of 2)."""
    texts = batch.column("text")
    sizes = np.zeros((len(texts), 3))
    for i, j in segments(texts):
        words = Words(texts.slice(i, j - i), fold=False)
        lines = np.concatenate([[0], np.cumsum(words.data == 0x0A)])[words.offsets]
        sizes[i:j] = np.stack([np.diff(words.offsets), np.diff(lines) + 1, words.count], axis=1)
    shape = np.stack([sizes[:, 0], sizes[:, 0] / sizes[:, 1], 8 * sizes[:, 0] / np.maximum(sizes[:, 2], 1)], axis=1)
    steps = np.log2(shape + 1).astype(int)
    named = [batch.column(c).to_pylist() if c in batch.schema.names else [None] * len(texts)
             for c in ("lang", "source")]
    out = []
    for k in range(len(texts)):
        facts = [f"{name}={value}" for name, value in zip(("lang", "source"), (n[k] for n in named))]
        facts += [f"{name}={value}" for name, value in zip(("bytes", "line", "word"), steps[k])]
        keys = Words(pa.array(facts)).hashes() % np.uint64(META_SIZE)
        slots = np.unique(keys.astype(np.int32))
        out.append((slots, np.ones(len(slots), np.float32)))
    return out


@dataclass(frozen=True)
class QualityModel:
    text: np.ndarray
    text_calibration: Calibration
    meta: np.ndarray
    meta_calibration: Calibration
    prior: float

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.combine(TEXT_GRAMS.means(batch.column("text"), self.text), Sparse(metadata(batch)).dot(self.meta))

    def combine(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        """Add the log-odds of both views, counting the prior once."""
        odds = [np.log(p) - np.log1p(-p) for p in np.clip(
            [self.text_calibration(text), self.meta_calibration(meta)], 1e-9, 1 - 1e-9)]
        return sigmoid(odds[0] + odds[1] - self.prior)


def view_rows(docs: DataFrame) -> tuple[list[list], np.ndarray, pa.Table]:
    """The features of ``docs`` in both views, their ``label``, and their ``__key`` and ``view``."""
    def features(batches):
        for batch in batches:
            both = [[(s.astype(np.int32).tobytes(), v.tobytes()) for s, v in found]
                    for found in (TEXT_GRAMS.rows(batch.column("text")), metadata(batch))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in view], pa.binary()) for view in both for k in (0, 1)]
                + [batch.column(c) for c in ("label", "__key", "view")], names=["a", "b", "c", "d", "label", "__key", "view"])

    found = limit_batches(docs).mapInArrow(
        features, "a binary, b binary, c binary, d binary, label double, __key long, view int").toArrow()
    views = [[(np.frombuffer(s.as_py(), np.int32), np.frombuffer(v.as_py(), np.float32))
              for s, v in zip(found[slots], found[values])] for slots, values in (("a", "b"), ("c", "d"))]
    return views, found["label"].to_numpy().astype(float), found.select(["__key", "view"])


def surest_documents(docs: DataFrame, known: DataFrame, weights: list[np.ndarray], taught: list[np.ndarray],
                     share: float, limit: int = TAUGHT_ROWS) -> DataFrame:
    """``__key``, ``view`` and ``label`` of documents that a view is surest about.

    Every document of ``docs`` without a label in ``known`` is scored, and the margins that
    count as sure are quantiles over all of them. ``limit`` documents of each view are drawn by
    hash from those beyond, ``share`` of them good. ``taught`` has the keys each view gave before.
    """
    shared = docs.sparkSession.sparkContext.broadcast((weights, taught))

    def score(batches):
        for batch in batches:
            (text, meta), old = shared.value
            margins = TEXT_GRAMS.means(batch.column("text"), text), Sparse(metadata(batch)).dot(meta)
            keys = batch.column("__key").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("__key")]
                + [pa.array(m, pa.float64(), mask=np.isin(keys, o)) for m, o in zip(margins, old)],
                names=["doc_id", "__key", "0", "1"])

    schema = docs.select("doc_id", "__key").schema.add("0", "double").add("1", "double")
    scored = stored(limit_batches(docs).mapInArrow(score, schema).join(known, "doc_id", "left_anti").drop("doc_id"), "margins")
    ranks = [TAUGHT * (1 - share), 1 - TAUGHT * share]
    facts = scored.agg(*(f(k) for k in ("0", "1") for f in (F.count, lambda c: F.percentile_approx(c, ranks)))).first()
    drawn = scored.select("__key", F.lit(0).alias("view"), F.lit(0.0).alias("label")).limit(0)
    for k in (0, 1):
        n, edges = facts[2 * k], facts[2 * k + 1]
        if not n:
            continue
        margin, rows = F.col(str(k)), min(limit, int(n * TAUGHT))
        for label, sure, part in ((0.0, (margin <= edges[0]) & (margin < edges[1]), 1 - share),
                                  (1.0, (margin >= edges[1]) & (margin > edges[0]), share)):
            drawn = drawn.unionByName(scored.where(sure).select("__key").distinct().orderBy("__key").limit(
                int(rows * part)).select("__key", F.lit(k).alias("view"), F.lit(label).alias("label")))
    return drawn


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, rounds: int = ROUNDS) -> QualityModel:
    """Co-train on ``fit_rows`` labelled documents, drawn by hash, and all unlabelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Rows without a value count as
    unlabelled; of several labels for one id the lowest counts. Every fourth labelled row is
    kept for the calibration.
    """
    known = lookup(labels.where("quality is not null and doc_id is not null")
                   .groupBy("doc_id").agg(F.min(F.col("quality").cast("double")).alias("label")))
    facts = [c for c in ("lang", "source") if c in docs.columns]
    docs = docs.select("doc_id", "text", *facts, F.xxhash64("doc_id", "text").alias("__key"))
    views, y, _ = view_rows(docs.join(known, "doc_id").orderBy("__key").limit(fit_rows).withColumn("view", F.lit(0)))
    sizes = (1 << TEXT_GRAMS.bits, META_SIZE)
    start = np.arange(len(y)) % 4 > 0
    rows = [[row for row, own in zip(view, start) if own] for view in views]
    targets, taught = [y[start], y[start]], [np.zeros(0, np.int64), np.zeros(0, np.int64)]
    for turn in range(rounds + 1):
        fits = [fit_logistic(Sparse(r), t, n, steps=60)[0] for r, t, n in zip(rows, targets, sizes)]
        if turn == rounds or not start.any() or y[start].min() == y[start].max():
            break
        sure = stored(surest_documents(docs, known, fits, taught, float(y[start].mean())), "taught")
        new, label, source = view_rows(docs.join(F.broadcast(sure), "__key").dropDuplicates(["__key", "view"]))
        keys, teacher = source["__key"].to_numpy(), source["view"].to_numpy()
        for k in (0, 1):
            own = np.flatnonzero(teacher == k)
            rows[1 - k] += [new[1 - k][i] for i in own]
            targets[1 - k] = np.concatenate([targets[1 - k], label[own]])
            taught[k] = np.concatenate([taught[k], keys[own]])
    checks = [Sparse([row for row, own in zip(view, start) if not own]) for view in views]
    y = y[~start]
    found = [(w, calibrate(v.dot(w), y)) for v, w in zip(checks, fits)]
    prior = (y.sum() + 1) / (len(y) + 2)
    return QualityModel(*found[0], *found[1], float(np.log(prior / (1 - prior))))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1, higher is better) to every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, [("quality", T.DoubleType())], lambda batch: [pa.array(shared.value.score(batch))])


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether to keep it (from a score of 0.5)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("kept"))
