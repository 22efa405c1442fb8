"""Remove passages that repeat, with content-defined chunks.

A gear hash rolls over each text and ends a chunk after a space where the last bytes ask
for it. The cuts depend on the content alone, so text inserted earlier does not move them,
and a passage has the same chunks wherever it stands. Of chunks with equal digests the
first stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.frames import add_columns, limit_batches, stored
from attrition.llm.textbytes import (SPACE_BYTES, as_bytes, byte_sums, mix, segments,
                                     slice_hashes)
from attrition.sources.tables import read_table

#: One space in so many ends a chunk.
WORDS_PER_CHUNK = 6
#: Repeated chunks in a row are removed from this many bytes; shorter ones are common phrases.
LEAST_BYTES = 100

_GEAR = (mix(np.arange(256, dtype=np.uint64) + np.uint64(77)) >> np.uint64(48)).astype(np.uint16)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(SPACE_BYTES)] = True


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts end; a text's end always ends a chunk.

    The hash register has 16 bits and shifts by one for each byte, so it depends on the
    last 16 bytes; the first chunk of a text is at least as long. Characters of three or more bytes, which scripts without spaces use,
    may end a chunk too.
    """
    gear = _GEAR[data]
    for k in (1, 2, 4, 8):
        older = np.zeros_like(gear)
        older[k:] = gear[:-k] << np.uint16(k)
        gear = gear + older
    stop = _SPACE[data]
    for lead, length in (((data & 0xF0) == 0xE0, 3), ((data & 0xF8) == 0xF0, 4)):
        stop[length - 1:] |= lead[:len(lead) - length + 1]
    ends = np.flatnonzero(stop & (gear < (1 << 16) // WORDS_PER_CHUNK)) + 1
    ends = ends[ends - offsets[np.searchsorted(offsets, ends - 1, side="right") - 1] >= 16]
    return np.union1d(ends, offsets[1:][np.diff(offsets) > 0])


def chunk_rows(docs: DataFrame) -> DataFrame:
    """``digest``, ``doc`` and ``chunk`` (its number in the text) of every chunk of ``docs`` (doc, text)."""
    def cut(batches):
        for batch in batches:
            texts = batch.column("text")
            for i, j in segments(texts):
                data, offsets = as_bytes(texts.slice(i, j - i))
                ends = chunk_ends(data, offsets)
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                owner = np.searchsorted(offsets, starts, side="right") - 1
                first = np.searchsorted(starts, offsets[:-1])
                doc = batch.column("doc").slice(i, j - i).to_numpy(zero_copy_only=False)
                digests = slice_hashes(byte_sums(data), starts, ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests.view(np.int64)), pa.array(doc[owner]),
                     pa.array((np.arange(len(starts)) - first[owner]).astype(np.int32))],
                    names=["digest", "doc", "chunk"])

    return limit_batches(docs).select("doc", "text").mapInArrow(cut, "digest long, doc long, chunk int")


def remove_repeats(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Cut repeated passages out of ``text`` and add ``n_bytes`` and ``n_removed``.

    Every row of ``docs`` stays, if need be with an empty text; null texts stay null. Of
    equal passages the one in the document with the smallest hash stays, and within a
    document the first. Rows with the same ``doc_id`` and text are one document.
    """
    keyed = docs.withColumn("__doc", F.xxhash64("doc_id", "text"))
    chunks = chunk_rows(keyed.select(F.col("__doc").alias("doc"), "text"))
    repeated = stored(chunks.groupBy("digest").agg(F.min(F.struct("doc", "chunk")).alias("first"),
                                                   F.max(F.struct("doc", "chunk")).alias("last"))
                      .where("first != last").select("digest", "first"), "repeated-chunks")
    later = (chunks.join(repeated, "digest").where(F.struct("doc", "chunk") != F.col("first"))
             .groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("chunk").alias("__later")))
    joined = keyed.join(stored(later, "later-chunks"), "__doc", "left").drop("__doc")

    def cut(batch):
        texts, kept, removed = batch.column("text"), [], []
        sizes = []
        for text, later in zip(texts, batch.column("__later")):
            if not text.is_valid:
                kept.append(None), removed.append(0), sizes.append(0)
                continue
            raw = text.as_py()
            data, offsets = as_bytes(pa.array([raw]))
            sizes.append(len(data))
            drop = np.zeros(len(data) + 2, dtype=bool)
            if later.is_valid:
                ends = chunk_ends(data, offsets)
                starts = np.concatenate([[0], ends[:-1]])
                mask = np.zeros(len(ends) + 2, dtype=bool)
                mask[np.asarray(later.as_py()) + 1] = True
                turns = np.flatnonzero(np.diff(mask)).reshape(-1, 2)
                for a, b in turns:
                    if ends[b - 1] - starts[a] >= least_bytes:
                        drop[starts[a]:ends[b - 1]] = True
            drop = drop[:len(data)]
            kept.append(data[~drop].tobytes().decode() if drop.any() else raw)
            removed.append(int(drop.sum()))
        return [pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]

    new = [("text", T.StringType()), ("n_bytes", T.LongType()), ("n_removed", T.LongType())]
    return add_columns(joined, new, cut).drop("__later")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has too."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "text")
