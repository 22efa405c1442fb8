"""Benchmark passages in training texts: find them and cut them out.

Benchmark texts are cut into windows of words whose hashes every task gets. Tasks
hash the windows of the documents, look them up and compare the words themselves
on each hit. A benchmark larger than one lookup may be is scanned part by part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.frames import add_columns, set_aside
from attrition.llm.textbytes import ALPHANUMERIC, Words, segments, windows
from attrition.sources.tables import read_table

WINDOW = 10
#: Text bytes of one lookup; tasks hold about ten times as much.
LOOKUP_BYTES = 8 << 20
_PREFILTER_BITS = 22


class Lookup:
    """The word windows of some benchmark texts, by hash."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        hashes = words.hashes()
        self.grams: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(dict))
        for k, (item, _) in enumerate(items):
            a, b = words.first[k], words.first[k + 1]
            size = min(window, b - a)
            if size:
                for i, key in enumerate(windows(hashes[a:b], size).tolist()):
                    found = self.grams[int(size)][key].setdefault(words.text(a + i, a + i + size), set())
                    if item is not None:
                        found.add(item)
        self.grams = {n: dict(keys) for n, keys in self.grams.items()}
        self.maybe = {}
        for size, keys in self.grams.items():
            self.maybe[size] = np.zeros(1 << _PREFILTER_BITS, dtype=bool)
            self.maybe[size][self._slot(np.fromiter(keys, np.uint64, len(keys)))] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _PREFILTER_BITS)).astype(np.int64)

    def hits(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words lie in a benchmark window, and the items found in each text."""
        hashes, n = words.hashes(), len(words.start)
        edges, items = np.zeros(n + 1, dtype=np.int64), [set() for _ in words.count]
        for size, grams in self.grams.items():
            keys = windows(hashes, size)
            at = np.flatnonzero(self.maybe[size][self._slot(keys)])
            texts = np.searchsorted(words.first, at, side="right") - 1
            inside = at + size <= words.first[texts + 1]
            for i, k, key in zip(at[inside].tolist(), texts[inside].tolist(), keys[at[inside]].tolist()):
                found = grams.get(key)
                found = found.get(words.text(i, i + size)) if found else None
                if found is not None:
                    edges[i] += 1
                    edges[i + size] -= 1
                    items[k] |= found
        return np.cumsum(edges[:-1]) > 0, items


def lookups(benchmark: DataFrame, window: int, limit: int = LOOKUP_BYTES) -> Iterator[Lookup]:
    """Lookups of at most ``limit`` text bytes each (one text at least) that cover ``benchmark``.

    ``benchmark`` has ``item_id`` and ``text``; the driver holds one part at a time.
    """
    part, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        n = len(row[1].encode())
        if part and size + n > limit:
            yield Lookup(part, window)
            part, size = [], 0
        part.append((row[0], row[1]))
        size += n
    if part:
        yield Lookup(part, window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``item_ids`` to every row of ``docs``.

    A word is a run of digits, letters a-z (after lower-casing A-Z) and characters beyond
    ASCII. ``hit_spans`` lists the (start, end) word positions inside benchmark windows,
    ``item_ids`` the items they come from, as sorted strings. Items of fewer words than
    ``window`` count as one window; items without words never match, and items without an
    id mark words but are not listed. A null text has no words.
    """
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    fields = [("n_words", T.LongType()), ("hit_spans", span), ("item_ids", T.ArrayType(T.StringType()))]
    out = docs.withColumns({"hit_spans": F.lit(None).cast(span), "item_ids": F.lit(None).cast("array<string>")})

    def scan(shared):
        def compute(batch):
            texts, counts, spans, ids = batch.column("text"), [], [], []
            earlier = zip(batch.column("hit_spans").to_pylist(), batch.column("item_ids").to_pylist())
            for a, b in segments(texts):
                words = Words(texts.slice(a, b - a), ALPHANUMERIC)
                if shared is None:
                    mask, items = np.zeros(len(words.start), dtype=bool), [set() for _ in words.count]
                else:
                    mask, items = shared.value.hits(words)
                counts.append(words.count)
                for k, found in enumerate(items):
                    old_spans, old_ids = next(earlier)
                    own = mask[words.first[k]:words.first[k + 1]]
                    for s in old_spans or ():
                        own[s["start"]:s["end"]] = True
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
                    spans.append([{"start": s, "end": e} for s, e in turns.reshape(-1, 2).tolist()])
                    ids.append(sorted(found | set(old_ids or ())))
            return [pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(ids, pa.list_(pa.string()))]
        return compute

    sc, scanned = docs.sparkSession.sparkContext, False
    for lookup in lookups(benchmark, window):
        out, scanned = add_columns(out, fields, scan(sc.broadcast(lookup))), True
    return out if scanned else add_columns(out, fields, scan(None))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         least_left: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of ``docs`` and drop documents that lose most of their words.

    A passage goes from its first word to the start of the next word that stays. Documents
    left with less than ``least_left`` of their words go; texts without a hit stay as they are.
    """
    docs, put_back = set_aside(docs, "text")
    found = find_contamination(docs, benchmark, window)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    left = found.where(hit <= (1 - least_left) * F.col("n_words"))

    def cut(batch):
        out = []
        for text, spans in zip(batch.column("text"), batch.column("hit_spans").to_pylist()):
            if spans:
                raw = text.as_py().encode()
                words = Words(pa.array([text.as_py()]), ALPHANUMERIC)
                starts = np.append(words.start, len(raw))
                keep = [0, *(int(starts[x]) for s in spans for x in (s["start"], s["end"])), len(raw)]
                text = b"".join(raw[a:b] for a, b in zip(keep[::2], keep[1::2])).decode()
                out.append(text)
            else:
                out.append(text.as_py())
        return [pa.array(out, pa.string())]

    return put_back(add_columns(left, [("text", T.StringType())], cut).select(*docs.columns))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document shares with the benchmark, with a digest of the items found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
