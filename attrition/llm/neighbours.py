"""Near-duplicate documents: a Jaccard join on word shingles.

Equal sets of shingles are one class. Between classes the join finds every pair above the
threshold in three steps. Two such sets always share some of their rarest shingles, so each
set keeps only those and visits the groups where enough of them occur. A group holds sets that have
a frequent one of them in common. In a group, linked sets form clusters with the union of
their shingles; a set opens a cluster only if it shares enough with the union.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.llm.frames import keep_columns, limit_batches, lookup, set_aside, stored
from attrition.llm.textbytes import Words, mix, segments, windows
from attrition.sources.tables import read_table

#: Rare shingles that two sets above the threshold have in common at least, unless they are tiny.
COMMON = 4
#: Slots of the table that tells rare shingles from common ones.
RARITY_BITS = 20
#: Slots of the filter that tells which sets may have a partner.
FILTER_BITS = 22
#: Sets of a group that one task compares; larger groups are compared cell by cell.
CELL_SETS = 2000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``size`` words.

    A text of fewer words is one shingle; a text without words has none.
    """
    out = []
    for i, j in segments(texts):
        words = Words(texts.slice(i, j - i))
        hashes = words.hashes()
        runs = windows(hashes, size)
        for a, n in zip(words.first.tolist(), words.count.tolist()):
            out.append(np.unique(runs[a:a + n - size + 1] if n >= size else windows(hashes[a:a + n], n)[:n]))
    return out


def set_key(shingles: np.ndarray) -> int:
    """A hash of a set, equal for equal sets."""
    return int((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64))


def _top(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - bits)).astype(np.int64)


def _collected(slots: DataFrame, bits: int) -> np.ndarray:
    """A table of ``slot`` and ``value`` as an array of ``2**bits`` small numbers."""
    table = slots.toArrow()
    out = np.zeros(1 << bits, dtype=np.uint8)
    out[table["slot"].to_numpy()] = table["value"].to_numpy()
    return out


def _fresh_sets(batches, size: int):
    """For each batch the key and shingles of the sets that this task sees for the first time."""
    seen = set()
    for batch in batches:
        fresh = []
        for s in shingle_sets(batch.column("text"), size):
            key = set_key(s)
            if len(s) and key not in seen:
                seen.add(key)
                fresh.append((key, s))
        if fresh:
            yield fresh


def _each_set(docs: DataFrame, size: int, schema: str, rows) -> DataFrame:
    """Run ``rows`` over the sets of each batch that its task has not seen before."""
    return limit_batches(docs).select("text").mapInArrow(
        lambda batches: map(rows, _fresh_sets(batches, size)), schema)


def rarity(docs: DataFrame, size: int) -> np.ndarray:
    """For each slot of shingles the logarithm of how often it occurs, over all texts."""
    def count(batches):
        n = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for fresh in _fresh_sets(batches, size):
            for _, s in fresh:
                np.add.at(n, _top(s, RARITY_BITS), 1)
        slots = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(n[slots])], names=["slot", "n"])

    counts = limit_batches(docs).select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(
        F.sum("n").alias("n"))
    return _collected(counts.select("slot", F.floor(4 * F.log2("n")).cast("int").alias("value")), RARITY_BITS)


def rarest_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``shingle``, ``key`` and ``n``: of each set so many of its rarest that partners share one."""
    order = docs.sparkSession.sparkContext.broadcast(rarity(docs, size))

    def first(fresh):
        kept = []
        for _, s in fresh:
            ranks = np.lexsort((s, order.value[_top(s, RARITY_BITS)]))
            least = -(percent * len(s) // -100)
            kept.append(s[ranks[:len(s) - least + min(COMMON, least)]])
        sizes = [len(k) for k in kept]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(kept).view(np.int64)), pa.array(np.repeat([k for k, _ in fresh], sizes)),
             pa.array(np.repeat([len(s) for _, s in fresh], sizes).astype(np.int32))], names=["shingle", "key", "n"])

    return _each_set(docs, size, "shingle long, key long, n int", first)


def linked_pairs(keys: list[int], home: list[bool], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Each set that has a partner above the threshold, with the smallest key it is connected to.

    Pairs of two visitors are left to the groups where one of them is at home. Sets come in
    order of size, so a partner seen earlier must share ``percent`` of the later one.
    """
    order = sorted(range(len(keys)), key=lambda i: (len(sets[i]), keys[i]))
    found, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
    common = found[n > 1]
    clusters_with = defaultdict(list)
    members: list[list[tuple[int, set]]] = []
    root: list[int] = []

    def top(c: int) -> int:
        while root[c] != c:
            root[c] = root[root[c]]
            c = root[c]
        return c

    for i in order:
        own = set(np.intersect1d(sets[i], common, assume_unique=True).tolist())
        size, joined = len(sets[i]), None
        overlap = Counter(chain.from_iterable(clusters_with[t] for t in own if t in clusters_with))
        for c, shared in overlap.most_common():
            if 100 * shared < percent * size:
                break
            if joined is not None and top(c) == top(joined):
                continue
            for other, theirs in members[c]:
                both = len(own & theirs)
                if (home[i] or home[other]) and 100 * both >= percent * (size + len(sets[other]) - both):
                    if joined is None:
                        joined = c
                    else:
                        root[top(c)] = top(joined)
                    break
        if joined is None:
            joined = len(members)
            members.append([])
            root.append(joined)
        members[joined].append((i, own))
        for t in own:
            if not clusters_with[t] or clusters_with[t][-1] != joined and joined not in clusters_with[t]:
                clusters_with[t].append(joined)
    placed = [(keys[i], top(c)) for c, rows in enumerate(members) for i, _ in rows]
    least: dict[int, int] = {}
    for key, c in placed:
        least[c] = min(key, least.get(c, key))
    return [(key, least[c]) for key, c in placed if key != least[c]]


def group_visits(shared: DataFrame, percent: int) -> DataFrame:
    """``key``, ``group``, ``home`` and cell numbers: which sets meet where.

    ``shared`` has a row for each rare shingle that several sets have, with the set's ``key``
    and size ``n``. A set is at home in the group of its most frequent one and visits groups
    before its own. It takes part where it shares ``COMMON`` of them with others there, or as
    many as its smallest possible partner has to.
    """
    counted = shared.join(shared.groupBy("shingle").agg(F.count("*").alias("sets")), "shingle")
    homes = stored(counted.groupBy("key").agg(F.max(F.struct("sets", "shingle"))["shingle"].alias("own")), "homes")
    placed = stored(shared.join(homes, "key"), "placed-shingles")
    matrix = placed.select("shingle", F.col("own").alias("group")).distinct()
    met = stored(placed.join(matrix, "shingle").where("group <= own"), "meetings")
    several = met.groupBy("shingle", "group").agg(F.count("*").alias("sets")).where("sets > 1").drop("sets")
    enough = F.least(F.lit(COMMON), F.ceil(F.col("n") * F.lit(percent * percent) / 10_000))
    visits = (met.join(several, ["shingle", "group"])
              .groupBy("key", "group", "own", "n").agg(F.count("*").alias("both")).where(F.col("both") >= enough)
              .select("key", "group", (F.col("group") == F.col("own")).alias("home")))
    visits = stored(visits, "visits")
    sizes = visits.groupBy("group").agg(F.count("*").alias("sets")).where("sets > 1").select(
        "group", F.ceil(F.col("sets") / CELL_SETS).cast("int").alias("cells"))
    cell = F.pmod("key", "cells").cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda c: F.struct(
        F.least(c, "cell").alias("low"), F.greatest(c, "cell").alias("high")))
    return (visits.join(sizes, "group").withColumn("cell", cell)
            .select("key", "group", "home", F.explode(others).alias("cells")))


def similar_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of the set keys that are connected with others."""
    rare = stored(rarest_shingles(docs, size, percent), "rarest-shingles")
    several = stored(rare.groupBy("shingle").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                     .where("low != high").select("shingle"), "shared-shingles")
    shared = stored(rare.join(several, "shingle").distinct(), "rare-shingles")
    visits = stored(group_visits(shared, percent), "group-visits")

    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    wanted = docs.sparkSession.sparkContext.broadcast(_collected(
        visits.select(slot.alias("slot"), F.lit(1).alias("value")).distinct(), FILTER_BITS))

    def chosen(fresh):
        kept = [(k, s.tobytes()) for k, s in fresh if wanted.value[(k % (1 << 64)) >> (64 - FILTER_BITS)]]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in kept], pa.int64()),
                                           pa.array([s for _, s in kept], pa.binary())], names=["key", "shingles"])

    sets = _each_set(docs, size, "key long, shingles binary", chosen)
    sets = sets.groupBy("key").agg(F.any_value("shingles").alias("shingles"))

    def link(table: pa.Table) -> pa.Table:
        pairs = linked_pairs(table["key"].to_pylist(), table["home"].to_pylist(),
                             [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]], percent)
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    met = visits.join(sets, "key").groupBy("group", "cells").applyInArrow(link, "a long, b long")
    return connected_components(met)


def measured(docs: DataFrame, columns: list[str], size: int) -> DataFrame:
    """``columns`` of ``docs`` with ``n_shingles`` and ``__set``, the key of the text's shingles."""
    def run(batches):
        for batch in batches:
            sets = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) for s in sets], pa.int64())], names=schema.names)

    schema = docs.select(*columns).schema.add("n_shingles", "long").add("__set", "long")
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(run, schema)


def duplicate_sets(docs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """``__set``, ``component_id`` and ``first_set`` of the sets in components of several rows.

    ``rows`` are the measured rows of ``docs``. ``component_id`` is the component's smallest
    ``doc_id`` and ``first_set`` the set it has.
    """
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.col("__set").alias("of")))
    sets = (rows.where("n_shingles > 0")
            .groupBy("__set").agg(least.alias("least"), F.count("*").alias("rows"))
            .join(similar_sets(docs, size, percent), F.col("__set") == F.col("node"), "left")
            .select("__set", "least", "rows", F.coalesce("root", "__set").alias("root")))
    sets = stored(sets, "sets")
    first = sets.groupBy("root").agg(F.min("least").alias("least"), F.sum("rows").alias("rows")).where("rows > 1")
    return stored(sets.select("root", "__set").join(first, "root").select(
        "__set", F.col("least.doc_id").alias("component_id"), F.col("least.of").alias("first_set")), "duplicate-sets")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    columns: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles (A-Z lower-cased) have a
    Jaccard similarity of at least ``percent`` hundredths. ``component_id`` is the smallest
    ``doc_id`` reachable over links. Documents without words are linked with nothing.

    ``columns`` are those of ``docs`` to return, by default all. Without ``text`` the shingles
    are counted once for both uses; texts are read again instead of being copied.
    """
    keep = keep_columns(docs.select(*(columns or docs.columns)), ("n_shingles", "component_id"))
    if "text" in keep or "doc_id" not in keep:
        rows, facts = measured(docs, keep, size), measured(docs, ["doc_id"], size)
    else:
        rows = facts = stored(measured(docs, keep, size), "set-keys")
    groups = lookup(duplicate_sets(docs, facts, size, percent).drop("first_set")).withColumn("__found", F.lit(True))
    return rows.join(groups, "__set", "left").select(
        *keep, "n_shingles", F.when(F.col("__found"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest ``doc_id``.

    Documents without words all stay.
    """
    docs, put_back = set_aside(docs, "doc_id", "text")
    groups = lookup(duplicate_sets(docs, measured(docs, ["doc_id"], size), size, percent)).withColumn(
        "__found", F.lit(True))
    joined = measured(docs, docs.columns, size).join(groups, "__set", "left")
    first = joined.where((F.col("__set") == F.col("first_set")) & F.col("doc_id").eqNullSafe(F.col("component_id")))
    return put_back(joined.where("__found is null").unionByName(first.dropDuplicates(["__set"])).select(*docs.columns))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, at 85 % of four-word shingles."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, size=4, percent=85, columns=["doc_id"])
