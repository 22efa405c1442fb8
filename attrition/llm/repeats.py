"""Remove every byte of long strings that occur more than once, exactly.

Each 200-byte string has an anchor: the place in it whose next 32 bytes have the smallest
hash. Equal strings have equal anchors, so strings are only compared where anchors repeat.
Neighbouring strings with one anchor are kept together as a strip: a core that all of them
contain, and the few bytes before and after it. Strips that are equal throughout are
settled by counting. The others with one core are sorted with a suffix array, in which
equal strings stand side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.frames import add_columns, limit_batches, stored
from attrition.llm.suffixes import suffix_array
from attrition.llm.textbytes import as_bytes, byte_sums, mix, segments, slice_hashes
from attrition.sources.tables import read_table

LENGTH = 200
ANCHOR = 32
#: Strings that one strip holds: those that start at 0 to 20 bytes before its core.
STRIP = 21
CORE = LENGTH - STRIP + 1
FILTER_BITS = 23
#: Different strips that one suffix array sorts at most.
SORTED_STRIPS = 1000
_HALF = STRIP // 2
_GAP, _CORE = 0, 257


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all strings of ``LENGTH`` bytes, their anchors, and hashes of the anchors' bytes."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64)
    sums = byte_sums(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = slice_hashes(sums, at, at + ANCHOR)
    places = np.uint64((1 << len(data).bit_length()) - 1)
    least, width, places_in = (hashes & ~places) | at.astype(np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * width <= places_in:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = places_in - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    starts = np.flatnonzero(at[:len(least)] + LENGTH <= ends)
    found = (least[starts] & places).astype(np.int64)
    return starts, found, hashes[found]


def _slots(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A mask over hash slots that is true where an anchor occurs twice or more."""
    def list_anchors(batches):
        for batch in batches:
            texts = batch.column("text")
            for i, j in segments(texts):
                _, found, keys = anchors(*as_bytes(texts.slice(i, j - i)))
                fresh = np.flatnonzero(np.diff(found, prepend=-1))
                yield pa.RecordBatch.from_arrays([pa.array(keys[fresh].view(np.int64))], names=["key"])

    twice = limit_batches(docs).select("text").mapInArrow(list_anchors, "key long").groupBy("key").count().where("count > 1")

    def slots(batches):
        for batch in batches:
            found = np.unique(_slots(batch.column("key").to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32))], names=["slot"])

    out = np.zeros(1 << FILTER_BITS, dtype=bool)
    out[twice.select("key").mapInArrow(slots, "slot int").distinct().toArrow()["slot"].to_numpy()] = True
    return out


def strips(docs: DataFrame) -> DataFrame:
    """The strips of ``docs`` (doc, text) whose anchors repeat.

    ``core`` is a hash of the core; ``before`` and ``after`` are the bytes around it that the
    strip's strings reach; ``doc`` and ``at`` say where the core starts.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs))

    def cut(batches):
        for batch in batches:
            texts = batch.column("text")
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for i, j in segments(texts):
                data, offsets = as_bytes(texts.slice(i, j - i))
                starts, found, keys = anchors(data, offsets)
                chosen = wanted.value[_slots(keys)] if len(keys) else np.zeros(0, dtype=bool)
                starts, found = starts[chosen], found[chosen]
                core = found - (found - starts) // STRIP * STRIP
                new = np.flatnonzero((np.diff(core, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
                first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts
                core = core[new]
                raw = data.tobytes()
                owner = np.searchsorted(offsets, first, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(slice_hashes(byte_sums(data), core, core + CORE).view(np.int64)),
                    pa.array([raw[a:c] for a, c in zip(first.tolist(), core.tolist())], pa.binary()),
                    pa.array([raw[c + CORE:b + LENGTH] for c, b in zip(core.tolist(), last.tolist())], pa.binary()),
                    pa.array(ids[i:j][owner]), pa.array((core - offsets[owner]).astype(np.int32))],
                    names=["core", "before", "after", "doc", "at"])

    return docs.select("doc", "text").mapInArrow(cut, "core long, before binary, after binary, doc long, at int")


def shared_starts(strips: list[tuple[bytes, bytes]], low: int, high: int) -> list[int]:
    """For strips around one core: a bit for each string that another strip has too.

    Bit k stands for the string that starts k bytes before the core; only ``low`` to ``high``
    are looked at.
    """
    symbols, where = [], {}
    for s, (before, after) in enumerate(strips):
        for k in range(max(low, STRIP - 1 - len(after)), min(high, len(before)) + 1):
            where[len(symbols) + len(before) - k] = s, k
        symbols += [*(b + 1 for b in before), _CORE, *(b + 1 for b in after), _GAP]
    order = suffix_array(symbols)
    bits = [0] * len(strips)
    for a, b in zip(order, order[1:]):
        if a in where and b in where and where[a][1] == where[b][1] and symbols[a:a + STRIP] == symbols[b:b + STRIP]:
            for i in (a, b):
                bits[where[i][0]] |= 1 << where[i][1]
    return bits


def _ranges(kinds: DataFrame) -> DataFrame:
    """Each strip twice: for the strings that start near its core and for those that start further before it.

    ``left`` and ``right`` are the bytes that the strings of that range reach, and ``edge`` those
    next to the core that all of them contain.
    """
    near = F.struct(F.lit(0).alias("low"), F.expr(f"substring(before, greatest(length(before) - {_HALF - 2}, 1))").alias("left"),
                    F.col("after").alias("right"), F.substring("after", 1, _HALF).alias("edge"))
    far = F.struct(F.lit(_HALF).alias("low"), F.col("before").alias("left"), F.substring("after", 1, _HALF).alias("right"),
                   F.expr(f"substring(before, greatest(length(before) - {_HALF - 1}, 1))").alias("edge"))
    return kinds.select("core", "before", "after", F.explode(F.array(near, far)).alias("range")).select(
        "core", "before", "after", "range.*").where(F.length("edge") == _HALF)


def _sorted_groups(groups: DataFrame) -> DataFrame:
    """``bits`` of the strips in each row of ``groups`` (core, low, strips), by suffix arrays."""
    def sort(batches):
        for batch in batches:
            cores, lows, lefts, rights, bits = [], [], [], [], []
            for core, low, strips in zip(*(batch.column(c).to_pylist() for c in ("core", "low", "strips"))):
                rows = [(s["left"], s["right"]) for s in strips]
                cores += [core] * len(rows)
                lows += [low] * len(rows)
                lefts += [left for left, _ in rows]
                rights += [right for _, right in rows]
                bits += shared_starts(rows, low, _HALF - 1 if low == 0 else STRIP - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cores, pa.int64()), pa.array(lows, pa.int32()), pa.array(lefts, pa.binary()),
                 pa.array(rights, pa.binary()), pa.array(bits, pa.int32())], names=["core", "low", "left", "right", "bits"])

    return groups.mapInArrow(sort, "core long, low int, left binary, right binary, bits int").where("bits != 0")


def _counted_strings(rows: DataFrame) -> DataFrame:
    """``bits`` of ``rows`` (core, low, left, right), by counting each string for itself."""
    each = rows.withColumn("k", F.explode(F.expr(f"sequence(low, if(low = 0, {_HALF - 1}, {STRIP - 1}))"))) \
        .where(f"length(left) >= k and length(right) >= {STRIP - 1} - k") \
        .withColumn("string", F.expr(f"xxhash64(substring(left, length(left) - k + 1), substring(right, 1, {STRIP - 1} - k))"))
    twice = each.groupBy("core", "k", "string").count().where("count > 1").drop("count")
    return each.join(twice, ["core", "k", "string"]).groupBy("core", "low", "left", "right").agg(
        F.bit_or(F.expr("shiftleft(1, k)")).alias("bits"))


def repeated_strips(found: DataFrame) -> DataFrame:
    """``core``, ``before``, ``after`` and ``bits`` of the strips with repeated strings.

    Strips of one core are sorted in two halves, each with those that also agree in the bytes
    next to the core, after those that are equal as far as the half reaches are merged. Where a
    very common passage begins, still more strips than ``SORTED_STRIPS`` may meet; their
    strings are counted one start at a time, which needs no group in one place.
    """
    kinds = found.groupBy("core", "before", "after").agg(F.count("*").alias("n"))
    cores = kinds.groupBy("core").agg(F.sum("n").alias("all"), F.count("*").alias("kinds")).where("all > 1")
    kinds = stored(kinds.join(cores, "core").drop("all"), "strips")
    everything = (1 << STRIP) - 1
    equal = kinds.where("n > 1").select("core", "before", "after", F.lit(everything).alias("bits"))

    ranges = _ranges(kinds.where("kinds > 1"))
    merged = ranges.groupBy("core", "low", "edge", "left", "right").agg(F.count("*").alias("same"))
    sizes = merged.groupBy("core", "low", "edge").agg(F.count("*").alias("size")).where("size > 1")
    several = stored(merged.join(sizes, ["core", "low", "edge"]), "mixed-strips")
    groups = several.where(F.col("size") <= SORTED_STRIPS).groupBy("core", "low", "edge").agg(
        F.collect_list(F.struct("left", "right")).alias("strips"))
    crowded = several.where(F.col("size") > SORTED_STRIPS).select("core", "low", "left", "right")
    half = F.when(F.col("low") == 0, (1 << _HALF) - 1).otherwise(everything - (1 << _HALF) + 1)
    bits = merged.where("same > 1").select("core", "low", "left", "right", half.alias("bits")) \
        .unionByName(_sorted_groups(groups)).unionByName(_counted_strings(crowded))
    mixed = ranges.join(bits, ["core", "low", "left", "right"]).select("core", "before", "after", "bits")
    return equal.unionByName(mixed).groupBy("core", "before", "after").agg(F.bit_or("bits").alias("bits"))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` to every row of ``docs``.

    Each byte that lies in a string of 200 bytes which also starts elsewhere, in this text or
    another, is removed. ``kept`` holds the other bytes; a cut may part a character, so it is
    binary. A null text is empty.
    """
    keyed = docs.withColumn("__doc", F.xxhash64("text"))
    found = strips(keyed.select(F.col("__doc").alias("doc"), "text"))
    repeated = stored(repeated_strips(found), "repeated-strips")
    spans = (found.join(repeated, ["core", "before", "after"])
             .select(F.col("doc").alias("__doc"), "at", F.length("before").alias("before"),
                     F.length("after").alias("after"), "bits").distinct()
             .groupBy("__doc").agg(F.collect_list(F.struct("at", "before", "after", "bits")).alias("__spans")))
    joined = keyed.join(stored(spans, "repeated-spans"), "__doc", "left").drop("__doc")

    ways = np.arange(STRIP)

    def cut(batch):
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("__spans")):
            raw = (text.as_py() or "").encode()
            if not spans.is_valid:
                rows.append((len(raw), 0, 0, raw))
                continue
            at, before, after, bits = (spans.values.field(c).to_numpy()[:, None] for c in ("at", "before", "after", "bits"))
            # Each string starts once in a text, so no place is met twice.
            starts = (at - ways)[(bits >> ways & 1 == 1) & (before >= ways) & (after >= STRIP - 1 - ways)]
            edges = np.zeros(len(raw) + 1, dtype=np.int32)
            edges[starts] += 1
            edges[starts + LENGTH] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            n = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            rows.append((len(raw), int(gone.sum()), n, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(),) * 3 + (pa.binary(),))]

    new = [("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept", T.BinaryType())]
    return add_columns(joined, new, cut).drop("__spans")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without repeated strings, as a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
