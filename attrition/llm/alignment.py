"""How the tokens of two vocabularies correspond, over a whole corpus.

Both vocabularies cut the same bytes. Where tokens of both end, they part a text into
groups, and every left token of a group is linked with every right one. How many
documents link a pair tells which right tokens a left one stands for.

Tasks write the linked pairs of their documents as compressed runs, sorted by left token.
The runs are cut into buckets by the pairs' hashes, and one merge a bucket counts the
documents of each pair with a queue of the runs' next left tokens. The counts go back to
where each run came from, which still holds which document links what.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.bytepairs import WORDS, BytePairs
from attrition.llm.frames import keep_columns, limit_batches, stored
from attrition.llm.textbytes import mix, segments
from attrition.sources.tables import read_table

#: Text bytes that are aligned at once, and links that are listed at once.
BLOCK_BYTES, LISTED_LINKS = 2 << 20, 1 << 22
#: Pairs of one run, and entries of all runs that one merge reads.
RUN_PAIRS, MERGED_PAIRS = 1 << 21, 1 << 22
#: The pattern behind tiktoken can fail on longer texts.
LONG_TEXT = 50_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
RESULTS = [*COUNTS, "groups_sha256", "n_best", "count_sum"]


def squeeze(values: np.ndarray) -> bytes:
    """Compress integers that rise or stay alike for long."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def expand(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind)[:, 0], dtype=kind)


class Vocabularies:
    """A byte-level BPE vocabulary (left) and a sentencepiece model (right)."""

    def __init__(self, left: str, right: bytes) -> None:
        self.pairs = BytePairs(left)
        if self.pairs.merged != sorted(self.pairs.merged):
            raise ValueError("the left vocabulary's ids do not follow its merges")
        plain = {b: i for i, b in self.pairs.bytes_of.items() if i not in self.pairs.special.values()}
        self.left = tiktoken.Encoding("left", pat_str=WORDS, mergeable_ranks=plain, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_proto=right)
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode()
                            for i, p in enumerate(pieces)]
        self.left_size = np.zeros(max(self.pairs.bytes_of) + 1, dtype=np.int64)
        self.left_size[list(self.pairs.bytes_of)] = [len(b) for b in self.pairs.bytes_of.values()]
        self.right_size = np.array([len(b) for b in self.right_bytes])
        self.width = len(pieces)
        names = [str(i) for i in range(max(len(self.left_size), self.width))]
        self.names = {end: np.array([(n + end).encode() for n in names], dtype=object) for end in ",|;"}

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Left and right tokens of each text after a space.

        There are none for a null or empty text, and none where the right tokens do not
        give the bytes back. Left tokens always do.
        """
        none = np.zeros(0, dtype=np.int64)
        left, right = [none] * len(texts), [none] * len(texts)
        full = [i for i, text in enumerate(texts) if text]
        for i, ids in zip(full, self.right.encode([texts[i] for i in full], num_threads=1)):
            text = " " + texts[i]
            if b"".join(map(self.right_bytes.__getitem__, ids)) == text.encode():
                right[i] = np.array(ids, dtype=np.int64)
                left[i] = (self.pairs.encode(text, special=False) if len(text) > LONG_TEXT
                           else self.left.encode_to_numpy(text, disallowed_special=())).astype(np.int64)
        return left, right


@lru_cache(maxsize=1)
def load_vocabularies(left: str, right: bytes) -> Vocabularies:
    return Vocabularies(left, right)


class Block:
    """The aligned tokens of some texts."""

    def __init__(self, texts: list[str | None], known: Vocabularies) -> None:
        left, right = known.encode(texts)
        self.n_a, self.n_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (left, right))
        a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (left, right))
        end_a, end_b = np.cumsum(known.left_size[a]), np.cumsum(known.right_size[b])
        ends = np.zeros(end_a[-1] + 1 if len(a) else 1, dtype=np.uint8)
        ends[end_a] = 1
        ends[end_b] += 1
        last_a, last_b = ends[end_a] == 2, ends[end_b] == 2
        # Tokens of either side that come before the end of each group, from 0 on.
        upto_a, upto_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        first_a = np.append(0, np.cumsum(self.n_a))
        self.n_groups = np.diff(np.append(0, np.cumsum(last_a))[first_a])
        self.digests = self._digests(a, b, last_a, last_b, upto_b[group_a], upto_a[group_b + 1], known)
        partners = np.diff(upto_b)[group_a]
        self.n_links = np.diff(np.append(0, np.cumsum(partners))[first_a])
        self._count_links(a, b, partners, upto_b[group_a], np.repeat(np.arange(len(texts)), self.n_a), known.width)

    def _digests(self, a, b, last_a, last_b, before_a, before_b, known) -> list[str]:
        names = np.empty(len(a) + len(b), dtype=object)
        names[np.arange(len(a)) + before_a] = np.where(last_a, known.names["|"][a], known.names[","][a])
        names[np.arange(len(b)) + before_b] = np.where(last_b, known.names[";"][b], known.names[","][b])
        ends = np.append(0, np.cumsum(self.n_a + self.n_b)).tolist()
        return [hashlib.sha256(b"".join(names[i:j].tolist())[:-1]).hexdigest() if j > i else ""
                for i, j in zip(ends, ends[1:])]

    def _count_links(self, a, b, partners, first_partner, text, width) -> None:
        """Set ``pairs`` (all linked pairs, sorted) and, for each text, which of them it has how often."""
        keys, times = np.zeros((2, 0), dtype=np.int64)
        upto, i, space = np.cumsum(partners), 0, width * (int(a.max(initial=0)) + 1)
        while i < len(a):
            # A group without common ends may link very many tokens; list them piece by piece.
            j = max(i + 1, int(np.searchsorted(upto, (upto[i - 1] if i else 0) + LISTED_LINKS, side="right")))
            n = partners[i:j]
            partner = np.arange(n.sum()) + np.repeat(first_partner[i:j] - np.cumsum(n) + n, n)
            found, often = np.unique(np.repeat(text[i:j] * space + a[i:j] * width, n) + b[partner], return_counts=True)
            keys, where = np.unique(np.concatenate([keys, found]), return_inverse=True) if len(keys) else (found, None)
            times = often if where is None else _sums(where, np.concatenate([times, often]), len(keys))
            i = j
        texts, pairs = np.divmod(keys, space)
        self.pairs, self.place, self.documents = np.unique(pairs, return_inverse=True, return_counts=True)
        self.times, self.n_pairs = times, np.bincount(texts, minlength=len(self.n_a))


def _sums(where: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, dtype=np.int64)
    np.add.at(out, where, values)
    return out


def merged_run(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, where = np.unique(np.concatenate([p for p, _ in runs]), return_inverse=True)
    return pairs, _sums(where, np.concatenate([n for _, n in runs]), len(pairs))


def link_tokens(docs: DataFrame, left: str, right: str) -> DataFrame:
    """Align each ``text``; return blocks of documents and the runs of pairs they link.

    A row with ``documents`` is a run: its pairs, sorted, and how many documents link each.
    Every other row is a block: its documents in ``rows``, and in ``records`` the pairs that
    each links. Blocks and runs of the same ``part`` belong together.
    """
    with open(left, encoding="utf-8") as file, open(right, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), model.read()))
    keep = keep_columns(docs, ["text", *RESULTS])
    row = T.StructType([docs.schema[c] for c in keep] + [T.StructField(c, T.LongType()) for c in COUNTS]
                       + [T.StructField("groups_sha256", T.StringType())])
    schema = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("rows", T.ArrayType(row)),
        T.StructField("pairs", T.BinaryType()), T.StructField("documents", T.BinaryType()),
        T.StructField("records", T.ArrayType(T.BinaryType())), T.StructField("n_pairs", T.LongType())])

    def run(batches):
        part, runs, rows = TaskContext.get().partitionId() << 32, [], None

        def output(pairs, rows, documents=None, records=None):
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), rows, pa.array([squeeze(pairs)], pa.binary()), pa.array([documents], pa.binary()),
                 pa.array([records], pa.list_(pa.binary())), pa.array([len(pairs)])], names=schema.names)

        for batch in batches:
            texts = batch.column("text")
            for i, j in segments(texts, BLOCK_BYTES):
                block = Block(texts.slice(i, j - i).to_pylist(), load_vocabularies(*shared.value))
                columns = [batch.column(c).slice(i, j - i) for c in keep] + [
                    pa.array(getattr(block, c)) for c in COUNTS] + [pa.array(block.digests, pa.string())]
                records = [squeeze(x.astype(np.uint32)) for x in (block.n_pairs, block.place, block.times)]
                rows = pa.ListArray.from_arrays([0, j - i], pa.StructArray.from_arrays(columns, names=row.names))
                yield output(block.pairs, rows, records=records)
                runs.append((block.pairs, block.documents))
                if sum(len(p) for p, _ in runs) > 2 * RUN_PAIRS:
                    runs = [merged_run(runs)]
                    if len(runs[0][0]) > RUN_PAIRS:
                        yield output(runs[0][0], pa.nulls(1, rows.type), squeeze(runs[0][1]))
                        part, runs = part + 1, []
        if runs:
            pairs, documents = merged_run(runs)
            yield output(pairs, pa.nulls(1, rows.type), squeeze(documents))

    return limit_batches(docs).mapInArrow(run, schema)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], width: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Merge sorted runs of (pairs, documents), one left token at a time, lowest first.

    Yields the slices (run, start, end) with that token, and their pairs and the pairs' documents
    over all runs, in the slices' order. A pair is ``left token * width + right token``.
    """
    lefts = [pairs // width for pairs, _ in runs]
    cuts = [np.append(np.flatnonzero(np.diff(left, prepend=-1)), len(left)).tolist() for left in lefts]
    queue = [(int(left[0]), k, 0) for k, left in enumerate(lefts) if len(left)]
    heapify(queue)
    while queue:
        token, slices = queue[0][0], []
        while queue and queue[0][0] == token:
            _, k, i = queue[0]
            start, end = cuts[k][i], cuts[k][i + 1]
            slices.append((k, start, end))
            if end < len(lefts[k]):
                heapreplace(queue, (int(lefts[k][end]), k, i + 1))
            else:
                heappop(queue)
        pairs = np.concatenate([runs[k][0][i:j] for k, i, j in slices])
        found, where = np.unique(pairs, return_inverse=True)
        yield slices, pairs, _sums(where, np.concatenate([runs[k][1][i:j] for k, i, j in slices]), len(found))[where]


def count_pairs(linked: DataFrame, width: int) -> DataFrame:
    """In how many documents each pair of :func:`link_tokens` is linked.

    Rows with a ``part`` hold the counts of that part's ``pairs``, both compressed; the others
    list each pair of the corpus once, in ``links``. There are as many buckets as it takes to
    merge about ``MERGED_PAIRS`` entries in each.
    """
    runs = linked.where("documents is not null").select("part", "pairs", "documents")
    entries = linked.where("documents is not null").agg(F.sum("n_pairs")).first()[0] or 0
    buckets = entries // MERGED_PAIRS + 1
    names = ["part", "bucket", "pairs", "documents"]

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                pairs, documents = expand(row["pairs"], np.int64), expand(row["documents"], np.int64)
                bucket = (mix(pairs.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for k in np.flatnonzero(np.diff(ends)).tolist():
                    rows = order[ends[k]:ends[k + 1]]
                    yield pa.RecordBatch.from_pylist([dict(zip(names, (
                        row["part"], k, squeeze(pairs[rows]), squeeze(documents[rows]))))])

    link = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("documents", pa.int64())])

    def merge(table):
        rows = table.to_pylist()
        runs = [(expand(r["pairs"], np.int64), expand(r["documents"], np.int64)) for r in rows]
        totals, pairs, counts = [np.zeros(len(p), dtype=np.int64) for p, _ in runs], [], []
        for slices, linked_pairs, documents in merge_runs(runs, width):
            first = 0
            for k, i, j in slices:
                totals[k][i:j] = documents[first:first + j - i]
                first += j - i
            found, at = np.unique(linked_pairs, return_index=True)
            pairs.append(found)
            counts.append(documents[at])
        pairs, counts = np.concatenate(pairs), np.concatenate(counts)
        lists = [pa.StructArray.from_arrays(
            [pa.array(x[i:i + 50_000], kind.type) for x, kind in zip((pairs // width, pairs % width, counts), link)],
            fields=list(link)) for i in range(0, len(pairs), 50_000)]
        n, m = len(rows), len(lists)
        return pa.table({
            "part": pa.array([r["part"] for r in rows] + [None] * m, pa.int64()),
            "pairs": pa.array([r["pairs"] for r in rows] + [None] * m, pa.binary()),
            "totals": pa.array([squeeze(t) for t in totals] + [None] * m, pa.binary()),
            "links": pa.ListArray.from_arrays(
                pa.array(np.append(np.zeros(n, np.int32), np.cumsum([0, *map(len, lists)], dtype=np.int32))),
                pa.concat_arrays(lists))})

    return runs.mapInArrow(cut, "part long, bucket long, pairs binary, documents binary").groupBy("bucket").applyInArrow(
        merge, "part long, pairs binary, totals binary, links array<struct<a: int, b: int, documents: long>>")


def align_tokens(docs: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of each ``text`` under two vocabularies.

    ``left`` is a byte-level ``tokenizer.json`` file, ``right`` a sentencepiece model that puts a
    space before a text, as is done for ``left`` here. Special tokens in texts are plain text.
    Returns the documents and the links. Documents keep their columns but ``text``, and get
    ``n_a`` and ``n_b`` (left and right tokens), ``n_groups``, ``n_links``, ``groups_sha256`` (a
    digest of the groups' tokens), ``n_best`` (links whose pair is linked in the most documents
    of all with its left token) and ``count_sum`` (the pairs' document counts, summed over
    links); a column with such a name is replaced. The links are ``a``, ``b`` and ``documents``.

    A text that is null, empty or not given back by its right tokens has no tokens: its numbers
    are 0 and its digest is empty. Repeated rows are documents of their own.
    """
    linked = stored(link_tokens(docs, left, right), "linked-tokens")
    width = sentencepiece.SentencePieceProcessor(model_file=right).get_piece_size()
    counted = stored(count_pairs(linked, width), "linked-pairs")
    links = counted.select(F.explode("links").alias("link")).select("link.*")
    # At most one row for each token of the left vocabulary.
    tops = {r.a: r.top for r in links.groupBy("a").agg(F.max("documents").alias("top")).collect()}
    most = np.zeros(max(tops, default=0) + 1, dtype=np.int64)
    most[list(tops)] = list(tops.values())
    row = linked.schema["rows"].dataType.elementType
    schema = T.StructType([*row.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def give_back(batches):
        part, table, known, totals = None, [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                value = {c: batch.column(c)[i] for c in batch.schema.names}
                if value["part"].as_py() != part:
                    part, table = value["part"].as_py(), []
                    known = totals = np.zeros(0, np.int64)
                if value["totals"].is_valid:
                    table.append([expand(value[c].as_py(), np.int64) for c in ("pairs", "totals")])
                    continue
                if table:
                    known, totals = (np.concatenate(x) for x in zip(*table))
                    order, table = np.argsort(known), []
                    known, totals = known[order], totals[order]
                pairs = expand(value["pairs"].as_py(), np.int64)
                n_pairs, place, times = (expand(x, np.uint32) for x in value["records"].as_py())
                documents = totals[np.searchsorted(known, pairs)]
                best = documents == most[pairs // width]
                ends = np.append(0, np.cumsum(n_pairs, dtype=np.int64))
                sums = [np.diff(np.append(0, np.cumsum(times * x[place]))[ends]) for x in (best.astype(np.int64), documents)]
                yield pa.RecordBatch.from_arrays([*value["rows"].values.flatten(), *map(pa.array, sums)], names=schema.names)

    parts = linked.where("documents is null").select("part", "pairs", "rows", "records").unionByName(
        counted.where("part is not null").select("part", "pairs", "totals"), allowMissingColumns=True)
    parts = parts.repartition("part").sortWithinPartitions("part", F.col("totals").isNull())
    return limit_batches(parts).mapInArrow(give_back, schema), links


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens correspond under a byte-level and a sentencepiece vocabulary.

    Shows how far a model's embeddings can be carried over to another tokenizer.
    Both vocabularies are files of the folder ``$TOKENIZER_DIR``.
    """
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
