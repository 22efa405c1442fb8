"""Byte-pair tokens of texts, and texts from tokens.

A word starts as a linked list of its bytes. A priority queue holds the neighbours
that a vocabulary can merge, by rank; each merge puts the pairs it creates back into
the queue, and entries whose symbols have changed since are skipped. Words repeat, so
each Python worker remembers the tokens of what it saw last.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections import defaultdict
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

from attrition.llm.frames import add_columns
from attrition.sources.tables import read_table

#: How byte-level vocabularies cut a text into words before any merge.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words that a worker remembers, twice at most (about 150 bytes each); longer ones are not kept.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 40


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(token: str, characters: dict[str, int]) -> bytes:
    """What a vocabulary string stands for; one with other characters stands for itself."""
    known = [characters.get(c) for c in token]
    return token.encode() if None in known else bytes(known)


@lru_cache
def _unassigned() -> np.ndarray:
    return np.fromiter((unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)), bool, 0x110000)


def split_words(text: str) -> list[str]:
    """Cut ``text`` by ``WORDS``.

    Pattern libraries differ on characters that are newer than this Python's tables.
    Texts with one of them are cut by the tokenizers library itself.
    """
    if text.isascii():
        return _ASCII_PATTERN.findall(text)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    if codes.max() > 0x52F and _unassigned()[codes].any():
        cut = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in cut]
    return _PATTERN.findall(text)


_PATTERN = regex.compile(WORDS)
# The same for texts without other letters and digits, in about half the time.
_ASCII_PATTERN = re.compile(WORDS.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9"), re.ASCII)


class Memory(dict):
    """Results of ``compute`` for the words seen last."""

    def __init__(self, compute) -> None:
        self.compute, self.older = compute, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class BytePairs:
    """A byte-level BPE vocabulary, from the text of its ``tokenizer.json`` file."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        model, added = spec["model"], spec["added_tokens"]
        cut = spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut["add_prefix_space"]
                or spec["normalizer"] or model.get("ignore_merges") or model.get("dropout")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("not a plain byte-level BPE vocabulary")
        ids = model["vocab"] | {t["content"]: t["id"] for t in added}
        characters = byte_characters()
        self.bytes_of = defaultdict(bytes, {i: token_bytes(t, characters) for t, i in ids.items()})
        self.first = [ids[c] for c, _ in sorted(characters.items(), key=lambda pair: pair[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut_special = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if added else r"(?!)")
        self.words = Memory(lambda word: self.merge([self.first[b] for b in word.encode()]).tobytes())

    def merge(self, symbols: list[int]) -> array:
        """Merge neighbours, lowest rank and then leftmost first, until none can be merged."""
        n, shift, rank_of = len(symbols), len(symbols).bit_length(), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The rank of each symbol with its right neighbour, as it is now.
        current = [*map(rank_of, zip(symbols, symbols[1:])), None]
        queue = [rank << shift | i for i, rank in enumerate(current) if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, rank = entry & (1 << shift) - 1, entry >> shift
            if current[i] != rank:
                continue
            j = after[i]
            new = symbols[i] = self.merged[rank]
            symbols[j], current[j], current[i] = -1, None, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                current[i] = rank = rank_of((new, symbols[k]))
                if rank is not None:
                    heappush(queue, rank << shift | i)
            h = before[i]
            if h >= 0:
                current[h] = rank = rank_of((symbols[h], new))
                if rank is not None:
                    heappush(queue, rank << shift | h)
        return array("i", [s for s in symbols if s >= 0])

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The token ids of ``text``.

        Special tokens written out in it count as such, or as plain text if not ``special``.
        """
        out = []
        for i, part in enumerate(self.cut_special.split(text) if special else [text]):
            if i % 2:
                out.append(array("i", [self.special[part]]).tobytes())
            else:
                out.extend(map(self.words.__getitem__, split_words(part)))
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``. Unknown ids add nothing; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_vocabulary(spec: str) -> BytePairs:
    return BytePairs(spec)


def encoded(texts: pa.Array, pairs: BytePairs) -> pa.ListArray:
    """The token ids of each text; none for a null or empty one."""
    ids = [pairs.encode(text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def decoded(lists: pa.ListArray, pairs: BytePairs) -> pa.Array:
    """The text of each list of ids. Null lists give an empty text, null and unknown ids add nothing."""
    ids = pc.fill_null(lists.flatten(), -1).to_numpy().tolist()
    ends = np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy()).tolist()
    return pa.array([pairs.decode(ids[i:j]) for i, j in zip([0, *ends], ends)], pa.string())


def _shared_vocabulary(df: DataFrame, path: str):
    # One vocabulary file of a few MB; workers parse it once.
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_ids``, the tokens of each ``text`` under the ``tokenizer.json`` file ``vocabulary``.

    A null or empty text has no tokens. Other columns stay; one named ``token_ids`` is replaced.
    """
    shared = _shared_vocabulary(docs, vocabulary)
    return add_columns(docs, [("token_ids", T.ArrayType(T.IntegerType()))],
                       lambda batch: [encoded(batch.column("text"), load_vocabulary(shared.value))])


def decode_tokens(df: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for.

    Null lists give an empty text, null and unknown ids add nothing to it. Other columns
    stay; one named ``decoded`` is replaced.
    """
    shared = _shared_vocabulary(df, vocabulary)
    return add_columns(df, [("decoded", T.StringType())],
                       lambda batch: [decoded(batch.column("token_ids"), load_vocabulary(shared.value))])


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of the text they decode to.

    Comparing digests over time or between clusters shows whether a corpus still
    tokenizes alike. The vocabulary is ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    shared = _shared_vocabulary(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    # Tokens are several times as large as their digests, so both are made in one pass.
    def compute(batch):
        ids = encoded(batch.column("text"), load_vocabulary(shared.value))
        values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy().tolist()
        digests = [hashlib.sha256(values[i:j].tobytes()).hexdigest() for i, j in zip(ends, ends[1:])]
        texts = [hashlib.sha256(t.as_py().encode()).hexdigest() for t in decoded(ids, load_vocabulary(shared.value))]
        return [ids.value_lengths().cast(pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())]

    fields = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    return add_columns(docs, fields, compute).drop("text")
