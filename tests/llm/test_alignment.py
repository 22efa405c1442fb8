"""Token alignment against a plain version, on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from attrition.llm import alignment
from attrition.llm.bytepairs import byte_characters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, n_a string, Part int"


def plain_alignment(texts):
    """(n_a, n_b, n_groups, n_links, digest, n_best, count_sum) of each text, and the pair counts."""
    left = Tokenizer.from_file(FILES[0])
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    characters, found = byte_characters(), []
    for text in texts:
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids
        b = right.encode(text or "")
        bytes_a = [bytes(characters[c] for c in left.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, right.id_to_piece(i)) for i in b)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append(([], []))
            continue
        groups, i, j, end_a, end_b, start = [], 0, 0, 0, 0, (0, 0)
        while i < len(a) or j < len(b):
            if end_a <= end_b and i < len(a):
                end_a, i = end_a + len(bytes_a[i]), i + 1
            else:
                end_b, j = end_b + len(bytes_b[j]), j + 1
            if end_a == end_b:
                groups.append((a[start[0]:i], b[start[1]:j]))
                start = i, j
        found.append((groups, [(x, y) for g, h in groups for x in g for y in h]))
    counts = Counter(pair for _, links in found for pair in set(links))
    top = {}
    for (x, _), n in counts.items():
        top[x] = max(n, top.get(x, 0))
    rows = []
    for groups, links in found:
        spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(links),
                     hashlib.sha256(spelled.encode()).hexdigest() if groups else "",
                     sum(counts[x] == top[x[0]] for x in links), sum(counts[x] for x in links)))
    return rows, counts


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    alphabets = ["abc ", "thein ", "  \n\t", "é漢字ß ", "<s>▁ ", ["<|endoftext|>", "</s>", " a"], ["the ", "und ", "ing ", "42"]]
    return [None, "", " ", "\x00", "x" * 3001, " " * 60_000, "ab " * 20_000, "the", "the", "the"] + [
        "".join(draw.choices(alphabet, k=draw.randint(1, 80))) for alphabet in alphabets for _ in range(25)]


@pytest.mark.parametrize("limit", [None, 40])
def test_alignment_equals_plain_version(spark, monkeypatch, texts, limit):
    """Small limits cut blocks, link lists, runs and merges into many pieces; nothing may change."""
    if limit:
        for name in ("BLOCK_BYTES", "LISTED_LINKS", "RUN_PAIRS", "MERGED_PAIRS"):
            monkeypatch.setattr(alignment, name, limit)
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    aligned, links = alignment.align_tokens(docs, *FILES)
    want, counts = plain_alignment(texts)
    rows = aligned.orderBy("doc_id").collect()
    assert [r["Part"] for r in rows] == list(range(len(texts)))
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows] == want
    assert {(r.a, r.b): r.documents for r in links.collect()} == counts


def test_empty_tables(spark, tmp_path):
    for rows in ([], [(1, None)]):
        path = tmp_path / str(len(rows))
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
        assert [r.n_links for r in alignment.aligned_documents(spark, str(path)).collect()] == [0] * len(rows)


def test_long_link_lists_are_cut_without_loss(monkeypatch, texts):
    known = alignment.Vocabularies(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    whole = alignment.Block(texts, known)
    monkeypatch.setattr(alignment, "LISTED_LINKS", 7)
    pieces = alignment.Block(texts, known)
    for name in ("pairs", "documents", "place", "times", "n_pairs"):
        assert (getattr(whole, name) == getattr(pieces, name)).all()
