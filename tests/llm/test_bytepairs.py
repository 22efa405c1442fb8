"""Byte-pair tokens against the tokenizers library, on made-up texts."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from attrition.llm.bytepairs import BytePairs, decode_tokens, encode_texts, tokenized_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ALPHABETS = ["ab", "aAlei ", "xyzt'sre", "  \n\t\r", "01 9", "aé漢 ՘\U00012550 \u0085", "=-_#*", " thein",
             ["<|endoftext|>", "<|end", " ", "a"]]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return [None, "", "x" * 50_000, " " * 3000, "word " * 20_000] + [
        "".join(draw.choices(alphabet, k=draw.randint(1, 60))) for alphabet in ALPHABETS for _ in range(60)]


def test_tokens_and_text_equal_the_library(spark, library, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(2, texts[2], None, None)],
                                 "doc_id long, text string, Token_Ids string, decoded int")
    coded = decode_tokens(encode_texts(docs, FILE), FILE)
    assert sorted(coded.columns) == ["decoded", "doc_id", "text", "token_ids"]
    rows = coded.collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_digests(spark, tmp_path, library, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = tokenized_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tuple(r) == (r.doc_id, len(ids), hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest(),
                            hashlib.sha256((text or "").encode()).hexdigest())


def test_any_ids_decode_like_the_library(library):
    pairs, draw = BytePairs(open(FILE, encoding="utf-8").read()), random.Random(4)
    for _ in range(2000):
        ids = draw.choices(range(50257), k=draw.randint(0, 12))
        assert pairs.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_null_and_unknown_ids_add_nothing(spark):
    rows = spark.createDataFrame([(None,), ([],), ([64, None, 10**6, 65],)], "token_ids array<int>")
    assert [r.decoded for r in decode_tokens(rows, FILE).collect()] == ["", "", "ab"]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert tokenized_documents(spark, str(tmp_path)).collect() == []
