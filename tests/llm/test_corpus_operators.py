"""Corpus operators against brute force, on small made-up tables with odd rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from attrition.llm import chunks, contamination, lines, mixing, neighbours, quality, repeats, toxicity, urls
from attrition.llm.language_model import (GATES, PREDICTORS, TABLE_BITS, BitMixer, bits_of, contexts, distinct,
                                          places, score_texts)
from attrition.llm.suffixes import suffix_array
from attrition.llm.textbytes import Words

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, Score double"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, a shared passage and odd rows."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(800)]
    made = [" ".join(draw.choices(vocabulary, k=draw.randint(40, 120))) for _ in range(40)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    near = made[0].split(" ")
    near[20] = "changed"
    return made + [made[3], made[3], " ".join(near), made[1] + " " + passage, made[2] + " " + passage, None, "", " \n",
                   "one", "one", "ä é 漢字 " * 30, "x" * 5000, "a " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 7 else None, 1, 0.5) for i, t in enumerate(texts)]
    rows += [rows[4], (None, texts[5], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_sorts_all_suffixes(seed):
    draw = random.Random(seed)
    s = [draw.randint(0, 2) for _ in range(draw.randint(0, 60))]
    assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.collect()
    sets = []
    for r in rows:
        w = words((r.text or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None)
             for g in group}
    got = neighbours.near_duplicates(docs, size=4, percent=85)
    assert sorted(map(repr, ((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()))) == sorted(
        repr((r.doc_id, len(s), least[g])) for r, s, g in zip(rows, sets, group))
    short = neighbours.near_duplicates(docs, size=4, percent=85, columns=["doc_id"])
    assert sorted(map(repr, short.collect())) == sorted(map(repr, got.select(*short.columns).collect()))
    kept = neighbours.drop_near_duplicates(docs, size=4, percent=85)
    assert kept.columns == docs.columns
    assert kept.where("text like 'one%'").count() == 1


@pytest.fixture(scope="module")
def shared_passages(docs, texts):
    """``docs`` and made-up texts that share passages after and before different bytes."""
    draw = random.Random(6)
    passage = texts[7][:260]
    rows = [(100 + i, "".join(draw.choices("ab", k=draw.randint(0, 12))) + passage + "".join(draw.choices("ab", k=9)) + "x" * i,
             None, None, None, None) for i in range(60)]
    return docs.unionByName(docs.sparkSession.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("limit", [1000, 3])
def test_repeated_strings_equal_a_count_of_all(shared_passages, monkeypatch, limit):
    """A low limit sends groups of more than three strips to the counts; nothing may change."""
    monkeypatch.setattr(repeats, "SORTED_STRIPS", limit)
    docs = shared_passages
    raw = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    starts = {}
    for r in docs.collect():
        t = (r.text or "").encode()
        for i in range(len(t) - 199):
            starts[t[i:i + 200]] = starts.get(t[i:i + 200], 0) + 1
    for r in repeats.remove_repeated_strings(docs).collect():
        t = raw[r.doc_id]
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if starts[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        assert bytes(r.kept) == bytes(b for b, g in zip(t, gone) if not g)
        assert (r.n_bytes, r.n_removed) == (len(t), sum(gone))


def test_repeated_passages_stay_once(docs, texts):
    got = chunks.remove_repeats(docs)
    assert got.count() == docs.count()
    left = [r.text or "" for r in got.where("doc_id is not null").collect()]
    middle = " ".join(texts[43].split(" ")[-40:-20])
    assert sum(middle in t for t in left) == 1


def test_benchmark_windows_are_found_and_cut(spark, docs, texts):
    items = [(7, " ".join(texts[8].upper().split(" ")[5:25])), (8, None), (9, "漢字"), (None, ""), (10, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark).collect()}
    assert got[8].item_ids == ["7"] and [tuple(s) for s in got[8].hit_spans] == [(5, 25)]
    assert got[50].item_ids == ["9"] and not got[9].item_ids and got[45].n_words == 0
    left = {r.doc_id: r.text for r in contamination.remove_contamination(docs, benchmark).collect()}
    assert left[8] == " ".join(texts[8].split(" ")[:5] + texts[8].split(" ")[25:])
    assert left[9] == texts[9]
    assert contamination.find_contamination(docs, benchmark.limit(0)).where("size(item_ids) > 0").count() == 0


def test_mix_meets_targets_and_shards_hold_their_words(docs):
    mixed = mixing.mix_sources(docs, block_words=64, shard_blocks=8)
    rows = mixed.collect()
    by_source = {}
    for r in rows:
        taken = sum(p.words for p in r.pieces)
        assert taken <= 3 * r.size == 3 * len(words(r.text))
        by_source.setdefault(r.source, [r.target, 0])[1] += taken
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_sources(docs, block_words=64, shard_blocks=8).collect()))
    out = mixing.write_order(mixed)
    assert out.where(F.regexp_count("text", F.lit(lines.WORD)) != F.col("words")).count() == 0


def test_boilerplate_lines_deplete_documents(spark):
    common = "subscribe to our letter and follow us on every page of this site now"
    rows = [(i, f"{common}\n{i} short", "h") for i in range(30)]
    rows += [(99, " ".join(f"w{i}" for i in range(60)) + "\n" + common, "h"), (100, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumn("text", F.when(F.col("doc_id") < 30, F.concat("text", F.lit(" a b c d e f g"))).otherwise(F.col("text")))
    kept = {r.doc_id: r.kept for r in lines.apply_quality_rules(docs, limit=20).collect()}
    assert kept.pop(99) and not any(kept.values())


@pytest.mark.parametrize("broadcast", [4_000_000, 0])
def test_boilerplate_lines_leave_the_text(spark, monkeypatch, broadcast):
    monkeypatch.setattr(lines, "BROADCAST_PLACES", broadcast)
    body = " ".join(f"w{i}" for i in range(30))
    rows = [(i, f"Home  | About\n{body} {i}\n\n last {i}\nhome | about ", "h") for i in range(5)]
    rows += [(9, f"home | about\n{body}", "other"), (10, None, "h"), (11, "home | about", "h")]
    got = {r.doc_id: r for r in lines.apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), limit=4).collect()}
    assert [got[i].text for i in range(5)] == [f"{body} {i}\n\n last {i}" for i in range(5)]
    assert got[0].boilerplate_words == 6 and got[0].kept and got[0].n_words == 39
    assert (got[9].text, got[10].text, got[11].text) == (rows[5][1], None, "")


def test_url_rules_and_odd_urls(spark):
    rows = [(1, "http://A.Example.com/en/x?q"), (2, "https://www.example.com/en/"), (3, "x.net/es/"), (4, None),
            (5, "http://b.net/fr/1#a"), (6, "http://notexample.com/en/"), (7, "ftp://com")]
    got = {r.page_id: r.rule for r in urls.apply_rules(
        spark.createDataFrame(rows, "page_id long, url string"), urls.RULES).collect()}
    assert got == {1: "example.com/en/", 2: "www.example.com/en/", 3: None, 4: None, 5: "net/fr/", 6: "com/", 7: None}


def test_classifiers_learn_and_score_every_row(spark, docs):
    labels = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"),
                                    (F.col("id") % 2).cast("int").alias("quality"))
    marked = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 1, F.concat("text", F.lit(" ZZTOP zzyzx zzyzx"))).otherwise(F.col("text")))
    model = toxicity.fit_toxicity(toxicity.labelled_texts(marked, labels, "toxic"))
    got = toxicity.score_toxicity(marked, model).where("doc_id < 40").collect()
    assert min(r.toxicity for r in got if r.doc_id % 2) > max(r.toxicity for r in got if not r.doc_id % 2)
    scores = quality.score_quality(marked, quality.fit_quality(marked, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= r.quality <= 1 for r in scores)
    nothing = toxicity.fit_toxicity(toxicity.labelled_texts(marked, labels.limit(0), "toxic"))
    assert toxicity.score_toxicity(marked, nothing).select("toxicity").distinct().count() == 1


def test_all_unlabelled_documents_take_part_in_co_training(spark):
    # Made-up texts: labelled ones differ in their source only, the others in their words too.
    rows = [(i, "plain text", "en", "ab"[i % 2]) for i in range(16)]
    rows += [(i, ("quokka", "zebra")[i % 2] + f" {i}", "en", "ab"[i % 2]) for i in range(16, 400)]
    labels = spark.range(16).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    model = quality.fit_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), labels, 16)
    bad, good = quality.TEXT_GRAMS.means(pa.array(["quokka", "zebra"]), model.text)
    assert good > bad + 0.1


def test_language_model_scores_are_probabilities(docs, texts):
    rows = score_texts(docs.withColumn("train", F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True)))).collect()
    assert len(rows) == docs.count()
    assert all(r.score < 0 and r.base_score < 0 and 1 <= r.n_tokens for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[6].n_tokens == len(words(texts[6])) + 1 and by_id[45].n_tokens == 1


def test_packed_contexts_and_their_probabilities_equal_plain_ones():
    """Each byte with up to six before it in its text, and the sum of the bits' logarithms."""
    made_up = [None, "", " ", "a", "  A b ", "x\n\ny", "é ü", "averylongword z", "\t"]
    packed, starts = contexts(Words(pa.array(made_up)))
    plain = ["".join(w + " " for w in words((t or "").lower())).encode() + b"\n" for t in made_up]
    assert np.diff(starts).tolist() == [len(t) for t in plain]
    assert packed.tolist() == [int.from_bytes(t[max(0, i - 6):i + 1], "big") for t in plain for i in range(len(t))]
    grams = distinct(packed)
    assert grams.tolist() == sorted(set(packed.tolist()))
    assert (grams[places(grams, packed)] == packed).all()
    rng = np.random.default_rng(4)
    model = BitMixer(rng.integers(-2000, 2000, 1 << TABLE_BITS).astype(np.int16), rng.random((GATES, PREDICTORS)))
    total = np.zeros(len(grams))
    for b, (bit, slots) in enumerate(bits_of(grams)):
        odds, gate = model.inputs(slots, b)
        z = (model.weights[gate].T * odds).sum(axis=0)
        total -= np.logaddexp(0, np.where(bit > 0, -z, z))
    assert np.allclose(model.log_probability(grams), total, rtol=1e-12)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert neighbours.near_duplicates(none).count() == 0
    assert repeats.remove_repeated_strings(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert lines.apply_quality_rules(none).count() == 0
    assert chunks.remove_repeats(none).count() == 0


def test_no_column_of_the_caller_gets_lost_or_in_the_way(spark, docs):
    """Extra columns with names that the operators use on their way."""
    names = ["name", "place", "take", "routes", "bucket", "words", "first_set", "blocked", "n_shingles", "n_words", "root", "at"]
    extra = docs.drop("n_words").where("doc_id is not null").dropDuplicates(["doc_id"]).withColumns(
        {n: F.concat(F.lit(n), "doc_id") for n in names})
    benchmark = spark.createDataFrame([(1, "not there at all")], "item_id long, text string")
    pages = extra.withColumn("url", F.lit("http://a.com/x"))
    mixed = mixing.mix_sources(extra)
    model = urls.fit_urls(urls.apply_rules(pages.select("url"), urls.RULES))
    for out, replaced in [
            (mixed, set()), (mixing.write_order(mixed), {"words"}), (lines.apply_quality_rules(extra), {"n_words"}),
            (neighbours.near_duplicates(extra), {"n_shingles"}), (neighbours.drop_near_duplicates(extra), set()),
            (contamination.remove_contamination(extra, benchmark), set()), (urls.judge_urls(pages, urls.RULES, model), set())]:
        for row in out.limit(20).collect():
            for n in set(names) - replaced:
                assert row[n] == f"{n}{row.doc_id}"
