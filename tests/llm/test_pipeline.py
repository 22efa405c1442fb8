"""The corpus pipeline, stage by stage, on a small corpus."""

import corpus_pipeline
from attrition.llm.frames import stored
from attrition.sources.tables import read_table


def test_each_stage_works_on_what_the_last_one_kept(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    toxic = {r.doc_id for r in read_table(spark, sf0001, "labels").where("toxic = 1").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, sf0001), "stage")
        assert out.columns == docs.columns, name
        kept[name] = {r.doc_id: r.text for r in out.collect()}
        assert set(kept[name]) <= {r.doc_id for r in docs.select("doc_id").collect()}, name
        docs = out
    assert len(toxic & set(kept["toxicity"])) <= len(toxic) / 10
    assert all(texts[i] == t for i, t in kept["near duplicates"].items())
    left = [t for t in kept["near duplicates"].values() if t and t.strip()]
    assert len(set(left)) == len(left) > len(texts) / 2
    name, mix = corpus_pipeline.STAGES[-1]
    pieces = {}
    for r in mix(spark, docs, sf0001).collect():
        if r["pass"] == 0:
            pieces.setdefault(r.doc_id, []).append((r.start, r.text))
    whole = {i: "".join(t for _, t in sorted(p)) for i, p in pieces.items()}
    assert whole and all(kept["benchmark passages"][i].startswith(t) for i, t in whole.items())
