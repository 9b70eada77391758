"""Each pipeline stage on odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # made up: labels for some texts, toxic and bad ones marked by their words
    texts = {i: f"w{i % 97} v{i % 89} plain u{i % 83} words t{i % 79} about s{i % 73}" for i in range(3000)}
    texts |= {i: f"w{i % 97} zorg v{i % 89} zorg u{i % 83} blarg t{i % 79} blarg" for i in range(3000, 3300)}
    texts |= {i: f"xx {i} yy xx yy ## xx" for i in range(3300, 3600)}
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()]
    rows += [(5000, None, None, None, None), (5001, "", "en", "s", 0), rows[0], (None, "no id at all", "en", "s", 12)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 3300), int(3000 <= i < 3300)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_decide_as_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    plain, toxic, bad = set(range(3000)), set(range(3000, 3300)), set(range(3300, 3600))
    kept = {r["doc_id"] for r in stages["toxicity"](spark, docs, folder).collect()}
    assert plain <= kept and {5000, 5001, None} <= kept and not kept & toxic
    kept = {r["doc_id"] for r in stages["quality"](spark, docs, folder).collect()}
    assert plain <= kept and not kept & bad
    single = stages["near copies"](spark, docs, folder)
    assert single.columns == docs.columns
    rows = [tuple(r) for r in single.collect()]
    assert len(rows) == len(set(rows)) and sum(not r[1] for r in rows) == 1


def test_no_documents_pass_all_stages(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_the_whole_pipeline_packs_each_document_once(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and len({(r["doc_id"], r["piece"]) for r in rows}) == len(rows)
