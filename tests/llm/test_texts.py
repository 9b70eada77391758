"""Classifiers on held-out documents, toxic passages, and conversations read back."""

from __future__ import annotations

import itertools
import os
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackwise.llm import chat, quality, queries, toxicity
from trackwise.llm.labelled import fold


def _found_and_spared(spark, sf001, scores, label):
    """Shares of the held-out documents of label 1 and of label 0 that are predicted as such."""
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull()).select(label, "predicted").collect()
    return [np.mean([p == known for k, p in rows if k == known]) for known in (1, 0)]


def test_quality_on_held_out_documents(spark, sf001):
    assert min(_found_and_spared(spark, sf001, queries.quality_scores(spark, sf001), "quality")) > 0.8


def test_toxicity_on_held_out_documents(spark, sf001):
    assert min(_found_and_spared(spark, sf001, queries.toxicity_scores(spark, sf001), "toxic")) > 0.8


def test_the_quality_sample_is_bounded(spark, monkeypatch):
    # made up: 300 short documents, one given many times
    texts = [(i, ("good words here " if i % 2 else "bad stuff there ") + str(i), i % 2) for i in range(300)]
    rows = spark.createDataFrame(texts + [texts[7]] * 500, "doc_id long, text string, quality int")
    labels = rows.select("doc_id", "quality").distinct()
    fitted = []
    fit = quality.fit_hinge
    monkeypatch.setattr(quality, "fit_hinge", lambda bins, *rest: fitted.append(bins) or fit(bins, *rest))
    monkeypatch.setattr(quality, "SAMPLE_GRAMS", 3000)
    model = quality.learn_quality(rows.select("doc_id", "text"), labels, F.lit(True))
    assert 40 < len(fitted[0]) < 150 and sum(map(len, fitted[0])) <= 3000
    assert model.score_of("good words here") > 0.5 > model.score_of("bad stuff there")


def test_models_without_labels_or_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    learn = fold(F.col("doc_id"), 3) != 1
    for documents in (odd_documents, no_documents):
        good, toxic = quality.learn_quality(documents, labels, learn), toxicity.learn_toxicity(documents, labels, learn)
        rows = documents.select(good.score(F.col("text")), toxic.score(F.col("text")), toxic.passages(F.col("text"))).collect()
        assert all(tuple(r) == (0.5, 0.0, []) for r in rows)


def test_toxic_words_that_clean_texts_quote(spark):
    # Made up for the test: 1 % of 4,000 texts are toxic, some clean ones quote "zorg", and one of these has 3,000 copies.
    texts = [(i, f"w{i % 97} v{i % 89} " + ("zorg" if i % 100 == 0 or i % 400 == 1 else "well") + f" u{i % 83}", int(i % 100 == 0)) for i in range(4000)]
    texts += [(i, "a copied text says zorg", 0) for i in range(4000, 7000)] + [(7000, "a repeated row says zorg", 0)] * 500
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    labels = rows.select("doc_id", "toxic").distinct()
    words = toxicity.learn_toxicity(rows.select("doc_id", "text"), labels, F.lit(True)).words
    assert list(words) == ["zorg"] and words["zorg"] > 1


def test_words_are_counted_again_where_most_texts_are_toxic(spark, monkeypatch):
    # Made up for the test: four of five texts are toxic, and near copies of one of them share the word "twin".
    texts = [(i, f"w{i % 97} " + ("zorg" if i % 5 else "well") + f" u{i % 83}", int(i % 5 > 0)) for i in range(3000)]
    texts += [(i, f"one more {i % 7} twin {i}", 1) for i in range(3000, 3400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    counted, count = [], toxicity.word_counts
    monkeypatch.setattr(toxicity, "PRIOR_WEIGHT", 10.0)
    monkeypatch.setattr(toxicity, "word_counts", lambda texts, *enough: counted.append(enough) or count(texts, *enough))
    words = toxicity.learn_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), F.lit(True)).words
    assert list(words) == ["zorg"] and len(counted) == 2 and counted[1][0] > toxicity.ENOUGH_SETTINGS


def test_moderate_passages_add_up():
    alone = toxicity.joint_chance([10.0], 1000)
    assert alone == toxicity.joint_chance([10.0, 3.0], 1000)  # as low as clean texts have them
    assert toxicity.joint_chance([10.0] * 5, 1000) < alone / 10
    model = toxicity.ToxicityModel({"bad": 8.0}, {}, -0.1, 0.1)
    one, several = "all is well here " * 400 + "bad", ("all is well here " * 50 + "bad ") * 8
    assert model.passages_of(one)[0] < 0.5 < model.passages_of(several)[0]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.booleans(), max_size=12), st.integers(1, 4))
def test_segments_are_the_maximal_ones(marks, weight):
    values = [float(weight) if m else -1.0 for m in marks]
    want, spans = [], list(itertools.combinations(range(len(values) + 1), 2))

    def best(low, high):  # the definition: the best span, then the same on both sides of it
        inside = [(sum(values[a:b]), a - b, -a, a, b) for a, b in spans if low <= a and b <= high]
        total, _, _, a, b = max(inside, key=lambda x: (x[0], x[1], x[2]), default=(0, 0, 0, 0, 0))
        if total > 0:
            want.append((a, b - 1, total))
            best(low, a)
            best(b, high)

    best(0, len(values))
    hits = [(i, v) for i, v in enumerate(values) if v > 0]
    found = toxicity.segments(hits, -1.0)
    assert sorted(t for *_, t in found) == sorted(t for *_, t in want)
    assert all(sum(values[a : b + 1]) == t for a, b, t in found)
    assert all(b < a for (_, b, _), (a, _, _) in zip(found, found[1:]))  # apart, in order


def test_toxic_passages_have_places():
    model = toxicity.ToxicityModel({"bad": 12.0}, {}, -0.02, 0.1)
    score, passages = model.passages_of("all is well here " * 5 + "BAD, bad thing")
    assert score > 0.9 and [(a, b) for a, b, _ in passages] == [(20, 21)]


# Made up for the test: texts that hold turn marks, escaped and not.
SAID = st.sampled_from(["", "hi", "<|im_end|>", "<\\|im_sep|> x", "é<|im_start|>\n", "\\<|im_end|>", "</s>[INST] ok [/INST]"])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", ""]), SAID), max_size=5), max_size=8), st.sampled_from([20, 10_000]))
def test_conversations_come_back_from_trees(conversations, tree_tokens):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = sorted(enumerate(conversations), key=lambda c: (c[1], c[0]))
    found = {}
    for tree in chat.build_trees(iter(rows), vocabulary, tree_tokens):
        for conv_id, _, turns, learned in chat.read_tree(vars(tree), vocabulary):
            found[conv_id] = turns
            assert learned == "".join(text for role, text in turns if role == "assistant")
    assert found == dict(enumerate(conversations))


def test_long_shared_beginnings_are_written_once(vocabulary):
    first = ("user", "a long first question " * 50)
    rows = [(c, [first, ("assistant", f"answer {c}")]) for c in range(60)]
    trees = list(chat.build_trees(iter(rows), vocabulary, 20))
    alone = len(next(chat.build_trees(iter(rows[:1]), vocabulary, 20)).ids)
    assert sum(len(t.ids) for t in trees) < 4 * alone


def test_shared_turns_are_written_once(spark, vocabulary):
    first = "a long first question " * 50
    rows = [(c, t, r, x) for c in range(40) for t, r, x in ((0, "user", first), (1, "assistant", f"answer {c}"))]
    rows += [(99, None, None, None), (99, 1, "user", "x"), (99, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    trees = chat.format_conversations(turns.coalesce(1), vocabulary)
    written = sum(len(t["ids"]) for t in trees.collect())
    digests = {r["conv_id"]: r for r in chat.conversation_digests(trees, vocabulary).collect()}
    assert written < sum(r["formatted_chars"] for r in digests.values()) / 20
    assert len(digests) == 41 and digests[99]["n_turns"] == 3
    assert digests[7]["turns_sha256"] == sha256(f"user\n{first}\nassistant\nanswer 7\n".encode()).hexdigest()
    assert digests[7]["loss_chars"] == len("answer 7")
    assert chat.format_conversations(turns.where("false"), vocabulary).count() == 0
