"""Spelling groups against brute force over all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from trackwise.llm import spellings, suffix_index


def _apart(a, b):
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


def _expected(texts):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in counts if _apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        if found and counts[best := min(found, key=lambda v: (-counts[v], v))] >= 2 * counts[w]:
            form[w] = best
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(rows)


def _texts():
    random = np.random.default_rng(12)
    words = ["".join(random.choice(list("abÉé"), random.integers(4, 9))) for _ in range(250)]
    words += ["kitten", "kittens", "kiten", "Mitten", "mittens", "aaaaa", "aaaaaa", "x" * 300, "x" * 299, "ÿÿÿÿÿ", "abcde", "bcdef"]
    texts = [" ".join(random.choice(words, 40)) for _ in range(80)]
    return [None, "", "one", *texts, "kitten-" * 20, "aaaaaaa " * 50]


@pytest.mark.parametrize("block_words", [1 << 17, 8])
def test_groups_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spellings, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(suffix_index, "QUERIES", 100)
    texts = _texts()
    frame = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    assert sorted(tuple(r) for r in spellings.spelling_groups(frame).collect()) == _expected(texts)


def test_no_words(spark, no_documents):
    assert spellings.spelling_groups(no_documents).count() == 0
    assert spellings.spelling_groups(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
