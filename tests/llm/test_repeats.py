"""Repeated passages against brute force over all windows."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from trackwise.llm import repeats


def _expected(texts):
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    found = []
    for own in words:
        gone = {i + k for i in range(len(own) - 34) if windows[tuple(own[i : i + 35])] > 1 for k in range(35)}
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone)
        found.append((len(own), len(gone), sha256(kept).hexdigest()))
    return found


def _texts():
    random = np.random.default_rng(8)
    prose = [" ".join(random.choice(["a", "be", "see", "dear", "été", "x" * 40], n)) for n in (34, 35, 36, 60, 200, 900)]
    words = [f"w{k}" for k in range(5000)]
    passages = [list(random.choice(words, n)) for n in (34, 35, 36, 50, 120)]
    texts = [None, "", "one", *prose, prose[-1], "same " * 200, "to and fro " * 50]
    for _ in range(150):  # passages between other words, some with a word changed
        text = list(random.choice(words, random.integers(0, 60)))
        for k in random.integers(0, len(passages), random.integers(1, 4)):
            passage = list(passages[k])
            if random.random() < 0.4:
                passage[random.integers(0, len(passage))] = "changed"
            text += passage + list(random.choice(words, random.integers(0, 20)))
        texts.append(random.choice([" ", "\n", " \t\r\n"]).join(text))
    return texts + [" ".join(passages[-1])] * 30


@pytest.mark.parametrize("busy_keys", [1 << 16, 1])
def test_removed_words_equal_brute_force(spark, monkeypatch, busy_keys):
    monkeypatch.setattr(repeats, "BUSY_KEYS", busy_keys)
    texts = _texts()
    rows = [(i if i else None, t, "x", 1) for i, t in enumerate(texts)]
    rows.append(rows[20])
    rows.append((5, texts[-1], "y", 2))  # another text under a known id
    frame = spark.createDataFrame(rows, "doc_id long, text string, marks string, first int").repartition(5)
    found = [tuple(r) for r in repeats.without_repeated_passages(frame).collect()]
    want = [(r[0], *e) for r, e in zip(rows, _expected([r[1] for r in rows]))]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_no_documents(spark, no_documents):
    assert repeats.without_repeated_passages(no_documents).count() == 0


def test_every_passage_has_one_seed():
    words = repeats.Words(" ".join(f"w{k * k % 97}" for k in range(500)))
    _, _, first, last = repeats.seeds_of(words)
    assert first[0] == 0 and last[-1] == 500 - 35 and (first[1:] == last[:-1] + 1).all()
