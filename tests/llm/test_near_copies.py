"""Near copies of texts and vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trackwise.llm import fingerprints, neighbours, sharding, simhash, vectors
from trackwise.operators import groups


def _groups(ids, linked):
    """Smallest id reachable from each id, where ``linked`` is a matrix."""
    label = list(ids)
    while True:
        new = [min([label[i], *(label[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(ids))]
        if new == label:
            return label
        label = new


def test_simhash_by_its_definition():
    text = "The cat sat on THE mat and the dog sat on the rug"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_of(text) % 2**64 == want
    assert simhash.fingerprint_of("  \n") == 0
    assert simhash.fingerprint_of("a B") % 2**64 == xxhash.xxh64_intdigest("a b", 42)


@pytest.mark.parametrize("block_rows", [4096, 8])
def test_near_fingerprints_miss_no_group(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours.in_blocks, "__defaults__", (block_rows,))
    random = np.random.default_rng(2)
    prints = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    for _ in range(120):  # chains of fingerprints up to 5 bits apart
        bits = random.choice(64, random.integers(1, 6), replace=False).astype(np.uint64)
        prints = np.append(prints, random.choice(prints) ^ np.bitwise_or.reduce(np.uint64(1) << bits))
    prints = np.unique(prints)
    rows = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "id long, fingerprint long")
    found = {r["id"]: r["component_id"] for r in groups.components(simhash.near_fingerprints(rows, 4)).collect()}
    want = _groups(range(len(prints)), np.bitwise_count(prints[:, None] ^ prints) <= 4)
    assert [found.get(i, i) for i in range(len(prints))] == want


def test_near_copies_of_odd_documents(odd_documents, no_documents):
    rows = simhash.near_copies(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r["component_id"] for r in rows if r["doc_id"] in (0, 1, 2)} == {0}  # null, empty and blank texts are equal
    kept = simhash.without_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert simhash.near_copies(no_documents).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(4, text), (4, text), (None, text), (9, text), (12, "another text with more words"), (12, "this is other text"), (None, "no id"), (None, "no id"), (5, None), (5, "")]
    kept = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4 and {(r["text"] or "", r["doc_id"]) for r in kept} >= {("", 5), ("no id", None), (text, 4)}
    assert sum(r["doc_id"] == 12 for r in kept) == 1


@pytest.mark.parametrize("prints", [2, 10**6, 10**8, 10**10])
def test_close_fingerprints_agree_in_a_mask(prints):
    random = np.random.default_rng(3)
    masks = np.array(simhash._band_masks(4, prints)).view(np.uint64)
    for _ in range(2000):
        changed = np.bitwise_or.reduce(np.uint64(1) << random.choice(64, 4, replace=False).astype(np.uint64))
        assert ((masks & changed) == 0).any()
    assert np.bitwise_count(masks).min() >= min(np.log2(prints), 32) - 2


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(4)
    points = random.standard_normal((30, 16))
    near = points[random.integers(0, 30, 90)] + random.normal(0, 0.06, (90, 16))
    points = np.concatenate([points, near, near[:10], 3 * near[:5]])
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    rows = [(i, p, "x") for i, p in enumerate([*points.tolist(), *odd])]
    found = sorted(vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket string")).collect())
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = _groups(range(len(points)), linked)
    assert [r["n_links"] for r in found] == [*linked.sum(1).tolist(), *[0] * len(odd)]
    assert [r["component_id"] for r in found] == [*want, *range(len(points), len(rows))]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_no_vectors(spark):
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_fingerprints_find_edits(spark):
    random = np.random.default_rng(6)
    words = [["".join(random.choice(list("abcdefgh"), 6)) for _ in range(300)] for _ in range(2)]
    text, other = " ".join(words[0]), " ".join(words[1])
    cut = len(text) // 4
    rows = [(1, text, text[:-cut] + other[:cut], other, 0), (2, None, "", "a", 0), (3, text, text, text + "a", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string, fingerprint int")
    one, none, same = sorted(fingerprints.compare_versions(frame).collect())
    assert one["near_edited"] > 0.5 > 0.2 > one["near_next"]
    assert (none["n_chars"], none["near_edited"], none["near_next"]) == (0, 1.0, 0.0)
    assert same["near_edited"] == 1.0 and same["near_next"] > 0.8
    assert same["fingerprint"] == one["fingerprint"]


def _edits(a, b):
    """Signs to put in or take out to make ``a`` into ``b``, by the whole table of prefixes."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(last[j - 1] if x == y else 1 + min(last[j], row[-1]))
    return row[-1]


def test_likeness_equals_plain_edit_distance():
    random = np.random.default_rng(9)
    lines = ["GET /a 200", "PUT /b 404 not found", "retry in 5 s", "done"]
    logs = ["\n".join(random.choice(lines, n)) for n in random.integers(20, 6000, 60)]
    texts = logs + ["".join(chr(c) for c in random.integers(97, 123, n)) for n in random.integers(1, 60000, 60)]
    texts += [t[: len(t) // 2] + "changed" + t[len(t) // 2 :] for t in texts]
    prints = [fingerprints.fingerprint_of(t) for t in texts]
    pairs = [(k, k - 120) for k in range(120, 240)] + [tuple(random.integers(0, 240, 2)) for _ in range(300)]
    found = fingerprints.likenesses([prints[i] for i, _ in pairs], [prints[j] for _, j in pairs])
    for (i, j), like in zip(pairs, found):
        (left, *a), (right, *b) = prints[i].split(":"), prints[j].split(":")
        shared = {int(left) + k for k in range(4)} & {int(right) + k for k in range(4)}
        want = 0.0
        if shared:
            a, b = a[min(shared) - int(left)], b[min(shared) - int(right)]
            a, b = ([s[k : k + 3] for k in range(0, len(s), 3)] for s in (a, b))
            assert max(len(a), len(b)) <= 64
            want = 1 - _edits(a, b) / (len(a) + len(b)) if a or b else 1.0
        assert like == pytest.approx(want)


def test_shards_are_even_and_stable(spark, odd_documents):
    many, more = sharding.lookup_table(100), sharding.lookup_table(101)
    counts = np.bincount(many)
    assert counts.max() - counts.min() <= 1
    assert np.mean(np.array(many) != np.array(more)) < 0.05
    rows = sharding.place_on_shards(spark, odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r["shard"] < 256 for r in rows)
    with pytest.raises(ValueError):
        sharding.lookup_table(0)


def test_components_of_a_long_chain(spark):
    pairs = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = groups.components(pairs).collect()
    assert len(found) == 200 and {r["component_id"] for r in found} == {0}
