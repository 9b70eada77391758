"""Dataset proofs against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from trackwise.llm import manifest


def _digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _digest(*["-" if f is None else f"{len(f.encode())}:{f}" for f in fields])


def _tree(leaves):
    """The root, and for each leaf the digests before and after it on its way up."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, k in zip(paths, at):
            run = level[k // 3 * 3 : k // 3 * 3 + 3]
            path.append((run[: k % 3], run[k % 3 + 1 :]))
        at = [k // 3 for k in at]
        level = [_digest(*level[k : k + 3]) for k in range(0, len(level), 3)]
    return level[0], paths


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:5])))
        trees.append((own, *_tree([_leaf(*r[:5]) for r in own])))
    root, upper = _tree([t[1] for t in trees])
    found = []
    for (own, subroot, paths), above in zip(trees, upper):
        for row, path in zip(own, paths):
            path, folded = path + above, _leaf(*row[:4], row[5])
            for before, after in path:
                folded = _digest(*before, folded, *after)
            proof = _digest(*["".join(before + after) for before, after in path])
            found.append((row[0], _leaf(*row[:5]), subroot, root, proof, folded, folded == root))
    return found


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree string, rank int, path string"


def _check(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    found = [tuple(r) for r in manifest.audited_manifest(frame).collect()]
    assert sorted(found, key=str) == sorted(_expected(rows), key=str)
    return found


@pytest.mark.parametrize("levels", [6, 1])
def test_proofs_equal_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    monkeypatch.setattr(manifest, "_DIGITS", manifest._DIGITS[:levels])
    rows = [(i, "big", "en", i, f"text {i}\n", f"text {i}\n" if i % 2 else f"text {i}") for i in range(40)]
    rows += [(100 + i, s, None, None, "é\n", "é\n") for i, s in enumerate([None, "", "-", "é", "z", "Z", "😀"])]
    rows += [(None, "big", "en", 1, None, None), (3, "big", "en", 3, "other", ""), (200, "pair", "en", 1, "", None), (201, "pair", "en", 1, "", "")]
    rows += [rows[0], rows[1]]  # given twice
    found = _check(spark, rows)
    assert {r[6] for r in found} == {True, False}


def test_single_document_and_none(spark):
    _check(spark, [(7, "a", "en", 1, "x", "x")])
    assert manifest.audited_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trees_of_more_than_a_block(spark):
    _check(spark, [(i, "ab"[i % 5 == 0], "en", 1, "x" * (i % 7), "x" * (i % 7)) for i in range(2300)])
