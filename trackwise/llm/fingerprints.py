"""Fingerprints of texts that stay alike when part of a text is changed.

Context-triggered piecewise hashing: a rolling hash over seven bytes decides
where chunks end, each chunk is hashed to a sign, and the signs in order are the
text's signature.  A change in one place alters only the chunks around it.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

WINDOW = 7
KEPT_LEVELS = 4
MOST_CHUNKS = 64  # a signature's signs fit the bits of one machine word
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, from the golden ratio: spreads sums over all bits
_BASE = 0x100000001B3  # odd, so that it has an inverse modulo 2**64
_LARGE = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_INVERSE = pow(_BASE, -1, 1 << 64)
_FORTH = _powers(_BASE, _LARGE)
_BACK = _powers(_INVERSE, _LARGE)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the seven bytes up to each byte."""
    rolling = data * _FORTH[1]
    for age in range(1, min(WINDOW, len(data))):
        rolling[age:] += data[:-age] * _FORTH[3 * age + 1]
    rolling *= _MIX
    rolling >>= np.uint64(32)
    return rolling


def _chunks(sums: np.ndarray, back: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Twelve-bit hashes of the chunks that stop at ``ends``; a chunk that comes again counts once."""
    starts = np.concatenate([[0], ends[:-1]])
    hashes = ((sums[ends] - sums[starts]) * back[starts] * _MIX) >> np.uint64(16)
    _, first = np.unique(hashes, return_index=True)
    return hashes[np.sort(first)] >> np.uint64(36)


def fingerprint_of(text: str) -> str:
    """``level:signature:coarser:coarser still:coarsest`` of a whole text.

    Chunks end at boundaries of a level.  Four consecutive levels give a signature each,
    so that texts whose levels differ a little can be compared.  They are the lowest
    four that all leave at most 64 different chunks: in texts of a few repeating lines, a
    coarser level can have more than a finer one.  The empty text has no chunks.
    """
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint64)
    size = len(data)
    if not size:
        return "0" + ":" * KEPT_LEVELS
    forth, back = (_FORTH, _BACK) if size < _LARGE else (_powers(_BASE, size), _powers(_INVERSE, size))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * forth[:size])])
    rolling = _rolling(data)
    rolling[-1] = 0  # the last chunk ends with the text, whatever is there
    level, signatures = min(3, (size // MOST_CHUNKS).bit_length()), []
    ends = np.flatnonzero(rolling & np.uint64((1 << level) - 1) == 0) + 1
    while len(signatures) < KEPT_LEVELS:
        ends = ends[rolling[ends - 1] & np.uint64((1 << level) - 1) == 0]  # a level of k comes about once in 2**k bytes
        chunks = _chunks(sums, back, ends)
        if len(chunks) > MOST_CHUNKS:
            signatures = []
        else:
            signatures.append("".join([f"{c:03x}" for c in chunks.tolist()]))
        level += 1
    return ":".join([str(level - KEPT_LEVELS), *signatures])


def _codes(signatures: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Signs of each signature as numbers, one row each, and how many there are."""
    counts = np.array([len(s) // 3 for s in signatures], np.int64)
    codes = np.full((len(signatures), MOST_CHUNKS), -1, np.int64)
    for row, s in enumerate(signatures):
        codes[row, : counts[row]] = [int(s[i : i + 3], 16) for i in range(0, len(s), 3)]
    return codes, counts


def _likeness(left: list[str], right: list[str]) -> np.ndarray:
    """1 less the edit distance of two signatures (signs put in or taken out) over their length.

    All pairs are worked on together: each signature's row of the edit table is
    kept in the bits of one word.
    """
    (a, n), (b, m) = _codes(left), _codes(right)
    one, row = np.uint64(1), np.full(len(left), ~np.uint64(0))
    bits = one << np.arange(MOST_CHUNKS, dtype=np.uint64)
    for j in range(int(m.max(initial=0))):
        match = ((a == b[:, j : j + 1]) & (b[:, j : j + 1] >= 0)) @ bits
        both = row & match
        row = (row + both) | (row & ~match)
    held = ~row & np.where(n == MOST_CHUNKS, ~np.uint64(0), (one << np.minimum(n, 63).astype(np.uint64)) - one)
    return np.where(n + m == 0, 1.0, 2 * np.bitwise_count(held) / np.maximum(n + m, 1))


def likenesses(left: list[str], right: list[str]) -> np.ndarray:
    """Likeness of fingerprints, pair by pair, from 0 to 1.

    Signatures are compared at the finest level that both have; fingerprints without one
    are unlike (0).  Equal fingerprints have likeness 1.
    """
    pairs = [(x.split(":"), y.split(":")) for x, y in zip(left, right)]
    gaps = np.array([int(y[0]) - int(x[0]) for x, y in pairs], np.int64)
    best = np.zeros(len(pairs))
    for gap in range(1 - KEPT_LEVELS, KEPT_LEVELS):
        if len(rows := np.flatnonzero(gaps == gap)):
            i, j = 1 + max(gap, 0), 1 + max(-gap, 0)
            best[rows] = _likeness([pairs[r][0][i] for r in rows], [pairs[r][1][j] for r in rows])
    return best


_COMPARED = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(name, pa.string()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [("near_edited", pa.float64()), ("near_next", pa.float64())]
)


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_of(t.as_py() or "") for t in texts], pa.string())


@F.arrow_udf(DoubleType())
def _like(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(likenesses(left.to_pylist(), right.to_pylist()), pa.float64())


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; a null text counts as empty."""
    return _fingerprint(text)


def likeness(left: Column, right: Column) -> Column:
    """Likeness of two fingerprints, from 0 to 1."""
    return _like(left, right)


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprints of documents, and how alike they are to an edited text and to another document.

    ``documents`` has ``doc_id``, ``text``, ``edited_text`` and ``next_text``; null
    texts count as empty.  ``near_edited`` and ``near_next`` compare fingerprints only.
    """

    def compare(batches):
        for batch in batches:
            rows = []
            for doc_id, text, edited, following in zip(*(batch[name] for name in ("doc_id", "text", "edited_text", "next_text"))):
                text, edited = text.as_py() or "", edited.as_py() or ""
                prints = [fingerprint_of(t) for t in (text, edited, following.as_py() or "")]
                rows.append((doc_id.as_py(), len(text), sha256(edited.encode()).hexdigest(), *prints))
            if not rows:
                continue
            *columns, following = (list(c) for c in zip(*rows))
            columns += [likenesses(columns[3], columns[4]), likenesses(columns[3], following)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COMPARED)], schema=_COMPARED)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    return documents.select("doc_id", "text", "edited_text", "next_text").mapInArrow(compare, schema)
