"""Near copies of texts by 64-bit SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from trackwise.llm.neighbours import in_blocks, linked_pairs
from trackwise.operators.groups import components
from trackwise.sources.sinks import stored

SEED = 42
REFERENCES = 16


def fingerprint_of(text: str, words: int = 4) -> int:
    """Bits that are set in over half the hashes of a text's shingles of ``words`` words.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = min(words, len(found))
    digest = xxhash.xxh64_digest
    shingles = zip(starts[: len(found) - words + 1].tolist(), ends[words - 1 :].tolist())
    hashes = np.frombuffer(b"".join([digest(line[a:b], SEED) for a, b in shingles]), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[at : at + 4096], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of a text as a signed long; a null text counts as empty."""

    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "", words) for t in texts], pa.int64())

    return simhash(text)


def _band_masks(most: int, prints: int) -> list[int]:
    """Masks of bands of which fingerprints up to ``most`` bits apart agree in one mask's.

    Of n bands, ``most`` bits change at most ``most``, and a mask covers the others.  The more
    bands, the more bits a mask has.  It gets about as many as tell ``prints``
    fingerprints apart, so the number that meet in one bucket stays level.
    """
    count = next(n for n in range(most + 2, 65) if 64 * (n - most) >= n * np.log2(max(prints, 2)) or n == most + 6)
    bands = [np.bitwise_or.reduce(np.uint64(1) << band.astype(np.uint64)) for band in np.array_split(np.arange(64), count)]
    return [int(np.bitwise_or.reduce(chosen).astype(np.int64)) for chosen in combinations(bands, count - most)]


def _references() -> np.ndarray:
    """Reference fingerprints: multiples of an odd number that spreads over all bits."""
    return np.arange(1, REFERENCES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def near_fingerprints(classes: DataFrame, most: int) -> DataFrame:
    """Pairs of ids that connect all fingerprints at most ``most`` bits apart.

    ``classes`` has ``id`` and ``fingerprint``, each fingerprint once.  Only
    fingerprints that agree in all but ``most`` bands of bits meet.  Of those, a table of
    distances to reference fingerprints discards pairs with a coordinate that
    differs by more than ``most``, which the triangle inequality rules out.  The
    rest are compared bit by bit.
    """
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask))) for k, mask in enumerate(_band_masks(most, classes.count()))])
    references = _references()

    def close(table: pa.Table):
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        distances = np.bitwise_count(prints[:, None] ^ references).astype(np.int8)

        def test(i, j):
            near = np.ones(len(i), bool)
            for column in range(0, REFERENCES, 4):
                left = np.flatnonzero(near)
                gap = np.abs(distances[i[left], column : column + 4] - distances[j[left], column : column + 4]).max(1, initial=0)
                near[left[gap > most]] = False
            left = np.flatnonzero(near)
            near[left] = np.bitwise_count(prints[i[left]] ^ prints[j[left]]) <= most
            return near

        return test

    return linked_pairs(in_blocks(classes.select(F.explode(keys).alias("bucket"), "id", "fingerprint")), close)


def _labelled_prints(documents: DataFrame, words: int, most: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``version`` (of the text) and ``fingerprint`` of each document; ``fingerprint`` and ``component_id`` of each fingerprint."""
    prints = documents.select("doc_id", F.xxhash64("text").alias("version"), fingerprint(F.col("text"), words).alias("fingerprint"))
    prints = stored(prints, "simhash")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash_classes")
    known = components(near_fingerprints(classes.where("id is not null"), most))
    return prints, classes.join(known, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))


def near_copies(documents: DataFrame, words: int = 4, most: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``most`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable by links.  Equal fingerprints
    are compared once, whatever their number.  A row without a doc_id has no
    component unless others share its fingerprint; rows with a doc_id given twice
    each get a row.  Other columns are not looked at.
    """
    prints, labels = _labelled_prints(documents, words, most)
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_copies(documents: DataFrame, words: int = 4, most: int = 4) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Exactly one row stays, also if rows are given twice or lack a doc_id.  Texts that
    share a doc_id count as one document's, and so as copies.  A row without a doc_id
    stays only if its group has no other.
    """
    prints, labels = _labelled_prints(documents, words, most)
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("_id"), F.col("version").alias("_version"))).alias("first")
    kept = prints.join(labels, "fingerprint").groupBy(group.alias("group")).agg(first).select("first._id", "first._version")
    rows = documents.select("*", F.xxhash64("text").alias("_text"))
    # the documents to keep grow with all documents, so they are never broadcast
    found = rows.join(kept.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_version")))
    copy = F.row_number().over(Window.partitionBy("_id", "_version").orderBy(F.lit(0)))
    return found.withColumn("_copy", copy).where("_copy = 1").select(documents.columns)
