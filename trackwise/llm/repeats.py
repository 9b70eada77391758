"""Passages that come more than once, found by seeds and taken out of texts.

Every passage of 35 words is found from a seed of eight words inside it: the one
with the smallest hash, which is the same one wherever the passage stands
(winnowing).  Documents are joined on their seeds.  From a shared seed, a match is
extended both ways as far as the texts agree, and counts if it reaches 35 words.

Texts mostly agree all around a seed, and one hash of the whole surroundings
settles that.  Only where surroundings differ, at the edges of repeated passages,
is the match extended word by word.
"""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.window import Window

from trackwise.sources.sinks import stored

PASSAGE = 35  # words
SEED = 8  # words
BUSY_KEYS = 1 << 16
_MIX = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, bits set at random
_BASE = 0xA0761D6478BD642F  # odd, so that it has an inverse modulo 2**64
_PLACE_BITS = 28  # a string has less than 2**28 words

# What is known of a seed's surroundings.
REPEATED = 1  # come elsewhere as a whole
MODEL = 2  # repeated, and the one copy that others are compared with
OPEN = 3  # come once as a whole, but the seed is shared


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse, kept for the longest text so far."""

    def __init__(self):
        self.forth = self.back = np.ones(1, np.uint64)

    def reach(self, count: int) -> _Powers:
        if len(self.forth) < count:
            count = max(count, 1 << 16)
            self.forth, self.back = _powers(_BASE, count), _powers(pow(_BASE, -1, 1 << 64), count)
        return self


_POWERS = _Powers()


def _mixed(hashes: np.ndarray, by: int) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_MIX[by])
    return hashes ^ (hashes >> np.uint64(29))


class Words:
    """The words of a text, and hashes of any run of them.

    Words end at ASCII white space.  A null text has none.
    """

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self._sums = {}

    def __len__(self) -> int:
        return len(self.words)

    def _summed(self, by: int) -> np.ndarray:
        if by not in self._sums:
            data = np.frombuffer(b" ".join(self.words), np.uint8)
            breaks = np.flatnonzero(data == 32)
            starts, ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])
            powers = _POWERS.reach(len(data) + 1)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data + np.uint64(1)) * powers.forth[: len(data)], out=sums[1:])
            hashes = (sums[ends] - sums[starts]) * powers.back[starts]
            for k in (0, 1):
                self._sums[k] = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(hashes, k) * powers.forth[: len(hashes)])])
        return self._sums[by]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, by: int) -> np.ndarray:
        """One of two independent hashes of the words from ``starts`` up to ``ends``."""
        sums = self._summed(by)
        return _mixed((sums[ends] - sums[starts]) * _POWERS.back[starts], by)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each ``width`` consecutive ones."""
    count = len(values) - width + 1
    filled = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    filled[: len(values)] = values
    blocks = filled.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def seeds_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each seed, hash of its surroundings, and the first and last passage that it stands for.

    Each passage has one seed, so the passages of all seeds together are those of the text.
    """
    if len(words) < PASSAGE:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    at = np.arange(len(words) - SEED + 1)
    hashes = words.hashes(at, at + SEED, 0)
    # of equal hashes the last counts: its place, counted backwards, fills the low bits
    places = np.uint64((1 << _PLACE_BITS) - 1) - at.astype(np.uint64)
    low = _smallest(hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places, PASSAGE - SEED + 1)
    chosen = (1 << _PLACE_BITS) - 1 - (low & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1])
    last = np.concatenate([first[1:] - 1, [len(chosen) - 1]])
    seeds = chosen[first]
    shape = ((seeds - first) * PASSAGE + last - first).astype(np.uint64)
    around = _mixed(words.hashes(first, last + PASSAGE, 1) + shape * np.uint64(_MIX[0]), 1)
    return hashes[seeds], around, first, last


_SEEDS = "doc_id long, version long, seed long, around long, first int, last int"


def _seeds(batches):
    for batch in batches:
        for k, text in enumerate(batch["text"]):
            seed, around, first, last = seeds_of(Words(text.as_py()))
            if not len(seed):
                continue
            whose = [pa.repeat(batch[name][k], len(seed)) for name in ("doc_id", "version")]
            columns = [*whose, pa.array(seed.view(np.int64)), pa.array(around.view(np.int64)), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "seed", "around", "first", "last"])


def _busy(rows: DataFrame, *key: str) -> DataFrame:
    """Keys that hold over 1/65536 of ``rows``, so fewer than 65536 of them.

    They are found in every 64th row.  Which keys are called busy only decides how
    their rows travel, never what is found.
    """
    some = rows.where(F.pmod(F.xxhash64("doc_id", "version", "first"), F.lit(64)) == 0)
    least = max(1, some.count() / BUSY_KEYS)
    return some.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "first")).alias("model")).where(F.col("n") > least)


def _with_outcome(seeds: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``first``, ``last`` and ``outcome`` of each shared seed.

    Rows of a seed meet in one task, unless the seed is busy: then only those with
    the same surroundings do.  Busy surroundings are known to be repeated at once.
    """
    place = F.struct("doc_id", "version", "first")
    around = F.broadcast(_busy(seeds, "seed", "around").select("seed", "around", "model"))
    busy = F.broadcast(_busy(seeds, "seed").select("seed", F.lit(True).alias("busy")))
    seeds = seeds.join(around, ["seed", "around"], "left").join(busy, "seed", "left")
    known = seeds.where("model is not null").withColumn("outcome", F.when(place == F.col("model"), MODEL).otherwise(REPEATED))
    rest = seeds.where("model is null").withColumn("meeting", F.when(F.col("busy"), F.xxhash64("seed", "around")).otherwise(F.col("seed")))
    meeting, same = Window.partitionBy("meeting"), Window.partitionBy("meeting", "seed", "around")
    rest = rest.withColumn("mixed", F.coalesce("busy", F.min("around").over(meeting) != F.max("around").over(meeting)))
    rest = rest.withColumn("copies", F.count("*").over(same)).withColumn("model", F.min(place).over(same))
    model = F.when(F.col("mixed") & (place == F.col("model")), MODEL).otherwise(REPEATED)
    rest = rest.withColumn("outcome", F.when(F.col("copies") > 1, model).when(F.col("mixed"), OPEN)).where("outcome is not null")
    columns = ["doc_id", "version", "first", "last", "outcome"]
    return known.select(columns).union(rest.select(columns))


_EXTENDED = (
    "doc_id long, version long, n_words long, n_kept long, kept_sha256 string, kept binary, "
    "passages array<struct<one:long,two:long,first:int,last:int>>"
)


def _covered(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``size`` words lie in one of the spans from ``first`` up to ``last``."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, last, -1)
    return np.cumsum(depth[:-1]) > 0


def _extend(batches):
    """Texts without the passages that are known to be repeated, and the passages still to be compared."""
    kind = pa.list_(pa.struct([("one", pa.int64()), ("two", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))
    for batch in batches:
        rows = []
        for text, marks in zip(batch["text"], batch["marks"]):
            words = Words(text.as_py())
            first, last, outcome = np.array([(m["first"], m["last"], m["outcome"]) for m in marks.as_py() or []], np.int64).reshape(-1, 3).T
            sure = outcome != OPEN
            gone = _covered(len(words), first[sure], last[sure] + PASSAGE)
            kept = b" ".join([w for w, g in zip(words.words, gone.tolist()) if not g])
            compared = outcome != REPEATED
            sizes = (last - first + 1)[compared]
            at = np.repeat(first[compared] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            asks = np.repeat(outcome[compared] == OPEN, sizes)
            left = np.concatenate([[0], np.cumsum(~gone)])
            passages = None
            if len(at):
                one, two = (words.hashes(at, at + PASSAGE, by).view(np.int64).tolist() for by in (0, 1))
                spans = zip(np.where(asks, left[at], -1).tolist(), np.where(asks, left[at + PASSAGE], -1).tolist())
                passages = [{"one": a, "two": b, "first": f, "last": l} for a, b, (f, l) in zip(one, two, spans)]
            undecided = bool(asks.any())
            rows.append((len(words), int(left[-1]), None if undecided else sha256(kept).hexdigest(), zlib.compress(kept, 1) if undecided else None, passages))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), kind]
        made = [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)]
        names = ["doc_id", "version", "n_words", "n_kept", "kept_sha256", "kept", "passages"]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], *made], names)


def _repeated_passages(passages: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``spans`` of the compared passages that come again."""
    busy = F.broadcast(_busy(passages, "one", "two").select("one", "two", F.lit(True).alias("busy")))
    passages = passages.join(busy, ["one", "two"], "left")
    rest = passages.where("busy is null").withColumn("copies", F.count("*").over(Window.partitionBy("one", "two"))).where("copies > 1")
    found = passages.where("busy").drop("busy").union(rest.drop("busy", "copies")).where("first >= 0")
    return found.groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


@F.arrow_udf(StructType().add("n_kept", LongType()).add("kept_sha256", StringType()))
def _without_spans(kept: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(kept, spans):
        words = zlib.decompress(text.as_py()).split()
        first, last = np.array([(s["first"], s["last"]) for s in found.as_py() or []], np.int64).reshape(-1, 2).T
        words = [w for w, gone in zip(words, _covered(len(words), first, last).tolist()) if not gone]
        rows.append({"n_kept": len(words), "kept_sha256": sha256(b" ".join(words)).hexdigest()})
    return pa.array(rows, pa.struct([("n_kept", pa.int64()), ("kept_sha256", pa.string())]))


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """What is left of each text once all passages that come more than once are gone.

    A passage is 35 consecutive words of one document.  Each word in a passage whose
    words also start anywhere else, in the same document or another, is removed, the
    first copy too.  The result has ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256``, the digest of the kept words joined by spaces.

    A null text has no words.  Rows given twice are copies of one another, and rows
    with the same doc_id but other texts are separate documents.  Each row has a row
    in the result.  Other columns aren't looked at.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    seeds = stored(texts.mapInArrow(_seeds, _SEEDS), "repeat_seeds")
    marks = _with_outcome(seeds).groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "last", "outcome")).alias("marks"))
    marks = marks.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    own = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    extended = stored(texts.join(marks, own, "left").select("doc_id", "version", "text", "marks").mapInArrow(_extend, _EXTENDED), "repeat_texts")
    passages = extended.select("doc_id", "version", F.explode("passages").alias("passage")).select("doc_id", "version", "passage.*")
    spans = _repeated_passages(passages).withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    settled = extended.where("kept is null").select("doc_id", "n_words", "n_kept", "kept_sha256")
    rest = extended.where("kept is not null").join(spans, own, "left")
    rest = rest.select("doc_id", "n_words", _without_spans("kept", "spans").alias("left")).select("doc_id", "n_words", "left.*")
    return settled.union(rest).select("doc_id", "n_words", F.expr("n_words - n_kept").alias("n_removed"), "kept_sha256")
