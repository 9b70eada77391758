"""Packing of tokenized documents into as few sequences of a fixed length as possible.

What counts is how many pieces there are of each length, which is a small table
however many documents there are.  Patterns of lengths that fill a sequence are
found on that table; the pieces then take their places on the executors.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from trackwise.llm.byte_pairs import encoder
from trackwise.sources.sinks import stored

ROUNDS = 300
STEP = 0.05
EAGERNESS = 1.0
_RANK_BITS = 44

Pattern = tuple[tuple[int, int], ...]  # lengths and how often each comes in one sequence


def _best_values(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: the best value for each room, and a length to take there (or -1)."""
    best, take = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        found = best[room - sizes[:fits]] + values[:fits]
        k = int(found.argmax())
        if found[k] > best[room - 1]:
            best[room], take[room] = found[k], k
        else:
            best[room] = best[room - 1]
    return best, take


def _fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> dict[Pattern, float]:
    """Patterns and how often to use each, by multiplicative weights on the configuration linear program.

    A length's weight falls as patterns cover it.  Each round prices all lengths by
    their weights, and takes the most valuable patterns through different lengths.
    """
    covered, used = np.zeros(len(sizes)), Counter()
    volume = demand * sizes
    for _ in range(ROUNDS):
        if (covered * volume).sum() >= volume.sum():
            break
        values = sizes * np.exp(EAGERNESS * (covered.min() - covered))
        best, take = _best_values(sizes, values, capacity)
        for k in np.argsort(-(values + best[capacity - sizes]), kind="stable")[:48]:
            pattern, room = Counter([int(k)]), capacity - int(sizes[k])
            while room > 0:
                if take[room] < 0:
                    room -= 1
                    continue
                pattern[int(take[room])] += 1
                room -= int(sizes[take[room]])
            times = STEP * min(demand[i] / n for i, n in pattern.items())
            for i, n in pattern.items():
                covered[i] += times * n / demand[i]
            used[tuple(sorted(pattern.items()))] += times
    return used


def _fullest(sizes: list[int], left: list[int], room: int) -> Counter:
    """Of the pieces left, those that fill ``room`` best, larger ones first."""
    reach, seen = 1, []
    limit = (1 << (room + 1)) - 1
    for k in range(len(sizes) - 1, -1, -1):
        if sizes[k] > room or not left[k]:
            continue
        seen.append((k, reach))
        for _ in range(min(left[k], room // sizes[k])):
            wider = (reach | (reach << sizes[k])) & limit
            if wider == reach:
                break
            reach = wider
        if reach >> room:
            break
    at, chosen = reach.bit_length() - 1, Counter()
    for k, before in reversed(seen):
        while not (before >> at) & 1:
            chosen[k] += 1
            at -= sizes[k]
    return chosen


def patterns(lengths: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns of lengths, and how many sequences follow each, that place every piece once.

    The linear program's solution is rounded down.  What is left over is a few
    pieces for each pattern; sequences are filled from it one pattern at a time,
    around the largest piece.
    """
    sizes = np.array(sorted(lengths), np.int64)
    demand = np.array([lengths[s] for s in sizes.tolist()], np.int64)
    if not len(sizes):
        return []
    left, chosen, known = demand.tolist(), [], sizes.tolist()

    def use(pattern, times):
        for i, n in pattern:
            left[i] -= n * times
        chosen.append((tuple((known[i], n) for i, n in pattern), times))

    for pattern, times in sorted(_fractional_patterns(sizes, demand, capacity).items(), key=lambda x: (-x[1], x[0])):
        if (times := min([int(times), *(left[i] // n for i, n in pattern)])) > 0:
            use(pattern, times)
    for k in range(len(known) - 1, -1, -1):
        while left[k]:
            left[k] -= 1
            pattern = _fullest(known, left, capacity - known[k]) + Counter([k])
            left[k] += 1
            use(tuple(sorted(pattern.items())), min(left[i] // n for i, n in pattern.items()))
    return chosen


def cut_documents(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids_crc32``.

    Only longer documents are cut; then the first piece may be shorter than the
    others.  ``rank`` counts equal lengths within a ``task``.
    """

    def cut(batches):
        coder, seen = encoder(vocabulary), Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = coder.encode(text.as_py() or "")
                ids.append(end_id)
                data, first = memoryview(ids.tobytes()), len(ids) % capacity or capacity
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    length = stop - start
                    rows.append((doc_id, piece, start, length, crc32(data[4 * start : 4 * stop]), task, seen[length]))
                    seen[length] += 1
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64(), pa.int32()] + [pa.int64()] * 5
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def _places(chosen: list[tuple[Pattern, int]]):
    """A function from a length and a piece's number within it to its sequence and offset there."""
    taken, rows, sequence = Counter(), [], 0
    for pattern, times in chosen:
        offset = 0
        for length, copies in pattern:
            rows.append(((length << _RANK_BITS) + taken[length], sequence, copies, offset))
            taken[length] += copies * times
            offset += length * copies
        sequence += times
    firsts, sequences, copies, offsets = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    @F.arrow_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        sizes = length.to_numpy()
        keys = (sizes << _RANK_BITS) + number.to_numpy()
        at = np.searchsorted(firsts, keys, "right") - 1
        within, copy = np.divmod(keys - firsts[at], copies[at])
        return pa.StructArray.from_arrays([pa.array(sequences[at] + within), pa.array(offsets[at] + copy * sizes)], ["sequence_id", "offset"])

    return place


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` ids.

    Returns a row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place there; sequences have no gaps).  ``vocabulary`` is a
    ``tokenizers`` file.  A null text counts as empty and has the end id only;
    repeated and null doc_ids are packed like others.
    """
    pieces = stored(cut_documents(documents, vocabulary, capacity, end_id), "pieces")
    counts = pieces.groupBy("task", "length").count()
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``capacity`` rows
    place = _places(patterns(lengths, capacity))
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    numbered = pieces.join(counts.select("task", "length", earlier.alias("earlier")), ["task", "length"])
    placed = numbered.withColumn("place", place("length", F.col("earlier") + F.col("rank")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
