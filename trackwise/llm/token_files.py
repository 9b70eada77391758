"""Files of token ids that can be read from any place.

A file row is a shard: consecutive documents whose ids were compressed together.
Rows are stored as Parquet, written and committed by Spark.

========== ==============================================================
column     meaning
========== ==============================================================
part       first doc_id of the run of shards that one task wrote
before     ids of earlier shards of the part
n_ids      ids of the shard
doc_ids    doc_ids in order (signed 64-bit)
known      one byte for each document: 0 if its doc_id is null
sizes      ids of each document (unsigned 32-bit)
first      number of the first rule
rules      pairs of ids or rules (unsigned 32-bit)
lengths    ids that each rule stands for (unsigned 32-bit)
rounds     rules after each round of replacement
sequence   ids and rules, stored byte plane by byte plane (unsigned 32-bit)
========== ==============================================================

All numbers are little-endian.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trackwise.llm.byte_pairs import encoder
from trackwise.llm.grammar import Grammar, compress

SHARD_IDS = 1 << 18
SCHEMA = (
    "part long, before long, n_ids long, doc_ids binary, known binary, sizes binary, first long, "
    "rules binary, lengths binary, rounds array<int>, sequence binary"
)


def _shard(part, before, doc_ids, ids: list[np.ndarray], vocabulary_size: int) -> pa.RecordBatch:
    together = np.concatenate(ids)
    grammar = compress(together, vocabulary_size)
    row = {
        "part": part,
        "before": before,
        "n_ids": len(together),
        "doc_ids": np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        "known": bytes(d is not None for d in doc_ids),
        "sizes": np.array([len(i) for i in ids], "<u4").tobytes(),
        "first": grammar.first,
        "rules": grammar.rules.astype("<u4").tobytes(),
        "lengths": grammar.lengths.astype("<u4").tobytes(),
        "rounds": grammar.rounds,
        "sequence": grammar.sequence.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
    }
    kinds = {bytes: pa.binary(), list: pa.list_(pa.int32())}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(type(v), pa.int64())) for v in row.values()], list(row))


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 2) -> None:
    """Write the ids of all texts, each with ``end_id`` after it, in ascending doc_id order.

    ``vocabulary`` is a ``tokenizers`` file.  A null text counts as empty.  Rows
    without a doc_id come first; rows with the same doc_id are ordered by text.
    A shard holds whole documents, about 260,000 ids or one longer document.
    """

    def write(batches):
        coder = encoder(vocabulary)
        part, before, size, doc_ids, ids = None, 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = coder.encode(text.as_py() or "")
                found.append(end_id)
                part = (doc_id if doc_id is not None else -(1 << 63)) if part is None else part
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(found, np.uint32))
                size += len(found)
                if size >= SHARD_IDS:
                    yield _shard(part, before, doc_ids, ids, coder.size)
                    before, size, doc_ids, ids = before + size, 0, [], []
        if ids:
            yield _shard(part, before, doc_ids, ids, coder.size)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, SCHEMA).write.parquet(path)


def shards_with_starts(spark: SparkSession, path: str) -> DataFrame:
    """Shards of token files with ``start``: the ids of all documents before the shard.

    Only one row for each written part is put in order, and broadcast.
    """
    shards = spark.read.schema(SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return shards.join(F.broadcast(parts.select("part", earlier.alias("earlier"))), "part").withColumn("start", F.expr("earlier + before"))


def grammar_of(row: dict) -> Grammar:
    """The grammar stored in a shard's row."""
    planes = np.frombuffer(row["sequence"], np.uint8).reshape(4, -1)
    return Grammar(
        row["first"],
        np.ascontiguousarray(planes.T).view("<u4").ravel(),
        np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
        np.frombuffer(row["lengths"], "<u4").astype(np.int64),
        row["rounds"],
    )


def read_document_spans(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document in token files.

    ``start`` counts the ids of all documents before it.  The checksum is taken of
    the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                grammar = grammar_of(row)
                ids = grammar.expand(grammar.sequence).astype("<u4", copy=False)
                ends = np.cumsum(np.frombuffer(row["sizes"], "<u4").astype(np.int64))
                starts = np.concatenate([[0], ends[:-1]])
                doc_ids = pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=np.frombuffer(row["known"], np.uint8) == 0)
                sums = [crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return shards_with_starts(spark, path).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
