"""Near copies among vectors, by hashing that keeps close points together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.neighbours import in_blocks, linked_pairs, whole_blocks
from trackwise.operators.groups import components
from trackwise.sources.sinks import stored

TABLES = 32
PROJECTIONS = 14
WIDTH = 2.0
COMPARED_ROWS = 1024


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors scaled to length 1, one row each."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=0)  # keeps squares in range
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def buckets(vectors: DataFrame, dims: int, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH) -> DataFrame:
    """``bucket`` and ``id`` of each vector in each table.

    A table projects unit vectors on random Gaussian directions, shifts the
    results and cuts them into steps of ``width``; the steps together are the
    bucket.  With the standard settings two vectors of cosine 0.95 share a bucket
    of some table with a probability of 0.99, closer ones more surely.
    """
    random = np.random.default_rng(7)
    directions = random.standard_normal((dims, tables * projections))
    shifts = random.uniform(0, width, tables * projections)
    factors = random.integers(1, 1 << 62, (tables, projections), dtype=np.int64) | 1

    def place(batches):
        for batch in batches:
            steps = np.floor((_matrix(batch["vector"]) @ directions + shifts) / width).astype(np.int64)
            keys = (steps.reshape(-1, tables, projections) * factors).sum(2) + np.arange(tables) * factors[0, 0]
            yield pa.RecordBatch.from_pydict({"bucket": keys.ravel(), "id": np.repeat(batch["id"].to_numpy(), tables)})

    return vectors.select("id", "vector").mapInArrow(place, "bucket long, id long")


def count_links(groups: DataFrame, least: float) -> DataFrame:
    """``id`` and how many other vectors of its ``bucket`` are linked with it.

    ``copies`` says how many equal vectors a row stands for.
    """

    def count(batches):
        for table, cuts in whole_blocks(batches):
            rows, copies, side = _matrix(table["vector"]), table["copies"].to_numpy(), table["side"].fill_null(-1).to_numpy()
            links = np.zeros(len(rows), np.int64)
            for a, b in zip(cuts, cuts[1:]):
                near = rows[a:b] @ rows[a:b].T >= least
                near &= (side[a:b, None] < 0) | (side[a:b, None] != side[None, a:b])
                np.fill_diagonal(near, False)
                links[a:b] = near @ copies[a:b]
            yield pa.RecordBatch.from_pydict({"id": table["id"].to_numpy(), "links": links})

    blocks = in_blocks(groups, COMPARED_ROWS)
    return blocks.mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def linked_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors whose cosine is at least ``least`` are linked.  Candidates come from
    shared buckets and are checked by their exact cosine; within a group of
    connected vectors all are then compared, so that ``n_links`` misses none.
    Equal vectors are compared once.  Vectors that are null, empty or zero, or hold
    null or non-finite components, are linked with nothing.  A vector shorter than
    the longest counts as padded with zeros.  Rows without a vec_id get no links.
    """
    good = (
        F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.col("vec_id").isNotNull()
    )
    rows = embeddings.select("vec_id", F.when(good, F.col("embedding").cast("array<double>")).alias("vector"))
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    vector = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("vector")))
    rows = rows.withColumn("vector", F.when(F.col("vector").isNotNull(), vector))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector"), F.hash("vector"))))
    distinct = rows.where("vector is not null").groupBy("key")
    classes = stored(distinct.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")

    def close(table: pa.Table):
        unit = _matrix(table["vector"]) if len(table) else np.zeros((0, dims))
        return lambda i, j: np.einsum("ij,ij->i", unit[i], unit[j]) >= least

    placed = buckets(classes, dims)
    shared = placed.join(placed.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket")
    known = components(linked_pairs(in_blocks(shared.join(classes.select("id", "vector"), "id")), close))
    known = stored(known, "vector_groups")
    grouped = known.join(classes, "id").select(F.col("component_id").alias("bucket"), "id", "copies", "vector")
    labels = (
        classes.select("key", "id", "copies")
        .join(known, "id", "left")
        .join(count_links(grouped, least), "id", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return rows.select("vec_id", "key").join(labels, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
