"""A hash tree over a dataset, with a proof for each document.

Documents are the leaves of one tree for each source, and the sources' roots are
the leaves of a last tree.  A node is the digest of up to three consecutive nodes
below it.  Whoever knows only the root can check a received document with its
proof: the digests beside it on the way up.

Trees are rolled up with structs.  A leaf's rank in base three says where it hangs,
so grouping one digit away after another nests each node's children inside it.
Blocks of 729 leaves are built this way.  Their roots are leaves of the next such
blocks, which are that much fewer.  Opening a block's struct from the top hands
every leaf the digests that it passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trackwise.sources.sinks import stored

FAN = 3
LEVELS = 6
BLOCK = FAN**LEVELS
_DIGITS = [f"digit{level}" for level in range(LEVELS)]


def _digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(text: Column) -> Column:
    """Digest of a document: its fields with their lengths in bytes, ``-`` for a null."""
    fields = [F.col(name).cast("string") for name in ("doc_id", "source", "lang", "n_chars")] + [text]
    return _digest(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields])


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``rank`` in their ``tree``, from 0, and the tree's ``size``.

    Rows are put in order in ranges, and each range counts its rows of a tree, so a
    tree that holds most rows is still numbered by many tasks.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "manifest_order")
    ordered = ordered.withColumn("range", F.shiftright("row", 33))
    counts = ordered.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("range")) - F.col("rows")
    counts = counts.select("tree", "range", "first", earlier.alias("earlier"), F.sum("rows").over(tree).alias("size"))
    return ordered.join(counts, ["tree", "range"]).withColumn("rank", F.expr("earlier + row - first")).drop("row", "range", "first", "earlier")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree``, ``size``, ``block`` and the block's nested ``node``.

    A level exists only while the tree has several nodes below it.
    """
    digits = [F.expr(f"rank div {FAN**level} % {FAN}").alias(name) for level, name in enumerate(_DIGITS)]
    rows = nodes.select("tree", "size", F.expr(f"rank div {BLOCK}").alias("block"), *digits, F.struct("hash", "item").alias("node"))
    rows = rows.repartition("tree", "block")  # serves all groupings below
    for level, digit in enumerate(_DIGITS):
        run = F.array_sort(F.collect_list(F.struct(digit, "node")))
        rows = rows.groupBy("tree", "size", "block", *_DIGITS[level + 1 :]).agg(run.alias("run"))
        below = F.transform("run", lambda child: child["node"])
        joined = _digest(F.array_join(F.transform(below, lambda node: node["hash"]), ""))
        top = F.when(F.col("size") > FAN**level, joined).otherwise(below[0]["hash"])
        rows = rows.withColumn("node", F.struct(top.alias("hash"), below.alias("children"))).drop("run")
    return rows


def _opened(node: Column, level: int, path: Column) -> Column:
    """The leaves below ``node`` as an array, each with its path: the digests before and after it, level by level."""
    if not level:
        return F.array(F.struct(node["item"].alias("item"), path.alias("path")))
    hashes = F.transform(node["children"], lambda child: child["hash"])

    def open_child(child: Column, place: Column) -> Column:
        before = F.array_join(F.slice(hashes, F.lit(1), place), "")
        after = F.array_join(F.slice(hashes, place + 2, F.lit(FAN)), "")
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        return _opened(child, level - 1, F.when(F.col("size") > FAN ** (level - 1), F.concat(step, path)).otherwise(path))

    return F.flatten(F.transform(node["children"], open_child))


def _with_paths(nodes: DataFrame, forest: bool) -> DataFrame:
    """``item``, ``path``, ``subroot`` and ``root`` of ``nodes`` (``tree``, ``size``, ``rank``, ``hash``, ``item``).

    In a forest, the trees' roots are the leaves of one more tree.  Every join here is on
    blocks, of which a tree's last has one row.
    """
    blocks = stored(_blocks(nodes), "manifest_blocks")
    path = F.array().cast("array<struct<before:string,after:string>>")
    if not blocks.where(F.col("size") > BLOCK).isEmpty():
        above = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "node.hash")
        above = _with_paths(above.withColumn("item", F.struct("tree", F.col("rank").alias("block"))), forest)
        blocks = blocks.join(above.select("item.*", "path", "subroot", "root"), ["tree", "block"])
        path = F.col("path")
    elif forest:
        roots = blocks.select(F.lit(0).alias("tree"), F.col("node.hash").alias("hash"), F.col("tree").alias("item"))
        above = _with_paths(_numbered(roots, "item"), False).select(F.col("item").alias("tree"), "path", "root")
        blocks = blocks.join(above, "tree").withColumn("subroot", F.col("node.hash"))
        path = F.col("path")
    else:
        blocks = blocks.withColumn("subroot", F.col("node.hash")).withColumn("root", F.col("node.hash"))
    return blocks.select("subroot", "root", F.explode(_opened(F.col("node"), LEVELS, path)).alias("leaf")).select("leaf.*", "subroot", "root")


def audited_manifest(documents: DataFrame) -> DataFrame:
    """Every document's digests and proof, and whether the text received for it passes.

    ``documents`` has ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and
    ``received_text``.  The result has ``doc_id``, ``leaf``, ``subroot`` (of its source),
    ``root``, ``proof_sha256`` (digest of the proof), ``folded_root`` (the root that the
    received text leads to) and ``verified``.

    Leaves follow ascending doc_id, null first; rows with the same one follow their
    digests.  Sources ascend by their bytes, null first.  A null text differs from
    an empty one.  Every row is a leaf, repeated ones too.  Other columns aren't
    looked at, and no rows give none.
    """
    leaves = documents.select(
        F.struct("source").alias("tree"),  # not null, even if the source is
        "doc_id",
        leaf_digest(F.col("text")).alias("hash"),
        leaf_digest(F.col("received_text")).alias("received"),
    )
    nodes = _numbered(leaves, "doc_id", "hash", "received")
    nodes = nodes.select("tree", "size", "rank", "hash", F.struct("doc_id", F.col("hash").alias("leaf"), "received").alias("item"))
    proof = F.flatten(F.transform("path", lambda step: F.array(step["before"], step["after"])))
    folded = F.aggregate("path", F.col("item.received"), lambda below, step: _digest(step["before"], below, step["after"]))
    found = _with_paths(nodes, True).select(
        "item.doc_id", "item.leaf", "subroot", "root", _digest(F.array_join(proof, "")).alias("proof_sha256"), folded.alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
