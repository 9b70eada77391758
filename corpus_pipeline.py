"""From raw documents to packed training sequences, in four stages.

Each stage takes a session, the documents that its predecessor kept and the folder
with the other tables.  All but the last return documents with their own columns.
A null text counts as empty, rows given twice are judged alike, and no documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.labelled import fold
from trackwise.llm.packing import pack_documents
from trackwise.llm.quality import learn_quality
from trackwise.llm.queries import table, vocabulary
from trackwise.llm.simhash import without_near_copies
from trackwise.llm.toxicity import learn_toxicity
from trackwise.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.

    Without labels of both kinds nothing is rejected; empty texts never are.
    """
    model = learn_toxicity(docs, table(spark, sf_dir, "labels"), fold(F.col("doc_id"), 5) != 0)
    return docs.where(model.score(F.col("text")) < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject.

    Without labels of both kinds nothing is rejected.
    """
    model = learn_quality(docs, table(spark, sf_dir, "labels"), fold(F.col("doc_id"), 3) != 1)
    return docs.where(model.score(F.col("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Exactly one row of a group stays, also if rows are given twice or lack a doc_id.
    """
    return without_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in training sequences of 1024 ids.

    Every row is packed, repeated and empty ones too.
    """
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("quality", keep_good), ("near copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result is stored and read again."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
