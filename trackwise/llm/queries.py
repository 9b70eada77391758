"""The operators of this package on stored tables, with their standard settings.

Each function takes a session and the folder that holds the tables.  Vocabulary
files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.labelled import fold
from trackwise.llm.packing import pack_documents
from trackwise.llm.pieces import digest_pieces
from trackwise.llm.quality import learn_quality
from trackwise.llm.repeats import without_repeated_passages
from trackwise.llm.sharding import place_on_shards
from trackwise.llm.simhash import near_copies
from trackwise.llm.token_files import read_document_spans, write_token_files
from trackwise.llm.toxicity import learn_toxicity
from trackwise.llm.vectors import linked_vectors
from trackwise.session import run_folder


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    coded = digest_pieces(F.col("text"), vocabulary("piece_bpe_32k.model"))
    return table(spark, folder, "documents").select("doc_id", coded.alias("pieces")).select("doc_id", "pieces.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 ids."""
    return pack_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors whose cosine is 0.95 or more."""
    return linked_vectors(table(spark, folder, "embeddings"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    return near_copies(table(spark, folder, "documents"))


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 256."""
    return place_on_shards(spark, table(spark, folder, "documents"))


def token_file_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to token files, and list the documents read back from them."""
    path = run_folder(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return read_document_spans(spark, path)


def _scored(documents: DataFrame, held_out, score) -> DataFrame:
    scores = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labels."""
    documents, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    model = learn_quality(documents, table(spark, folder, "labels"), ~held_out)
    return _scored(documents, held_out, model.score(F.col("text")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    documents, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = learn_toxicity(documents, table(spark, folder, "labels"), ~held_out)
    return _scored(documents, held_out, model.score(F.col("text")))


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that come more than once."""
    return without_repeated_passages(table(spark, folder, "documents"))
