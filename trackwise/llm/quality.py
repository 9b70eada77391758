"""Quality of texts by a linear model over byte n-grams.

Naive Bayes support vectors: each n-gram's presence is scaled by the logarithm of
how much more often it comes in good documents than in bad ones, then a linear
hinge-loss model is fitted on these features by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from trackwise.llm.labelled import labelled_texts
from trackwise.sources.sinks import stored

BINS = 1 << 18
SAMPLE = 8000
SAMPLE_GRAMS = 1 << 26  # in all sampled documents together, 256 MB
_SPREAD = np.uint32(0x9E3779B1)
_TEXT_SLICE = 1 << 20


def grams_of(text: str) -> np.ndarray:
    """Numbers below ``BINS`` of the one to three byte n-grams that a text holds."""
    data = np.frombuffer(text.encode(), np.uint8)
    held = np.zeros(BINS, bool)
    for at in range(0, len(data), _TEXT_SLICE):
        one = data[at : at + _TEXT_SLICE + 2].astype(np.uint32)
        two = (one[:-1] << np.uint32(8)) + one[1:] + np.uint32(1 << 8)
        three = (two[:-1] << np.uint32(8)) + one[2:] + np.uint32(1 << 16)
        for grams in (one, two, three):
            held[(grams * _SPREAD) >> np.uint32(14)] = True
    return np.flatnonzero(held)


def gram_counts(texts: DataFrame) -> DataFrame:
    """``bin`` and in how many documents of label 0 and 1 (``n0``, ``n1``) it comes."""

    def count(batches):
        counts = np.zeros((2, BINS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                counts[label, grams_of(text.as_py() or "")] += 1
        bins = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_pydict({"bin": bins, "n0": counts[0, bins], "n1": counts[1, bins]})

    parts = texts.select("text", "label").mapInArrow(count, "bin long, n0 long, n1 long")
    return parts.groupBy("bin").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float = 10.0, rounds: int = 15) -> np.ndarray:
    """Weights of the bins and, last, a constant, by dual coordinate descent.

    Each row's features have length 1, so that long texts don't outweigh short ones.
    """
    random = np.random.default_rng(11)
    weights, dual = np.zeros(len(scale) + 1), np.zeros(len(rows))
    features = [(scale[r] / max(np.sqrt((scale[r] ** 2).sum()), 1e-12)).astype(np.float32) for r in rows]
    squares = np.array([(f * f).sum() + 1 for f in features])
    for _ in range(rounds):
        moved = 0.0
        for k in random.permutation(len(rows)):
            slope = signs[k] * (weights[rows[k]] @ features[k] + weights[-1]) - 1
            new = min(max(dual[k] - slope / squares[k], 0.0), cost)
            if change := (new - dual[k]) * signs[k]:
                weights[rows[k]] += change * features[k]
                weights[-1] += change
                moved = max(moved, abs(change))
            dual[k] = new
        if moved < 1e-3:
            break
    return weights


@dataclass
class QualityModel:
    """``scale`` and ``weights`` of each bin; ``steepness`` turns margins into scores."""

    scale: np.ndarray
    weights: np.ndarray
    steepness: float = 3.0

    def score_of(self, text: str) -> float:
        bins = grams_of(text)
        scale = self.scale[bins]
        margin = (self.weights[bins] @ scale) / max(np.sqrt((scale * scale).sum()), 1e-12) + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(self.steepness * margin, -500, 500))))

    def score(self, text: Column) -> Column:
        """How likely label 1 is, from 0 to 1; a null text counts as empty."""

        @F.arrow_udf(DoubleType())
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array([self.score_of(t.as_py() or "") for t in texts], pa.float64())

        return scores(text)


def learn_quality(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Learn from the documents that ``labels`` marks and ``learn``, a condition on doc_id, allows.

    Log-count ratios come from all of them.  The hinge-loss model is fitted on at
    most ``sample`` documents, chosen by the hash of their id, and on fewer if their
    n-grams would be more than ``SAMPLE_GRAMS``.  A doc_id given twice is one document there.  If a label is missing, nothing can be learned and every
    score is 0.5.
    """
    texts = labelled_texts(documents, labels, label, learn)
    counts = np.zeros((2, BINS))
    for row in gram_counts(texts).toLocalIterator():  # at most BINS rows
        counts[:, row["bin"]] = row["n0"], row["n1"]
    if not counts.any(1).all():
        return QualityModel(np.zeros(BINS), np.zeros(BINS + 1))
    shares = (counts + 1) / (counts + 1).sum(1, keepdims=True)
    scale = np.log(shares[1] / shares[0])

    known = labels.where(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def grams(batches):
        for batch in batches:
            rows = [grams_of(t.as_py() or "").astype("<u4").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"].cast(pa.int32()), pa.array(rows, pa.binary())], ["doc_id", "label", "bins"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    fitted = texts.mapInArrow(grams, "doc_id long, label int, bins binary").groupBy("doc_id").agg(F.min(F.struct("label", "bins")).alias("row"))
    fitted = stored(fitted, "quality_sample")
    sizes = fitted.select("doc_id", (F.octet_length("row.bins") / 4).alias("size"))  # at most one row for each sampled document
    before = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitting = sizes.select("doc_id", before.alias("before")).where(F.col("before") <= SAMPLE_GRAMS).select("doc_id")
    rows = fitted.join(F.broadcast(fitting), "doc_id").select("row.*").collect()  # bounded by SAMPLE and SAMPLE_GRAMS
    rows.sort(key=lambda r: (r["label"], bytes(r["bins"])))
    signs = np.array([2 * r["label"] - 1 for r in rows])
    return QualityModel(scale, fit_hinge([np.frombuffer(r["bins"], "<u4") for r in rows], signs, scale))
