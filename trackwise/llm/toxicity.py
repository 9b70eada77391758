"""Toxic passages of texts, found as segments of high total log-odds.

Words that come significantly more often in toxic documents form a lexicon with
log-odds under a Dirichlet prior.  All other words share one slightly negative
value.  A linear scan finds the segments with the highest totals, and the law of
extreme values says how surprising these totals are, alone and together, in a clean
text of that length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain
from math import ceil, exp, expm1, lgamma, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from trackwise.llm.labelled import labelled_texts
from trackwise.sources.sinks import stored

WORD = re.compile(r"\w+")
STEM = 4  # letters that related words are taken to share
PRIOR_WEIGHT = 10_000.0
# In large corpora even "the" differs significantly, by the texts' topics and languages.
LEAST_ODDS = 1.0
ENOUGH_SETTINGS = 32  # kept for each word at first; where a lexicon needs more, words are counted again
_HELD_WORDS = 600_000


def segments(hits: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal segments as ``(first place, last place, total)``, in linear time.

    ``hits`` has places and their positive values; every place between has the
    negative value ``gap``.  A maximal segment can't gain by growing or shrinking,
    nor by joining its neighbours.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before it, total after it, earlier lower one
    total, next_place = 0.0, 0
    for place, value in hits:
        before = total + gap * (place - next_place)
        total, next_place = before + value, place + 1
        first, after = place, total
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                found.append((first, place, before, after, k))
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
    return [(first, last, after - before) for first, last, before, after, _ in found]


def joint_chance(totals: list[float], words: int) -> float:
    """How likely a clean text of ``words`` words holds segments as high as ``totals``.

    Each total is taken relative to the one expected in such a text.  The sum of the
    r highest has a known tail, ``exp(-x) * x^(r-1) / (r! (r-1)!)``.  The most
    surprising r counts, at the price of a factor of two for each further segment.
    """
    high = sorted((t - log(words) for t in totals), reverse=True)
    least, x = -expm1(-exp(-high[0])), high[0]
    for r, more in enumerate(high[1:], 2):
        if more <= 0:
            break
        x += more
        least = min(least, exp((r - 1) * log(2 * x) - x - lgamma(r + 1) - lgamma(r)))
    return least


@dataclass
class ToxicityModel:
    """``words`` and ``stems`` with their log-odds, the value of all other words, and the share of toxic documents."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    other: float = -0.01
    share: float = 0.0

    def passages_of(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """A text's score, and its significant passages: first and last word, and chance in a clean text."""
        places = WORD.findall(text.lower())
        words, stems = self.words, self.stems
        hits = [(k, v) for k, w in enumerate(places) if (v := words.get(w) or stems.get(w[:STEM]))]
        if not hits:
            return 0.0, []
        spans = segments(hits, self.other)
        found = [(a, b, -expm1(-len(places) * exp(-total))) for a, b, total in spans]
        odds = self.share / (1 - self.share)
        chance = joint_chance([total for *_, total in spans], len(places))
        return odds / (odds + chance), [x for x in found if x[2] <= odds]

    def score(self, text: Column) -> Column:
        """How likely a text is toxic, from 0 to 1; a null text counts as empty."""

        @F.arrow_udf(DoubleType())
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array([self.passages_of(t.as_py() or "")[0] for t in texts], pa.float64())

        return scores(text)

    def passages(self, text: Column) -> Column:
        """Significant passages of a text: ``first`` and ``last`` word (from 0) and ``chance``."""
        kind = StructType([StructField("first", LongType()), StructField("last", LongType()), StructField("chance", DoubleType())])

        @F.arrow_udf(ArrayType(kind))
        def found(texts: pa.Array) -> pa.Array:
            rows = [[dict(zip(("first", "last", "chance"), p)) for p in self.passages_of(t.as_py() or "")[1]] for t in texts]
            return pa.array(rows, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("chance", pa.float64())])))

        return found(text)


def without_copies(documents: DataFrame, labels: DataFrame, label: str, learn: Column) -> DataFrame:
    """``labels`` of one document of each text and label."""
    digests = documents.select("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("text"))
    return labelled_texts(digests, labels, label, learn).groupBy("text", "label").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.col("label").alias(label))


def word_counts(texts: DataFrame, enough: int = ENOUGH_SETTINGS) -> DataFrame:
    """``word``, ``toxic``, ``clean`` and ``settings``: how many toxic and clean texts use a word, and after how many words toxic ones do (exact up to ``enough``).

    Near copies of one toxic document repeat its settings, so their rare words can be
    told from a habit of toxic writing.  Stems start with a caret, and count once for
    each of their words in a text.  Rows of one doc_id must follow each other.
    """

    def count(batches):
        settings, kept, toxic, clean = set(), Counter(), Counter(), Counter()
        last, seen = None, set()

        def flush():
            rows = [(w, s, 0, 0) for w, s in settings] + [(w, None, n, 0) for w, n in toxic.items()] + [(w, None, 0, n) for w, n in clean.items()]
            for held in (settings, kept, toxic, clean):
                held.clear()
            if rows:
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["word", "setting", "toxic", "clean"])

        for batch in batches:
            for doc_id, text, label in zip(batch["doc_id"].to_pylist(), batch["text"], batch["label"].to_pylist()):
                text = text.as_py() or ""
                if doc_id != last:
                    last, seen = doc_id, set()
                if (hash(text), label) in seen:  # a repeated row
                    continue
                seen.add((hash(text), label))
                words = WORD.findall(text.lower())
                used, counts = set(words), toxic if label else clean
                counts.update(used)
                counts.update(["^" + w[:STEM] for w in used])
                if label:
                    before = [0, *(crc32(w.encode()) for w in words)]
                    for setting in chain(zip(words, before), zip(["^" + w[:STEM] for w in words], before)):
                        if kept[setting[0]] < enough and setting not in settings:
                            settings.add(setting)
                            kept[setting[0]] += 1
                if len(settings) + len(toxic) + len(clean) > _HELD_WORDS:
                    yield from flush()
        yield from flush()

    rows = texts.select("doc_id", "text", "label").mapInArrow(count, "word string, setting long, toxic long, clean long")
    sums = [F.sum(c).alias(c) for c in ("toxic", "clean")]
    return rows.groupBy("word", "setting").agg(*sums).groupBy("word").agg(*sums, F.count("setting").alias("settings"))


def least_surprise(uses: dict[int, int], base: float) -> float:
    """The surprise that chance gives less than one word in twenty vocabularies.

    ``uses`` says how many words are used by how many texts.  Words too rare to be
    that surprising, even if all their texts are toxic, aren't counted.
    """
    words = sum(uses.values())
    for n in sorted(uses):
        if n * -log(base) >= log(20 * words) or words == uses[n]:
            break
        words -= uses[n]
    return log(20 * words)


def learn_toxicity(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic") -> ToxicityModel:
    """Learn from the documents that ``labels`` marks and ``learn``, a condition on doc_id, allows.

    A word enters the lexicon if chance explains its use in toxic documents less
    than once in twenty vocabularies of this size, and if its log-odds are over
    ``LEAST_ODDS``.  Both are measured against the share of toxic documents, so toxic
    words may also come in clean texts.  Copies of a text count once.  If a label is
    missing, nothing can be learned and every score is 0.
    """
    single = without_copies(documents, labels, label, learn)
    texts = labelled_texts(documents, single, label, learn)
    counts = stored(word_counts(texts), "word_counts")
    plain = F.when(~F.startswith("word", F.lit("^")), True)
    total = counts.agg(
        F.sum(F.when(plain, F.col("toxic"))).alias("toxic"), F.sum(F.when(plain, F.col("clean"))).alias("clean")
    ).first()
    kinds = {r["label"]: r["n"] for r in labels.where(learn).groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n")).collect()}
    if not total["toxic"] or not total["clean"]:
        return ToxicityModel()
    base = total["toxic"] / (total["toxic"] + total["clean"])
    n, t = F.col("toxic") + F.col("clean"), F.col("toxic")
    surprise = t * F.log(t / n / base) + F.when(n > t, (n - t) * F.log((n - t) / n / (1 - base))).otherwise(0.0)
    uses = {r["n"]: r["count"] for r in counts.groupBy(F.least(n, F.lit(1000)).alias("n")).count().collect()}
    least = least_surprise(uses, base)
    needed = ceil(least / -log(base))  # so many toxic texts and no clean one are that surprising
    if needed > ENOUGH_SETTINGS:
        counts = stored(word_counts(texts, needed), "word_counts")
    prior = PRIOR_WEIGHT * n / (total["toxic"] + total["clean"])
    odds = F.log((t + prior) / (total["toxic"] + PRIOR_WEIGHT)) - F.log((F.col("clean") + prior) / (total["clean"] + PRIOR_WEIGHT))
    lexicon = counts.where((t > 0) & (odds > LEAST_ODDS) & (surprise > least) & (F.col("settings") >= needed))
    rows = lexicon.select("word", "toxic", "clean", odds.alias("odds")).collect()  # significant words only
    words = [r for r in rows if not r["word"].startswith("^")]
    seen = sum(r["toxic"] for r in words) / total["toxic"], sum(r["clean"] for r in words) / total["clean"]
    return ToxicityModel(
        {r["word"]: r["odds"] for r in words},
        {r["word"][1:]: r["odds"] for r in rows if r["word"].startswith("^")},
        min(log(1 - min(seen[0], 0.5)) - log(1 - min(seen[1], 0.5)), -0.001),
        kinds.get(1, 0) / max(kinds.get(0, 0) + kinds.get(1, 0), 1),
    )
