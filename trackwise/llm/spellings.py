"""Words that differ in one character, grouped under their most frequent spelling.

If two words are one error apart, one half of the first stands unchanged at the
same end of the second.  So words meet in buckets by their halves, and a suffix
index over a bucket's words extends each match of a half over the other half,
allowing one error.  Words are indexed forwards for errors in the first half, and
backwards for errors in the second.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.neighbours import in_blocks, whole_blocks
from trackwise.llm.suffix_index import SuffixIndex
from trackwise.sources.sinks import stored

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 5
BLOCK_WORDS = 1 << 17
HELD_WORDS = 1 << 18  # counted before they are passed on


def word_counts(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word`` and ``n``: how often each run of letters comes in all texts, with A-Z in lower case.

    A null text has none.
    """
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(runs.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts = Counter()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` (``word``, ``n``) that are one error apart.

    Both orders of each pair are given.  Words have two characters or more.
    """
    size = F.char_length("word")
    half = F.explode(
        F.array_distinct(
            F.array(
                *[F.struct(F.lit(True).alias("backwards"), F.floor((size + k) / 2).alias("exact")) for k in (-1, 0, 1)],
                *[F.struct(F.lit(False).alias("backwards"), F.floor((size + k) / 2).alias("exact")) for k in (0, 1, 2)],
            )
        )
    )
    rows = words.select("word", "n", size.alias("size"), half.alias("half")).select("word", "n", "size", "half.*")
    part = F.when(F.col("backwards"), F.substr("word", F.lit(1), F.col("exact"))).otherwise(F.expr("right(word, exact)"))
    asks = F.col("exact") == F.when(F.col("backwards"), F.floor(F.col("size") / 2)).otherwise(F.floor((F.col("size") + 1) / 2))
    rows = rows.select(F.xxhash64("backwards", part).alias("bucket"), F.col("word").alias("id"), "n", "backwards", F.when(asks, F.col("exact")).alias("exact"))

    def search(batches):
        for table, _ in whole_blocks(batches):
            for backwards in (False, True):
                chosen = table.filter(pa.array(table["backwards"].to_numpy() == backwards))
                counts = dict(zip(chosen["id"].to_pylist(), chosen["n"].to_pylist()))
                if len(counts) < 2:
                    continue
                words = list(counts)
                place = dict(zip(words, range(len(words))))
                asked = sorted({(place[w], e) for w, e in zip(chosen["id"].to_pylist(), chosen["exact"].to_pylist()) if e is not None})
                queries, exact = np.array(asked, np.int64).reshape(-1, 2).T
                word, near = SuffixIndex([w[::-1] for w in words] if backwards else words).near(queries, exact)
                names, n = pa.array(words), pa.array(counts.values(), pa.int64())
                yield pa.RecordBatch.from_arrays([names.take(pa.array(word)), names.take(pa.array(near)), n.take(pa.array(near))], ["word", "near", "near_n"])

    return in_blocks(rows, BLOCK_WORDS).mapInArrow(search, "word string, near string, near_n long").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that starts with ``word`` and its ``form``.

    Each round doubles the part of the chains that is behind a word.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "spelling_roots")
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        if roots.join(later, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root"))


def spelling_groups(documents: DataFrame, fewest: int = 3, times: int = 2) -> DataFrame:
    """Every word of the texts with the more frequent spelling that it may stand for.

    Words are runs of five letters or more that come at least ``fewest`` times.  Two
    are near if they differ by one inserted, deleted or replaced character.  ``form`` is
    the most frequent near word (of equal ones the smallest) if it comes at least
    ``times`` times as often as the word, and ``root`` the last form of the chain.  The
    other columns are ``n``, ``n_near`` (near words) and ``form_n``.

    Null and empty texts have no words, and no texts give no rows.  Rows given twice
    count twice.  Other columns aren't looked at.
    """
    words = stored(word_counts(documents).where(F.col("n") >= fewest), "spellings")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    taken = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    words = words.join(near, "word", "left").withColumn("taken", taken)
    words = stored(words.select("word", "taken.near", "n", "n_near", (-F.col("taken.less")).alias("form_n")), "spelling_forms")
    roots = _last_forms(words.where("near is not null").select("word", F.col("near").alias("form")))
    return words.join(roots, "word", "left").select(
        "word",
        F.col("near").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n",
    )
