"""Toxicity scores from a weighted lexicon of word beginnings.

Texts are folded first: lower case, look-alike letters of other scripts and
digits used as letters become plain Latin ones, punctuation becomes a space.
One Aho-Corasick automaton then finds, in a single pass over the whole text,
every word that begins like a lexicon entry, and the harmless words and phrases
that cancel such a match.  The weights found are normalised by the text's length
and turned into a score between 0 and 1.

The lexicon is learned from labelled documents, at most ``MAX_LABELLED`` of each
class, so what the driver holds has a fixed bound at any corpus size.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.session import materialize

MAX_LABELLED = 3000  # labelled documents of each class that the lexicon is learned from
PREFIX_LENGTHS = range(4, 9)
MIN_TOXIC_DOCUMENTS = 3  # an entry needs as many, and MIN_TOXIC_SHARE of all toxic ones
MIN_TOXIC_SHARE = 0.01
MIN_PRECISION = 0.9  # of the labelled documents that hold an entry, the share marked toxic

# Letters of other scripts that look like Latin ones, and digits and signs used as letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k",
    "м": "m", "т": "t", "н": "h", "в": "b", "ԁ": "d", "ӏ": "l", "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i",
    "κ": "k", "τ": "t", "υ": "u", "ε": "e", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
    "@": "a", "$": "s",
}
_FOLD = {ord(c): " " for c in "\t\n\r\x0b\f!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’…¡¿·—–"} | {
    ord(k): v for k, v in LOOKALIKES.items()
} | {0x200B: None, 0x200C: None, 0x200D: None, 0xAD: None} | {0xFF01 + i: chr(0x21 + i).lower() for i in range(94)}


def fold(text: str | None) -> str:
    """Lower case with look-alikes replaced and one space around every word."""
    return f" {' '.join((text or '').lower().translate(_FOLD).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Entries (word beginnings, with a leading space) and their weights; phrases
    in which an entry is harmless; and how weight and length make a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.5
    offset: float = -2.0

    def score(self, weight: float, words: int) -> float:
        """0.5 is where the weight per square root of 100 words equals ``-offset / slope``;
        a lone weak match in a very long text therefore counts for little."""
        density = weight / max(1.0, math.sqrt(words / 100))
        return 1 / (1 + math.exp(-min(30.0, self.offset + self.slope * density)))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Choose the word beginnings that set toxic documents apart.

    ``sample`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1).  A longer beginning is
    dropped where a shorter one already says as much.  Words of clean documents that begin
    like an entry become its exceptions.  Only entries and exceptions reach the driver.
    """

    def folded(texts: pd.Series) -> pd.Series:
        return texts.map(fold, na_action=None).astype(object)

    words = F.array_distinct(F.array_remove(F.split(F.pandas_udf(folded, "string")("text"), " "), ""))
    rows = sample.select("doc_id", F.col("toxic").cast("int").alias("toxic"), words.alias("words"))
    # Near copies share their smallest word hashes; one of them speaks for all.
    sketch = F.slice(F.array_sort(F.transform("words", lambda w: F.crc32(w.cast("binary")))), 1, 3)
    chosen = rows.groupBy(sketch.alias("sketch")).agg(F.min(F.struct("doc_id", "toxic", "words")).alias("own"))
    chosen = materialize(chosen.select("own.toxic", "own.words"), "labelled-words")

    def counts(parts: Column) -> DataFrame:
        return chosen.select("toxic", F.explode(parts).alias("part")).groupBy("part").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))

    beginnings = lambda w: F.array(*(F.when(F.length(w) >= n, F.substring(w, 1, n)) for n in PREFIX_LENGTHS))
    least = max(MIN_TOXIC_DOCUMENTS, MIN_TOXIC_SHARE * chosen.where("toxic = 1").count())
    telling = counts(F.array_distinct(F.array_compact(F.flatten(F.transform("words", beginnings))))).where(
        (F.col("bad") >= least) & (F.col("bad") >= MIN_PRECISION * (F.col("bad") + F.col("good")))
    )
    weights: dict[str, float] = {}
    for row in sorted(telling.collect(), key=lambda r: (len(r["part"]), r["part"])):
        if not any(" " + row["part"][:n] in weights for n in PREFIX_LENGTHS if n < len(row["part"])):
            weights[" " + row["part"]] = math.log((row["bad"] + 0.5) / (row["good"] + 0.5))
    entries = [w[1:] for w in weights]
    begins = F.arrays_overlap(beginnings(F.col("part")), F.array(*map(F.lit, entries)).cast("array<string>"))
    harmless = counts(F.col("words")).where(F.col("good") > F.col("bad")).where(begins)
    return Lexicon(weights, tuple(sorted(f" {row['part']} " for row in harmless.collect())))


def matcher(lexicon: Lexicon):
    """An automaton over entries and exceptions; None if the lexicon is empty."""
    import ahocorasick

    if not lexicon.weights:
        return None
    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        automaton.add_word(entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        automaton.add_word(phrase, (len(phrase), None))
    automaton.make_automaton()
    return automaton


def toxic_weight(folded: str, automaton) -> float:
    """Summed weight of the matches that no exception covers."""
    if automaton is None:
        return 0.0
    found, harmless = [], []
    for end, (length, weight) in automaton.iter(folded):
        (harmless if weight is None else found).append((end - length + 1, end, weight))
    harmless.sort(key=lambda x: x[0])
    starts = [a for a, _, _ in harmless]
    reach = [-1, *accumulate((b for _, b, _ in harmless), max)]  # the furthest end of those that start so early
    return sum(w for s, e, w in found if reach[bisect_right(starts, s)] < e)


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = MAX_LABELLED) -> DataFrame:
    """At most ``per_class`` labelled documents of each class, chosen by a hash
    of their id.  ``usable`` says which labels may be learned from."""
    ids = None
    for label in (0, 1):
        some = labels.where(usable & (F.col("toxic") == label)).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        ids = some if ids is None else ids.unionAll(some)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score between 0 and 1 for every row, NULL and empty texts
    included (they hold no match).  The lexicon, whose size the labelled sample
    bounds, travels with the tasks."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = matcher(lexicon)
        for texts in batches:
            found = np.empty(len(texts))
            for i, text in enumerate(texts):
                folded = fold(text)
                found[i] = lexicon.score(toxic_weight(folded, automaton), folded.count(" ") - 1)
            yield pd.Series(found)

    return docs.withColumn(score_col, F.pandas_udf(scores, "double")(F.col(text_col)))
