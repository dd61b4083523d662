"""Mine the phrases of each language whose words keep together, by Toivonen's method.

A phrase can only be frequent if both phrases without its last and without its first
word are.  A sample of the documents proposes which phrases are; the full pass then
counts, over all documents and exactly, the proposed ones and their negative border:
every phrase that isn't proposed though both its parts are (for words, every word).  A
phrase of the border that turns out to be frequent opens longer ones that nobody has
counted.  Further passes count just those, until no new frequent phrase is left.

Phrases are counted under 64-bit names, whose three lowest bits hold the number of words.
The empty phrase occurs once for each word, so its count is the language's size.
Tasks look proposals up in a bit map of fixed size: a false hit adds a phrase to the
count and never leaves one out, so results don't depend on the size.  Only frequent
phrases get back their text, in a last pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawstar.llm.tokens import chunk_keys
from pawstar.session import materialize

LONGEST = 4  # words of a phrase
BLOCK_BYTES = 2_000_000  # texts whose phrases are counted together
MAP_BITS = 27  # the bit map takes 16 MB

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_SIZE = np.uint64(7)


def _joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Names of phrases of so many words, from those of all but the last and of the last."""
    x = left * _ODD
    x ^= x >> _HALF
    x += right
    x *= _ODD
    x ^= x >> _HALF
    x *= _ODD
    return (x ^ (x >> _HALF)) & ~_SIZE | np.uint64(size)


class Words:
    """The words of several texts.  For each number of words up to ``LONGEST``, ``names``
    has the name of the phrase that begins at each word, and ``fits`` whether there is one:
    a phrase stays within its piece."""

    def __init__(self, texts: list[bytes], languages: list[bytes]):
        self.raw = np.frombuffer(b"\n".join(texts) + b"\n" + bytes(8), np.uint8).copy()
        self.raw[(self.raw >= 65) & (self.raw <= 90)] |= 32
        gap = _GAPS[self.raw[:-8]]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        edges = edges if gap[0] else np.append(0, edges)
        self.starts, self.ends = edges[: len(edges) // 2 * 2 : 2], edges[1::2]
        count = len(self.starts)
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, "right")
        salts = {name: _salt(name) for name in set(languages)}
        keys = chunk_keys(self.raw, self.starts, self.ends - self.starts) if count else np.zeros(0, np.uint64)
        # A break between two words ends the piece that phrases stay in; one joins the texts.
        piece = np.cumsum(_BREAKS[self.raw[:-8]], dtype=np.int32)[self.starts]
        self.fits = [np.ones(count, bool)]
        self.names = [np.array([salts[name] for name in languages], np.uint64)[self.text]]
        for size in range(1, LONGEST + 1):
            fits, names = np.zeros(count, bool), np.zeros(count, np.uint64)
            whole = max(0, count - size + 1)
            fits[:whole] = piece[:whole] == piece[count - whole :]
            names[:whole] = _joined(self.names[-1][:whole], keys[count - whole :], size)
            self.fits.append(fits)
            self.names.append(names)

    def phrase(self, size: int, first: int) -> str:
        words = [self.raw[a:b].tobytes() for a, b in zip(self.starts[first : first + size].tolist(), self.ends[first : first + size].tolist())]
        return b" ".join(words).decode("utf-8")


def _salt(language: bytes) -> int:
    padded = np.frombuffer(language + bytes(8), np.uint8)
    return int(chunk_keys(padded, np.zeros(1, np.int64), np.array([len(language)]))[0] & ~_SIZE)


def _holds(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    place = names >> np.uint64(64 - MAP_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bit_map(names: DataFrame) -> np.ndarray:
    """One bit for each ``name``, in words of 64.  Spark sets the bits of each word, so
    what reaches the driver never exceeds twice the map."""
    place = F.shiftrightunsigned("name", 64 - MAP_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(name, {64 - MAP_BITS}) & 63 as int))")
    words = names.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """Neighbouring texts of about ``BLOCK_BYTES`` together, and their languages."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            end = min(int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BLOCK_BYTES)) + 1, len(texts))
            languages = batch["lang"][start:end].to_pylist()
            yield Words(texts[start:end].to_pylist(), [name.encode() for name in languages]), languages
            start = end


def _counted(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    names = np.sort(names)
    first = np.flatnonzero(np.diff(names, prepend=~names[:1]))
    return names[first], np.diff(first, append=len(names))


def _count(texts: DataFrame, wanted: Callable[[Words, int], np.ndarray | bool]) -> DataFrame:
    """``name`` and ``n`` of the phrases for whose first words ``wanted`` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _blocks(batches):
            for size in range(LONGEST + 1):
                names, n = _counted(words.names[size][words.fits[size] & wanted(words, size)])
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], ["name", "n"])

    return texts.mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))


def frequent_names(texts: DataFrame, least: int, share: float) -> DataFrame:
    """``name`` and ``n`` of every phrase that occurs at least ``least`` times, from a
    first proposal by a ``share`` of the texts."""
    # The sample's threshold is lowered, so that few frequent phrases are missed.
    everything = lambda words, size: True
    proposed = _count(texts.sample(share, seed=0), everything).where(F.col("n") >= max(2, int(least * share / 2)))
    known, before, found = bit_map(proposed), None, None
    while True:
        sent = texts.sparkSession.sparkContext.broadcast((known, before))

        def border(words: Words, size: int, sent=sent) -> np.ndarray | bool:
            """Phrases whose parts without the last and the first word are known, now but not before."""
            now, earlier = sent.value
            if size < 2:
                return earlier is None
            both = lambda known: known & np.append(known[1:], False)
            opened = both(_holds(now, words.names[size - 1]))
            return opened if earlier is None else opened & ~both(_holds(earlier, words.names[size - 1]))

        def missed(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = batch["name"].to_numpy().view(np.uint64)
                open_ = ((names & _SIZE) < LONGEST) & ~_holds(sent.value[0], names)
                yield pa.RecordBatch.from_arrays([pa.array(names[open_].view(np.int64))], ["name"])

        counted = materialize(_count(texts, border).where(F.col("n") >= least), "phrases")
        found = counted if found is None else found.unionAll(counted)
        failures = bit_map(counted.select("name").mapInArrow(missed, "name long"))
        sent.destroy()
        if not failures.any():
            return found
        known, before = known | failures, known


def frequent_phrases(docs: DataFrame, least: int = 30, share: float = 1 / 16) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (in words) and ``n`` of every phrase that occurs at
    least ``least`` times in its language; the empty phrase occurs once per word."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    found = frequent_names(texts, least, share)
    sent = texts.sparkSession.sparkContext.broadcast(bit_map(found))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, languages in _blocks(batches):
            for size in range(LONGEST + 1):
                rows = np.flatnonzero(words.fits[size] & _holds(sent.value, words.names[size]))
                names, at = np.unique(words.names[size][rows], return_index=True)
                at = rows[at].tolist()
                own = [languages[i] for i in words.text[at].tolist()]
                phrases = [words.phrase(size, i) for i in at]
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(own, pa.string()), pa.array(phrases, pa.string())], ["name", "lang", "phrase"])

    named = texts.mapInArrow(read, "name long, lang string, phrase string").groupBy("name").agg(F.min(F.struct("lang", "phrase")).alias("x"))
    return found.join(named, "name").select("x.lang", "x.phrase", F.col("name").bitwiseAND(7).cast("int").alias("size"), "n")


def collocations(docs: DataFrame, most: int = 2000, least: int = 30, share: float = 1 / 16) -> DataFrame:
    """The ``most`` phrases of two to four words per language that keep together best.

    ``docs`` has ``text`` and ``lang`` (NULL: ``und``); NULL texts are empty.  ASCII
    letters are lower-cased; ``.,;:!?`` and line ends divide texts into pieces, spaces and
    tabs pieces into words.  Returns ``lang``, ``rank``, ``phrase``, its count ``a``, those
    of the two parts that it is cut into where they cling least, ``l`` and ``r``, the words
    of the language ``n`` and the ``score``: two millionths of the share of the parts'
    occurrences that are the phrase's, rounded down.  A phrase that lies in a longer one at
    least four times out of five is left out.  Ties go to the more frequent phrase, then
    by text.
    """
    found = materialize(frequent_phrases(docs, least, share), "collocations")
    candidates = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.concat_ws(" ", F.slice("words", start, length))
    count = lambda column, n: found.select("lang", F.col("phrase").alias(column), F.col("n").alias(n))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right")
    )
    scored = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
    # Decimals, as the product may pass 64 bits.
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)").alias("score")
    loosest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    inside = (
        candidates.where("size > 2")
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
        .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase"))
        .agg(F.max("n").alias("longer"))
    )
    own = loosest.join(inside, ["lang", "phrase"], "left").where("longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * 80")
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    sizes = found.where("size = 0").select("lang", "n")
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )
