"""Find and remove passages that occur more than once, by sorting suffixes.

A byte belongs to a repeated passage if some string of ``length`` bytes that covers
it also starts at another place.  Such strings are the heads of equal suffixes, and
sorting all suffixes puts them side by side.  Few suffixes can matter, so three
steps find them:

1. Every window of ``length`` bytes picks an anchor inside itself by content alone
   (the smallest hash of ``CORE`` bytes).  Equal windows pick equal anchors, so a
   window whose anchor occurs once is unique.  Runs of windows with one anchor are
   counted as table rows, which also settles runs that are equal as a whole.
2. The remaining suffixes, one for each window of the distinct runs, are dealt into
   ranges by their leading tokens with sampled splitters.  The first token is the
   suffix's first four bytes, the second names its whole head of ``length`` bytes.
   A range is sorted by multikey quicksort: by the first token, and only ties by the
   next.  Neighbours with equal tokens are repeated.  Splitters are pairs of tokens,
   so a frequent beginning spreads over many ranges, while equal heads always lie on
   one side of a boundary: comparing across boundaries can't find more.
3. One bit a suffix returns to the texts, where the bytes to remove are joined.

Names have 64 bits; heads count as equal if name and first bytes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.llm.columns import set_aside
from pawstar.session import materialize

CORE = 64  # bytes of an anchor
CHUNK = 1 << 17  # windows of a text handled at once, which bounds memory
PACK_BYTES = 4_000_000  # texts that ask for their suffixes together
RANGE_SUFFIXES = 250_000  # suffixes sorted in one range
SAMPLE = 200_000  # suffixes that set the splitters

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of pairs of names."""
    x = left * _A
    x += right * _B
    x ^= x >> _HALF
    x *= _A
    x ^= x >> _HALF
    return x


def _words(data: bytes | np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    raw = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
    return np.ndarray((len(raw) - 7,), "<u8", raw, 0, (1,)).copy()


def names(data: bytes | np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each length, a 64-bit name of the bytes from every position on.  Names of
    twice the length come from two names; other lengths from two that overlap."""
    made, size = {8: _words(data)}, 8
    out = {}
    for length in sorted(lengths):
        while size * 2 <= length:
            made[size * 2] = _join_names(made[size][:-size], made[size][size:])
            size *= 2
        rest = length - size
        out[length] = made[size] if rest == 0 else _join_names(made[size][:-rest], made[size][rest:])
    return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values if size == width else np.minimum(values[: len(values) - (width - size)], values[width - size :])


def anchored_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows with one anchor: first window, number of windows, name of the
    anchor and name of all that the run covers."""
    for begin in range(0, len(text) - length + 1, CHUNK):
        part = np.frombuffer(text, np.uint8)[begin : begin + CHUNK + length - 1]
        found = names(part, [CORE, length])
        core, heads = found[CORE], found[length]
        places = np.arange(len(core), dtype=np.uint64)
        anchor = _smallest((core & _HIGH) | places, length - CORE + 1)[: len(heads)] & ~_HIGH
        starts = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
        counts = np.diff(starts, append=len(anchor))
        covered = _join_names(heads[starts], heads[starts + counts - 1]) ^ counts.astype(np.uint64)
        yield starts + begin, counts, core[anchor[starts].astype(np.int64)], covered


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, held = [], 0
            for key, text in zip(batch["key"], batch["bytes"]):
                for first, count, anchor, covered in anchored_runs(text, length):
                    found.append((np.full(len(first), key, np.int64), first.astype(np.int32), count.astype(np.int32), anchor.view(np.int64), covered.view(np.int64)))
                    held += len(first)
                if held > 200_000:
                    yield _frame(found, ["key", "first", "n", "anchor", "covered"])
                    found, held = [], 0
            if found:
                yield _frame(found, ["key", "first", "n", "anchor", "covered"])

    return docs.where(F.length("bytes") >= length).select("key", "bytes").mapInPandas(runs, "key long, first int, n int, anchor long, covered long")


def _frame(parts: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame({c: np.concatenate(x) for c, x in zip(columns, zip(*parts))})


def _open_runs(anchors: DataFrame) -> DataFrame:
    """Per text, the runs that are repeated as a whole (``all``), and those whose
    suffixes have to be sorted (``sort``): one of each kind of run whose anchor also
    occurs in another kind."""
    kinds = anchors.groupBy("anchor", "covered").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "first")).alias("owner"))
    uses = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("times").alias("uses")).where("uses > 1")
    marked = kinds.join(uses, "anchor").select("anchor", "covered", "times", "owner", "kinds")
    return (
        anchors.join(marked, ["anchor", "covered"])
        .withColumns({"all": F.col("times") > 1, "sort": (F.col("kinds") > 1) & (F.struct("key", "first") == F.col("owner"))})
        .where("all or sort")
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "n", "all", "sort")).alias("runs"))
    )


def _runs(packed: bytes) -> np.ndarray:
    """Rows of first window, number of windows, and the marks ``all`` and ``sort``."""
    return np.frombuffer(packed, np.int32).reshape(-1, 4)


def suffix_heads(text: bytes, runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Both tokens of the suffix at every window of the runs to be sorted."""
    first, second = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint64)]
    for start, n in runs[runs[:, 3] == 1, :2].tolist():
        part = text[start : start + n + length - 1]
        first.append((_words(part)[:n].byteswap() >> _HALF).astype(np.uint32))  # ordered as the bytes are
        second.append(names(part, [length])[length][:n])
    return np.concatenate(first), np.concatenate(second)


def multikey_order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Sorted order by the first token; only ties are compared by the second."""
    order = np.argsort(first)
    ranked = first[order]
    tied = np.zeros(len(order), bool)
    tied[1:] = ranked[1:] == ranked[:-1]
    tied[:-1] |= tied[1:]
    at = np.flatnonzero(tied)
    rows = order[at]
    order[at] = rows[np.lexsort((second[rows], first[rows]))]
    return order


def repeated_heads(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Which suffixes share both tokens with a neighbour in sorted order."""
    order = multikey_order(first, second)
    a, b = first[order], second[order]
    same = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    found = np.zeros(len(order), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def range_of(first: np.ndarray, second: np.ndarray, splitters: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The range of each suffix: how many of the sorted splitter pairs aren't above it."""
    low = np.searchsorted(splitters[0], first, "left")
    high = np.searchsorted(splitters[0], first, "right")
    for token in np.unique(splitters[0]):  # only ties with a splitter need the second token
        rows = np.flatnonzero((first == token) & (high > low))
        if len(rows):
            start, end = low[rows[0]], high[rows[0]]
            high[rows] = start + np.searchsorted(splitters[1][start:end], second[rows], "right")
    return high


def covered_spans(windows: np.ndarray, length: int) -> np.ndarray:
    """Start and end of the maximal byte ranges that windows at these places cover."""
    at = np.unique(windows)
    if not len(at):
        return np.zeros((0, 2), np.int64)
    breaks = np.flatnonzero(np.diff(at) > length)
    return np.stack([at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)] + length], axis=1)


def _packs(texts: DataFrame) -> DataFrame:
    """Texts with open runs, several to a row, numbered once and for all."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = size = 0
            for i, text in enumerate(batch["bytes"]):
                size += len(text)
                if size >= PACK_BYTES or i == len(batch) - 1:
                    part = batch.iloc[start : i + 1]
                    runs = [np.array([[r["first"], r["n"], r["all"], r["sort"]] for r in own], np.int32) for own in part["runs"]]
                    suffixes = sum(int(r[:, 1] @ r[:, 3]) for r in runs)
                    columns = {"key": [part["key"].tolist()], "bytes": [part["bytes"].tolist()], "runs": [[r.tobytes() for r in runs]]}
                    yield pd.DataFrame({"suffixes": [suffixes]} | columns)
                    start, size = i + 1, 0

    layout = "suffixes long, key array<long>, bytes array<binary>, runs array<binary>"
    packs = texts.select("key", "bytes", "runs").mapInPandas(gather, layout)
    return materialize(packs.withColumn("pack", F.monotonically_increasing_id()), "packs")


def _pack_heads(texts: list, runs: list, length: int) -> tuple[np.ndarray, np.ndarray]:
    parts = [suffix_heads(bytes(t), _runs(r), length) for t, r in zip(texts, runs)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _splitters(packs: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that cut the suffixes into ranges of about ``RANGE_SUFFIXES``,
    from a sample of at most about ``SAMPLE`` suffixes."""
    total = packs.agg(F.sum("suffixes")).first()[0] or 0
    step = -(-total // SAMPLE) or 1

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts, runs in zip(batch["bytes"], batch["runs"]):
                first, second = _pack_heads(texts, runs, length)
                yield pd.DataFrame({"first": first[::step].astype(np.int64), "second": second[::step].view(np.int64)})

    ranges = min(-(-total // RANGE_SUFFIXES), SAMPLE // 10)
    if ranges < 2:
        return np.zeros(0, np.uint32), np.zeros(0, np.uint64)
    rows = packs.select("bytes", "runs").mapInPandas(sample, "first long, second long").toPandas()
    first, second = rows["first"].to_numpy(np.uint32), rows["second"].to_numpy(np.int64).view(np.uint64)
    order = np.lexsort((second, first))[np.arange(1, ranges) * len(first) // ranges]
    return first[order], second[order]


def _dealt(texts: list, runs: list, length: int, splitters: tuple) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """A pack's suffixes by range, each head once: range, places in the pack's own order,
    how many of them each head has, and both tokens of the heads."""
    first, second = _pack_heads(texts, runs, length)
    order = multikey_order(first, second)  # ranges ascend in this order, too
    first, second = first[order], second[order]
    new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[: len(order)]
    heads = np.append(np.flatnonzero(new), len(order))
    first, second = first[heads[:-1]], second[heads[:-1]]
    part = range_of(first, second, splitters)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=len(splitters[0]) + 1))
    for start, end in zip(edges[:-1], edges[1:]):
        yield int(part[start]), order[heads[start] : heads[end]], np.diff(heads[start : end + 1]), first[start:end], second[start:end]


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """The texts that hold a repeated passage: ``key`` (see ``text_key``), ``spans``
    (start and end of each maximal run of bytes to remove) and ``kept`` (the bytes
    that remain).  Other texts have no row.

    ``docs`` has ``doc_id`` and ``text``; texts are compared as UTF-8 and never
    across rows.  Every occurrence counts, copies inside one text and repeated rows
    included, so no occurrence stays.  NULL, empty and short texts hold none.
    """
    if length < 2 * CORE:
        raise ValueError(f"passages must have at least {2 * CORE} bytes")
    texts = docs.select(text_key().alias("key"), F.col("text").cast("binary").alias("bytes"))
    runs = _open_runs(materialize(_anchors(texts, length), "anchors"))
    packs = _packs(texts.join(runs, "key"))
    splitters = _splitters(packs, length)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack, texts, runs in zip(batch["pack"], batch["bytes"], batch["runs"]):
                rows = [(r, pack, a.tobytes(), b.tobytes()) for r, _, _, a, b in _dealt(texts, runs, length, splitters)]
                yield pd.DataFrame(rows, columns=["range", "pack", "first", "second"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        found = repeated_heads(np.frombuffer(b"".join(asked["first"]), np.uint32), np.frombuffer(b"".join(asked["second"]), np.uint64))
        ends = np.cumsum([len(a) // 4 for a in asked["first"]])
        return asked[["range", "pack"]].assign(found=[np.packbits(x).tobytes() for x in np.split(found, ends[:-1])])

    def remove(pack: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = dict(zip(answers["range"], answers["found"]))
        out = []
        for keys, texts, runs in zip(pack["key"], pack["bytes"], pack["runs"]):
            repeated = np.zeros(int(pack["suffixes"].iloc[0]), bool)
            for r, rows, times, _, _ in _dealt(texts, runs, length, splitters):
                elsewhere = np.unpackbits(np.frombuffer(found[r], np.uint8), count=len(times)).astype(bool)
                repeated[rows] = np.repeat(elsewhere | (times > 1), times)
            at = 0
            for key, text, own in zip(keys, texts, runs):
                windows = [np.zeros(0, np.int64)]
                for first, n, whole, sort in _runs(own).tolist():
                    places = np.arange(first, first + n)
                    if sort:
                        flags, at = repeated[at : at + n], at + n
                        places = places if whole else places[flags]
                    windows.append(places)
                spans = covered_spans(np.concatenate(windows), length)
                if len(spans):
                    edges = [0, *spans.ravel().tolist(), len(text)]
                    kept = b"".join(bytes(text[a:b]) for a, b in zip(edges[::2], edges[1::2]))
                    out.append((key, [{"start": a, "end": b} for a, b in spans.tolist()], kept))
        return pd.DataFrame(out, columns=["key", "spans", "kept"])

    asked = packs.select("pack", "bytes", "runs").mapInPandas(ask, "range int, pack long, first binary, second binary")
    answers = asked.groupBy("range").applyInPandas(answer, "range int, pack long, found binary")
    return packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInPandas(remove, "key long, spans array<struct<start:long,end:long>>, kept binary")


def text_key() -> Column:
    """Identifies a document by id and text; equal rows share it, and what is found for them."""
    return F.xxhash64(F.col("doc_id"), F.lit("|"), F.col("text"), F.col("doc_id").isNull())


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with all repeated passages cut out of ``text``.  A character that a
    cut would split goes with it; a text that is repeated as a whole becomes empty."""
    found = repeated_passages(docs, length).dropDuplicates(["key"]).select(F.col("key").alias("_key"), F.col("kept").alias("_kept"))
    cut = F.regexp_replace(F.make_valid_utf8(F.col("_kept").cast("string")), "\uFFFD", "")
    rows, given = set_aside(docs, but="text", _key=text_key(), _text=F.col("text"))
    text = F.when(F.col("_kept").isNull(), F.col("_text")).otherwise(cut)
    return rows.join(found, "_key", "left").select(*given, text.alias("text")).select(*docs.columns)
