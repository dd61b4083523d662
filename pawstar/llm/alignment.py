"""Align the tokens of two vocabularies over the same texts, and count which go together.

Both vocabularies cut a text's bytes into tokens.  Where a token of each ends at one
place, a group ends; two tokens are linked if their bytes overlap.  Both follow from
merging the two ascending lists of token ends:

1. A merge path splits the merging into pieces of equal work: a binary search along
   each diagonal of the merge grid finds how much of either list lies before it, so
   pieces need nothing from one another, whatever the texts' lengths.
2. Each piece emits the overlaps that end in it.  An end that both lists share may
   fall on two sides of a diagonal; stitching makes one of it.
3. The pairs of ids are counted over all documents: texts are handled in packs, each
   asks once for every pair that it holds, and Spark joins the counts to these.

A space goes before each text, as the second vocabulary wants it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawstar.llm.tokens import ChunkTable, TextEncoder
from pawstar.session import materialize

PACK_BYTES = 1_000_000  # texts that ask for their pairs together
PIECE = 1 << 16  # token ends merged in one piece
VOID = 0xFFFFFFFF  # stands for a chunk whose tokens don't spell it

_SPACE = "▁"


def byte_alphabet() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for: visible
    Latin-1 characters for themselves, those from 256 on for the others in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder(TextEncoder):
    """Ids of a byte-level vocabulary; special tokens inside texts are plain text."""

    def __init__(self, vocabulary_file: str):
        super().__init__(vocabulary_file)
        self._tokenizer.encode_special_tokens = True
        alphabet = byte_alphabet()
        self.spelled = [b""] * self._tokenizer.get_vocab_size()
        for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items():
            self.spelled[i] = bytes(alphabet[c] for c in token)

    def encode_chunks(self, chunks: list[bytes]) -> list[list[int]]:
        return _checked(chunks, super().encode_chunks(chunks), self.spelled)


class PieceEncoder(TextEncoder):
    """Ids of a ``sentencepiece`` vocabulary for texts that begin with a space.

    No piece has a space after another character, so merges never pass the place
    before a space, and the texts can be cut there."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_file)
        self._lower, self._table = False, ChunkTable()
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError(f"{model_file} has pieces that go on after a space")
        self.spelled = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]

    def ends_chunk(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return (before > 0x20) & (before < 0x7F) & (after == 0x20)

    def encode_chunks(self, chunks: list[bytes]) -> list[list[int]]:
        # The model puts a space before what it gets, in place of the chunk's own.
        found = self._model.encode([c[1:].decode("utf-8") for c in chunks], num_threads=1)
        # Of an empty text it makes nothing, not even that space.
        return _checked(chunks, [ids or [self._model.piece_to_id(_SPACE)] for ids in found], self.spelled)


def _checked(chunks: list[bytes], ids: list[list[int]], spelled: list[bytes]) -> list[list[int]]:
    return [own if b"".join([spelled[i] for i in own]) == chunk else [VOID] for chunk, own in zip(chunks, ids)]


_ENCODERS: dict[str, TextEncoder] = {}


def _encoder(kind: type[TextEncoder], file: str) -> TextEncoder:
    """One encoder per worker process and vocabulary, with the bytes of each id."""
    if file not in _ENCODERS:
        made = kind(file)
        made.lengths = np.array([len(s) for s in made.spelled], np.int64)
        _ENCODERS[file] = made
    return _ENCODERS[file]


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many elements of ``a`` and of ``b`` lie before every ``piece``-th element of
    both merged; an element of ``a`` comes before an equal one of ``b``."""
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        before = np.zeros(len(steps), bool)
        before[searching] = a[middle[searching]] <= b[(steps - 1 - middle)[searching]]
        low, high = np.where(searching & before, middle + 1, low), np.where(searching & ~before, middle, high)
    return low, steps - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The overlaps of two rows of tokens that end at ``a`` and ``b`` and cover the same
    bytes: where each overlap ends, its token in either row, and whether both end there."""
    in_a, in_b = merge_path(a, b, piece)
    parts = []
    for i, i_end, j, j_end in zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:]):
        own_a, own_b = a[i:i_end], b[j:j_end]
        ends = np.sort(np.concatenate([own_a, own_b]), kind="stable")
        both = np.append(ends[1:] == ends[:-1], False)
        ends, both = ends[np.append(True, ~both[:-1])], both[np.append(True, ~both[:-1])]
        first, second = i + np.searchsorted(own_a, ends), j + np.searchsorted(own_b, ends)
        if parts and parts[-1][0][-1] == ends[0]:  # an end that the diagonal cut in two
            parts[-1][3][-1] = True
            ends, first, second, both = ends[1:], first[1:], second[1:], both[1:]
            if not len(ends):
                continue
        parts.append((ends, first, second, both))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


@cache
def _digits(top: int) -> np.ndarray:
    """The decimal digits of the numbers up to ``top``, one row each, zero bytes after them."""
    width = len(str(top))
    return np.array([str(i) for i in range(top + 1)], f"S{width}").view(np.uint8).reshape(-1, width)


class Aligned:
    """Both rows of ids of several texts, and their overlaps."""

    def __init__(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.a, self.n_a, self.b, self.n_b, self.top = a, n_a, b, n_b, max(len(a_lengths), len(b_lengths)) - 1
        self.a_ends, self.b_ends = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
        self.ends, first, second, self.both = overlaps(self.a_ends, self.b_ends)
        self.pairs = a[first].astype(np.int64) << 32 | b[second].astype(np.int64)
        # Each text ends where its last token does; a text without tokens adds nothing.
        text_ends = np.append(0, self.a_ends)[np.cumsum(n_a)]
        self.upto = np.append(0, np.searchsorted(self.ends, text_ends, "right"))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over the overlaps of each text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.upto])

    def pair_documents(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs, and how many texts hold each."""
        pairs = _distinct(self.pairs)
        if not len(pairs):
            return pairs, pairs
        text = np.repeat(np.arange(len(self.n_a)), np.diff(self.upto))
        held = _distinct(text * len(pairs) + np.searchsorted(pairs, self.pairs))
        return pairs, np.bincount(held % len(pairs), minlength=len(pairs))

    def groups(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        shared = self.ends[self.both]
        of_a, of_b = np.searchsorted(shared, self.a_ends), np.searchsorted(shared, self.b_ends)
        before_a, before_b = np.searchsorted(of_a, np.arange(len(shared) + 1)), np.searchsorted(of_b, np.arange(len(shared) + 1))
        place_a = np.arange(len(self.a)) + before_b[of_a]
        place_b = np.arange(len(self.b)) + before_a[of_b + 1]
        digits = _digits(self.top)
        width = digits.shape[1]
        text = np.zeros((len(self.a) + len(self.b), width + 1), np.uint8)
        for ids, place, group, last in ((self.a, place_a, of_a, b"|"), (self.b, place_b, of_b, b";")):
            text[place, :width] = digits[ids]
            text[place, width] = np.where(np.append(group[1:] == group[:-1], False), ord(","), last[0])[: len(ids)]
        rows = np.cumsum(self.n_a + self.n_b)
        text[rows[self.n_a > 0] - 1, width] = 0  # nothing follows a text's last group
        chars = np.append(0, np.cumsum((text > 0).sum(axis=1)))[np.append(0, rows)].tolist()
        flat = text[text > 0].tobytes()
        return [flat[start:end] for start, end in zip(chars, chars[1:])]


def _readable(ids: np.ndarray, counts: np.ndarray, void: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without the tokens of texts marked ``void``."""
    return ids[~np.repeat(void, counts)], np.where(void, 0, counts)


def _void_texts(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    found = np.zeros(len(counts), bool)
    found[np.repeat(np.arange(len(counts)), counts)[ids == VOID]] = True
    return found


def _packed(ids: np.ndarray, encoder: TextEncoder) -> bytes:
    """Ids compressed for the way through files and shuffles."""
    return pa.compress(ids.astype(np.min_scalar_type(len(encoder.spelled))).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int, encoder: TextEncoder) -> np.ndarray:
    kind = np.min_scalar_type(len(encoder.spelled))
    return np.frombuffer(pa.decompress(data, count * kind.itemsize, "zstd"), kind)


def _slices(texts: pa.Array) -> Iterator[slice]:
    """Neighbouring texts of about ``PACK_BYTES`` together."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + PACK_BYTES)) + 1
        yield slice(start, min(end, len(texts)))
        start = end


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How the tokens of both vocabularies correspond, one row per row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  Returns
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` and of
    ``n_links``, the ``groups`` themselves, and over the links, ``count_sum``, the sum of
    how many documents of all hold the same pair of ids linked, and ``n_best``, how many
    have the highest such count of their first id.  Texts that are NULL, empty or not
    spelled by their tokens have no tokens: zeros and an empty string.  Repeated rows
    count as documents of their own.
    """
    key_type = docs.schema["doc_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _encoder(ByteLevelEncoder, byte_vocabulary), _encoder(PieceEncoder, piece_model)
        for batch in batches:
            for part in _slices(batch["text"]):
                texts = batch["text"][part.start : part.stop]
                (a, n_a), (b, n_b) = first.encode(texts), second.encode(texts)
                void = _void_texts(a, n_a) | _void_texts(b, n_b)
                (a, n_a), (b, n_b) = _readable(a, n_a, void), _readable(b, n_b, void)
                pairs, held = Aligned(a, n_a, b, n_b, first.lengths, second.lengths).pair_documents()
                row = {
                    "ids": pa.array([batch["doc_id"][part.start : part.stop].to_pylist()], pa.list_(batch["doc_id"].type)),
                    "a": pa.array([_packed(a, first)], pa.binary()),
                    "b": pa.array([_packed(b, second)], pa.binary()),
                    "n_a": pa.array([n_a.astype(np.int64).tobytes()], pa.binary()),
                    "n_b": pa.array([n_b.astype(np.int64).tobytes()], pa.binary()),
                    "pairs": pa.array([pairs], pa.list_(pa.int64())),
                    "held": pa.array([held], pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(row)

    def add_counts(pack: pa.Table, counted: pa.Table) -> pa.Table:
        first, second = _encoder(ByteLevelEncoder, byte_vocabulary), _encoder(PieceEncoder, piece_model)
        row = pack.to_pylist()[0]
        n_a, n_b = np.frombuffer(row["n_a"], np.int64), np.frombuffer(row["n_b"], np.int64)
        a, b = _unpacked(row["a"], int(n_a.sum()), first), _unpacked(row["b"], int(n_b.sum()), second)
        found = Aligned(a, n_a, b, n_b, first.lengths, second.lengths)
        order = np.argsort(counted["pair"].to_numpy())
        at = order[np.searchsorted(counted["pair"].to_numpy(), found.pairs, sorter=order)] if len(order) else np.zeros(0, np.int64)
        out = {
            "doc_id": pa.array(row["ids"], pack.schema.field("ids").type.value_type),
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": found.per_text(found.both),
            "n_links": np.diff(found.upto),
            "groups": pa.array(found.groups(), pa.binary()).cast(pa.string()),
            "n_best": found.per_text(counted["best"].to_numpy()[at]),
            "count_sum": found.per_text(counted["documents"].to_numpy()[at]),
        }
        return pa.table(out)

    layout = T.StructType([T.StructField("ids", T.ArrayType(key_type))])
    layout = T.StructType(layout.fields + T.StructType.fromDDL("a binary, b binary, n_a binary, n_b binary, pairs array<long>, held array<long>").fields)
    texts = docs.select("doc_id", F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).alias("text"))
    packs = materialize(texts.mapInArrow(encode, layout).withColumn("pack", F.monotonically_increasing_id()), "aligned")
    asked = packs.select("pack", F.explode(F.arrays_zip("pairs", "held")).alias("x")).select("pack", F.col("x.pairs").alias("pair"), F.col("x.held").alias("held"))
    counts = asked.groupBy("pair").agg(F.sum("held").alias("documents")).withColumn("a", F.shiftright("pair", 32))
    counts = materialize(counts, "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    best = counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))
    answers = asked.join(best, "pair").select(F.col("pack").alias("asking"), "pair", "documents", "best")
    out = T.StructType([T.StructField("doc_id", key_type)] + T.StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long").fields)
    return packs.drop("pairs", "held").groupBy("pack").cogroup(answers.groupBy("asking")).applyInArrow(add_counts, out)
