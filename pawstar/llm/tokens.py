"""Fast, exact encoding of Arrow text columns with a ``tokenizers`` vocabulary.

Byte-pair merges stay within the words that a vocabulary's own split pattern
finds, and such a word never continues past a visible ASCII character into a
space, or past an ASCII letter into punctuation.  A text can therefore be cut
there, each distinct chunk encoded once by the library and remembered, and the
ids put together again: the result equals encoding the whole text.  Invented and
natural texts alike repeat most of their words, so most chunks are looked up.

Chunks are remembered under 64-bit keys in an open-addressing table of numpy
arrays, which holds a million words in some tens of MB.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4_000_000  # texts are handled in slices of about this size, which bounds memory
TABLE_BITS = 22  # slots of the chunk table; it starts anew when half full

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)  # masks for the first n bytes of a word

_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) & (_BYTE < 128)
_VISIBLE = (_BYTE > 0x20) & (_BYTE < 0x7F)
# "|" only ends a chunk with its neighbours: special tokens are written <|name|>
_MARK = _VISIBLE & ~_LETTER & ~((_BYTE >= 48) & (_BYTE <= 57)) & (_BYTE != ord("|"))


def chunk_keys(padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit key of each byte range; ``padded`` ends with 8 spare bytes."""
    words = np.ndarray((len(padded) - 7,), "<u8", padded, 0, (1,))
    keys = lengths.astype(np.uint64) * _ODD
    at, left, rows = starts, lengths, slice(None)
    while True:
        part = words[at] & _KEEP[np.minimum(left, 8)]
        mixed = (keys[rows] ^ part) * _ODD
        mixed ^= mixed >> _HALF
        mixed *= _ODD
        keys[rows] = mixed ^ (mixed >> _HALF)
        more = left > 8
        if not more.any():
            return np.maximum(keys, np.uint64(1))
        rows = np.flatnonzero(more) if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8


class ChunkTable:
    """Ids of known chunks, found by key."""

    def __init__(self):
        self._keys = np.zeros(1 << TABLE_BITS, np.uint64)
        self._rows = np.zeros(1 << TABLE_BITS, np.int32)
        self._mask = np.uint64((1 << TABLE_BITS) - 1)
        self._ids = np.zeros(1 << 20, np.uint32)
        self._starts = np.zeros(1 << 16, np.int64)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 if unknown."""
        slots = (keys & self._mask).astype(np.int64)
        found = self._keys[slots]
        rows = np.where(found == keys, self._rows[slots], -1)
        open_ = np.flatnonzero((found != keys) & (found != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & int(self._mask)
            found = self._keys[slots[open_]]
            hit = found == keys[open_]
            rows[open_[hit]] = self._rows[slots[open_[hit]]]
            open_ = open_[~hit & (found != 0)]
        return rows

    def add(self, keys: np.ndarray, ids: list[list[int]]) -> None:
        """Remember the ids of distinct, unknown keys."""
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        end = int(self._starts[self.size])
        total = end + int(lengths.sum())
        while total > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while self.size + len(ids) + 1 > len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
        self._ids[end:total] = np.fromiter((t for x in ids for t in x), np.uint32, total - end)
        self._starts[self.size + 1 : self.size + len(ids) + 1] = end + np.cumsum(lengths)
        rows = np.arange(self.size, self.size + len(ids), dtype=np.int32)
        slots = (keys & self._mask).astype(np.int64)
        while len(keys):
            free = np.flatnonzero(self._keys[slots] == 0)
            self._keys[slots[free]] = keys[free]  # of several, the last one stays
            won = self._keys[slots] == keys
            self._rows[slots[won]] = rows[won]
            keys, rows, slots = keys[~won], rows[~won], (slots[~won] + 1) & int(self._mask)
        self.size += len(ids)

    def ids(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows one after another, and how many each row has."""
        begin = self._starts[rows]
        lengths = self._starts[rows + 1] - begin
        before = np.cumsum(lengths) - lengths
        return self._ids[np.repeat(begin - before, lengths) + np.arange(int(lengths.sum()))], lengths


class TextEncoder:
    """Encodes columns of texts to ids (no special tokens added)."""

    def __init__(self, vocabulary_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task owns one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary_file)
        self._lower = "Lowercase" in str(self._tokenizer.normalizer)
        self._table = ChunkTable()

    def ends_chunk(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Where a text may be cut between two neighbouring bytes."""
        return (_VISIBLE[before] & (after == 0x20)) | (_LETTER[before] & _MARK[after])

    def encode_chunks(self, chunks: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast([c.decode("utf-8") for c in chunks], add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many belong to each text (NULL: none)."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if len(texts) == 0 or bounds[-1] == bounds[0]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        raw = np.frombuffer(texts.buffers()[2], np.uint8)
        ids, counts, first = [], [], 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
            some, n = self._encode_block(raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            ids.append(some)
            counts.append(n)
            first = last
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_block(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(raw) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(bounds) - 1, np.int64)
        padded = np.concatenate([raw, np.zeros(8, np.uint8)])
        if self._lower and b"<|" not in raw.tobytes():  # the vocabulary lower-cases anyway; fewer distinct chunks
            padded[(padded >= 65) & (padded <= 90)] |= 32
        before, after = padded[: len(raw) - 1], padded[1 : len(raw)]
        cut = np.ones(len(raw), bool)
        cut[1:] = self.ends_chunk(before, after)
        cut[bounds[:-1][bounds[:-1] < len(raw)]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=len(raw))
        keys = chunk_keys(padded, starts, lengths)
        rows = self._table.find(keys)
        unknown = np.flatnonzero(rows < 0)
        if len(unknown):
            if self._table.size + len(unknown) > 1 << (TABLE_BITS - 1):
                self._table = ChunkTable()
                unknown = np.arange(len(keys))
            new, at = np.unique(keys[unknown], return_index=True)
            at = unknown[at]
            data = padded.tobytes()
            self._table.add(new, self.encode_chunks([data[s : s + n] for s, n in zip(starts[at].tolist(), lengths[at].tolist())]))
            rows[unknown] = self._table.find(keys[unknown])
        ids, counts = self._table.ids(rows)
        upto = np.append(0, np.cumsum(counts))[np.searchsorted(starts, bounds)]
        return ids, np.diff(upto)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(vocabulary_file: str) -> TextEncoder:
    """One encoder per worker process and vocabulary."""
    if vocabulary_file not in _ENCODERS:
        _ENCODERS[vocabulary_file] = TextEncoder(vocabulary_file)
    return _ENCODERS[vocabulary_file]
