"""Training sequences of power-of-two lengths that never cross documents.

A document's ids are cut into pieces whose lengths are the binary digits of its
own length: as many full sequences as fit, then at most one piece each of half,
a quarter and so on down to one id.  Every piece is a sequence of its own, so
nothing is padded, and sequences of one length form a bucket that can be batched
together.  No row leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawstar.llm.tokens import encoder

BATCH_BYTES = 8_000_000  # texts encoded at once


def binary_pieces(total: int, longest: int) -> list[int]:
    """Lengths of the pieces of ``total`` ids, longest first; ``longest`` is a power of two."""
    lengths = [longest] * (total // longest)
    rest = total % longest
    return lengths + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def text_slices(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about ``most`` bytes."""
    sizes = np.nan_to_num(np.asarray(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), float))
    part = (np.cumsum(sizes) // most).astype(np.int64)
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges[:-1], edges[1:]):
        yield batch.slice(start, end - start)


def pack(docs: DataFrame, vocabulary_file: str, end_id: int, longest: int = 2048) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start`` (ids of the document before it),
    ``length`` (a power of two, which names its bucket), ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit) and ``sequence_id``.

    Each document is encoded whole and ends with ``end_id``; NULL and empty texts
    have only that id.  Write the result partitioned by ``length`` to keep the
    buckets apart.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary_file).encode
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, counts = encode(part["text"])
                before = np.cumsum(counts)
                ids = np.insert(ids, before, end_id).astype("<u4")
                pieces = [binary_pieces(int(n) + 1, longest) for n in counts]
                rows = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
                lengths = np.array([n for p in pieces for n in p], np.int64)
                ends = np.cumsum(lengths)
                first = before - counts + np.arange(len(counts))  # where each document starts among all ids
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(rows)),
                        pa.array(ends - lengths - first[rows]),
                        pa.array(lengths),
                        pa.array(counts[rows] + 1),
                        pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())
