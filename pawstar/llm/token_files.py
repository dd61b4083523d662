"""Token ids on disk, packed to the fewest bits that the vocabulary needs.

A data set is a folder with two Parquet tables.  ``blocks`` holds runs of whole
documents in id order: their ids and token counts, and one payload in which every
token takes ``bits`` bits.  As the width is fixed, token i of a block starts at
bit ``i * bits``: any range is found by arithmetic and unpacked with numpy.
``shards`` says how many tokens lie before each shard.  Spark's own writer commits
both, so lost executors leave no partial files, and any file system will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawstar.llm.packing import text_slices
from pawstar.llm.tokens import encoder

BLOCK_BYTES = 1_000_000  # text in a block, about; a longer document has one to itself


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids``, each in ``bits`` bits, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(spread, bitorder="little").tobytes()


def unpack_bits(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Tokens ``start`` to ``start + count`` of a payload, without reading the others."""
    first, last = start * bits // 8, -(-(start + count) * bits // 8)
    part = np.frombuffer(payload, np.uint8, last - first, first)
    if bits in (8, 16, 32):
        return part.view(f"<u{bits // 8}").astype("<u4")
    skip = start * bits - first * 8
    spread = np.unpackbits(part, bitorder="little")[skip : skip + count * bits].reshape(count, bits)
    return np.packbits(np.pad(spread, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(docs: DataFrame, folder: str, vocabulary_file: str, end_id: int, vocabulary_size: int) -> None:
    """Encode every whole text, add ``end_id``, and write all ids in ``doc_id`` order.

    NULL and empty texts have only the end id; a NULL ``doc_id`` comes first, and texts
    that share an id follow one another in the order of their hashes.  The
    texts are put in order before they are encoded: setting the ranges reads them
    twice, which encoding twice would make dear.
    """
    bits = max(1, (vocabulary_size - 1).bit_length())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, start = TaskContext.get().partitionId(), 0, 0
        text_ids = encoder(vocabulary_file).encode
        for batch in batches:
            for part in text_slices(batch, "text", BLOCK_BYTES):
                if not part.num_rows:
                    continue
                ids, counts = text_ids(part["text"])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                columns = [pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([start]), pa.array([bits], pa.int32())]
                columns += [one(part["doc_id"]), one(pa.array(counts + 1)), pa.array([pack_bits(ids, bits)])]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "start", "bits", "doc_ids", "lengths", "payload"])
                number, start = number + 1, start + len(ids)

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows that share an id are in the order of their texts' hashes, and dealt to several ranges.
    order = ["doc_id", "hash", "row"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order).select("doc_id", "text")
    layout = f"shard int, block int, start long, bits int, doc_ids array<{kind}>, lengths array<long>, payload binary"
    ordered.mapInArrow(encode, layout).write.parquet(f"{folder}/blocks")
    sums = _blocks(docs.sparkSession, folder).groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    sums.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).write.parquet(f"{folder}/shards")


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ids from the files: ``doc_id``, ``start`` (all tokens before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    blocks = _blocks(spark, folder).join(F.broadcast(spark.read.parquet(f"{folder}/shards")), "shard")  # one small row per shard
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch["lengths"][i].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = unpack_bits(batch["payload"][i].as_py(), batch["bits"][i].as_py(), 0, int(ends[-1]))
                texts = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                start = pa.array(ends - lengths + batch["start"][i].as_py())
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][i].values, start, pa.array(lengths), texts], ["doc_id", "start", "n_tokens", "ids"])

    columns = blocks.select((F.col("start") + F.col("before")).alias("start"), "bits", "doc_ids", "lengths", "payload")
    return columns.mapInArrow(unpack, f"doc_id {kind}, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, folder: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of the whole data set; only the blocks
    that hold them are read."""
    blocks = _blocks(spark, folder).join(F.broadcast(spark.read.parquet(f"{folder}/shards")), "shard")
    first = F.col("start") + F.col("before")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    found = []
    for row in blocks.where((first < start + count) & (first + size > start)).select(first.alias("first"), size.alias("n"), "bits", "payload").orderBy("first").collect():
        begin = max(start - row["first"], 0)
        end = min(start + count - row["first"], row["n"])
        found.append(unpack_bits(bytes(row["payload"]), row["bits"], begin, end - begin))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)
