"""Which messages of which topic have been applied.

A message is known by its topic, partition and offset there.  The ledger holds one bit
for each, 64 neighbouring offsets to a row, and is stored together with what the messages
changed.  So a message counts once, however often it is read: again by a stream that has
lost its checkpoint, by a retry, or by two streams.  An offset is at home in its own topic
and partition only, so further topics can go into the same warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawstar.session import materialize

OFFSETS_SCHEMA = "topic string, topic_partition int, word bigint, bits bigint"
PLACE = ["topic", "topic_partition", "partition_offset"]
_WORD = ["topic", "topic_partition", "word"]


def with_place(messages: DataFrame) -> DataFrame:
    """Messages with all columns that identify them.  Without partitions, ``msg_offset``
    is the offset in the topic's only one."""
    given = {"topic_partition": F.lit(0), "partition_offset": F.col("msg_offset")}
    return messages.withColumns({name: value for name, value in given.items() if name not in messages.columns})


def _located(messages: DataFrame) -> DataFrame:
    bit = F.expr("shiftleft(1L, cast(partition_offset & 63 as int))")
    return messages.withColumns({"word": F.shiftright(F.col("partition_offset").cast("bigint"), 6), "bit": bit})


def ledger_rows(messages: DataFrame) -> DataFrame:
    """The ledger's rows for ``messages``."""
    return _located(messages).groupBy(*_WORD).agg(F.bit_or("bit").alias("bits"))


def merged(ledger: DataFrame) -> DataFrame:
    """The ledger with one row for each word."""
    return ledger.groupBy(*_WORD).agg(F.bit_or("bits").alias("bits"))


def unapplied(messages: DataFrame, ledger: DataFrame) -> DataFrame | None:
    """The messages that ``ledger`` doesn't know, each once; None if there are none.

    Usually that is all of them, which one small aggregation shows; they are looked up
    one by one only where some were read before.  ``messages`` must be stored rows.
    """
    own = _located(messages).groupBy(*_WORD).agg(F.bit_or("bit").alias("bits"), F.count(F.lit(1)).alias("n"))
    own = materialize(own, "offsets")
    span = own.agg(F.min("word").alias("first"), F.max("word").alias("last"), F.sum("n").alias("n"), F.sum(F.bit_count("bits")).alias("distinct")).first()
    if not span["n"]:
        return None
    known = merged(ledger.where(F.col("word").between(span["first"], span["last"]))).withColumnRenamed("bits", "before")
    met = own.join(known, _WORD).where(F.col("bits").bitwiseAND(F.col("before")) != 0)
    if span["n"] == span["distinct"] and met.isEmpty():
        return messages
    fresh = _located(messages).join(known, _WORD, "left").where("before is null or before & bit = 0").dropDuplicates(PLACE)
    fresh = materialize(fresh.select(*messages.columns), "unapplied")
    return None if fresh.isEmpty() else fresh
