"""A reproducible shuffle of all rows into shards of equal row counts.

Rows are numbered once in id order.  A Feistel network, a keyed bijection made of
a few hash rounds, then maps each number to its place in the shuffled order; a
place outside the table is mapped again until it falls inside (cycle walking).
A row's shard and slot follow from its number, the seed and the row count alone,
so any reader can compute where a row went without a lookup table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.llm.columns import set_aside
from pawstar.operators.keys import assign_surrogate_keys

ROUNDS = 6
WALKS = 64  # a step leaves the table with a chance below 2 / sqrt(rows); tables of under 1,000 rows have fewer outside places than this


def _feistel(number: Column, rows: int, seed: int) -> Column:
    """One pass of the network over the smallest near-square grid that holds all rows."""
    width = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    height = max(1, -(-rows // width))
    halves = F.struct(F.floor(number / width).alias("y"), (number % width).alias("x"))

    def step(state: Column, k: Column) -> Column:
        x, y = state["x"], state["y"]
        turned = F.pmod(x + F.pmod(F.xxhash64(F.lit(seed), k, y), F.lit(width)), F.lit(width))
        return F.struct(
            F.pmod(y + F.pmod(F.xxhash64(F.lit(seed), -k, turned), F.lit(height)), F.lit(height)).alias("y"), turned.alias("x")
        )

    rounds = F.array(*(F.lit(k) for k in range(1, ROUNDS // 2 + 1)))
    return F.aggregate(rounds, halves, step, lambda s: s["y"] * width + s["x"])


def shuffled_place(number: Column, rows: int, seed: int = 0) -> Column:
    """The place, 0 to ``rows - 1``, of row ``number`` (from 0) in the shuffled order."""
    first = _feistel(number, rows, seed)
    walk = F.sequence(F.lit(1), F.lit(WALKS))
    return F.aggregate(walk, first, lambda at, _: F.when(at < rows, at).otherwise(_feistel(at, rows, seed)))


def assign_shards(rows: DataFrame, order: list[str], shards: int = 24, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0).

    Shards differ by one row at most.  ``order`` fixes the numbering; rows equal in
    it are interchangeable, NULLs come first.  Give this the id and small columns
    only, and join large ones to the result where the shards are written.  Columns of
    ``rows`` named ``shard`` or ``slot`` give way to the new ones; others stay.
    """
    named, given = set_aside(rows)
    numbered = assign_surrogate_keys(named, [F.col(f"given_{rows.columns.index(c)}").asc() for c in order], "number")
    total = numbered.count()
    place = shuffled_place(F.col("number") - 1, total, seed)
    kept = [c for c, name in zip(given, rows.columns) if name.lower() not in ("shard", "slot")]
    return numbered.withColumn("place", place).select(
        *kept, (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("long").alias("slot")
    )
