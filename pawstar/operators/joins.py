"""Natural-key lookups of surrogate ids.

A raw or message row looks up each dimension by its natural key with a left
join, so a NULL key part or an unknown key gives a NULL id.  The dimension
side holds one row per key, but the fact side can be heavily skewed (one bulk
buyer may own a large share of all sales).  The dimension's size is counted
first: a dimension under ``broadcast_rows`` rows is broadcast (no shuffle of
the fact side at all).  For a larger one, a sketch of the fact side's keys finds
those that fill more than a part of a task.  They are few, so their members are
broadcast, and their rows, like those without a key, are spread over all tasks of
the join that serves the others.  The (id, key) projection is written once, so
the size check and the join read the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.session import materialize

BROADCAST_ROWS = 250_000
HOT_SHARE = 1000  # a key is frequent if more than one in so many rows have it


def lookup_id(
    rows: DataFrame,
    dim: DataFrame,
    key: Sequence[str],
    id_col: str,
    spread: Column | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    size: int | None = None,
) -> DataFrame:
    """Add ``id_col`` to ``rows`` from ``dim`` matched on ``key`` (plain equality).

    ``spread`` is a well-distributed integer column of ``rows`` (such as a
    row id) by which rows of frequent keys are spread; by default all row
    columns are hashed.  Should ``dim`` hold a key more than once, the
    smallest id is used, so every row still gets exactly one id.  ``size``
    is the dimension's row count when the caller knows it from stored files;
    otherwise the (id, key) projection is written once and counted.
    """
    key = list(key)
    ids = dim.where(F.col(id_col).isNotNull()).groupBy(*key).agg(F.min(id_col).alias(id_col))
    if size is None:
        ids = materialize(ids, "lookup")
        size = ids.count()
    if size <= broadcast_rows:
        return rows.join(F.broadcast(ids), key, "left")
    hashed = F.xxhash64(*key)
    hot = hashed.isin(frequent_values(rows.select(hashed.alias("key")), "key"))
    apart = reduce(or_, (F.col(c).isNull() for c in key), hot)
    place = F.pmod(F.xxhash64(spread if spread is not None else F.struct(*rows.columns)), F.lit(1 << 20)) + 1
    dealt = rows.join(F.broadcast(ids.where(hot).withColumnRenamed(id_col, "_hot_id")), key, "left")
    dealt = dealt.withColumn("_place", F.when(apart, place).otherwise(0))
    joined = dealt.join(ids.where(~hot).withColumn("_place", F.lit(0).cast("bigint")), [*key, "_place"], "left")
    return joined.withColumn(id_col, F.coalesce(id_col, "_hot_id")).drop("_place", "_hot_id")


def frequent_values(rows: DataFrame, column: str, share: int = HOT_SHARE) -> list:
    """Values that more than one in ``share`` rows hold, so fewer than ``share`` of them.
    A sketch of bounded size counts them; it may overestimate, but misses none."""
    found = rows.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k({column}, {share}, {16 * share})").alias("top"), F.count(F.lit(1)).alias("n")
    ).first()
    return [r["item"] for r in found["top"] or [] if r["count"] * share > found["n"]]
