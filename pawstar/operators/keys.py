"""Stable, dense surrogate ids without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned on the id order, sorted within each
partition and written once; each partition's row count then gives its
offset, and an id is ``base + offset + position in partition + 1``.  Only the
per-partition counts (one row per partition) travel to a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawstar.session import materialize


def source_order(text_columns: list[str]) -> list[Column]:
    """Source order of raw rows: file, line id as a number (NULL last), then
    the remaining text columns ascending with NULLs first."""
    return [
        F.col("source_file").asc_nulls_first(),
        F.col("source_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in text_columns],
    ]


def source_order_fields() -> list[Column]:
    """Source order as plain values for comparing structs (whose fields sort
    NULLs first): file, whether the line id is missing, line id."""
    return [F.col("source_file"), F.col("source_id").isNull(), F.col("source_id")]


def with_ties(rows: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Replace the text columns by ``_ties``, which holds them only where several rows have
    the same file and line id.  Everywhere else these two alone give the source order.
    """
    # Different lines whose hashes are equal keep their text too, which changes no order.
    rows = rows.withColumn("_line", F.xxhash64("source_file", "source_id"))
    repeated = rows.groupBy("_line").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_line", F.lit(True).alias("_repeated"))
    marked = rows.join(materialize(repeated, "repeated-lines"), "_line", "left")
    return marked.withColumn("_ties", F.when(F.col("_repeated"), F.struct(*text_columns))).drop("_line", "_repeated", *text_columns)


def number_in_source_order(rows: DataFrame, text_columns: Sequence[str], id_col: str, base: int = 0) -> DataFrame:
    """Number raw rows in source order.  The text columns serve the order alone; they aren't
    returned, and only lines that need them to break a tie are sorted with them."""
    if not text_columns:
        return assign_surrogate_keys(rows, source_order([]), id_col, base)
    return assign_surrogate_keys(with_ties(rows, text_columns), source_order(["_ties"]), id_col, base, sort_only=["_ties"])


def assign_surrogate_keys(
    df: DataFrame,
    order: list[Column],
    id_col: str,
    base: int = 0,
    partitions: int | None = None,
    sort_only: Sequence[str] = (),
) -> DataFrame:
    """Number the rows ``base + 1, base + 2, ...`` following ``order``.

    ``order`` must be a total order up to rows that are equal in every
    column (those may take their ids in any order, and are spread over
    several partitions even when one such group is a large share of all rows).  The result is written
    to the shared folder, so later actions see the same ids.  The columns in ``sort_only``
    serve the order alone; they are neither written nor returned.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal in every order column (repeated lines) are interchangeable;
    # a per-row tie-breaker spreads such a group of copies over several
    # ranges instead of one.
    order = [*order, F.col("_tie").asc()]
    df = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ranged.drop("_tie", *sort_only).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")),
        "ids",
    )
    # Running total over the per-partition counts: one row per partition, so
    # this unpartitioned window is bounded by the partition count, not the data.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
        .select("_part", "_first", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_before"))
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(base) + F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_first", "_before")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table (a one-row aggregate)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
