"""Aggregation building blocks for the marts.

Money is summed as ``decimal(38,10)`` and converted to double at the end, so
a sum is exact and does not depend on partitioning or summation order, and
partial sums can be re-aggregated (aggregate facts by id first, join the
dimension, then roll up by its attributes) without drift.  What a value has
beyond that range, in size or in decimals, is summed beside it as a double, so
no value is lost: ``exact_sum`` and ``rest_sum`` together give ``total``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = "decimal(38,10)"
EXACT_LIMIT = 1e15  # larger values are summed as doubles; below it, 1e13 rows can't overflow


def exact(c: str | Column) -> Column:
    """The value as a decimal, NULL from ``EXACT_LIMIT`` on."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(col) < EXACT_LIMIT, col.try_cast(EXACT))


def exact_sum(c: str | Column) -> Column:
    """Exact sum, still as a decimal (NULLs skipped, NULL if none)."""
    return F.sum(exact(c))


def rest_sum(c: str | Column) -> Column:
    """Sum of what ``exact_sum`` leaves out, NULL if there are no values at all."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("double") - F.coalesce(exact(col).cast("double"), F.lit(0.0)))


def total(exact_part: str | Column, rest: str | Column) -> Column:
    """The whole sum as a double, from its two parts."""
    return F.coalesce(as_double(exact_part), F.lit(0.0)) + as_double(rest)


def as_double(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when either is NULL or ``den`` is zero."""
    return F.try_divide(num, den)


def avg_order_total(df: DataFrame, keys: Sequence[str], order_id: str = "sale_id", value: str = "sale_total_price") -> DataFrame:
    """Average per group of each order's summed ``value``.  Orders whose values are
    all NULL don't count; a group of only such orders has a NULL average.  Two
    aggregations: per (group, order), then per group; when ``order_id`` is known to be
    unique the first step can be skipped, as the marts do."""
    per_order = df.groupBy(*keys, order_id).agg(total(exact_sum(value), rest_sum(value)).alias("_order"))
    average = safe_ratio(total(exact_sum("_order"), rest_sum("_order")), F.count("_order"))
    return per_order.groupBy(*keys).agg(average.alias("avg_order_value"))


def top_k(df: DataFrame, measure: str, k: int, ascending: bool, tie: str) -> DataFrame:
    """First ``k`` rows by ``measure`` (descending: NULLs last; ascending:
    NULLs first), ties by ``tie`` ascending with NULL last.  Planned as a
    per-partition top-k and a merge (``TakeOrderedAndProject``)."""
    primary = F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last()
    return df.orderBy(primary, F.col(tie).asc_nulls_last()).limit(k)


def pearson(df: DataFrame, x: str, y: str, name: str) -> DataFrame:
    """One-row Pearson correlation with NULL inputs counted as 0; NULL when
    a series is constant or there are no rows."""
    xs = F.coalesce(F.col(x).cast("double"), F.lit(0.0))
    ys = F.coalesce(F.col(y).cast("double"), F.lit(0.0))
    return df.agg(
        safe_ratio(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys)).cast("double").alias(name)
    )


def period_growth(df: DataFrame, partition: Sequence[str], order: str, value: str) -> DataFrame:
    """Previous row's ``value`` within each partition and the relative change."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_first())
    prev = F.lag(value).over(w)
    return df.withColumn("prev_revenue", prev).withColumn(
        "mom_growth", safe_ratio(F.col(value) - F.col("prev_revenue"), F.col("prev_revenue"))
    )
