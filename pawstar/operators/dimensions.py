"""Dimension maintenance: one member per natural key.

* batch  (insert-only, SCD type 0): the first raw row per new key becomes the
  member; stored members never change.
* stream (upsert, SCD type 1): the last message per key overwrites every
  attribute, NULLs included; stored ids are kept.

Choosing a row per key uses ``min``/``max`` of a struct whose leading fields
are the order, so the whole winning row is kept and the aggregation is
partial (map-side), which keeps a hot key from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.operators.keys import assign_surrogate_keys, max_id
from pawstar.schema import WRITTEN_BY, DimensionSpec


def with_defaults(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Fill NULL key parts that have a stored default ('Unknown', 'Standard')."""
    for name, value in spec.defaults.items():
        df = df.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return df


def require_key(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows whose natural key parts are all non-NULL."""
    cond = F.lit(True)
    for c in spec.key:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def first_per_key(rows: DataFrame, spec: DimensionSpec, order: list[Column]) -> DataFrame:
    """The first row per key by ``order`` then the attributes ascending (NULLs first)."""
    attrs = list(spec.attributes)
    pick = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(a) for a in attrs]))
    picked = rows.groupBy(*spec.key).agg(pick.alias("_pick"))
    return picked.select(*spec.key, *[F.col(f"_pick.{a}").alias(a) for a in attrs]).select(*spec.columns)


def new_members(candidates: DataFrame, stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Candidates whose key is not stored (exact match)."""
    return candidates.join(stored.select(*spec.key), list(spec.key), "left_anti")


def insert_new_members(rows: DataFrame, stored: DataFrame, spec: DimensionSpec, order: list[Column]) -> DataFrame:
    """New members from typed raw rows, numbered after the largest stored id
    in ascending key order."""
    usable = require_key(with_defaults(rows, spec), spec)
    fresh = new_members(first_per_key(usable, spec, order), stored, spec)
    base = max_id(stored, spec.id_col)
    keyed = assign_surrogate_keys(fresh, [F.col(c).asc_nulls_first() for c in spec.key], spec.id_col, base)
    return keyed.select(*spec.stored_columns)


def upsert_members(
    messages: DataFrame,
    stored: DataFrame,
    spec: DimensionSpec,
    sequence: str = "msg_offset",
    base_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply messages in ``sequence`` order; the last one per key wins.

    Returns ``(final, changed)``: the whole resulting dimension, and the
    members that this set of messages wrote (updated or new), with the sequence of
    the message whose attributes they hold in ``written_by``.  Where ``stored`` has
    that column, earlier messages leave a member as it is, so sets of messages may
    be applied in any order.  A new key is
    numbered after the largest stored id (``base_id`` when the caller knows
    it) by the sequence of its first message.
    """
    attrs = list(spec.attributes)
    usable = require_key(messages, spec)
    latest = usable.groupBy(*spec.key).agg(
        F.max(F.struct(F.col(sequence).alias("_seq"), *[F.col(a) for a in attrs])).alias("_last"),
        F.min(sequence).alias("_first_seq"),
    )
    latest = latest.select(*spec.key, "_first_seq", F.col("_last._seq").alias(WRITTEN_BY), *[F.col(f"_last.{a}").alias(a) for a in attrs])
    stands = F.col(WRITTEN_BY) if WRITTEN_BY in stored.columns else F.lit(None).cast("bigint")
    stored_keys = stored.select(spec.id_col, *spec.key, stands.alias("_stands")).where(F.col(spec.id_col).isNotNull())
    matched = latest.join(stored_keys, list(spec.key), "left")
    later = F.col("_stands").isNull() | (F.col(WRITTEN_BY) > F.col("_stands"))
    updated = matched.where(F.col(spec.id_col).isNotNull() & later).select(*spec.stored_columns, WRITTEN_BY)
    fresh = matched.where(F.col(spec.id_col).isNull()).drop(spec.id_col, "_stands")
    base = base_id if base_id is not None else max_id(stored, spec.id_col)
    added = assign_surrogate_keys(fresh, [F.col("_first_seq").asc()], spec.id_col, base).select(*spec.stored_columns, WRITTEN_BY)
    changed = updated.unionByName(added)
    untouched = stored.join(updated.select(spec.id_col), spec.id_col, "left_anti").select(*spec.stored_columns)
    return untouched.unionByName(changed.drop(WRITTEN_BY)), changed


def load_members(
    rows: DataFrame,
    stored: DataFrame,
    spec: DimensionSpec,
    profile: str,
    order: list[Column] | None = None,
) -> DataFrame:
    """Members written by one load of ``rows`` under a load profile.

    * ``batch``: new keys only, first row per key in ``order`` (insert-only);
    * ``stream``: changed and new members, last message per ``msg_offset``;
    * ``strict``: one member per row, no de-duplication or defaults, numbered
      after the stored ids in ``order``.
    """
    if profile == "batch":
        return insert_new_members(rows, stored, spec, order or [])
    if profile == "stream":
        return upsert_members(rows, stored, spec)[1].select(*spec.stored_columns)
    if profile == "strict":
        base = max_id(stored, spec.id_col)
        return assign_surrogate_keys(rows.select(*spec.columns, *[o for o in rows.columns if o.startswith("_")]),
                                     order or [F.col(c).asc_nulls_first() for c in spec.columns],
                                     spec.id_col, base).select(*spec.stored_columns)
    raise ValueError(f"unknown load profile {profile!r}")
