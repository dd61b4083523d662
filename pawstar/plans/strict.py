"""Strict profile: a fail-on-error load and constraint checks.

A strict load inserts every raw row into each dimension with no
de-duplication and no defaults, and a statement fails as a whole on any
violation of the star's constraints: not-NULL keys, unique natural keys,
primary keys, foreign keys and the 50-code-point limit on labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.operators.joins import lookup_id
from pawstar.operators.keys import number_in_source_order
from pawstar.schema import (
    DIMENSIONS,
    FACT_COLUMNS,
    MAX_LABEL_LENGTH,
    RECORD_TYPES,
    SUPPLIER,
    UNBOUNDED_COLUMNS,
    DimensionSpec,
    dimension_ddl,
)

VIOLATION_COUNT_SCHEMA = "table_name string, rule string, column_name string, violating_rows bigint"
VIOLATION_SCHEMA = "table_name string, rule string, column_name string, row_id bigint, bad_value string"
# Columns that may never be NULL in a strict star.
NOT_NULL = {
    "customer": ("customer_email",),
    "seller": ("seller_email",),
    "product": (
        "product_name", "product_category", "product_release_date", "product_brand", "product_color", "product_size",
    ),
    "store": (),
    "supplier": ("supplier_email",),
}


def strict_rows(raw_typed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Raw rows a strict load puts into ``spec``: all, except suppliers without an e-mail."""
    if spec is SUPPLIER:
        return raw_typed.where(F.col("supplier_email").isNotNull())
    return raw_typed


def limited_columns(spec: DimensionSpec) -> list[str]:
    return [c for c in spec.string_columns if c not in UNBOUNDED_COLUMNS]


def key_text(spec: DimensionSpec) -> Column:
    """Key parts as text joined by '|', dates as yyyy-MM-dd."""
    parts = [F.date_format(c, "yyyy-MM-dd") if RECORD_TYPES[c] == "date" else F.col(c).cast("string") for c in spec.key]
    return F.concat_ws("|", *parts)


def _key_present(spec: DimensionSpec) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.key])


def rows_with_repeated_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``key`` (all parts non-NULL) occurs more than once.

    Keys are counted with a partial aggregation, so a hot key costs one row
    per task before the shuffle; the repeated keys are then matched back
    with a semi-join, which adaptive execution turns into a broadcast when
    the measured set of repeated keys is small and splits when a key is hot.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    repeated = df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
    return df.join(repeated, key, "left_semi")


def _stack(pairs: list[tuple[str, Column]]) -> Column:
    """An array of (column_name, flag) structs for exploding per-column checks."""
    return F.array(*[F.struct(F.lit(name).alias("column_name"), flag.alias("flag")) for name, flag in pairs])


def strict_load_violations(raw_typed: DataFrame) -> DataFrame:
    """Violations a strict load of the raw rows would raise, counted per
    (table, rule, column); no rows means the load would succeed.

    Not-NULL and length checks are one aggregation per table; a repeated
    key counts all its rows, summed from per-key counts (partial
    aggregation, no join back to the raw rows).
    """
    counts = []
    for spec in DIMENSIONS:
        rows = strict_rows(raw_typed, spec)
        checks = [(("not_null", c), F.col(c).isNull()) for c in NOT_NULL[spec.name]]
        checks += [(("too_long", c), F.length(c) > MAX_LABEL_LENGTH) for c in limited_columns(spec)]
        agg = rows.agg(*[F.count_if(F.coalesce(flag, F.lit(False))).alias(f"{r}:{c}") for (r, c), flag in checks])
        stacked = agg.select(
            F.explode(F.array(*[
                F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(f"`{r}:{c}`").alias("violating_rows"))
                for (r, c), _ in checks
            ])).alias("v")
        ).select("v.*")
        counts.append(stacked.withColumn("table_name", F.lit(spec.table)))
        per_key = rows.where(_key_present(spec)).groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"))
        unique = per_key.where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violating_rows"))
        counts.append(
            unique.select(
                F.lit(spec.table).alias("table_name"), F.lit("unique").alias("rule"),
                F.lit(",".join(spec.key)).alias("column_name"), "violating_rows",
            )
        )
    out = reduce(DataFrame.unionByName, counts)
    return out.where(F.col("violating_rows") > 0).select("table_name", "rule", "column_name", F.col("violating_rows").cast("bigint"))


def strict_facts(raw_typed: DataFrame, dims: dict[str, DataFrame], base_sale_id: int = 0) -> DataFrame:
    """One fact per raw row through exact key lookups, with no defaults:
    a NULL key part (brand, colour and size included) never matches."""
    key_cols = sorted({c for d in DIMENSIONS for c in d.key})
    text = [c for c in raw_typed.columns if c.startswith("_t_")]
    rows = raw_typed.select(*key_cols, "sale_date", "sale_quantity", "sale_total_price", "source_id", "source_file", *text)
    rows = number_in_source_order(rows, text, "sale_id", base_sale_id)
    for spec in DIMENSIONS:
        rows = lookup_id(rows, dims[spec.table], spec.key, spec.id_col, spread=F.col("sale_id"))
    return rows.select(*FACT_COLUMNS)


def _violations(table: str, rule: str, column: str, rows: DataFrame, row_id: Column, bad: Column) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        row_id.cast("bigint").alias("row_id"), bad.cast("string").alias("bad_value"),
    )


def _primary_key(table: str, df: DataFrame, id_col: str) -> DataFrame:
    """NULL ids, and every row of an id held more than once."""
    ids = df.select(id_col)
    nulls = _violations(table, "primary_key", id_col, ids.where(F.col(id_col).isNull()), F.col(id_col), F.lit(None))
    every = rows_with_repeated_key(ids, [id_col])
    dups = _violations(table, "primary_key", id_col, every, F.col(id_col), F.col(id_col))
    return nulls.unionByName(dups)


def _fact_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Facts whose own id is NULL or held more than once, and those with a non-NULL id of
    a member that doesn't exist.

    The values of all id columns are counted together, in one pass over the facts; a
    second one finds the rows of the bad values, which are few in a sound star.
    """
    columns = ["sale_id", *(spec.id_col for spec in DIMENSIONS)]
    tagged = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")) for c in columns))
    values = star["fact_sales"].select("sale_id", F.explode(tagged).alias("_x")).select("sale_id", "_x.*")
    values = values.where("column_name = 'sale_id' or value is not null")
    members = reduce(DataFrame.unionAll, (star[s.table].select(F.lit(s.id_col).alias("column_name"), F.col(s.id_col).cast("bigint").alias("value")) for s in DIMENSIONS))
    used = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    bad = used.join(members, ["column_name", "value"], "left_anti").where("column_name <> 'sale_id' or value is null or _n > 1")
    bad = bad.select(F.col("column_name").alias("_column"), F.col("value").alias("_value"))
    rows = values.join(bad, (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")), "left_semi")
    rule = F.when(F.col("column_name") == "sale_id", "primary_key").otherwise("foreign_key")
    return rows.select(
        F.lit("fact_sales").alias("table_name"), rule.alias("rule"), "column_name",
        F.col("sale_id").cast("bigint").alias("row_id"), F.col("value").cast("string").alias("bad_value"),
    )


def star_constraint_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Every violating row of the stored star, one row per row and rule."""
    parts = []
    for spec in DIMENSIONS:
        dim = star[spec.table]
        parts.append(_primary_key(spec.table, dim, spec.id_col))
        dups = rows_with_repeated_key(dim.select(spec.id_col, *spec.key), list(spec.key))
        parts.append(_violations(spec.table, "unique", ",".join(spec.key), dups, F.col(spec.id_col), key_text(spec)))
        for c in NOT_NULL[spec.name]:
            parts.append(_violations(spec.table, "not_null", c, dim.where(F.col(c).isNull()), F.col(spec.id_col), F.lit(None)))
        limited = limited_columns(spec)
        if limited:
            long_vals = dim.select(
                spec.id_col,
                F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in limited])).alias("_x"),
            ).where(F.length("_x.v") > MAX_LABEL_LENGTH)
            parts.append(
                long_vals.select(
                    F.lit(spec.table).alias("table_name"), F.lit("too_long").alias("rule"), F.col("_x.c").alias("column_name"),
                    F.col(spec.id_col).cast("bigint").alias("row_id"), F.col("_x.v").alias("bad_value"),
                )
            )
    parts.append(_fact_violations(star))
    return reduce(DataFrame.unionByName, parts)


def strict_members(raw_typed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One member per strict row, numbered 1, 2, ... in source order."""
    text = [c for c in raw_typed.columns if c.startswith("_t_")]
    rows = strict_rows(raw_typed, spec).select("source_file", "source_id", *text, *spec.columns)
    return number_in_source_order(rows, text, spec.id_col).select(*spec.stored_columns)


def load_star_strict(raw_typed: DataFrame, warehouse, load_id: str = "strict") -> list[tuple[str, bool, int]]:
    """Strict whole load into an empty star, one all-or-nothing statement per table.

    A dimension statement inserts one member per strict row unless the raw
    rows violate one of that table's constraints, in which case it inserts
    nothing (the table is still created).  The fact statement then looks ids
    up in what the dimensions hold and always succeeds.  ``raw_typed`` must
    carry the ``_t_`` text columns.  Returns (table, loaded, rows) per table.
    """
    spark = raw_typed.sparkSession
    failed = {r["table_name"] for r in strict_load_violations(raw_typed).select("table_name").distinct().collect()}
    loaded = {}
    for spec in DIMENSIONS:
        ok = spec.table not in failed
        members = strict_members(raw_typed, spec) if ok else spark.createDataFrame([], dimension_ddl(spec))
        warehouse.append(spec.table, members, load_id)
        loaded[spec.table] = ok
    star = {spec.table: warehouse.read(spec.table, dimension_ddl(spec)) for spec in DIMENSIONS}
    warehouse.append("fact_sales", strict_facts(raw_typed, star), load_id)
    loaded["fact_sales"] = True
    counts = {name: warehouse.read(name).count() for name in loaded}
    return [(name, loaded[name], counts[name]) for name in loaded]
