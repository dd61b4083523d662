"""Data-quality reports over raw sale rows and the stored star.

Each report is one or two aggregation passes: per-column checks are
computed side by side in a single aggregation and then unpivoted with
``explode``; per-key reports aggregate by (key, attributes) first so that
a hot key is reduced map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.functions.parsing import BATCH_RULES, STREAM_RULES, batch_date, batch_int
from pawstar.functions.text import code_points, is_blank, is_padded, strip_space, trim_to_null
from pawstar.operators.dimensions import require_key, with_defaults
from pawstar.plans.raw import type_raw_sales
from pawstar.plans.strict import key_text
from pawstar.schema import (
    CUSTOMER,
    DIMENSIONS,
    MAX_LABEL_LENGTH,
    PRODUCT,
    RECORD_COLUMNS,
    RECORD_TYPES,
    TYPED_COLUMNS,
)

EMAIL_COLUMNS = ["customer_email", "seller_email", "store_email", "supplier_email"]


def _unpivot(agg: DataFrame, names: list[str], measures: list[str], extra: dict[str, list] | None = None) -> DataFrame:
    """One row per name from a one-row aggregate with columns ``<measure>__<name>``."""
    structs = []
    for i, name in enumerate(names):
        fields = [F.lit(name).alias("column_name")]
        for key, values in (extra or {}).items():
            fields.append(F.lit(values[i]).alias(key))
        fields += [F.col(f"`{m}__{name}`").cast("bigint").alias(m) for m in measures]
        structs.append(F.struct(*fields))
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def _count(flag: Column) -> Column:
    return F.count_if(F.coalesce(flag, F.lit(False)))


def _batch_rule(name: str):
    return batch_int if name == "id" else BATCH_RULES[RECORD_TYPES[name]]


def raw_quality_profile(raw_text: DataFrame) -> DataFrame:
    """Per raw column: NULLs, blanks, padded values, values that fail typing
    and values over 50 code points.

    Each row is unpivoted into (column, value, untypable) triples inside the
    scan and counted per column with five measures; the partial aggregation
    leaves one row per column and task, and keeps the aggregation small
    enough for whole-stage code generation.
    """
    names = ["id", *RECORD_COLUMNS]
    types = {n: "bigint" if n == "id" else RECORD_TYPES[n] for n in names}
    cells = F.array(*[
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(n).alias("value"),
            (F.lit(False) if types[n] == "string" else _batch_rule(n)(F.col(n)).isNull()).alias("untypable"),
        )
        for n in names
    ])
    v = F.col("value")
    counts = raw_text.select(F.explode(cells).alias("_c")).select("_c.*").groupBy("column_name").agg(
        _count(v.isNull()).cast("bigint").alias("null_count"),
        _count(is_blank(v)).cast("bigint").alias("blank_count"),
        _count(is_padded(v)).cast("bigint").alias("padded_count"),
        _count(~is_blank(v) & F.col("untypable")).cast("bigint").alias("bad_count"),
        _count(code_points(v) > MAX_LABEL_LENGTH).cast("bigint").alias("long_count"),
    )
    kinds = raw_text.sparkSession.createDataFrame(list(types.items()), "column_name string, target_type string")
    return F.broadcast(kinds).join(counts, "column_name", "left").select(
        "column_name", "target_type",
        *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m)
          for m in ["null_count", "blank_count", "padded_count", "bad_count", "long_count"]],
    )


def raw_bad_values(raw_text: DataFrame) -> DataFrame:
    """One row per raw row and typed column whose non-blank value cannot be typed."""
    names = ["id", *TYPED_COLUMNS]
    checks = F.array(*[
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(n).alias("raw_value"),
            (~is_blank(n) & _batch_rule(n)(F.col(n)).isNull()).alias("bad"),
        )
        for n in names
    ])
    exploded = raw_text.select("source_file", "id", F.explode(checks).alias("_c"))
    return exploded.where(F.col("_c.bad")).select("source_file", "id", "_c.column_name", "_c.raw_value")


def natural_key_conflicts(raw_typed: DataFrame) -> DataFrame:
    """Natural keys whose usable raw rows carry more than one attribute tuple."""
    parts = []
    for spec in DIMENSIONS:
        usable = require_key(with_defaults(raw_typed, spec), spec)
        tuples = usable.groupBy(*spec.key, *spec.attributes).agg(F.count(F.lit(1)).alias("_n"))
        per_key = tuples.groupBy(*spec.key).agg(F.sum("_n").alias("raw_rows"), F.count(F.lit(1)).alias("versions"))
        parts.append(
            per_key.where(F.col("versions") > 1).select(
                F.lit(spec.name).alias("dimension"), key_text(spec).alias("natural_key"),
                F.col("raw_rows").cast("bigint"), F.col("versions").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def near_duplicate_emails(raw_text: DataFrame) -> DataFrame:
    """E-mails that differ only by case or surrounding white space."""
    pairs = F.array(*[F.struct(F.lit(c).alias("email_column"), F.col(c).alias("spelling")) for c in EMAIL_COLUMNS])
    seen = raw_text.select(F.explode(pairs).alias("_e")).select("_e.*")
    seen = seen.withColumn("normalized_email", F.lower(strip_space("spelling")))
    seen = seen.where(F.col("spelling").isNotNull() & (F.col("normalized_email") != F.lit("")))
    spellings = seen.groupBy("email_column", "normalized_email", "spelling").agg(F.count(F.lit(1)).alias("_n"))
    per = spellings.groupBy("email_column", "normalized_email").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sum("_n").cast("bigint").alias("raw_rows")
    )
    return per.where(F.col("spellings") > 1)


def unmatched_raw_keys(raw_typed: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Raw rows whose lookups would fail against the stored members, by reason."""
    parts = []
    for spec in DIMENSIONS:
        rows = with_defaults(raw_typed, spec)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.key])
        nulls = rows.where(~present).agg(F.count(F.lit(1)).alias("raw_rows")).select(
            F.lit(spec.name).alias("dimension"), F.lit("null_key").alias("reason"),
            F.col("raw_rows").cast("bigint"), F.lit(0).cast("bigint").alias("distinct_keys"),
        )
        keys = rows.where(present).groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"))
        new = keys.join(star[spec.table].select(*spec.key), list(spec.key), "left_anti").agg(
            F.sum("_n").cast("bigint").alias("raw_rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_keys")
        )
        new = new.select(F.lit(spec.name).alias("dimension"), F.lit("new_key").alias("reason"), "raw_rows", "distinct_keys")
        parts += [nulls, new]
    return reduce(DataFrame.unionByName, parts).where(F.col("raw_rows") > 0)


def customer_change_preview(raw_typed: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored customer attributes that an overwrite from each customer's last
    raw row (source order, NULL line ids first) would change."""
    spec = CUSTOMER
    attrs = list(spec.attributes)
    latest = raw_typed.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(
        F.max(F.struct(
            F.col("source_file"), F.col("source_id").isNotNull(), F.col("source_id"), *[F.col(a) for a in attrs]
        )).alias("_last")
    )
    stored = customers.select("customer_id", "customer_email", *[F.col(a).alias(f"_old_{a}") for a in attrs])
    both = stored.join(latest, "customer_email", "inner")
    diffs = F.array(*[
        F.struct(
            F.lit(a).alias("column_name"),
            F.col(f"_old_{a}").cast("string").alias("stored_value"),
            F.col(f"_last.{a}").cast("string").alias("new_value"),
            (~F.col(f"_old_{a}").eqNullSafe(F.col(f"_last.{a}"))).alias("changed"),
        )
        for a in attrs
    ])
    out = both.select("customer_id", "customer_email", F.explode(diffs).alias("_d")).where(F.col("_d.changed"))
    return out.select("customer_id", "customer_email", "_d.column_name", "_d.stored_value", "_d.new_value")


def _line_digest(columns: list[str]) -> Column:
    """SHA-256 of a whole row of text.  Each value goes in with its length before it, a
    NULL as a dash, so different rows never give the same input."""
    parts = [F.coalesce(F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def file_load_summary(raw_text: DataFrame) -> DataFrame:
    """Per raw file: rows, repeated lines, sale-date usability, missing
    customer keys and the sale-date range.

    Lines are compared by their digests, so a task holds 32 bytes of each line, not its text."""
    date = batch_date(F.col("sale_date"))
    lines = raw_text.select(
        "source_file", _line_digest(raw_text.columns).alias("_line"), date.alias("_date"),
        (F.col("sale_date").isNotNull() & date.isNull()).alias("_bad"),
        F.col("customer_email").isNull().alias("_no_customer"),
    )
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        (F.count(F.lit(1)) - F.count_distinct("_line")).alias("repeated_rows"),
        F.count("_date").alias("usable_dates"),
        F.count_if("_bad").alias("bad_dates"),
        F.count_if("_no_customer").alias("null_customer_keys"),
        F.min("_date").alias("first_sale_date"),
        F.max("_date").alias("last_sale_date"),
    )


def _stream_value(name: str) -> Column:
    """The value the stream applies for record column ``name``, computed
    from its raw text in ``_t_<name>``."""
    text = F.col(f"_t_{name}")
    kind = RECORD_TYPES[name]
    if kind == "string":
        value = trim_to_null(text)
        if name in PRODUCT.defaults:
            value = F.coalesce(value, F.lit(PRODUCT.defaults[name]))
    else:
        value = STREAM_RULES[kind](F.when(~is_blank(text), text))
    if name == "sale_quantity":
        value = F.coalesce(value, F.lit(0))
    elif name == "sale_total_price":
        value = F.coalesce(value, F.lit(0.0))
    return value


def batch_stream_disagreements(raw_text: DataFrame) -> DataFrame:
    """Per record column, rows whose batch-typed value differs from the value
    the stream would apply after publishing and cleaning."""
    typed = with_defaults(type_raw_sales(raw_text, keep_text=True), PRODUCT)
    aggs = [
        _count(~F.col(name).eqNullSafe(_stream_value(name))).alias(f"differing_rows__{name}")
        for name in RECORD_COLUMNS
    ]
    return _unpivot(typed.agg(*aggs), RECORD_COLUMNS, ["differing_rows"])
