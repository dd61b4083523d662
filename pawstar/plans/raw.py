"""Typing raw sale text into the raw sales table (batch rules)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.functions.parsing import BATCH_RULES, line_id
from pawstar.schema import RECORD_COLUMNS, RECORD_TYPES

RAW_SALES_TYPES = {"source_file": "string", "source_id": "bigint", **RECORD_TYPES}


def _typed(df: DataFrame, name: str, target: str, rule) -> Column:
    """Apply ``rule`` unless the column already has the target type."""
    if df.schema[name].dataType.simpleString() == target:
        return F.col(name)
    return rule(name)


def type_raw_sales(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Raw text rows to the typed raw table, in one projection.

    ``source_id`` is the line id read by the int rule, as a bigint.  Strings stay exactly
    as given; ints, doubles and dates follow the batch rules and become NULL
    when they cannot be read.  A typed table passes through unchanged.
    With ``keep_text`` the original text of each record column is kept as
    ``_t_<name>`` (used to break ties in source order).
    """
    if "source_id" in raw.columns:
        source_id = _typed(raw, "source_id", "bigint", line_id).alias("source_id")
    elif "id" in raw.columns:
        source_id = _typed(raw, "id", "bigint", line_id).alias("source_id")
    else:
        source_id = F.lit(None).cast("bigint").alias("source_id")
    cols = [F.col("source_file"), source_id]
    for name in RECORD_COLUMNS:
        target = RECORD_TYPES[name]
        if target == "string":
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(_typed(raw, name, target, BATCH_RULES[target]).alias(name))
    if keep_text:
        cols += [F.col(name).cast("string").alias(f"_t_{name}") for name in RECORD_COLUMNS]
    return raw.select(*cols)


