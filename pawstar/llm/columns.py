"""Columns of one's own beside those of the caller, whatever they are called."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(rows: DataFrame, but: str = "", **own: Column) -> tuple[DataFrame, list[Column]]:
    """``rows`` with the columns ``own`` added and all others renamed, and the expressions
    that give these their names back.  The column ``but`` is left out."""
    names = {c: f"given_{i}" for i, c in enumerate(rows.columns) if c != but}
    given = [F.col(f"`{c}`").alias(name) for c, name in names.items()]
    return rows.select(*given, *(c.alias(name) for name, c in own.items())), [F.col(name).alias(c) for c, name in names.items()]
