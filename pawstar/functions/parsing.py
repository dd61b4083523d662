"""Typing rules for raw sale text, one Column expression per rule.

Every rule maps bad input to NULL rather than failing, so the expressions
behave the same with ANSI mode on or off, and applying a rule to an already
typed column is a no-op (see ``pawstar.plans.raw.type_raw_sales``).

Batch rules (CSV loads):
  int    - white space stripped; sign, digits and an optional fraction; the
           integer part is kept ('41.0' -> 41, '3.7' -> 3); else NULL.
  double - white space stripped; a decimal number with optional exponent.
  date   - exactly M/d/yyyy with a real calendar day.

Stream rules (JSON messages):
  numbers read as a decimal number and truncated toward zero for ints;
  dates in the first matching of yyyy-M-d, M/d/yyyy and d.M.yyyy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pawstar.functions.text import col_of, strip_space

_INT_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Date layouts accepted by the stream, in the order they are tried.
_STREAM_DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$", "d.M.yyyy"),
)
_BATCH_DATE = _STREAM_DATE_FORMATS[1]


def _as_text(c: str | Column) -> Column:
    return col_of(c).cast("string")


def _try_date(text: Column, pattern: str, layout: str) -> Column:
    return F.when(text.rlike(pattern), F.try_to_date(text, layout))


def batch_int(c: str | Column) -> Column:
    """Integer part of a plain decimal, or NULL ('41.0'->41, '1e3'->NULL)."""
    text = strip_space(_as_text(c))
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(_INT_TEXT), whole.try_cast("int"))


def line_id(c: str | Column) -> Column:
    """A raw line id: the int rule, as a bigint."""
    return batch_int(c).cast("bigint")


def batch_double(c: str | Column) -> Column:
    """A decimal number with optional exponent ('1e3'->1000.0), else NULL."""
    text = strip_space(_as_text(c))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def batch_date(c: str | Column) -> Column:
    """Exactly M/d/yyyy on a real calendar day, else NULL."""
    pattern, layout = _BATCH_DATE
    return _try_date(_as_text(c), pattern, layout)


def lenient_double(c: str | Column) -> Column:
    """Stream number: white space allowed around a decimal number."""
    return batch_double(c)


def lenient_int(c: str | Column) -> Column:
    """Stream int: a decimal number truncated toward zero; NULL beyond 32 bits."""
    return lenient_double(c).try_cast("int")


def stream_date(c: str | Column) -> Column:
    """First of yyyy-M-d, M/d/yyyy and d.M.yyyy that matches the whole, untrimmed text."""
    text = _as_text(c)
    return F.coalesce(*[_try_date(text, p, layout) for p, layout in _STREAM_DATE_FORMATS])


BATCH_RULES = {"int": batch_int, "double": batch_double, "date": batch_date}
STREAM_RULES = {"int": lenient_int, "double": lenient_double, "date": stream_date}
