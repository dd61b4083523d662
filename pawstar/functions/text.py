"""Whitespace-aware string helpers.

White space means the Unicode White_Space characters, so tabs, line breaks,
no-break and ideographic spaces all count.  Spark's one-argument ``trim``
only removes ASCII spaces; the two-argument form strips any character of a
given set without a regular expression, which keeps it cheap per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 Unicode White_Space code points: U+0009-U+000D, U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = "".join(
    chr(cp)
    for cp in [
        0x0009, 0x000A, 0x000B, 0x000C, 0x000D, 0x0020, 0x0085, 0x00A0, 0x1680,
        0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008,
        0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    ]
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def is_blank(c: str | Column) -> Column:
    """True for an empty or white-space-only value, NULL for NULL."""
    return strip_space(c) == F.lit("")


def is_padded(c: str | Column) -> Column:
    """True for a non-blank value with leading or trailing white space."""
    stripped = strip_space(c)
    return (stripped != F.lit("")) & (stripped != col_of(c))


def blank_to_null(c: str | Column) -> Column:
    """Keep a value untouched unless it is blank, which becomes NULL."""
    return F.when(~is_blank(c), col_of(c))


def trim_to_null(c: str | Column) -> Column:
    """Strip white space; an empty result becomes NULL."""
    return F.nullif(strip_space(c), F.lit(""))


def code_points(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.length(col_of(c))
