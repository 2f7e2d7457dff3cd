"""Text cleaning as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The white-space characters stripped from both ends of text: U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000 (the set Python's str.strip() removes).
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)


def strip_space(col: Column) -> Column:
    """Remove white space from both ends; inner characters are kept."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_text(col: Column) -> Column:
    """Strip white space and turn the empty result into NULL (idempotent)."""
    return F.nullif(strip_space(col), F.lit(""))


def is_missing(col: Column) -> Column:
    """A raw value is missing when NULL or exactly the empty string."""
    return col.isNull() | (col == F.lit(""))
