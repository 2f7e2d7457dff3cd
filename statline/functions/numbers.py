"""Lenient number reading with explicit syntax, as Spark column expressions.

Accepted number syntax: an optional sign, then digits with an optional point
and optional digits, or a point and digits, then an optional exponent. The
text is stripped of white space first. Casting alone would also accept forms
such as ``1d`` or ``0x1p3``, so every cast sits behind a pattern guard.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from statline.functions.text import is_missing, strip_space

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
SPECIAL_PATTERN = r"^[+-]?(nan|inf|infinity)$"


def _shifted(text: Column) -> Column:
    """Whole part of a number with a point or an exponent, its digits moved as text."""
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    digits = F.concat(whole, F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    # Beyond this many places only zero still fits, or nothing is left.
    places = F.length(whole) + F.when(exponent == "", 0).otherwise(F.coalesce(
        exponent.try_cast("int"), F.when(exponent.startswith("-"), -1000).otherwise(1000)))
    kept = (F.when((places <= 0) | digits.rlike("^0*$"), F.lit("0"))
            .when(places <= 1000, F.substring(F.rpad(digits, places, "0"), F.lit(1), places)))
    return F.concat(F.regexp_extract(text, r"^([+-]?)", 1), kept).try_cast("bigint")


def read_integer(text: Column) -> Column:
    """BIGINT value truncated toward zero, or NULL when unreadable or out of range."""
    t = strip_space(text)
    # Plain integers need a single cast. The rest is rare and long, and stands in a
    # lambda, which keeps it out of the generated code of every field.
    other = F.transform(F.filter(F.array(t), lambda x: x.rlike(DECIMAL_PATTERN)), _shifted)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint")).otherwise(F.get(other, F.lit(0)))


def integer_reject(text: Column, required: bool) -> Column:
    """Reason a raw integer field is rejected, or NULL when it is acceptable."""
    missing = F.lit("required_missing") if required else F.lit(None).cast("string")
    return (F.when(is_missing(text), missing)
            .when(read_integer(text).isNull(), F.lit("not_integer")))


def read_double(text: Column) -> Column:
    """DOUBLE value (NaN and infinities allowed), or NULL when unreadable."""
    t = strip_space(text)
    low = F.lower(t)
    return (
        F.when(low.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(low.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
        .when(low.rlike(r"^\+?inf(inity)?$"), F.lit(float("inf")))
        .when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    )


def double_reject(text: Column) -> Column:
    """Reason a raw fractional field is rejected, or NULL when acceptable."""
    return (F.when(is_missing(text), F.lit(None).cast("string"))
            .when(read_double(text).isNull(), F.lit("not_number")))


def normalize_code(cleaned: Column) -> Column:
    """Pad a single ASCII digit to two characters; keep other text unchanged."""
    return F.when(cleaned.rlike(r"^[0-9]$"), F.concat(F.lit("0"), cleaned)).otherwise(cleaned)
