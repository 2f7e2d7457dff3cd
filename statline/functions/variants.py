"""Navigation of parsed JSON (Variant) values as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# JSON white space, used to test the first character of a body cheaply.
_JSON_WS = "[ \\t\\n\\r]*"
OBJECT_TEXT = "^" + _JSON_WS + "\\{"
EMPTY_OBJECT_TEXT = "^" + _JSON_WS + "\\{" + _JSON_WS + "\\}" + _JSON_WS + "$"

# Numbers are parsed as strings between two noncharacters, which no text holds. So they
# keep their spelling (1.50, 1e3) and stay apart from real strings.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"
#: Another one, to tell where a body ends.
END_MARK = "\ufdd2"
_NOT_NUMBERS = r'(?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9.eE+-])"


def mark_numbers(json_text: Column) -> Column:
    """JSON text with every number as a marked string; malformed numbers stay malformed."""
    return F.regexp_replace(json_text, rf"\G({_NOT_NUMBERS})({_NUMBER})", f'$1"{_OPEN}$2{_CLOSE}"')


def member(v: Column, name: str) -> Column:
    """Member ``name`` of an object as a Variant; JSON null stays a (non-NULL) value."""
    return F.variant_get(v, f"$.{name}", "variant")


def as_array(v: Column) -> Column:
    """The elements of a JSON array, or NULL when the value is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    """Whether a Variant value is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_string(v: Column) -> Column:
    """Whether a Variant value is a JSON string."""
    return (F.schema_of_variant(v) == F.lit("STRING")) & ~F.variant_get(v, "$", "string").startswith(_OPEN)


def string_value(v: Column) -> Column:
    """The content of a JSON string, NULL for any other value."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def cell_text(v: Column) -> Column:
    """A cell as text: string content, numbers as spelled, JSON text for other values, NULL for null."""
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(F.schema_of_variant(v) == F.lit("STRING"),
                  F.translate(F.variant_get(v, "$", "string"), _OPEN + _CLOSE, ""))
            .otherwise(F.regexp_replace(F.to_json(v), f'"{_OPEN}([^{_CLOSE}]*){_CLOSE}"', "$1")))
