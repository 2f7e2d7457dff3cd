"""What counts as a word, for every job that counts, cuts or compares text.

A word is a longest run of characters other than the six ASCII white-space
characters. ``bytes.split`` without arguments cuts at exactly those.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_list(text: Column) -> Column:
    """The words as an array; empty for null or blank text."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)), SPACE_RUN)
    return F.array_remove(words, "")
