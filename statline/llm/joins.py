"""Broadcasts behind a check of their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Rows of a few numbers each; some 100 MB as a hash table.
MOST_ROWS = 2_000_000


def broadcast_if_small(narrow: DataFrame, size: Column | None = None) -> DataFrame:
    """Mark a written table of a few numbers per row for broadcast, unless it has too many rows.

    ``size`` is how many rows a row counts for, where it holds an array. Larger tables are
    joined by a shuffle, with the same result.
    """
    rows = narrow.count() if size is None else narrow.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    return F.broadcast(narrow) if rows <= MOST_ROWS else narrow
