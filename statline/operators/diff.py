"""Key-level difference between a published table and its next source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from statline.spec import PLAYERS


def player_key_diff(published: DataFrame, source: DataFrame) -> DataFrame:
    """Player ids added, removed, published on several distinct rows, or changed.

    Both sides are reduced to one row per id before a single full outer join,
    so the join sees each id at most once per side.
    """
    values = [c for c in PLAYERS.columns if c != "player_id"]
    pub = (published.select(*PLAYERS.columns).distinct().groupBy("player_id")
           .agg(F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*values)).alias("_pub")))
    src = source.select("player_id", F.struct(*values).alias("_src"))
    both = pub.join(src, "player_id", "full")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"_pub.{v}").eqNullSafe(F.col(f"_src.{v}"))
    change = (F.when(F.col("_rows").isNull(), F.lit("added"))
              .when(F.col("_src").isNull(), F.lit("removed"))
              .when(F.col("_rows") > 1, F.lit("duplicate"))
              .when(~same, F.lit("changed")))
    return both.select("player_id", change.alias("change")).where(F.col("change").isNotNull())
