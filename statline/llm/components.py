"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from statline.session import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has long columns (a, b); the result has (node, root). Links are
    rewritten until each component is a star around its smallest node: in turn,
    every node hands its larger and then its smaller neighbours to the smallest
    one. The number of links never grows, each pass is written to the shared
    folder, and only a count and a checksum come back to the driver.
    """
    stars, seen = stage_table(_tidy(links), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        seen = state
        stars = stage_table(_to_smaller(_to_larger(stars)), "links")


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_larger(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("b", "a"))
    least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).withColumn("m", F.least("n", "m"))
    return _tidy(both.join(least, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _to_smaller(stars: DataFrame) -> DataFrame:
    least = stars.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    moved = stars.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _tidy(moved.union(least.select("n", "m")))
