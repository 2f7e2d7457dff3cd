"""The most similar players by career profile: exact nearest neighbours without comparing all pairs.

Profiles are cut into cells of about equal size, like the leaves of a search tree that halves the
longest side again and again. Each profile first meets its own cell. The worst of what it finds
there bounds how far any better one can be, so it then visits only cells whose box begins within
that distance; most are never visited. Equal profiles are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from statline.session import stage_table

STATISTICS = ("pts", "reb", "ast", "stl", "blk", "tov", "fg3m")
#: Profiles from which the cuts are taken; there are never more cells than an eighth of it.
SAMPLE = 65_536
PROFILES_PER_CELL = 512
MATCHES = "point long, distance double, found long"


def career_profiles(career: DataFrame) -> DataFrame:
    """(player_id, profile): seven rates per minute, each in standard deviations from the mean of all players."""
    known = F.lit(True)
    for s in STATISTICS:
        known &= F.col(s).isNotNull()
    minutes = (F.col("min") > 0) & (F.col("min") < float("inf"))  # NaN counts as larger than infinity
    rates = stage_table(
        career.where(known & minutes).groupBy("player_id").agg(*[(F.sum(s) / F.sum("min")).alias(s) for s in STATISTICS]), "rates")
    spread = rates.agg(*[F.struct(F.avg(s).alias("mean"), F.stddev_pop(s).alias("deviation"), (F.min(s) < F.max(s)).alias("varies")).alias(f"of_{s}")
                         for s in STATISTICS])
    standard = [F.when(F.col(f"of_{s}.varies"), (F.col(s) - F.col(f"of_{s}.mean")) / F.col(f"of_{s}.deviation")).otherwise(0.0) for s in STATISTICS]
    return rates.crossJoin(spread).select("player_id", F.array(*standard).alias("profile"))


def search_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value of each cut; the cuts below cut ``k`` are ``2k`` and ``2k + 1``."""
    dimensions, values = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
    parts = {1: sample}
    for k in range(1, 1 << depth):
        part = parts.pop(k)
        if len(part):
            dimensions[k] = np.ptp(part, axis=0).argmax()
            values[k] = np.median(part[:, dimensions[k]])
        beyond = part[:, dimensions[k]] > values[k]
        parts[2 * k], parts[2 * k + 1] = part[~beyond], part[beyond]
    return dimensions, values


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), len(STATISTICS))


def _nearest(count: int):
    """The ``count`` points of a cell nearest to each of its visitors, ties to the smaller first id."""
    def run(visitors: pa.Table, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("first")
        points, places, found = cell["point"].to_numpy(), _matrix(cell["profile"]), []
        visitor, at, worst = visitors["visitor"].to_numpy(), _matrix(visitors["place"]), visitors["worst"].to_numpy()
        block = max(1, 1_000_000 // max(1, len(points)))
        for k in range(0, len(visitor), block):
            distance = np.sqrt(((at[k:k + block, None] - places) ** 2).sum(axis=2))
            order = np.argsort(distance, axis=1, kind="stable")[:, :count]
            distance = np.take_along_axis(distance, order, axis=1)
            row, column = np.nonzero(distance <= worst[k:k + block, None])
            found.append((visitor[k + row], distance[row, column], points[order[row, column]]))
        joined = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        return pa.table(dict(zip(("point", "distance", "found"), joined)))
    return run


def _search(visitors: DataFrame, cells: DataFrame, count: int) -> DataFrame:
    return visitors.groupBy("cell").cogroup(cells.select("cell", "point", "first", "profile").groupBy("cell")).applyInArrow(_nearest(count), MATCHES)


def cells_to_visit(cells: DataFrame, near: DataFrame, count: int) -> DataFrame:
    """(cell, visitor, place, worst): for each profile, the other cells that may hold one nearer than the worst of its own."""
    boxes = cells.groupBy("cell").agg(*[
        F.array(*[side(F.get("profile", F.lit(i))) for i in range(len(STATISTICS))]).alias(name) for name, side in (("low", F.min), ("high", F.max))]).toArrow()
    numbers, low, high = boxes["cell"].to_numpy(), _matrix(boxes["low"]), _matrix(boxes["high"])

    @F.arrow_udf("array<int>")
    def open_cells(places: pa.Array, own: pa.Array, worst: pa.Array) -> pa.Array:
        out = []
        for place, mine, limit in zip(_matrix(places), own.to_numpy(), worst.to_numpy()):
            outside = np.maximum(0, np.maximum(low - place, place - high))
            # Distances may differ in their last digits.
            begins = np.sqrt((outside ** 2).sum(axis=1)) * (1 - 1e-12)
            out.append(numbers[(begins <= limit) & (numbers != mine)])
        return pa.array([x.tolist() for x in out], pa.list_(pa.int32()))

    bounds = near.groupBy("point").agg(F.when(F.count("*") >= count, F.max("distance")).alias("worst"))
    bounded = cells.join(bounds, "point").withColumn("worst", F.coalesce("worst", F.lit(float("inf"))))
    return bounded.select(F.explode(open_cells("profile", "cell", "worst")).alias("cell"), F.col("point").alias("visitor"), F.col("profile").alias("place"), "worst")


def similar_profiles(profiles: DataFrame, count: int = 5, per_cell: int = PROFILES_PER_CELL) -> DataFrame:
    """The ``count`` players with the nearest profiles for each player, nearest first and ties to the smaller id.

    Takes (player_id, profile) with one row per player; returns player_id, rank,
    similar_player_id and distance. Players get fewer rows if there are fewer others.
    """
    # Of equal profiles, the smallest ids are all that any result can name.
    among_equals = F.row_number().over(Window.partitionBy("profile").orderBy("player_id"))
    points = stage_table(
        profiles.withColumn("n", among_equals).where(F.col("n") <= count + 1).groupBy("profile")
        .agg(F.sort_array(F.collect_list("player_id")).alias("ids")).withColumn("point", F.monotonically_increasing_id()), "profiles")
    sample = _matrix(points.orderBy(F.xxhash64("profile")).limit(SAMPLE).select("profile").toArrow()["profile"])
    depth = max(0, min(points.count() // per_cell, len(sample) // 8)).bit_length()
    dimensions, values = search_tree(sample, depth)

    @F.arrow_udf("int")
    def cell_of(lists: pa.Array) -> pa.Array:
        places, cell = _matrix(lists), np.ones(len(lists), np.int64)
        for _ in range(depth):
            cell = 2 * cell + (places[np.arange(len(places)), dimensions[cell]] > values[cell])
        return pa.array(cell, pa.int32())

    cells = stage_table(points.withColumn("cell", cell_of("profile")).withColumn("first", F.get("ids", F.lit(0))), "profile-cells")
    own = cells.select("cell", F.col("point").alias("visitor"), F.col("profile").alias("place"), F.lit(float("inf")).alias("worst"))
    near = stage_table(_search(own, cells, count + 1), "own-cells")
    found = near.union(_search(cells_to_visit(cells, near, count + 1), cells, count + 1))

    named = found.join(cells.select(F.col("point").alias("found"), "first", "ids"), "found")
    place = F.row_number().over(Window.partitionBy("point").orderBy("distance", "first"))
    best = named.withColumn("place", place).where(F.col("place") <= count + 1).select("point", "distance", F.explode("ids").alias("other")) \
        .groupBy("point").agg(F.sort_array(F.collect_list(F.struct("distance", "other"))).alias("others"))
    players = profiles.join(cells.select("profile", "point"), "profile").join(best, "point")
    others = F.slice(F.filter("others", lambda o: o["other"] != F.col("player_id")), 1, count)
    return players.select("player_id", F.posexplode(others).alias("place", "match")).select(
        "player_id", (F.col("place") + 1).alias("rank"), F.col("match.other").alias("similar_player_id"), "match.distance")
