"""Nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions and put in order along a Hilbert
curve; several random projections and shifts give several orderings. Each is cut
into windows by a range partitioning. A query goes to its own and both neighbouring
windows of every ordering, and the merged matches are ranked by their exact inner
products.

The worst of them then bounds what else can matter. Windows of the first ordering
are balls: one whose best possible inner product falls short of that bound is
skipped, and all others are searched too, so the result is exact. Clustered
vectors leave few such windows; vectors without structure leave most. Without this
last step (``exact=False``), the work per query doesn't grow with the table.

Copies of a vector are indexed once, with the few smallest ids that a result can need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from statline.session import stage_table

CURVES = 3
PLANE, BITS = 6, 10
WINDOW_ROWS = 8192
FOUND = "query long, score double, found long"
LOWEST = -1.7e308


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of grid cells, one row per cell.

    From the highest bit down, each level undoes the turn and mirroring that its
    sub-cube has on the curve; the bits, read across dimensions, are then Gray decoded.
    """
    x = cells.astype(np.int64).T.copy()
    for level in reversed(range(1, bits)):
        low, high = (1 << level) - 1, 1 << level
        for i in range(len(x)):
            mirrored = (x[i] & high) != 0
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in reversed(range(1, bits)):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for row in x:
            key = key << 1 | row >> level & 1
    return key


def _matrix(vectors: pa.Array, kind=np.float64) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)


def _curve_keys(vector: str, size: int, seed: int) -> Column:
    """Keys along every curve: direction, randomly projected, shifted and put on a grid."""
    random = np.random.default_rng(seed)
    planes = random.normal(size=(CURVES, size, PLANE))
    shifts = random.uniform(size=(CURVES, PLANE)) / 2

    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        m = _matrix(vectors)
        m /= np.abs(m).max(axis=1, keepdims=True)
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        out = []
        for plane, shift in zip(planes, shifts):
            spread = 1 / (1 + np.exp(-1.7 * (m @ plane)))  # close to even on the unit interval
            out.append(hilbert_keys(((spread + shift) / 1.5 * (1 << BITS)).astype(np.int64), BITS))
        flat = np.stack(out, 1).ravel()
        return pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * CURVES, pa.array(flat))
    return keys(vector)


def _best(queries: np.ndarray, query_ids, vectors: np.ndarray, ids: np.ndarray, count: int, least=None) -> pa.RecordBatch:
    """The ``count`` best of the vectors for each query, ties to smaller ids."""
    rows, found, scores = [], [], []
    for at in range(0, len(queries), 512):
        score = queries[at:at + 512] @ vectors.T
        top = -np.partition(-score, min(count, score.shape[1]) - 1, axis=1)[:, min(count, score.shape[1]) - 1]
        row, column = np.nonzero(score >= (top if least is None else np.maximum(top, least[at:at + 512]))[:, None])
        order = np.lexsort((ids[column], -score[row, column], row))
        row, column = row[order], column[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, column = row[place < count], column[place < count]
        rows.append(query_ids[at + row]), found.append(ids[column]), scores.append(score[row, column])
    join = lambda x, kind: pa.array(np.concatenate(x) if x else [], kind)
    return pa.RecordBatch.from_arrays([join(rows, pa.int64()), join(scores, pa.float64()), join(found, pa.int64())], names=["query", "score", "found"])


def _within_bounds(count: int):
    """Search windows, each followed by its queries, in a partition sorted that way."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, ids, vectors = None, [], []
        for batch in batches:
            numbers = batch["window"].to_numpy()
            asks = batch["least"].is_valid().to_numpy(zero_copy_only=False)
            change = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *change], [*change, len(numbers)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if numbers[a] != window:
                    window, ids, vectors = numbers[a], [], []
                if not asks[a]:
                    ids.append(part["id"].to_numpy()), vectors.append(_matrix(part["vector"]))
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    yield _best(_matrix(part["vector"]), part["id"].to_numpy(), vectors[0], ids[0], count, part["least"].to_numpy())
    return run


def _balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre and radius of each batch's vectors, per window."""
    for batch in batches:
        numbers = batch["window"].to_numpy()
        m = _matrix(batch["vector"]) if len(numbers) else None
        for w in np.unique(numbers):
            own = m[numbers == w]
            centre = own.mean(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([w], pa.int32()), pa.array([centre.tolist()]), pa.array([np.linalg.norm(own - centre, axis=1).max()])],
                names=["window", "centre", "radius"])


def _clean(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """One usable vector per id, of the most common length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")) \
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))
    rows = stage_table(rows.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (size["size"] if size else 0))


def nearest_neighbours(vectors: DataFrame, asks: Column, count: int = 20, vec_id: str = "vec_id",
                       vector: str = "embedding", seed: int = 5, exact: bool = True, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """The ``count`` other vectors with the largest inner product, for each vector that ``asks``.

    ``asks`` is a condition on column ``id``. Returns query_id, rank (from 1), vec_id and
    score, nearest first and ties to the smaller id. Vectors that are null, zero, of unusual
    length, or hold nulls or non-finite numbers take no part, nor do rows without an id. An
    id that occurs several times counts once, with its smallest vector. Queries get fewer
    rows if there are fewer candidates; an empty table gives an empty result. Without ``exact``,
    only neighbouring windows of ``window_rows`` vectors are searched, and some neighbours may be missed.
    """
    rows = _clean(vectors, vec_id, vector)
    first = rows.first()
    if first is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    by_id = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (rows.withColumn("n", by_id).where(F.col("n") <= count + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("id", F.get("ids", F.lit(0))))
    asked = rows.where(asks).select(F.col("id").alias("query_id"), F.col("vector").alias("v"))
    curves = stage_table(
        distinct.join(asked.select("v").distinct(), F.col("vector") == F.col("v"), "left")
        .select("id", "ids", "vector", F.col("v").isNotNull().alias("asks"), _curve_keys("vector", len(first["vector"]), seed).alias("keys")), "curves")
    windows = 1 + curves.count() // window_rows
    none = F.lit(None).cast("double")

    def search(placed: DataFrame, asking: DataFrame) -> DataFrame:
        """Each window's vectors, followed by the queries sent there."""
        return placed.select("window", "id", "vector", none.alias("least")).union(asking.select("window", "id", "vector", "least")) \
            .repartition("window").sortWithinPartitions("window", F.col("least").isNotNull()).mapInArrow(_within_bounds(count + 1), FOUND)

    found = first_curve = None
    around = F.explode(F.sequence(F.col("window") - 1, F.col("window") + 1))
    for i in range(CURVES):
        placed = stage_table(
            curves.select("id", "vector", "asks", F.get("keys", F.lit(i)).alias("key"))
            .repartitionByRange(windows, "key", "id").select("id", "vector", "asks", F.spark_partition_id().alias("part")), "windows")
        # Spark may have made more partitions than asked for; neighbouring ones then share a window.
        made = placed.agg(F.max("part")).first()[0] + 1
        placed = placed.withColumn("window", F.floor(F.col("part") * min(1.0, windows / made)).cast("int"))
        first_curve = first_curve or placed
        part = search(placed, placed.where("asks").select(around.alias("window"), "id", "vector", F.lit(LOWEST).alias("least")))
        found = part if found is None else found.union(part)
    leading = stage_table(_leading(found.groupBy("query", "found").agg(F.max("score").alias("score")), count + 1), "found-along-curves")
    if not exact:
        return _answers(leading, curves, asked, count)
    bounds = leading.groupBy("query").agg(
        # The same product may differ in its last digits from one block to another.
        F.when(F.count("*") > count, F.min("score") - 1e-9 * F.max(F.abs("score"))).alias("worst"))

    balls = first_curve.select("window", "vector").mapInArrow(_balls, "window int, centre array<double>, radius double").toArrow()
    if balls.num_rows:
        numbers, radii = balls["window"].to_numpy(), balls["radius"].to_numpy()
        centres = _matrix(balls["centre"].combine_chunks())

    @F.arrow_udf("array<int>")
    def open_windows(vector: pa.Array, worst: pa.Array) -> pa.Array:
        m = _matrix(vector)
        best = m @ centres.T + np.linalg.norm(m, axis=1)[:, None] * radii * (1 + 1e-9)
        return pa.array([np.unique(numbers[b >= w]).tolist() for b, w in zip(best, worst.to_numpy(zero_copy_only=False))], pa.list_(pa.int32()))

    searching = (first_curve.where("asks").join(bounds, F.col("id") == F.col("query"))
                 .select("id", "vector", F.coalesce("worst", F.lit(LOWEST)).alias("least")).withColumn("window", F.explode(open_windows("vector", "least"))))
    return _answers(_leading(search(first_curve, searching), count + 1), curves, asked, count)


def _answers(found: DataFrame, curves: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """Ranked ids of all queries, from the best distinct vectors of each distinct query."""
    matches = found.join(curves.select(F.col("id").alias("i"), "ids"), F.col("found") == F.col("i"))
    ranked = (matches.select("query", "score", F.explode("ids").alias("vec_id"))
              .groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("all"))
              .select("query", F.slice("all", 1, count + 1).alias("all")))
    answers = asked.join(curves.where("asks").select("id", "vector"), F.col("v") == F.col("vector")).select("query_id", "id") \
        .join(ranked, F.col("id") == F.col("query"))
    others = F.slice(F.filter("all", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return answers.select("query_id", F.posexplode(others).alias("place", "match")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", (-F.col("match.minus")).alias("score"))


def _leading(found: DataFrame, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found"))
    return found.withColumn("place", place).where(F.col("place") <= count).drop("place")
