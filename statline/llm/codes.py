"""Compress vectors to a few bytes by codebooks of typical parts.

Vectors are scaled to integers and cut into parts; each part is replaced by the index of
the nearest entry in the codebook of its position. Codebooks are fitted by Lloyd's rounds
over all vectors: assign every part, then move each entry to the mean of its parts.

Assignments carry their exact distance from round to round. A part whose entry did not
move is still nearest to it among all entries at rest, so it meets only the moved ones;
a part whose entry moved meets all. Everything is exact integer arithmetic, so results
don't depend on how Spark cuts the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from statline.session import free_table, stage_table

ROWS_AT_ONCE = 4096
#: Scaled components below this leave room for sums and squares in 64 bits.
TOO_LARGE = 1 << 27
ASSIGNED = "id long, label {label}, parts array<int>, entries array<int>, distances array<long>"


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all parts to all entries, exact; in floating point where that is exact too."""
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * parts.shape[1] * largest ** 2 < 1 << 53 else np.int64
    p, e = parts.astype(kind), entries.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and distance of each part's nearest entry, ties to the lower index."""
    distance = _distances(parts, entries)
    index = distance.argmin(axis=1)
    return index, distance[np.arange(len(parts)), index]


def reassign(parts: np.ndarray, index: np.ndarray, distance: np.ndarray, entries: np.ndarray,
             moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entries after some have moved, from those before; a negative index stands for none."""
    index, distance = index.copy(), distance.copy()
    lost = (index < 0) | moved[index]
    if lost.any():
        index[lost], distance[lost] = _nearest(parts[lost], entries)
    active, rest = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(rest):
        other, closer = _nearest(parts[rest], entries[active])
        other = active[other]
        better = (closer < distance[rest]) | ((closer == distance[rest]) & (other < index[rest]))
        index[rest[better]], distance[rest[better]] = other[better], closer[better]
    return index, distance


def _assign(books: list[np.ndarray], moved: list[np.ndarray], cuts: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                values, before, stored = (_rows(batch[c]) for c in ("parts", "entries", "distances"))
                found = [reassign(values[:, a:b], before[:, k], stored[:, k], books[k], moved[k])
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                offsets = pa.array(np.arange(batch.num_rows + 1) * len(books), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.stack(x, 1).ravel(), kind))
                         for x, kind in zip(zip(*found), (pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], names=batch.schema.names)
    return run


def _totals(sizes: list[int], cuts: list[int]):
    """Per task, the sum of each component over the parts of every entry, and their number, by a flat place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((n, b - a + 1), np.int64) for n, a, b in zip(sizes, cuts, cuts[1:])]
        for batch in batches:
            values, entries = _rows(batch["parts"]), _rows(batch["entries"])
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                np.add.at(sums[k], entries[:, k], np.pad(values[:, a:b], ((0, 0), (0, 1)), constant_values=1))
        flat = np.concatenate([s.ravel() for s in sums])
        place = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(flat[place])], names=["place", "total"])
    return run


def _means(totals: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    flat = np.zeros(sum(b.shape[0] * (b.shape[1] + 1) for b in books), np.int64)
    summed = totals.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    flat[summed["place"].to_numpy()] = summed["total"].to_numpy()
    out, at = [], 0
    for book in books:
        sums = flat[at:at + book.shape[0] * (book.shape[1] + 1)].reshape(len(book), -1)
        at += sums.size
        count = sums[:, -1:]
        out.append(np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), book))
    return out


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, and the codebook of each part.

    Returns (id, label, codes, error) with the index of each part's entry and the summed squared
    distance to them, in units of ``1 / scale``. Codebooks start as the parts of the vectors with the
    smallest ids (null ids last, equal ids by their components) and have fewer entries
    if there are fewer vectors. Vectors that are null, of unusual length, or hold nulls,
    non-finite numbers or numbers of 2**27 / ``scale`` or more are left out. If the length can't be divided evenly,
    parts differ by one component. Repeated rows each count. An empty table gives an
    empty result and no codebooks.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE / scale))
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")) \
        .where(F.col("vector").isNotNull()).where(usable)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    width = size["size"] if size else 0
    none = lambda kind: F.array_repeat(F.lit(-1).cast(kind), parts)
    state = stage_table(rows.where(F.size("vector") == width).select(
        "id", "label", scaled.alias("parts"), none("int").alias("entries"), none("long").alias("distances")), "scaled-vectors")
    first = state.orderBy(F.col("id").asc_nulls_last(), "parts").limit(entries).select("parts").toArrow()
    if not width or not first.num_rows:
        return state.select("id", "label", F.col("entries").alias("codes"), F.lit(0).cast("long").alias("error")).limit(0), []

    cuts = [width * k // parts for k in range(parts + 1)]
    start = _rows(first["parts"].combine_chunks()).astype(np.int64)
    books = [start[:, a:b] for a, b in zip(cuts, cuts[1:])]
    moved = [np.ones(len(b), bool) for b in books]
    schema = ASSIGNED.format(label=state.schema["label"].dataType.simpleString())
    for last in [False] * rounds + [True]:
        before, state = state, stage_table(state.mapInArrow(_assign(books, moved, cuts), schema), "assigned-vectors")
        free_table(before)
        if not last:
            means = _means(state.select("parts", "entries").mapInArrow(_totals([len(b) for b in books], cuts), "place long, total long"), books)
            moved = [(new != old).any(axis=1) for new, old in zip(means, books)]
            books = means
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    return state.select("id", "label", F.col("entries").alias("codes"), error.alias("error")), books
