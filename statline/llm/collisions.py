"""Link vectors of one label that point in almost the same direction.

Vectors are sorted along many random lines. Two vectors collide on a line if one lies in
the window around the other; windows are as wide as near duplicates need. Pairs that
collide on enough lines are verified by their cosine. For a pair just near enough,
each line is an independent trial of known chance, which gives both the number of
collisions to ask for and the recall.

Counting within a whole label would grow with its square. Larger tables are first laid
out in cells, several times over: a cell joins vectors between the same marks on a few of
the lines. Cells get smaller and layouts more as the table grows, so that a pair still
shares a cell almost surely. As each layout costs a pass over all vectors, cells are used
only where they save more comparisons than that. A cell that is still large, such as one
of many near copies, is cut into blocks that meet in pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from statline.llm.components import connected_components
from statline.session import stage_table

LINES = 32
#: Half a window's width, in standard deviations of a near duplicate's distance on a line.
REACH = 2.0
#: Width of a cell in the same unit.
CELL = 5.0
#: A pair just near enough is missed this often by the windows, and as often by the cells.
MISSED = 5e-5
PAIRS_AT_ONCE = 100_000


def least_collisions(lines: int, chance: float, missed: float) -> int:
    """The highest count that all but a share ``missed`` of pairs reach, each line being hit with that ``chance``."""
    below = 0.0
    for count in range(lines + 1):
        below += math.comb(lines, count) * chance ** count * (1 - chance) ** (lines - count)
        if below > missed:
            return count
    return lines


def same_cell(spread: float, width: float) -> float:
    """Chance that two points whose distance has this standard deviation lie between the same marks, set at random."""
    mean_inside = spread * math.sqrt(2 / math.pi) * (1 - math.exp(-(width / spread) ** 2 / 2))
    return math.erf(width / spread / math.sqrt(2)) - mean_inside / width


class Layout:
    """Random lines and marks: how vectors of one length are laid out for a table of some size."""

    def __init__(self, size: int, rows: int, block: int, cosine: float, seed: int):
        self.distance = math.sqrt(2 - 2 * cosine)
        width = CELL * self.distance
        # Unrelated directions differ by the square root of two.
        met, found = same_cell(math.sqrt(2), width), same_cell(self.distance, width)

        def layouts(marks: int) -> int:
            return math.ceil(math.log(MISSED) / math.log(1 - found ** marks)) if marks else 1

        # In each layout a vector meets its cell, and to carry it there costs about as much as to meet a block.
        most = max(0, math.ceil(math.log(max(1, rows) / block) / -math.log(met)))
        self.marks = min(range(most + 1), key=lambda marks: layouts(marks) * (rows * met ** marks + block))
        self.layouts = layouts(self.marks)
        random = np.random.default_rng(seed)
        self.lines = random.normal(size=(size, LINES))
        self.cell_lines = random.normal(size=(size, self.marks * self.layouts)) / width
        self.shifts = random.uniform(size=self.marks * self.layouts)
        self.mixers = random.integers(1 << 62, size=self.marks) * 2 + 1

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in every layout, as a number."""
        places = np.floor(vectors @ self.cell_lines + self.shifts).astype(np.int64)
        return (places.reshape(len(vectors), self.layouts, self.marks) * self.mixers).sum(axis=2)


def _directions(vectors: pa.Array) -> np.ndarray:
    m = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def collisions(queries: np.ndarray, others: np.ndarray, reach: float, least: int) -> np.ndarray:
    """Which of the others lie in each query's window on at least ``least`` lines: a row of bits per query.

    Places are given line by line. A window holds some first others in their order less
    fewer first ones. Both are sets of bits, and their sums are kept digit by digit, so
    that one operation counts 64 pairs.
    """
    count, words = others.shape[1], -(-others.shape[1] // 64)
    rank, bit = np.arange(count), np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
    none = np.zeros((queries.shape[1], words), np.uint64)
    # Counts start so high that just those of ``least`` and more reach the last digit.
    last = len(others).bit_length()
    start = (1 << last) - least
    digits = [[~none] if start >> d & 1 else [] for d in range(last + 1)]
    for query, other in zip(queries, others):
        order = np.argsort(other)
        first = np.zeros((count + 1, words), np.uint64)
        first[rank + 1, order // 64] = bit[order]
        np.bitwise_or.accumulate(first, axis=0, out=first)
        ordered = other[order]
        carry = first[np.searchsorted(ordered, query + reach, side="right")]
        carry ^= first[np.searchsorted(ordered, query - reach)]
        for digit in digits:
            digit.append(carry)
            if len(digit) < 3:
                break
            a, b, c = digit
            either = a ^ b
            digit[:] = [either ^ c]
            carry = (a & b) | (either & c)
    carry = none
    for digit in digits[:-1]:
        a, b = (*digit, none, none)[:2]
        carry = (a & b) | ((a ^ b) & carry)
    return np.bitwise_or.reduce([carry, *digits[-1]])


def _places(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each bit that is set."""
    rows, words = np.nonzero(bits)
    found, places = np.nonzero(np.unpackbits(bits[rows, words].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return rows[found], words[found] * 64 + places


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give all ends of the pairs (a, b), and what they were merged with before, their smallest root."""
    while (roots[a] != roots[b]).any():
        least = np.minimum(roots[a], roots[b])
        merged = roots.copy()
        np.minimum.at(merged, roots[a], least)
        np.minimum.at(merged, roots[b], least)
        roots = merged[roots]
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _links(layout: Layout, cosine: float):
    """Links within one block, or between two: rows per linked vector in the pair of blocks."""
    least = least_collisions(LINES, math.erf(REACH / math.sqrt(2)), MISSED)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, nodes, copies = (table[c].to_numpy() for c in ("block", "node", "copies"))
        vectors = _directions(table["vector"].combine_chunks())
        number, one, two = (table[c][0].as_py() for c in ("layout", "one", "two"))
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        along = np.ascontiguousarray((vectors @ layout.lines).T)
        cells = layout.cells(vectors)[:, :number]
        links, roots = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        collided = collisions(along[:, left], along[:, right], REACH * layout.distance, least)
        chunk = max(1, (1 << 22) // max(1, len(right)))
        for at in range(0, len(left), chunk):
            rows, columns = _places(collided[at:at + chunk])
            rows, columns = left[at + rows], right[columns]
            if one == two:
                rows, columns = rows[rows < columns], columns[rows < columns]
            for k in range(0, len(rows), PAIRS_AT_ONCE):
                a, b = rows[k:k + PAIRS_AT_ONCE], columns[k:k + PAIRS_AT_ONCE]
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
                # A pair that shares a cell in an earlier layout was counted there.
                near[near] = ~(cells[a[near]] == cells[b[near]]).any(axis=1)
                a, b = a[near], b[near]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                roots = _merge(roots, a, b)
        linked = np.flatnonzero(links)
        return pa.table({"node": nodes[linked], "links": links[linked], "root": nodes[roots[linked]]})
    return run


def _linked_vectors(distinct: DataFrame, cosine: float, block: int, seed: int) -> DataFrame:
    """(node, links, root) of all linked vectors, in parts to be added up; links count copies."""
    largest = distinct.groupBy("label").agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("size")).orderBy(F.desc("rows")).first()
    layout = Layout(largest["size"] if largest else 1, largest["rows"] if largest else 0, block, cosine, seed)

    @F.arrow_udf("array<long>")
    def cells(vectors: pa.Array) -> pa.Array:
        flat = layout.cells(_directions(vectors))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * layout.layouts, pa.int32()), pa.array(flat.ravel()))

    placed = distinct.withColumn("cells", cells("vector")) \
        .select("label", "node", "copies", "vector", F.posexplode("cells").alias("layout", "cell"))
    cell = ["label", "layout", "cell"]
    sizes = distinct.withColumn("cells", cells("vector")).select("label", F.posexplode("cells").alias("layout", "cell")) \
        .groupBy(*cell).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocks = placed.join(stage_table(sizes, "large-cells"), cell, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", own)
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(
        F.least(x, "block").alias("one"), F.greatest(x, "block").alias("two")))
    return blocks.select(*cell, "node", "copies", "vector", "block", F.inline(meets)) \
        .groupBy(*cell, "one", "two").applyInArrow(_links(layout, cosine), "node long, links long, root long")


def link_near_vectors(vectors: DataFrame, cosine: float = 0.93, block: int = 4096, vec_id: str = "vec_id",
                      vector: str = "embedding", label: str = "label", seed: int = 7) -> DataFrame:
    """How many other vectors of its label each vector is linked to, and the smallest id it can reach.

    Returns (id, n_links, component_id), one row per given row. Vectors are linked if they have
    the same label and their cosine is at least ``cosine``; a pair just at that limit is missed
    once in ten thousand times, nearer ones hardly ever. Copies are linked to one another,
    rows repeated in full included, but are compared only once. A null label, and
    vectors that are null, zero, of unusual length, or hold nulls or non-finite numbers, link with nothing.
    Rows without an id are reached by their null id only if no other id is. An empty table gives an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = rows.where("label IS NOT NULL AND vector IS NOT NULL").where(finite & F.exists("vector", lambda x: x != 0))
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    distinct = stage_table(
        usable.where(F.size("vector") == (size["size"] if size else 0)).groupBy("label", "vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    linked = stage_table(_linked_vectors(distinct, cosine, block, seed), "linked-vectors")
    roots = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = distinct.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left") \
        .where("links IS NOT NULL OR copies > 1") \
        .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    counted = stage_table(counted, "counted-vectors")
    reached = counted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = counted.join(reached, "root").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(found, ["label", "vector"], "left") \
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
