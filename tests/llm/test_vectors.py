"""Vector codes and links of near vectors against plain brute-force versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.llm.codes import compress_vectors, reassign
from statline.llm.collisions import Layout, _places, collisions, least_collisions, link_near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id long, parts string, node string, vector string"


def made_up_vectors(seed, groups=6, size=16):
    """Groups of near copies at growing distances, exact copies, and odd rows."""
    random = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = random.normal(size=size)
        for k in range(30):
            rows.append((centre + random.normal(size=size) * 0.03 * g, g % 3))
    rows += [(rows[5][0], rows[5][1])] * 40 + [(rows[5][0] * 3, rows[5][1]), (rows[5][0], 2), (rows[6][0], None)]
    random.shuffle(rows)
    rows = [(i, np.float32(v).tolist(), label) for i, (v, label) in enumerate(rows)]
    usual = rows[0][1]
    rows += [(900, None, 1), (901, [0.0] * size, 1), (902, [float("nan"), *usual[1:]], 1), (903, [float("inf"), *usual[1:]], 1),
             (904, [None, *usual[1:]], 1), (905, [1.0], 1), (906, [], 1), (None, usual, 0), rows[3], rows[3]]
    return [(*row, 1, "p", "n", "v") for row in rows]


def _usable(rows, size=16):
    return [r for r in rows if r[1] is not None and len(r[1]) == size and None not in r[1] and np.isfinite(r[1]).all()]


@pytest.mark.parametrize("parts", [4, 3])
def test_codes_equal_plain_rounds(spark, parts):
    rows = made_up_vectors(1)
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=parts, entries=20, rounds=4)
    known = sorted(_usable(rows), key=lambda r: (r[0] is None, r[0] or 0))
    scaled = np.floor(np.array([r[1] for r in known], np.float32).astype(float) * 1024).astype(int)
    expected, errors = [], np.zeros(len(known), int)
    for k in range(parts):
        own = scaled[:, 16 * k // parts:16 * (k + 1) // parts]
        book = own[:20].copy()
        for step in range(5):
            distance = ((own[:, None] - book) ** 2).sum(2)
            nearest = distance.argmin(1)
            for j in set(nearest) if step < 4 else ():
                book[j] = own[nearest == j].sum(0) // (nearest == j).sum()
        assert (books[k] == book).all()
        expected.append(nearest.tolist())
        errors += distance.min(1)
    got = sorted(((r["id"] is None, r["id"] or 0, r["codes"], r["error"]) for r in codes.collect()))
    assert got == sorted((r[0] is None, r[0] or 0, list(code), int(e)) for r, code, e in zip(known, zip(*expected), errors))


def test_reassignment_equals_full_scan():
    random = np.random.default_rng(3)
    for _ in range(200):
        parts, entries = random.integers(-3, 4, (40, 2)), random.integers(-3, 4, (9, 2))
        full = lambda book: ((parts[:, None] - book) ** 2).sum(2)
        before = full(entries)
        moved = random.random(9) < 0.3
        after = np.where(moved[:, None], random.integers(-3, 4, (9, 2)), entries)
        index, distance = reassign(parts, before.argmin(1), before.min(1), after, moved)
        assert (index == full(after).argmin(1)).all() and (distance == full(after).min(1)).all()


def test_large_components_stay_exact(spark):
    rows = [(i, [float(100_000 + i), -100_000.0], 0) for i in range(9)] + [(50, [1e30, 0.0], 0)]
    codes, _ = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), parts=1, entries=9, rounds=2)
    assert [r["error"] for r in codes.collect()] == [0] * 9


def linked_plainly(rows, cosine):
    rows = [(i, *r[:3]) for i, r in enumerate(rows)]
    vectors = {r[0]: np.array(r[2], float) / np.linalg.norm(r[2]) for r in rows
               if r[3] is not None and _usable([r[1:]]) and any(r[2])}
    label = {r[0]: r[3] for r in rows}
    near = {a: [b for b in vectors if a != b and label[a] == label[b] and vectors[a] @ vectors[b] >= cosine] for a in vectors}
    out = []
    for i, vec_id, *_ in rows:
        reached, edge = {i}, [i]
        while edge:
            edge = [b for a in edge for b in near.get(a, ()) if b not in reached and not reached.add(b)]
        ids = [rows[k][1] for k in reached if rows[k][1] is not None]
        out.append((vec_id, len(near.get(i, ())), min(ids, default=None)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [4096, 16])
def test_links_equal_brute_force(spark, block):
    """With small blocks, a label is cut into blocks that meet in pairs."""
    rows = made_up_vectors(2)
    linked = link_near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), cosine=0.93, block=block)
    assert sorted((tuple(r) for r in linked.collect()), key=repr) == linked_plainly(rows, 0.93)


def test_links_across_cells_equal_brute_force(spark):
    """With blocks this small, vectors are laid out in cells several times and large cells are cut."""
    rows = made_up_vectors(2)
    assert Layout(16, 60, 4, 0.995, 7).layouts > 1
    linked = link_near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), cosine=0.995, block=4)
    assert sorted((tuple(r) for r in linked.collect()), key=repr) == linked_plainly(rows, 0.995)


def test_cells_are_used_only_where_they_save_comparisons():
    """Cells of half a table, laid out six times, would compare three times as many pairs as the whole table has."""
    for rows in (5_000, 50_000, 500_000, 50_000_000):
        layout = Layout(64, rows, 4096, 0.93, 1)
        at = np.random.default_rng(2).normal(size=(2000, 64))
        cells = layout.cells(at / np.linalg.norm(at, axis=1, keepdims=True)).T
        met = sum((np.unique(c, return_counts=True)[1] ** 2).sum() for c in cells) / 2000 ** 2
        assert met <= 1


def test_collisions_equal_a_plain_count():
    random = np.random.default_rng(3)
    for queries, others, lines, least in ((70, 130, 32, 24), (5, 64, 7, 7), (1, 1, 3, 1), (9, 200, 8, 3)):
        a, b = random.normal(size=(lines, queries)), random.normal(size=(lines, others))
        plainly = (np.abs(a[:, :, None] - b[:, None]) <= 1.5).sum(0) >= least
        rows, columns = _places(collisions(a, b, 1.5, least))
        assert list(zip(rows, columns)) == list(zip(*np.nonzero(plainly)))


def test_larger_tables_get_smaller_cells():
    small, large = (Layout(64, rows, 4096, 0.93, 1) for rows in (4000, 400_000_000))
    assert (small.marks, small.layouts) == (0, 1)
    assert large.marks > 10 and large.layouts < 200


def test_collisions_asked_for_leave_the_stated_recall():
    random = np.random.default_rng(1)
    hits = (random.random((100_000, 32)) < 0.95).sum(1)
    assert (hits < least_collisions(32, 0.95, 0.01)).mean() < 0.012


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    codes, books = compress_vectors(none)
    assert (codes.count(), books, link_near_vectors(none).count()) == (0, [], 0)
    unusable = none.union(spark.createDataFrame([(1, None, 1, 1, "p", "n", "v")], SCHEMA))
    assert compress_vectors(unusable)[0].count() == 0
    assert link_near_vectors(unusable).first()[:] == (1, 0, 1)
