"""Similar players against comparing all pairs, on made-up careers."""

import numpy as np
import pytest

from statline.operators.similar import STATISTICS, career_profiles, cells_to_visit, similar_profiles
from statline.operators import similar

SCHEMA = "player_id long, min double, " + ", ".join(f"{s} int" for s in STATISTICS)


def careers(players, styles, seed=1):
    random = np.random.default_rng(seed)
    typical = random.uniform(0, 900, (styles, len(STATISTICS)))
    rows = []
    for p in range(players):
        for _ in range(p % 3 + 1):
            rows.append((p, float(random.integers(900, 1000)), *random.normal(typical[p % styles], 9).clip(0).astype(int).tolist()))
    return rows


def brute_force(rows, count):
    sums = {}
    for player, minutes, *figures in rows:
        if minutes is not None and 0 < minutes < np.inf and None not in figures:
            sums[player] = sums.get(player, 0) + np.array([minutes, *figures], float)
    ids = sorted(sums)
    if not ids:
        return {}
    rates = np.array([sums[p][1:] / sums[p][0] for p in ids])
    spread = rates.std(axis=0)
    rates = np.where(np.ptp(rates, axis=0) > 0, (rates - rates.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    distance = np.sqrt(((rates[:, None] - rates) ** 2).sum(axis=2))
    return {(p, rank + 1): (ids[j], distance[i, j]) for i, p in enumerate(ids)
            for rank, j in enumerate([j for j in np.argsort(distance[i], kind="stable") if j != i][:count])}


def found(spark, rows, **options):
    profiles = career_profiles(spark.createDataFrame(rows, SCHEMA).repartition(3)).cache()
    return {(r["player_id"], r["rank"]): (r["similar_player_id"], r["distance"]) for r in similar_profiles(profiles, **options).collect()}


def same(got, expected):
    assert got.keys() == expected.keys()
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert all(v[1] == pytest.approx(expected[k][1], rel=1e-6, abs=1e-9) for k, v in got.items())


def test_equals_comparing_all_pairs_and_skips_most_cells(spark, monkeypatch):
    rows = careers(600, 20)
    rows += [(1000 + k, 500.0, 0, 0, 0, 0, 0, 0, 0) for k in range(20)]  # equal profiles, more than a result can name
    rows += [(5, float("nan"), *[1] * 7), (6, 0.0, *[1] * 7), (7, None, *[1] * 7), (8, 10.0, None, *[1] * 6), (2000, -1.0, *[1] * 7), rows[0]]
    visits = []

    def counted(cells, near, count):
        out = cells_to_visit(cells, near, count)
        visits.append((out.count(), cells.count(), cells.select("cell").distinct().count()))
        return out
    monkeypatch.setattr(similar, "cells_to_visit", counted)
    same(found(spark, rows, count=5, per_cell=16), brute_force(rows, 5))
    visited, profiles, cells = visits[0]
    assert cells >= 32 and visited < 0.2 * profiles * cells


def test_few_players(spark):
    for players in (0, 1, 3):
        same(found(spark, careers(players, 2)), brute_force(careers(players, 2), 5))
