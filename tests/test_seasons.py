"""Seasons of players against a plain reading of every reply."""

import json
from collections import defaultdict

import pytest

from statline.plans import ingest_jobs
from statline.spec import CAREER, ROSTER, SEASONS
from tests import reply_model as model
from tests.conftest import _norm, rows_of


def added(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def all_teams(rows):
    return [r for r in rows if r["team_id"] == 0] or rows


def season_requests(data_dir):
    """Typed season rows per clean request, read with the plain model."""
    out = {}
    for request_id, found in model.outcomes(model.load(data_dir, SEASONS)).items():
        if found["outcome"] != "ok":
            continue
        chosen = model.select(SEASONS, found["final"]["body"])
        if chosen["status"] == "missing" or chosen["set"] and any(f[0] == "error" for f in model.drift(SEASONS, chosen["set"])):
            continue
        records = model.records(chosen["set"]) if chosen["set"] else []
        if any(problem or model.rejects(SEASONS, record) or not model.clean(record["SEASON_ID"]) for _, record, problem in records):
            continue
        out[request_id] = (found["final"], [
            {"player_id": model.read_int(r["PLAYER_ID"]), "season_id": model.clean(r["SEASON_ID"]), "league_id": model.code(r["LEAGUE_ID"]),
             "team_id": model.read_int(r["TEAM_ID"]), "gp": model.int32(model.read_int(r["GP"])), "pts": model.int32(model.read_int(r["PTS"]))}
            for _, r, _ in records])
    return out


@pytest.fixture(scope="module")
def case(data_root):
    data_dir = f"{data_root}/odd"
    requests = season_requests(data_dir)
    latest = {}
    for request_id, (final, _) in requests.items():
        key = (final["received_at"], request_id)
        latest[final["requested_player_id"]] = max(latest.get(final["requested_player_id"], key), key)
    counting = {request_id for _, request_id in latest.values()}
    seasons = defaultdict(list)
    for request_id in counting:
        for row in requests[request_id][1]:
            seasons[row["player_id"], row["league_id"], row["season_id"]].append(row)
    history, before = [], {}
    for (player, league, season), rows in sorted(seasons.items()):
        gp, pts = (added(r[f] for r in all_teams(rows)) for f in ("gp", "pts"))
        per_game = pts / gp if gp and gp > 0 and pts is not None else None
        last, total = before.get((player, league), (None, None))
        total = added([total, pts])
        history.append((player, league, season, len({r["team_id"] for r in rows} - {0}), gp, pts, per_game,
                        None if last is None or per_game is None else per_game - last, total))
        before[player, league] = per_game, total
    return data_dir, requests, counting, set(latest), history


def normal(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_history(spark, case):
    data_dir, *_, history = case
    assert rows_of(ingest_jobs.player_season_history(spark, data_dir)) == normal(history) and history


def test_listed_seasons_without_figures(spark, case):
    data_dir, _, _, answered, history = case
    known, latest = {(h[0], h[2]) for h in history}, {}
    for h in history:
        latest[h[0]] = max(latest.get(h[0], h[2]), h[2])
    listed = set()
    for request in model.ingest(data_dir, ROSTER).values():
        if request["reason"] is None:
            season = model.clean(request["outcome"]["request"]["season"])
            listed |= {(row["player_id"], season) for _, row in request["typed"]}
    expected = [(p, s, latest.get(p)) for p, s in listed if p in answered and (p, s) not in known]
    assert rows_of(ingest_jobs.season_detail_gaps(spark, data_dir)) == normal(expected)


def test_seasons_against_career_totals(spark, case):
    data_dir, requests, counting, *_ = case
    careers, expected = model.ingest(data_dir, CAREER), []
    for request_id in counting:
        if careers[request_id]["reason"]:
            continue
        sides = defaultdict(lambda: (defaultdict(list), []))
        for row in requests[request_id][1]:
            sides[row["player_id"], row["league_id"]][0][row["season_id"]].append(row)
        for _, row in careers[request_id]["typed"]:
            sides[row["player_id"], row["league_id"]][1].append(row)
        for key, (seasons, totals) in sides.items():
            found = []
            for f in ("gp", "pts"):
                found += [added(r[f] for r in all_teams(totals)), added(r[f] for rows in seasons.values() for r in all_teams(rows))]
            if found[0] != found[1] or found[2] != found[3]:
                expected.append((request_id, *key, *found))
    assert rows_of(ingest_jobs.season_career_reconciliation(spark, data_dir)) == normal(expected)


def test_repeated_and_blank_seasons(spark, tmp_path_factory):
    """Made-up replies: rows of a season may repeat; a blank season makes a request unclean."""
    folder = str(tmp_path_factory.mktemp("replies"))
    def body(rows):
        return json.dumps({"resultSets": [{"name": SEASONS.set_name, "headers": list(SEASONS.required), "rowSet": rows}]})
    bodies = {1: body([[7, "2023-24", "0", 5, 10, 100], [7, "2023-24", "0", 6, None, 50], [7, "2024-25", "00", 5, 0, None],
                       [7, "2025-26", "00", 5, 2, 30], [7, "2025-26", "00", 6, 2, 30], [7, "2025-26", "00", 0, 4, 61]]),
              2: body([[7, " ", "00", 5, 1, 1]])}
    spark.createDataFrame([(k, k, 7, "00", 1, 200, b) for k, b in bodies.items()],
                          "reply_id long, request_id long, requested_player_id long, league_code string, attempt int, http_status int, body string") \
        .selectExpr("*", "CAST(NULL AS STRING) AS retry_after", "CAST(NULL AS STRING) AS error",
                    "timestamp'2026-10-01' + make_interval(0, 0, 0, 0, request_id) AS received_at", "timestamp'2026-10-09' AS landed_at") \
        .write.parquet(f"{folder}/{CAREER.table}.parquet")
    assert [tuple(r)[2:] for r in ingest_jobs.player_season_history(spark, folder).orderBy("season_id").collect()] == [
        ("2023-24", 2, 10, 150, 15.0, None, 150), ("2024-25", 1, 0, None, None, None, 150), ("2025-26", 2, 4, 61, 15.25, None, 211)]
