"""Latest-row selection, team dimension and landing summaries against the model."""

import re
from collections import defaultdict

import duckdb

import pytest

from statline.plans import ingest_jobs as jobs
from statline.plans import report_jobs as jobs_reports
from tests import reply_model as model
from tests.conftest import _norm, rows_of


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, {n: model.ingest(data_dir, s) for n, s in model.SPECS.items()}


def _latest_players(m):
    best = {}
    for rid, r in m["roster"].items():
        if r["reason"] is not None:
            continue
        when = r["outcome"]["final"]["received_at"]
        for i, t in r["typed"]:
            key = (when, rid)
            if t["player_id"] not in best or key > best[t["player_id"]][0]:
                best[t["player_id"]] = (key, rid, i, t)
    return best


def test_latest_player_rows(spark, case):
    data_dir, m = case
    expected = []
    for pid, (_, rid, i, t) in _latest_players(m).items():
        req = m["roster"][rid]["outcome"]["request"]
        expected.append((rid, i, *t.values(), req["season"], req["league_code"]))
    assert rows_of(jobs.latest_player_rows_job(spark, data_dir)) == _sorted(expected)


def test_latest_career_rows(spark, case):
    data_dir, m = case
    listed = set(_latest_players(m))
    best = {}
    for rid, r in m["career"].items():
        if r["reason"] is not None:
            continue
        req = r["outcome"]["request"]
        pid = req["requested_player_id"]
        key = (r["outcome"]["final"]["received_at"], rid)
        if pid in listed and (pid not in best or key > best[pid][0]):
            best[pid] = (key, rid)
    expected = [(rid, m["career"][rid]["outcome"]["request"]["requested_player_id"], i, *t.values())
                for _, rid in best.values() for i, t in m["career"][rid]["typed"]]
    assert rows_of(jobs.latest_career_rows_job(spark, data_dir)) == _sorted(expected)


def test_team_dimension_and_conflicts(spark, case):
    data_dir, m = case
    firsts = defaultdict(dict)
    values = defaultdict(lambda: defaultdict(set))
    ids = set()
    for rid in sorted(m["roster"]):
        r = m["roster"][rid]
        if r["reason"] is not None:
            continue
        recs = {i: rec for i, rec, _ in r["recs"]}
        for i, t in r["typed"]:
            tid = t["current_team_id"]
            if tid is None:
                continue
            ids.add(tid)
            for attr, header in (("team_abbreviation", "TEAM_ABBREVIATION"),
                                 ("team_city", "TEAM_CITY"), ("team_name", "TEAM_NAME")):
                v = model.clean(recs[i].get(header))
                if v is not None:
                    firsts[tid].setdefault(attr, v)
                    values[(tid, attr)][v] = None
    for r in m["career"].values():
        if r["reason"] is None:
            ids.update(t["team_id"] for _, t in r["typed"] if t["team_id"] is not None)
    expected = [(tid, firsts[tid].get("team_abbreviation"), firsts[tid].get("team_city"),
                 firsts[tid].get("team_name")) for tid in ids]
    assert rows_of(jobs.build_team_dimension_job(spark, data_dir)) == _sorted(expected)
    conflicts = [(tid, attr, len(vs), firsts[tid][attr])
                 for (tid, attr), vs in values.items() if len(vs) > 1]
    assert rows_of(jobs.team_attribute_conflicts_job(spark, data_dir)) == _sorted(conflicts)


def test_landing_summaries(spark, case):
    data_dir, m = case
    volume, rollup, dedupe = [], [], []
    for src, spec in model.SPECS.items():
        rows = model.load(data_dir, spec)
        by_reply = defaultdict(list)
        for r in rows:
            by_reply[r["reply_id"]].append(r)
        for rid, rs in by_reply.items():
            keep = min(rs, key=lambda r: (r["landed_at"], r["body"] or ""))
            dedupe.append((src, rid, keep["request_id"], keep["attempt"], keep["http_status"],
                           keep["body"], keep["received_at"].replace(tzinfo=None),
                           min(r["landed_at"] for r in rs).replace(tzinfo=None), len(rs)))
        reqs = m[src]
        counts = {o: sum(1 for r in reqs.values() if r["outcome"]["outcome"] == o)
                  for o in ("ok", "http_error", "exhausted", "incomplete")}
        keys = ({r["requested_player_id"] for r in rows} if src == "career"
                else {(r["season"], r["league_code"]) for r in rows})
        volume.append((src, len(reqs), len({(r["request_id"], r["attempt"]) for r in rows}),
                       len(rows), len(rows) - len(by_reply), counts["ok"], counts["http_error"],
                       counts["exhausted"], counts["incomplete"], len(keys)))
        failed = [rid for rid, r in reqs.items() if r["outcome"]["outcome"] != "ok"]
        sample_of = (lambda rid: reqs[rid]["outcome"]["request"]["requested_player_id"]) \
            if src == "career" else (lambda rid: rid)
        sample = sorted({sample_of(rid) for rid in failed})[:5]
        rollup.append((src, len(failed), sample, not failed))
    assert rows_of(jobs.fetch_volume_summary(spark, data_dir)) == _sorted(volume)
    assert rows_of(jobs.fetch_failure_rollup(spark, data_dir)) == _sorted(rollup)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = [tuple(_norm(v) for v in r) for r in jobs.dedupe_landed_replies(spark, data_dir).collect()]
    assert sorted(got, key=repr) == _sorted(dedupe)


def test_retry_wait_schedule(spark, case):
    data_dir, m = case
    expected = {}
    for src, spec in model.SPECS.items():
        rows = model.load(data_dir, spec)
        for rid, r in m[src].items():
            first = {}
            for row in sorted((x for x in rows if x["request_id"] == rid),
                              key=lambda x: x["reply_id"]):
                first.setdefault(row["attempt"], row)
            for a in range(1, r["outcome"]["attempts_used"]):
                header = (first[a]["retry_after"] or "").strip()
                ok = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", header) and 0 <= float(header) < float("inf")
                expected[(src, rid, a)] = float(header) if ok else None
    got = jobs.retry_wait_schedule(spark, data_dir).collect()
    assert {(g["source"], g["request_id"], g["attempt"]) for g in got} == set(expected)
    for g in got:
        want = expected[(g["source"], g["request_id"], g["attempt"])]
        if want is None:
            base = 2.0 ** (g["attempt"] - 1)
            assert not g["from_header"] and base <= g["wait_seconds"] <= base + 0.25
        else:
            assert g["from_header"] and g["wait_seconds"] == want


def _source_players(m):
    out = {}
    for pid, (_, rid, i, t) in _latest_players(m).items():
        req = m["roster"][rid]["outcome"]["request"]
        out[pid] = (t["display_first_last"], t["display_last_comma_first"], t["roster_status"],
                    t["from_year"], t["to_year"], t["current_team_id"], t["games_played_flag"],
                    req["season"])
    return out


def test_snapshot_key_diff(spark, case):
    data_dir, m = case
    src = _source_players(m)
    published = defaultdict(set)
    con = duckdb.connect()
    for row in con.execute(f"SELECT * FROM '{data_dir}/players.parquet'").fetchall():
        published[row[0]].add(tuple(row[1:]))
    expected = []
    for pid in set(src) | set(published):
        if pid not in published:
            expected.append((pid, "added"))
        elif pid not in src:
            expected.append((pid, "removed"))
        elif len(published[pid]) > 1:
            expected.append((pid, "duplicate"))
        elif next(iter(published[pid])) != src[pid]:
            expected.append((pid, "changed"))
    assert rows_of(jobs_reports.snapshot_key_diff(spark, data_dir)) == _sorted(expected)


def test_row_count_and_reconciliation(spark, case):
    data_dir, m = case
    con = duckdb.connect()
    src_players = set(_source_players(m))
    pub_players = [r[0] for r in con.execute(
        f"SELECT player_id FROM '{data_dir}/players.parquet'").fetchall()]
    rows = {r["name"]: r for r in jobs_reports.check_row_count(spark, data_dir).collect()}
    assert rows["players.row_count"]["detail"] == \
        f"expected={len(src_players)}, actual={len(pub_players)}"
    rec = {r["name"]: r for r in jobs_reports.check_key_reconciliation(spark, data_dir).collect()}
    missing = len(src_players - set(pub_players))
    extra = len(set(pub_players) - src_players)
    assert rec["players.source_key_reconciliation"]["detail"] == \
        f"missing_in_db={missing}, extra_in_db={extra}"


def test_refresh_summary(spark, case):
    import tempfile

    from statline.plans.refresh import refresh_star_schema
    from statline.plans.store import SnapshotStore
    data_dir, m = case
    players = _source_players(m)
    best = {}
    for rid, r in m["career"].items():
        pid = r["outcome"]["request"]["requested_player_id"]
        key = (r["outcome"]["final"]["received_at"], rid) if r["outcome"]["final"] else None
        if r["reason"] is None and pid in players and (pid not in best or key > best[pid][0]):
            best[pid] = (key, rid)
    career = [t for _, rid in best.values() for _, t in m["career"][rid]["typed"]]
    teams = ({p[5] for p in players.values() if p[5] is not None}
             | {t["team_id"] for t in career if t["team_id"] is not None})
    keys = [(t["player_id"], t["league_id"], t["team_id"]) for t in career]
    gates = []
    if not players:
        gates.append("empty_players")
    if any(None in k for k in keys):
        gates.append("null_keys")
    if len(set(keys)) < len(keys):
        gates.append("duplicate_keys")
    if any(t["player_id"] not in players for t in career):
        gates.append("foreign_keys")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = refresh_star_schema(spark, data_dir, store, seed_dir=data_dir).first()
    assert got["source_player_count"] == len(players)
    assert got["source_career_row_count"] == len(career)
    assert got["source_team_count"] == len(teams)
    assert got["missing_career_players"] == len(set(players) - {t["player_id"] for t in career})
    assert got["failed_gates"] == gates
    assert got["status"] == ("failed" if gates else "published")
