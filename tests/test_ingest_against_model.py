"""Ingestion jobs agree with a brute-force model of the same rules."""

import pytest

from statline.plans import ingest_jobs as jobs
from tests import reply_model as model
from tests.conftest import _norm, rows_of

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, {n: model.ingest(data_dir, s) for n, s in model.SPECS.items()}


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_fetch_outcomes(spark, case):
    data_dir, m = case
    expected = [(src, rid, r["outcome"]["attempts_used"],
                 r["outcome"]["final"]["reply_id"] if r["outcome"]["final"] else None,
                 r["outcome"]["final"]["http_status"] if r["outcome"]["final"] else None,
                 r["outcome"]["outcome"]) for src, reqs in m.items() for rid, r in reqs.items()]
    assert rows_of(jobs.fetch_outcomes(spark, data_dir)) == _sorted(expected)


def test_resultset_select(spark, case):
    data_dir, m = case
    expected = [(src, rid, r["outcome"]["final"]["reply_id"], r["sel"]["status"],
                 r["sel"]["set_name"], r["sel"]["available"])
                for src, reqs in m.items() for rid, r in reqs.items() if r["sel"]]
    assert rows_of(jobs.resultset_select(spark, data_dir)) == _sorted(expected)


def test_schema_drift(spark, case):
    data_dir, m = case
    expected = [(src, rid, *f) for src, reqs in m.items() for rid, r in reqs.items()
                for f in r["findings"]]
    assert rows_of(jobs.resultset_schema_drift(spark, data_dir)) == _sorted(expected)


def test_explode_keeps_spelling(spark, case):
    data_dir, m = case
    expected = [(src, rid, i, rec, p) for src, reqs in m.items() for rid, r in reqs.items()
                for i, rec, p in (r["recs"] or [])]
    assert rows_of(jobs.resultset_explode(spark, data_dir)) == _sorted(expected)


def test_quarantine(spark, case):
    data_dir, m = case
    expected = [(src, rid, r["outcome"]["final"]["reply_id"] if r["outcome"]["final"] else None,
                 r["reason"]) for src, reqs in m.items() for rid, r in reqs.items() if r["reason"]]
    assert rows_of(jobs.ingest_quarantine(spark, data_dir)) == _sorted(expected)


def test_value_rejects(spark, case):
    data_dir, m = case
    ints = [(src, rid, i, f, v, why) for src, reqs in m.items() for rid, r in reqs.items()
            for i, f, v, why, kind in r["rejects"] if kind == "int"]
    assert rows_of(jobs.coerce_int_columns(spark, data_dir)) == _sorted(ints)
    floats = [(rid, i, f, v, why) for rid, r in m["career"].items()
              for i, f, v, why, kind in r["rejects"] if kind == "float"]
    assert rows_of(jobs.coerce_float_columns(spark, data_dir)) == _sorted(floats)


def test_roster_ingest(spark, case):
    data_dir, m = case
    expected = []
    for rid, r in m["roster"].items():
        if r["reason"] is None:
            req = r["outcome"]["request"]
            for i, t in r["typed"]:
                expected.append((rid, i, *t.values(), req["season"], req["league_code"]))
    assert rows_of(jobs.roster_ingest(spark, data_dir)) == _sorted(expected)


def test_career_ingest(spark, case):
    data_dir, m = case
    expected = []
    for rid, r in m["career"].items():
        if r["reason"] is None:
            req = r["outcome"]["request"]
            for i, t in r["typed"]:
                expected.append((rid, req["requested_player_id"], i, *t.values()))
    assert rows_of(jobs.career_ingest(spark, data_dir)) == _sorted(expected)


def test_keys_without_results(spark, case):
    data_dir, m = case
    expected = [(rid, r["outcome"]["request"]["requested_player_id"])
                for rid, r in m["career"].items() if r["reason"] is None and not r["typed"]]
    assert rows_of(jobs.keys_without_results(spark, data_dir)) == _sorted(expected)


def test_normalize_code(spark, case):
    data_dir, m = case
    expected = [(rid, i, t["league_id"], None if t["league_id"] else "required_missing")
                for rid, r in m["career"].items() for i, t in r["typed"]]
    assert rows_of(jobs.normalize_code_column(spark, data_dir)) == _sorted(expected)


def test_duplicate_and_null_keys(spark, case):
    data_dir, m = case
    dups, nulls = [], []
    for src, reqs in m.items():
        spec = model.SPECS[src]
        for rid, r in reqs.items():
            if r["recs"] is None or any(p for _, _, p in r["recs"]):
                continue
            seen = {}
            for i, t in r["typed"]:
                k = model.key_of(spec, t)
                if k is not None:
                    seen.setdefault(k, []).append(i)
            repeated = [(k, len(v), v[0]) for k, v in seen.items() if len(v) > 1]
            repeated.sort(key=lambda x: x[2])
            dups += [(src, rid, *x) for x in repeated[:5]]
            positions = [i for i, rec, _ in r["recs"]
                         if any((rec.get(h) in (None, "")) if h != spec.code_field
                                else model.clean(rec.get(h)) is None for h in spec.key_fields)]
            if positions:
                nulls.append((src, rid, len(positions), positions[:5]))
    assert rows_of(jobs.validate_duplicate_keys(spark, data_dir)) == _sorted(dups)
    assert rows_of(jobs.validate_null_keys(spark, data_dir)) == _sorted(nulls)


def _mismatches(m):
    out = []
    for rid, r in m["career"].items():
        if r["reason"] is None:
            req = r["outcome"]["request"]["requested_player_id"]
            out += [(rid, i, req, t["player_id"],
                     f"career endpoint for player_id={req} returned PLAYER_ID={t['player_id']}")
                    for i, t in r["typed"] if t["player_id"] != req]
    return out


def test_warnings_and_empty_payloads(spark, case):
    data_dir, m = case
    assert rows_of(jobs.returned_key_mismatch(spark, data_dir)) == _sorted(_mismatches(m))
    empties = [(src, rid, r["outcome"]["final"]["reply_id"],
                r["outcome"]["request"].get("requested_player_id"),
                "warning" if src == "career" else "error")
               for src, reqs in m.items() for rid, r in reqs.items()
               if r["sel"] and r["sel"]["status"] == "empty_payload"]
    assert rows_of(jobs.source_empty_payloads(spark, data_dir)) == _sorted(empties)
    warnings = [(src, rid, "unknown_column", f[2]) for src, reqs in m.items()
                for rid, r in reqs.items() for f in r["findings"] if f[0] == "warning"]
    warnings += [("career", e[1], "empty_payload", None) for e in empties if e[0] == "career"]
    warnings += [("career", x[0], "id_mismatch", x[4]) for x in _mismatches(m)]
    assert rows_of(jobs.run_warnings(spark, data_dir)) == _sorted(warnings)


def test_listed_row_limit(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    limited = model.ingest(data_dir, model.ROSTER, limit=100)
    expected = []
    for rid, r in limited.items():
        if r["reason"] is None:
            req = r["outcome"]["request"]
            expected += [(rid, i, *t.values(), req["season"], req["league_code"])
                         for i, t in r["typed"]]
    got = rows_of(jobs.limit_source_rows(spark, data_dir))
    assert got == _sorted(expected)
    assert all(row[1] <= 100 for row in got)


def test_clean_text_and_empty_lists(spark, case):
    data_dir, m = case
    texts = []
    empty_lists = []
    for rid, r in m["roster"].items():
        if r["recs"] is None:
            continue
        if not r["recs"]:
            req = r["outcome"]["request"]
            empty_lists.append((rid, req["season"], req["league_code"]))
        for i, rec, p in r["recs"]:
            if p is None:
                texts.append((rid, i, *[model.clean(rec.get(h)) for h in (
                    "DISPLAY_FIRST_LAST", "DISPLAY_LAST_COMMA_FIRST", "TEAM_CITY", "TEAM_NAME",
                    "TEAM_ABBREVIATION", "GAMES_PLAYED_FLAG")]))
    assert rows_of(jobs.clean_text_columns(spark, data_dir)) == _sorted(texts)
    assert rows_of(jobs.validate_not_empty(spark, data_dir)) == _sorted(empty_lists)


def test_ingest_summary(spark, case):
    data_dir, m = case
    counts = {}
    for src, reqs in m.items():
        for r in reqs.values():
            verdict = r["reason"] or "clean"
            n, rows = counts.get((src, verdict), (0, 0))
            counts[(src, verdict)] = (n + 1, rows + (len(r["typed"]) if r["reason"] is None else 0))
    expected = [(src, v, n, rows) for (src, v), (n, rows) in counts.items()]
    assert rows_of(jobs.ingest_summary(spark, data_dir)) == _sorted(expected)
