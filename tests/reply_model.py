"""A brute-force, row-at-a-time model of reply ingestion, used only by tests.

It follows the documented rules directly in plain Python over a small table,
so the Spark jobs can be checked against an independent implementation.
"""

import decimal
import json
import re
from collections import defaultdict

import duckdb

from statline.spec import CAREER, ROSTER

TRANSIENT = {429, 500, 502, 503, 504}
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)")


class Num(str):
    """A JSON number kept as spelled."""


def _bad_constant(_):
    raise ValueError("not JSON")


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body, parse_constant=_bad_constant,
                          parse_int=Num, parse_float=Num)
    except ValueError:
        return None


def text_of(cell):
    if cell is None:
        return None
    if isinstance(cell, bool):
        return "true" if cell else "false"
    if isinstance(cell, str):
        return str(cell)
    return json.dumps(cell, separators=(",", ":"))


def clean(t):
    if t is None:
        return None
    return t.strip() or None


def read_int(t):
    if t is None:
        return None
    s = t.strip()
    if not NUMBER.fullmatch(s):
        return None
    v = int(decimal.Decimal(s))
    return v if -2**63 <= v < 2**63 else None


def read_float(t):
    if t is None:
        return None
    s = t.strip()
    if NUMBER.fullmatch(s) or SPECIAL.fullmatch(s.lower()):
        return float(s)
    return None


def code(t):
    c = clean(t)
    if c is not None and len(c) == 1 and c in "0123456789":
        return "0" + c
    return c


def int32(v):
    return v if v is not None and -2**31 <= v < 2**31 else None


def load(data_dir, spec):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM '{data_dir}/{spec.table}.parquet'")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def classify(row):
    status = row["http_status"]
    if status == 200 and isinstance(parse(row["body"]), dict):
        return "ok"
    if status is None or status in TRANSIENT or status == 200:
        return "retry"
    return "fatal"


def outcomes(rows):
    by_request = defaultdict(list)
    for r in rows:
        by_request[r["request_id"]].append(r)
    out = {}
    for rid, rs in by_request.items():
        first = {}
        for r in sorted(rs, key=lambda r: r["reply_id"]):
            first.setdefault(r["attempt"], r)
        read = 0
        for a in (1, 2, 3):
            if a not in first:
                break
            read = a
        used = read
        for a in range(1, read + 1):
            if classify(first[a]) != "retry":
                used = a
                break
        final = first.get(used) if used else None
        cls = classify(final) if final else None
        outcome = ("ok" if cls == "ok" else "http_error" if cls == "fatal"
                   else "exhausted" if used == 3 else "incomplete")
        out[rid] = {"attempts_used": used, "final": final, "outcome": outcome,
                    "request": rs[0]}
    return out


def select(spec, body):
    v = parse(body)
    if v == {}:
        return {"status": "empty_payload", "set_name": None, "available": None, "set": None}
    cand = v["resultSets"] if "resultSets" in v else v.get("resultSet")
    cands = cand if isinstance(cand, list) else [cand]
    names = []
    chosen = None
    for e in cands:
        if not isinstance(e, dict):
            continue
        n = e["name"] if "name" in e else e.get("Name")
        n = str(n) if isinstance(n, str) else None
        names.append(n)
        if chosen is None and n is not None and n.lower() == spec.set_name.lower():
            chosen = (n, e)
    if chosen is None:
        return {"status": "missing", "set_name": None, "available": names, "set": None}
    return {"status": "found", "set_name": chosen[0], "available": names, "set": chosen[1]}


def drift(spec, s):
    headers = s.get("headers")
    findings = []
    ok = isinstance(headers, list) and all(isinstance(h, str) for h in headers)
    if not ok:
        findings.append(("error", "bad_headers", None))
    else:
        findings += [("error", "missing_column", c) for c in spec.required if c not in headers]
    if not isinstance(s.get("rowSet"), list):
        findings.append(("error", "bad_rowset", None))
    if ok:
        seen = []
        for h in headers:
            if h not in spec.known and h not in seen:
                seen.append(h)
        findings += [("warning", "unknown_column", h) for h in seen]
    return findings


def records(s, limit=None):
    headers = s["headers"]
    rows = s["rowSet"] if limit is None else s["rowSet"][:limit]
    out = []
    for i, e in enumerate(rows, start=1):
        if not isinstance(e, list):
            out.append((i, None, "not_a_list"))
        elif len(e) != len(headers):
            out.append((i, None, "wrong_width"))
        else:
            rec = {}
            for h, c in zip(headers, e):
                rec[h] = text_of(c)
            out.append((i, rec, None))
    return out


def rejects(spec, rec):
    out = []
    for h, required in spec.int_fields:
        v = rec.get(h)
        if v is None or v == "":
            if required:
                out.append((h, v, "required_missing", "int"))
        elif read_int(v) is None:
            out.append((h, v, "not_integer", "int"))
    for h in spec.float_fields:
        v = rec.get(h)
        if not (v is None or v == "") and read_float(v) is None:
            out.append((h, v, "not_number", "float"))
    if spec.code_field and clean(rec.get(spec.code_field)) is None:
        out.append((spec.code_field, rec.get(spec.code_field), "required_missing", "code"))
    return out


def typed(spec, rec):
    if spec.name == "roster":
        pid = read_int(rec.get("PERSON_ID"))
        return {"player_id": pid,
                "display_first_last": clean(rec.get("DISPLAY_FIRST_LAST"))
                or clean(rec.get("DISPLAY_LAST_COMMA_FIRST")) or str(pid),
                "display_last_comma_first": clean(rec.get("DISPLAY_LAST_COMMA_FIRST")),
                "roster_status": int32(read_int(rec.get("ROSTERSTATUS"))),
                "from_year": int32(read_int(rec.get("FROM_YEAR"))),
                "to_year": int32(read_int(rec.get("TO_YEAR"))),
                "current_team_id": read_int(rec.get("TEAM_ID")),
                "games_played_flag": clean(rec.get("GAMES_PLAYED_FLAG"))}
    out = {}
    for h in spec.required:
        v = rec.get(h)
        if h == "LEAGUE_ID":
            out["league_id"] = code(v)
        elif h in spec.float_fields:
            out[h.lower()] = read_float(v)
        elif h in ("PLAYER_ID", "TEAM_ID"):
            out[h.lower()] = read_int(v)
        else:
            out[h.lower()] = int32(read_int(v))
    return out


def key_of(spec, t):
    if spec.name == "roster":
        return None if t["player_id"] is None else str(t["player_id"])
    if None in (t["player_id"], t["league_id"], t["team_id"]):
        return None
    return f"{t['player_id']}|{t['league_id']}|{t['team_id']}"


def ingest(data_dir, spec, limit=None):
    """Per request: outcome, selection, findings, records, rejects, reason, typed rows."""
    result = {}
    for rid, o in outcomes(load(data_dir, spec)).items():
        req = {"outcome": o, "sel": None, "findings": [], "recs": None, "rejects": [],
               "typed": [], "reason": None}
        result[rid] = req
        if o["outcome"] != "ok":
            req["reason"] = "fetch_failed"
            continue
        sel = select(spec, o["final"]["body"])
        req["sel"] = sel
        if sel["status"] == "empty_payload":
            req["reason"] = None if spec.empty_payload_ok else "empty_payload"
            continue
        if sel["status"] == "missing":
            req["reason"] = "set_missing"
            continue
        req["findings"] = drift(spec, sel["set"])
        if any(f[0] == "error" for f in req["findings"]):
            req["reason"] = "shape_error"
            continue
        req["recs"] = records(sel["set"], limit)
        good = [(i, rec) for i, rec, p in req["recs"] if p is None]
        req["rejects"] = [(i, *x) for i, rec in good for x in rejects(spec, rec)]
        req["typed"] = [(i, typed(spec, rec)) for i, rec in good]
        keys = [key_of(spec, t) for _, t in req["typed"]]
        if any(p is not None for _, _, p in req["recs"]):
            req["reason"] = "bad_row"
        elif req["rejects"]:
            req["reason"] = "bad_value"
        elif not req["recs"] and not spec.empty_payload_ok:
            req["reason"] = "empty_rowset"
        elif len(set(keys)) < len(keys):
            req["reason"] = "repeated_key"
    return result


SPECS = {"roster": ROSTER, "career": CAREER}
