"""Live fetching with an in-process transport that plays scripted replies."""

import json


from statline.sources import fetch
from statline.sources.http_fetch import career_request_keys, fetch_replies, retry_delay
from statline.spec import CAREER, ROSTER

# Made-up replies for the test: per requested player, the statuses to return in order.
SCRIPTS = {
    1: [(500, None), (200, "ok")],            # transient, then success
    2: [(500, None), (500, None), (500, None)],  # exhausted after three attempts
    3: [(404, None)],                         # fatal at once
    4: [(200, "[1]"), (200, "{bad")],         # not an object, then invalid JSON
    5: [(429, "0"), (200, "{}")],             # Retry-After header, then an empty object
}


def _career_body(pid):
    headers = list(CAREER.required)
    row = [pid, "00", 0] + [1] * (len(headers) - 3)
    return json.dumps({"resultSets": [{"name": "CareerTotalsRegularSeason",
                                       "headers": headers, "rowSet": [row]}]})


class ScriptedTransport:
    def __init__(self):
        self.calls = {}

    def __call__(self, params):
        pid = params["requested_player_id"]
        n = self.calls.get(pid, 0)
        self.calls[pid] = n + 1
        status, body = SCRIPTS[pid][min(n, len(SCRIPTS[pid]) - 1)]
        if body == "ok":
            body = _career_body(pid)
        retry_after = body if status == 429 else None
        return status, retry_after, (None if status == 429 else body), None


def test_fetch_lands_every_attempt(spark):
    players = spark.createDataFrame([(k,) for k in SCRIPTS], "player_id bigint")
    keys = career_request_keys(players, "00", id_base=100)
    waits = []
    landed = fetch_replies(keys, CAREER, ScriptedTransport, workers=3, sleep=waits.append)
    rows = landed.collect()
    by_player = {}
    for r in rows:
        by_player.setdefault(r["requested_player_id"], []).append(r["http_status"])
    assert by_player[1] == [500, 200]
    assert by_player[2] == [500, 500, 500]
    assert by_player[3] == [404]
    assert by_player[4] == [200, 200, 200]
    assert by_player[5] == [429, 200]
    outcomes = {r["request_id"]: r["outcome"] for r in fetch.fetch_outcomes(landed, CAREER).collect()}
    pid_of = {r["request_id"]: r["requested_player_id"] for r in keys.collect()}
    named = {pid_of[k]: v for k, v in outcomes.items()}
    assert named == {1: "ok", 2: "exhausted", 3: "http_error", 4: "exhausted", 5: "ok"}
    assert landed.select("reply_id").distinct().count() == len(rows)


def test_retry_delay_prefers_numeric_header():
    import random
    rng = random.Random(0)
    assert retry_delay(2, " 3 ", 1.0, rng) == 3.0
    d = retry_delay(2, "soon", 1.0, rng)
    assert 2.0 <= d <= 2.25
    assert ROSTER.reply_schema()["season"] is not None
