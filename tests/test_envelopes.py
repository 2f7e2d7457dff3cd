"""Result-set selection, header checks and records on hand-built reply bodies."""

import json

from statline.plans import ingest_jobs
from statline.spec import ROSTER

HEADERS = list(ROSTER.required)


def _row(pid):
    values = {"PERSON_ID": pid, "DISPLAY_FIRST_LAST": f" Name {pid} ",
              "DISPLAY_LAST_COMMA_FIRST": None, "ROSTERSTATUS": 1, "FROM_YEAR": "2001",
              "TO_YEAR": "2002", "TEAM_ID": 7, "TEAM_CITY": "City", "TEAM_NAME": "Team",
              "TEAM_ABBREVIATION": "TTT", "GAMES_PLAYED_FLAG": "Y"}
    return [values[h] for h in HEADERS]


# Made-up reply bodies for the test, one per request id.
BODIES = {
    1: {"resultSets": None, "resultSet": {"name": "CommonAllPlayers", "headers": HEADERS,
                                         "rowSet": [_row(1)]}},
    2: {"resultSet": {"Name": "commonallplayers", "headers": HEADERS, "rowSet": [_row(2)]}},
    3: {"resultSets": [7, {"name": None, "Name": "CommonAllPlayers"},
                       {"name": "COMMONALLPLAYERS", "headers": HEADERS + ["TEAM_ID"],
                        "rowSet": [_row(3) + [8], _row(4)[:3], {"x": 1}]}]},
    4: {},
    5: {"resultSets": [{"name": "CommonAllPlayers", "headers": "PERSON_ID", "rowSet": "x"}]},
}


def _replies(spark, folder):
    rows = [(i, i, "2024-25", "00", 1, 200, None, json.dumps(b), None) for i, b in BODIES.items()]
    spark.createDataFrame(
        rows, "reply_id bigint, request_id bigint, season string, league_code string, "
              "attempt int, http_status int, retry_after string, body string, error string",
    ).selectExpr("*", "timestamp'2026-10-01 00:00:00' as received_at",
                 "timestamp'2026-10-01 00:00:01' as landed_at") \
        .write.parquet(f"{folder}/roster_replies.parquet")
    spark.createDataFrame([], ROSTER.reply_schema()).write.parquet(
        f"{folder}/career_replies.parquet")


def test_envelope_rules(spark, tmp_path):
    folder = str(tmp_path)
    _replies(spark, folder)
    select = {r["request_id"]: r for r in ingest_jobs.resultset_select(spark, folder).collect()}
    # A resultSets key wins even when it is JSON null.
    assert select[1]["status"] == "missing" and select[1]["available"] == []
    # Name is used when name is absent; matching ignores case.
    assert select[2]["status"] == "found" and select[2]["set_name"] == "commonallplayers"
    # Non-object entries are skipped; a null name does not fall back to Name.
    assert select[3]["available"] == [None, "COMMONALLPLAYERS"]
    assert select[3]["set_name"] == "COMMONALLPLAYERS"
    assert select[4]["status"] == "empty_payload" and select[4]["available"] is None
    drift = {(r["request_id"], r["issue"]) for r in
             ingest_jobs.resultset_schema_drift(spark, folder).collect()}
    assert drift == {(5, "bad_headers"), (5, "bad_rowset")}
    records = {(r["request_id"], r["row_position"]): r for r in
               ingest_jobs.resultset_explode(spark, folder).collect()}
    # The later of two equal headers wins; short rows and objects are problems.
    assert records[(3, 1)]["record"]["TEAM_ID"] == "8"
    assert records[(3, 1)]["record"]["DISPLAY_FIRST_LAST"] == " Name 3 "
    assert records[(3, 2)]["problem"] == "wrong_width"
    assert records[(3, 3)]["problem"] == "not_a_list"
    reasons = {r["request_id"]: r["reason"] for r in
               ingest_jobs.ingest_quarantine(spark, folder).collect()}
    assert reasons == {1: "set_missing", 3: "bad_row", 4: "empty_payload", 5: "shape_error"}
    players = ingest_jobs.roster_ingest(spark, folder).collect()
    assert [(p["player_id"], p["display_first_last"]) for p in players] == [(2, "Name 2")]
