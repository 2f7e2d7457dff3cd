"""Player versions and open requests on small made-up tables."""

from statline.operators.history import player_versions, unanswered


def test_versions_follow_arrival(spark):
    rows = [  # request, day of the reply, team; player 1 returns to an earlier team
        (1, 3, 1, 7), (2, 1, 1, 7), (3, 2, 1, 7), (4, 4, 1, None), (5, 5, 1, None), (6, 6, 1, 7), (6, 6, 2, 9)]
    df = spark.createDataFrame(rows, "request_id long, day int, player_id long, current_team_id long").selectExpr(
        "*", "timestamp'2026-10-01 00:00:00' + make_interval(0, 0, 0, day) as final_received_at", "'A' as display_first_last",
        "null as display_last_comma_first", "1 as roster_status", "2001 as from_year", "2002 as to_year", "'Y' as games_played_flag")
    got = sorted((r["player_id"], r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["current_team_id"], r["listings"])
                 for r in player_versions(df).collect())
    assert got == [(1, 1, 2, 5, 7, 3), (1, 2, 5, 7, None, 2), (1, 3, 7, None, 7, 1), (2, 1, 7, None, 9, 1)]


def test_unanswered_keys(spark):
    requests = spark.createDataFrame(
        [(1, 1, False, "bad_row", 5), (2, 1, False, "fetch_failed", 5), (3, 2, False, "bad_row", 1), (4, 2, True, None, 0), (5, 9, False, "bad_row", 1)],
        "request_id long, player_id long, clean boolean, reason string, last_seen int")
    wanted = spark.createDataFrame([(1,), (2,), (3,)], "player_id long")
    assert sorted(map(tuple, unanswered(requests, ["player_id"], wanted).collect())) == [(1, 2, "fetch_failed"), (3, 0, "never_requested")]
    assert sorted(map(tuple, unanswered(requests, ["player_id"]).collect())) == [(1, 2, "fetch_failed"), (9, 1, "bad_row")]
