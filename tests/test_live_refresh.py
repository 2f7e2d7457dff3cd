"""A refresh from a scripted service: what is asked for, and when nothing is published. Replies are made up."""

import json
import tempfile

import pytest

from statline.plans.ingest_jobs import NoPlayersListed
from statline.plans.live import NothingPublished, refresh_from_service
from statline.plans.store import SnapshotStore
from statline.sources.fetch import FetchFailed, fetch_outcomes, with_attempt_class
from statline.sources.http_fetch import attempt_class, retry_delay
from statline.spec import CAREER, ROSTER


def reply(spec, rows):
    return json.dumps({"resultSets": [{"name": spec.set_name, "headers": list(spec.required), "rowSet": rows}]})


def service(players=range(1, 6), failing=(), returned=lambda player: player, flaky=True):
    """A transport factory; each request first meets a 503, and those of ``failing`` players nothing else."""
    class Transport:
        def __init__(self):
            self.tried = set()

        def __call__(self, request):
            player = request.get("requested_player_id")
            first = player not in self.tried
            self.tried.add(player)
            if player in failing or (flaky and first):
                return 503, "0", None, None
            if player is None:
                return 200, None, reply(ROSTER, [[p, f"P {p}", f"{p}, P", 1, "2020", "2024", 10, "City", "Name", "ABC", "Y"] for p in players]), None
            return 200, None, reply(CAREER, [[returned(player), "00", 0, *[1] * 21]]), None
    return Transport


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def published(store):
    tables = store.current_tables()
    return tables and {name: sorted(r[0] for r in df.collect()) for name, df in tables.items()}


def test_publishes_what_the_service_lists(spark, store):
    expected = {"players": [1, 2, 3, 4, 5], "teams": [0, 10], "career_totals_regular_season": [1, 2, 3, 4, 5]}
    for _ in range(2):
        summary = refresh_from_service(spark, store, "2024-25", "00", service(), workers=3).first()
        assert (summary["status"], summary["missing_career_players"]) == ("published", 0)
        assert published(store) == expected


def test_a_failing_request_publishes_nothing(spark, store):
    refresh_from_service(spark, store, "2024-25", "00", service([1]), workers=2)
    with pytest.raises(FetchFailed, match=r"2 failed requests.*\[2, 4\]"):
        refresh_from_service(spark, store, "2025-26", "00", service(failing=(2, 4)), workers=2)
    assert published(store)["players"] == [1]
    # All requests were tried before the run failed.
    landed = spark.read.schema(CAREER.reply_schema()).parquet(f"{store.root}/landing/*/{CAREER.table}.parquet")
    assert sorted(r["outcome"] for r in fetch_outcomes(landed.where("requested_player_id > 1"), CAREER).collect()) == ["exhausted"] * 2 + ["ok"] * 2


def test_a_failing_list_or_gate_publishes_nothing(spark, store):
    with pytest.raises(FetchFailed, match="roster"):
        refresh_from_service(spark, store, "2024-25", "00", service(failing=(None,)))
    with pytest.raises(NoPlayersListed):
        refresh_from_service(spark, store, "2024-25", "00", service([]))
    with pytest.raises(NothingPublished, match="foreign_keys"):
        refresh_from_service(spark, store, "2024-25", "00", service(returned=lambda player: player + 100))
    assert published(store) is None


BODIES = {'{"a": 1}': "ok", ' {"a": [1, {"b": "]"}]}\n': "ok", "{}": "ok", '{"a": 1},5] x': "retry", '{"a": 1}]': "retry",
          '{"a": 1} {"b": 2}': "retry", '{"a": NaN}': "retry", '{"a": Infinity}': "retry", "[1]": "retry", "": "retry", "null": "retry"}


def test_bodies_count_alike_when_fetched_and_when_replayed(spark):
    landed = spark.createDataFrame([(200, body) for body in BODIES], "http_status int, body string")
    replayed = {r["body"]: {0: "ok", 1: "retry"}[r["attempt_class"]] for r in with_attempt_class(landed).collect()}
    assert replayed == BODIES == {body: attempt_class(200, body) for body in BODIES}


def test_waits_read_any_plain_number():
    import random
    for header, wait in (("3.", 3.0), (".5", 0.5), ("1e1", 10.0), ("+2", 2.0)):
        assert retry_delay(1, header, 1.0, random.Random(0)) == wait
    for header in ("-1", "inf", "nan", "1e999", "0x1", "1d", "soon", None):
        assert 1.0 <= retry_delay(1, header, 1.0, random.Random(0)) <= 1.25
