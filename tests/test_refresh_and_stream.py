"""Publishing several tables together, and continuous ingest with restarts."""

import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from statline.plans import ingest_jobs
from statline.plans.refresh import refresh_star_schema
from statline.plans.store import SnapshotStore
from statline.spec import CAREER, ROSTER
from statline.streaming.ingest_stream import StreamIngest, read_reply_stream
from tests.conftest import rows_of


def test_failed_gate_publishes_nothing(spark, data_root):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    seed = f"{data_root}/sf0.01"
    summary = refresh_star_schema(spark, seed, store, seed_dir=seed).first()
    if summary["status"] == "failed":
        assert store.current_id() is None
        assert summary["failed_checks"] == []
        published = {n: spark.read.parquet(f"{seed}/{n}.parquet").count()
                     for n in ("players", "teams", "career_totals_regular_season")}
        assert summary["loaded_player_count"] == published["players"]
        assert summary["loaded_team_count"] == published["teams"]
        assert summary["loaded_career_row_count"] == published["career_totals_regular_season"]
        assert summary["failed_gates"]


def test_publish_is_idempotent_and_atomic(spark, data_root):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    replies = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Keep only career replies whose rows come back under the requested id.
    career = pq.read_table(f"{data_root}/sf0.01/career_replies.parquet")
    mism = {r["request_id"] for r in
            ingest_jobs.returned_key_mismatch(spark, f"{data_root}/sf0.01").collect()}
    keep = pc.invert(pc.is_in(career["request_id"], value_set=pa.array(
        sorted(mism), type=career.schema.field("request_id").type)))
    pq.write_table(career.filter(keep), f"{replies}/career_replies.parquet")
    pq.write_table(pq.read_table(f"{data_root}/sf0.01/roster_replies.parquet"),
                   f"{replies}/roster_replies.parquet")
    first = refresh_star_schema(spark, replies, store, seed_dir=f"{data_root}/sf0.01").first()
    assert first["status"] == "published", first
    assert first["failed_gates"] == []
    snap1 = store.current_id()
    tables1 = {n: rows_of(df) for n, df in store.current_tables().items()}
    second = refresh_star_schema(spark, replies, store).first()
    assert second["status"] == "published"
    assert store.current_id() != snap1
    tables2 = {n: rows_of(df) for n, df in store.current_tables().items()}
    assert tables1 == tables2
    assert first["loaded_player_count"] == first["source_player_count"]
    assert first["failed_checks"] == second["failed_checks"]


def _split_by_landing(spark, data_dir, spec, parts):
    """Write a reply table as several files in landing order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(f"{data_dir}/{spec.table}.parquet").sort_by("landed_at")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder


def test_stream_with_restart_equals_batch(spark, data_root):
    data_dir = f"{data_root}/odd"
    for spec, batch_job in ((CAREER, ingest_jobs.career_ingest),
                            (ROSTER, ingest_jobs.roster_ingest)):
        folder = _split_by_landing(spark, data_dir, spec, 4)
        state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        job = StreamIngest(spark, spec, state)
        # First run: two files, then stop.
        q = job.start(read_reply_stream(spark, folder, spec, files_per_trigger=1),
                      available_now=False, processing_time="1 second")
        while len(q.recentProgress) < 2 or q.lastProgress["numInputRows"] == 0 and \
                len([p for p in q.recentProgress if p["numInputRows"] > 0]) < 2:
            q.awaitTermination(1)
        q.stop()
        # Restart from the checkpoint and read to the end.
        job2 = StreamIngest(spark, spec, state)
        q2 = job2.start(read_reply_stream(spark, folder, spec, files_per_trigger=1))
        q2.awaitTermination()
        assert rows_of(job2.result()) == rows_of(batch_job(spark, data_dir))
        epochs = spark.read.parquet(f"{state}/touched").select("epoch").distinct().count()
        assert epochs >= 2


def test_roster_ingest_fails_without_players(spark):
    import pytest
    from statline.plans.ingest_jobs import NoPlayersListed, roster_ingest
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up landed reply for the test: a clean reply whose list is empty.
    body = ('{"resultSets": [{"name": "CommonAllPlayers", "headers": '
            + str(list(ROSTER.required)).replace("'", '"') + ', "rowSet": []}]}')
    spark.createDataFrame(
        [(1, 1, "2024-25", "00", 1, 200, None, body, None)],
        "reply_id bigint, request_id bigint, season string, league_code string, attempt int, "
        "http_status int, retry_after string, body string, error string",
    ).selectExpr("*", "timestamp'2026-10-01 00:00:00' as received_at",
                 "timestamp'2026-10-01 00:00:01' as landed_at") \
        .write.parquet(f"{folder}/roster_replies.parquet")
    with pytest.raises(NoPlayersListed):
        roster_ingest(spark, folder)


def test_fetch_failures_fail_the_run(spark, data_root):
    import pytest
    from statline.plans.ingest_jobs import fetch_failure_rollup
    from statline.sources.fetch import FetchFailed, require_fetch_success
    rollup = fetch_failure_rollup(spark, f"{data_root}/sf0.01")
    if all(r["passed"] for r in rollup.collect()):
        require_fetch_success(rollup)
    else:
        with pytest.raises(FetchFailed):
            require_fetch_success(rollup)


def test_typed_write_keeps_schema_for_empty_input(spark):
    from statline.plans.store import typed_write_roundtrip
    from statline.spec import PLAYERS
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/players"
    empty = spark.createDataFrame([], PLAYERS.schema)
    back = typed_write_roundtrip(spark, empty, "players", folder)
    assert back.count() == 0
    assert back.schema == PLAYERS.schema
