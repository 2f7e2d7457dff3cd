"""The whole refresh: ingest, derive, gate, publish together, audit, summarize.

1. Ingest both reply tables and keep each player's latest clean request and
   the career rows of that player's latest clean career request.
2. Stage the ingest results and those rows once, so later steps read them
   instead of re-ingesting.
3. Derive the source tables (players, teams, career totals) and stage them in
   a new, not yet visible snapshot.
4. Gate on the staged tables: players present, no NULL keys, no repeated
   keys, every career player listed (and no constraint violation, which
   those gates imply). A failed gate publishes nothing. Quarantined requests
   are written beside the staged tables for reprocessing.
5. Commit the snapshot, making all three tables current together.
6. Run the fifteen-check suite on what was published, against the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statline.operators import ingest as ing
from statline.operators.dimensions import build_team_dimension
from statline.operators.latest import (latest_career_rows, latest_player_rows, star_career,
                                       star_players)
from statline.operators.quality import (check_suite, gate, key_profile, orphan_child_rows,
                                        sink_constraints)
from statline.plans.store import SnapshotStore
from statline.session import COMPILED_METHODS, settings
from statline.sources.tables import read_replies, read_star
from statline.spec import CAREER, ROSTER, STAR_TABLES, TABLES

GATES = ("empty_players", "null_keys", "duplicate_keys", "foreign_keys")
SUMMARY_SCHEMA = (
    "status string, source_player_count bigint, source_team_count bigint, "
    "source_career_row_count bigint, loaded_player_count bigint, loaded_team_count bigint, "
    "loaded_career_row_count bigint, missing_career_players bigint, "
    "failed_gates array<string>, failed_checks array<string>")


def _stage(df: DataFrame, path: str) -> DataFrame:
    with settings(df.sparkSession, COMPILED_METHODS):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    return {name: df.count() for name, df in tables.items()}


def refresh_star_schema(spark: SparkSession, data_dir: str, store: SnapshotStore,
                        seed_dir: str | None = None) -> DataFrame:
    """Run the refresh and return its one-row summary.

    ``data_dir`` holds the landed reply tables; ``store`` receives the new
    snapshot. The tables already published are the store's current snapshot,
    or, before the first refresh, the tables in ``seed_dir``.
    """
    current = store.current_tables()
    if current is None and seed_dir is not None:
        current = read_star(spark, seed_dir)
    sid = store.new_snapshot_id()
    work = f"{store.root}/snapshots/{sid}/_work"

    # Each endpoint is ingested once; every later step reads the staged result.
    roster = _stage(ing.compact(ing.ingest_frame(read_replies(spark, data_dir, ROSTER), ROSTER),
                                ROSTER), f"{work}/roster_ingest")
    career = _stage(ing.compact(ing.ingest_frame(read_replies(spark, data_dir, CAREER), CAREER),
                                CAREER), f"{work}/career_ingest")
    # Requests left out are kept apart, with their reasons, for reprocessing.
    (ing.quarantine(roster, ROSTER).unionByName(ing.quarantine(career, CAREER))
     .write.mode("errorifexists").parquet(f"{work}/quarantine"))
    latest_p = _stage(latest_player_rows(ing.roster_rows(roster, ROSTER)), f"{work}/latest_players")
    latest_c = _stage(latest_career_rows(ing.clean_requests(career, CAREER),
                                         ing.career_rows(career, CAREER), latest_p),
                      f"{work}/latest_career")
    source = {
        "players": store.write_table(sid, "players", star_players(latest_p)),
        "teams": store.write_table(sid, "teams", build_team_dimension(latest_p, latest_c)),
        "career_totals_regular_season": store.write_table(
            sid, "career_totals_regular_season", star_career(latest_c)),
    }

    profiles = {t.name: key_profile(source[t.name], None, t).first() for t in STAR_TABLES}
    fk_orphans = orphan_child_rows(
        {"players": source["players"], "career_totals_regular_season":
         source["career_totals_regular_season"]},
        TABLES["career_totals_regular_season"], "player_id", "players", "player_id", False).count()
    failed_gates = []
    if profiles["players"]["actual"] == 0:
        failed_gates.append("empty_players")
    if any(p["null_rows"] > 0 for p in profiles.values()):
        failed_gates.append("null_keys")
    if any(p["duplicate_groups"] > 0 for p in profiles.values()):
        failed_gates.append("duplicate_keys")
    if fk_orphans > 0:
        failed_gates.append("foreign_keys")
    # The four gates imply the star schema's constraints; check them as well,
    # so nothing violating NOT NULL, primary or foreign keys is ever published.
    if not failed_gates and not sink_constraints(source).isEmpty():
        failed_gates.append("constraints")

    missing_career = (source["players"].select("player_id").distinct()
                      .join(source["career_totals_regular_season"].select("player_id"),
                            "player_id", "left_anti").count())
    source_counts = {n: profiles[n]["actual"] for n in profiles}
    failed_checks: list[str] = []
    if failed_gates:
        status = "failed"
        loaded = _counts(current) if current is not None else {n: 0 for n in TABLES}
    else:
        store.commit(sid)
        status = "published"
        published = store.current_tables()
        loaded = _counts(published)
        failed_checks = gate(check_suite(published, source))
    row = (status, source_counts["players"], source_counts["teams"],
           source_counts["career_totals_regular_season"], loaded["players"], loaded["teams"],
           loaded["career_totals_regular_season"], missing_career, failed_gates, failed_checks)
    return spark.createDataFrame([row], SUMMARY_SCHEMA)
