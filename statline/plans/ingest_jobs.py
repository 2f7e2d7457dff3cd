"""Ingestion jobs over a folder of landed reply tables.

Each function takes a session and the folder holding ``roster_replies`` and
``career_replies`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from statline.operators import ingest as ing
from statline.operators.dimensions import build_team_dimension, team_attribute_conflicts
from statline.operators.history import player_versions, unanswered
from statline.operators.latest import (latest_career_rows, latest_player_rows, star_career,
                                       star_players)
from statline.operators.seasons import (counting_requests, disagreements, season_history,
                                        season_rows, seasons_without_figures)
from statline.sources import fetch
from statline.sources.resultsets import check_headers, select_sets
from statline.session import stage_table
from statline.sources.tables import read_replies
from statline.spec import CAREER, ROSTER, SEASONS, SourceSpec

LISTED_ROW_LIMIT = 100


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _both(fn) -> DataFrame:
    return _union([fn(spec) for spec in (ROSTER, CAREER)])


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's outcome under the retry policy, for both endpoints."""
    return _both(lambda s: fetch.fetch_outcomes(read_replies(spark, data_dir, s), s))


def fetch_failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed request count and a sorted sample of failed keys per endpoint."""
    return _both(lambda s: fetch.failure_rollup(read_replies(spark, data_dir, s), s))


def retry_wait_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribed wait before every repeated attempt."""
    return _both(lambda s: fetch.retry_wait_schedule(read_replies(spark, data_dir, s), s))


def dedupe_landed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed reply id."""
    return _both(lambda s: fetch.dedupe_landed(read_replies(spark, data_dir, s), s))


def fetch_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, attempts, landings and outcomes per endpoint."""
    return _both(lambda s: fetch.volume_summary(read_replies(spark, data_dir, s), s))


def _frame(spark: SparkSession, data_dir: str, spec: SourceSpec, **kw) -> DataFrame:
    return ing.ingest_frame(read_replies(spark, data_dir, spec), spec, **kw)


def ingest_table(spark: SparkSession, data_dir: str, spec: SourceSpec) -> DataFrame:
    """The compact per-request ingest result, computed once and checkpointed.

    Jobs that use an ingest result several times (winners and their rows,
    source tables and checks) read this instead of re-parsing the replies.
    It is written once to the shared work folder, so it survives the loss of
    an executor.
    """
    return stage_table(ing.compact(_frame(spark, data_dir, spec), spec), f"ingest-{spec.name}")


def resultset_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wanted result set of every successful request."""
    def one(spec: SourceSpec) -> DataFrame:
        sel = select_sets(fetch.final_replies(read_replies(spark, data_dir, spec)), spec)
        return ing.keep_requests(sel, F.col("status").isNotNull(), [
            F.lit(spec.name).alias("source"), "request_id",
            F.col("final_reply_id").alias("reply_id"), "status", "set_name", "available"])
    return _both(one)


def resultset_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required headers (errors) and unknown headers (warnings)."""
    def one(spec: SourceSpec) -> DataFrame:
        checked = check_headers(
            select_sets(fetch.final_replies(read_replies(spark, data_dir, spec)), spec), spec)
        return checked.select(F.lit(spec.name).alias("source"), "request_id",
                              F.inline(ing.generated("findings")))
    return _both(one)


def resultset_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional rows of valid sets as header-to-text records, with problems."""
    def one(spec: SourceSpec) -> DataFrame:
        recs = ing.request_frame(read_replies(spark, data_dir, spec), spec)
        return recs.select(F.lit(spec.name).alias("source"), "request_id",
                           F.inline(ing.generated("recs"))) \
            .select("source", "request_id", "row_position", "record", "problem")
    return _both(one)


def source_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful replies with an empty object body: career warning, roster error."""
    def one(spec: SourceSpec) -> DataFrame:
        sel = select_sets(fetch.final_replies(read_replies(spark, data_dir, spec)), spec)
        requested = (F.col("requested_player_id") if spec.name == "career"
                     else F.lit(None).cast("bigint"))
        return ing.keep_requests(sel, F.col("status") == "empty_payload", [
            F.lit(spec.name).alias("source"), "request_id",
            F.col("final_reply_id").alias("reply_id"), requested.alias("requested_player_id"),
            F.lit("warning" if spec.empty_payload_ok else "error").alias("severity")])
    return _both(one)


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text fields of good raw player-list rows."""
    rows = ing.good_rows(_frame(spark, data_dir, ROSTER))
    return rows.select("request_id", "row_position",
                       F.col("cleaned_display_first_last").alias("display_first_last"),
                       "display_last_comma_first", "team_city", "team_name",
                       "team_abbreviation", "games_played_flag")


def _rejects(spark: SparkSession, data_dir: str, spec: SourceSpec, kind: str) -> DataFrame:
    rejected = ing.value_rejects(ing.good_rows(_frame(spark, data_dir, spec)), spec)
    return rejected.where(F.col("kind") == kind).select(
        "request_id", "row_position", "field", "value", "reason")


def coerce_int_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer fields missing though required, or unreadable."""
    return _both(lambda s: _rejects(spark, data_dir, s, "int").select(
        F.lit(s.name).alias("source"), "request_id", "row_position", "field", "value", "reason"))


def integer_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers that are read well but don't fit the 32-bit column they belong in, where they become NULL."""
    return _both(lambda s: ing.out_of_range_values(ing.good_rows(_frame(spark, data_dir, s)), s).select(
        F.lit(s.name).alias("source"), "request_id", "row_position", "field", "value"))


def coerce_float_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career fractional fields that cannot be read as numbers."""
    return _rejects(spark, data_dir, CAREER, "float").select(
        "request_id", "row_position", "field", "value", "reason")


def normalize_code_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """League code of good raw career rows, single digits padded."""
    rows = ing.good_rows(_frame(spark, data_dir, CAREER))
    return rows.select("request_id", "row_position", "league_id", F.when(
        F.col("league_id").isNull(), F.lit("required_missing")).alias("problem"))


def roster_ingest_rows(spark: SparkSession, data_dir: str, row_limit: int | None = None,
                       frame: DataFrame | None = None) -> DataFrame:
    """Typed player rows of clean player-list requests (internal columns kept)."""
    if frame is None:
        frame = _frame(spark, data_dir, ROSTER, row_limit=row_limit)
    return ing.roster_rows(frame, ROSTER)


def career_ingest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed career rows of clean career requests (internal columns kept)."""
    return ing.career_rows(_frame(spark, data_dir, CAREER), CAREER)


class NoPlayersListed(RuntimeError):
    """No clean player-list request lists a player: nothing can be published."""


def roster_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed player rows of clean player-list requests, written once.

    The rows are written once to the shared work folder and read back, and
    the job fails when no clean request lists a player.
    """
    rows = stage_table(roster_ingest_rows(spark, data_dir).select(*ing.ROSTER_ROW_COLUMNS),
                       "roster-rows")
    if rows.isEmpty():
        raise NoPlayersListed(f"no clean player-list request lists a player in {data_dir}")
    return rows


def career_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed career-total rows of clean career requests, written once."""
    return stage_table(career_ingest_rows(spark, data_dir).select(*ing.CAREER_ROW_COLUMNS),
                       "career-rows")


def limit_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-list ingest keeping only the first listed players of each reply."""
    return roster_ingest_rows(spark, data_dir, row_limit=LISTED_ROW_LIMIT) \
        .select(*ing.ROSTER_ROW_COLUMNS)


def build_team_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team dimension over all clean player-list rows and career rows."""
    return build_team_dimension(roster_ingest_rows(spark, data_dir),
                                career_ingest_rows(spark, data_dir))


def team_attribute_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team attributes with disagreeing values, and the value kept."""
    return team_attribute_conflicts(roster_ingest_rows(spark, data_dir))


def keys_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean career requests that returned no career rows."""
    reqs = ing.clean_requests(_frame(spark, data_dir, CAREER), CAREER)
    return reqs.where(F.col("row_count") == 0).select("request_id", "requested_player_id")


def _mismatches(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("player_id") != F.col("requested_player_id")).select(
        "request_id", "row_position", "requested_player_id", "player_id",
        F.format_string("career endpoint for player_id=%d returned PLAYER_ID=%d",
                        "requested_player_id", "player_id").alias("warning"))


def returned_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career rows whose returned player id differs from the requested one."""
    return _mismatches(career_ingest_rows(spark, data_dir))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request an ingest leaves out, with the first check it fails."""
    return _both(lambda s: ing.quarantine(_frame(spark, data_dir, s), s))


def latest_player_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, the row of the most recent clean player-list request."""
    rows = roster_ingest_rows(spark, data_dir, frame=ingest_table(spark, data_dir, ROSTER))
    return latest_player_rows(rows).select(*ing.ROSTER_ROW_COLUMNS)


def player_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each player in successive player lists, with its time span."""
    return player_versions(roster_ingest_rows(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season lists and listed players that still lack a clean reply, with the latest reason."""
    def requests(spec: SourceSpec, ingested: DataFrame) -> DataFrame:
        landed = read_replies(spark, data_dir, spec).groupBy("request_id").agg(F.max("received_at").alias("last_seen"))
        return ing.request_rows(ingested).join(landed, "request_id")

    roster = ingest_table(spark, data_dir, ROSTER)
    lists = unanswered(requests(ROSTER, roster), ["season", "league_code"])
    listed = latest_player_rows(roster_ingest_rows(spark, data_dir, frame=roster)).select("player_id")
    players = unanswered(
        requests(CAREER, ingest_table(spark, data_dir, CAREER)).select(
            F.col("requested_player_id").alias("player_id"), "request_id", "clean", "reason", "last_seen"),
        ["player_id"], wanted=listed)
    return lists.select(F.lit("roster").alias("source"), "season", "league_code",
                        F.lit(None).cast("bigint").alias("player_id"), "requests", "reason") \
        .union(players.select(F.lit("career"), F.lit(None).cast("string"), F.lit(None).cast("string"),
                              "player_id", "requests", "reason"))


def latest_career_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed player, the rows of the most recent clean career request."""
    career = ingest_table(spark, data_dir, CAREER)
    players = latest_player_rows(
        roster_ingest_rows(spark, data_dir, frame=ingest_table(spark, data_dir, ROSTER)))
    return latest_career_rows(ing.clean_requests(career, CAREER), ing.career_rows(career, CAREER),
                              players).select(*ing.CAREER_ROW_COLUMNS)


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, required columns absent from any good raw row."""
    def one(spec: SourceSpec) -> DataFrame:
        frame = ing.request_frame(read_replies(spark, data_dir, spec), spec)
        required = F.array(*[F.lit(c) for c in spec.required])
        good = F.filter("recs", lambda r: r["problem"].isNull())
        absent = F.array_distinct(F.flatten(F.transform(good, lambda r: F.filter(
            required, lambda c: ~F.map_contains_key(r["record"], c)))))
        return frame.select(F.lit(spec.name).alias("source"), "request_id", F.explode(
            F.when(ing.is_explodable() & (F.size(good) > 0), absent)).alias("column_name"))
    return _both(one)


def _no_problem_rows(spark: SparkSession, data_dir: str, spec: SourceSpec) -> DataFrame:
    """Good rows of requests none of whose elements has a problem."""
    frame = _frame(spark, data_dir, spec)
    return frame.where(F.col("good") & ~F.col("any_problem"))


def validate_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, rows with a NULL key part: count and first five positions."""
    def one(spec: SourceSpec) -> DataFrame:
        rows = _no_problem_rows(spark, data_dir, spec).where(F.col("null_key"))
        # Grouping by request_id reuses the partitioning of the ingest: no shuffle.
        return rows.groupBy("request_id").agg(
            F.count(F.lit(1)).alias("null_rows"),
            F.slice(F.sort_array(F.collect_list("row_position")), 1, 5).alias("first_positions"),
        ).select(F.lit(spec.name).alias("source"), "request_id", "null_rows", "first_positions")
    return _both(one)


def validate_duplicate_keys(spark: SparkSession, data_dir: str, listed: int = 5) -> DataFrame:
    """Per request, the first repeated keys in order of first appearance."""
    def one(spec: SourceSpec) -> DataFrame:
        rows = _no_problem_rows(spark, data_dir, spec).where(F.col("key_text").isNotNull())
        keys = (rows.groupBy("request_id", "key_text")
                .agg(F.count(F.lit(1)).alias("occurrences"),
                     F.min("row_position").alias("first_position"))
                .where(F.col("occurrences") > 1))
        order = Window.partitionBy("request_id").orderBy("first_position")
        return (keys.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= listed)
                .select(F.lit(spec.name).alias("source"), "request_id", "key_text",
                        "occurrences", "first_position"))
    return _both(one)


def validate_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-list requests whose valid reply lists nobody."""
    frame = ing.request_rows(_frame(spark, data_dir, ROSTER))
    return frame.where(ing.is_explodable() & (F.col("n_elements") == 0)).select(
        "request_id", "season", "league_code")


def run_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-fatal finding of an ingest, one row each."""
    parts = []
    for spec in (ROSTER, CAREER):
        frame = _frame(spark, data_dir, spec)
        requests = ing.request_rows(frame)
        unknown = (requests.select("request_id", F.explode(ing.generated("findings")).alias("f"))
                   .where(F.col("f.severity") == "warning")
                   .select(F.lit(spec.name).alias("source"), "request_id",
                           F.lit("unknown_column").alias("kind"),
                           F.col("f.column_name").alias("detail")))
        parts.append(unknown)
        if spec.empty_payload_ok:
            parts.append(requests.where(F.col("status") == "empty_payload").select(
                F.lit(spec.name).alias("source"), "request_id",
                F.lit("empty_payload").alias("kind"), F.lit(None).cast("string").alias("detail")))
        if spec.name == "career":
            parts.append(_mismatches(ing.career_rows(frame, spec)).select(
                F.lit(spec.name).alias("source"), "request_id",
                F.lit("id_mismatch").alias("kind"), F.col("warning").alias("detail")))
    return _union(parts)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and typed rows per endpoint and verdict ('clean' or the
    quarantine reason): what an ingest run reports about itself."""
    parts = []
    for spec in (ROSTER, CAREER):
        requests = ing.request_rows(_frame(spark, data_dir, spec))
        verdict = F.coalesce(F.col("reason"), F.lit("clean"))
        parts.append(requests.groupBy(verdict.alias("verdict")).agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.when(F.col("clean"), F.col("n_elements")).otherwise(F.lit(0)))
            .cast("bigint").alias("typed_rows"))
            .select(F.lit(spec.name).alias("source"), "verdict", "requests", "typed_rows"))
    return _union(parts)


def star_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Source rows of the next refresh: latest players, their career rows, teams."""
    career = ingest_table(spark, data_dir, CAREER)
    latest_p = stage_table(latest_player_rows(
        roster_ingest_rows(spark, data_dir, frame=ingest_table(spark, data_dir, ROSTER))),
        "latest-players")
    latest_c = stage_table(latest_career_rows(ing.clean_requests(career, CAREER),
                                              ing.career_rows(career, CAREER), latest_p),
                           "latest-career")
    return {"players": star_players(latest_p),
            "teams": build_team_dimension(latest_p, latest_c),
            "career_totals_regular_season": star_career(latest_c)}


def player_season_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and points of every player, league and season, with change and running total."""
    frame = ingest_table(spark, data_dir, SEASONS)
    return season_history(season_rows(frame, counting_requests(frame)))


def season_detail_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players listed for a season of which their career reply holds no figures."""
    frame = ingest_table(spark, data_dir, SEASONS)
    requests = stage_table(counting_requests(frame), "counting-requests")
    return seasons_without_figures(roster_ingest_rows(spark, data_dir), requests, season_history(season_rows(frame, requests)))


def season_career_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest career replies whose seasons don't add up to their totals; each reply is parsed once."""
    final = stage_table(fetch.final_replies(read_replies(spark, data_dir, CAREER)), "final-replies")
    seasons, careers = (stage_table(ing.compact(ing.ingest_final(final, s), s), f"ingest-{s.name}") for s in (SEASONS, CAREER))
    clean = ing.clean_requests(careers, CAREER).select("request_id")
    requests = stage_table(counting_requests(seasons).join(clean, "request_id", "left_semi"), "counting-requests")
    return disagreements(season_rows(seasons, requests),
                         ing.career_rows(careers, CAREER).join(requests, "request_id", "left_semi"))
