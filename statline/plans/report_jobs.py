"""Report and audit jobs over a folder holding the published star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statline.operators import quality, reports
from statline.operators.diff import player_key_diff
from statline.operators.similar import career_profiles, similar_profiles
from statline.plans.ingest_jobs import star_sources
from statline.session import stage_table
from statline.sources.tables import read_star


def _star(spark: SparkSession, data_dir: str):
    t = read_star(spark, data_dir)
    return t["players"], t["teams"], t["career_totals_regular_season"]


def top_career_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten career rows with the most points, with name and current team label."""
    p, t, c = _star(spark, data_dir)
    return reports.top_career_scorers(p, t, c)


def top_career_games_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten career rows with the most games, minutes rounded to one place."""
    p, t, c = _star(spark, data_dir)
    return reports.top_career_games_played(p, t, c)


def top_scorers_per_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring career rows within each league code, ranked."""
    p, t, c = _star(spark, data_dir)
    return reports.top_scorers_per_league(p, t, c)


def players_without_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published players rows whose id has no career row, by name."""
    p, _, c = _star(spark, data_dir)
    return reports.players_without_career_totals(p, c)


def career_team_id_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career rows, games and points per career team id, labelled."""
    _, t, c = _star(spark, data_dir)
    return reports.career_team_id_distribution(c, t)


def current_team_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career coverage and totals per current-team label of players."""
    p, t, c = _star(spark, data_dir)
    return reports.current_team_career_summary(p, t, c)


def career_totals_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career rows, players, teams, games and points per league code."""
    _, _, c = _star(spark, data_dir)
    return reports.career_totals_by_league(c)


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five players with the most similar career profile per minute, for each player."""
    _, _, c = _star(spark, data_dir)
    return similar_profiles(stage_table(career_profiles(c), "career-profiles"), count=5)


def stat_formula_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career rows whose rebounds or percentages contradict their formulas."""
    _, _, c = _star(spark, data_dir)
    return reports.stat_formula_consistency(c)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten row, distinct-key and NULL-key metrics of the published tables."""
    return quality.data_quality_summary(read_star(spark, data_dir))


def approx_data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ten metrics with estimated distinct counts, for large tables."""
    return quality.data_quality_summary(read_star(spark, data_dir), approximate=True)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published child row whose reference has no parent row."""
    return quality.orphan_rows(read_star(spark, data_dir))


def sink_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rows breaking NOT NULL, primary key or foreign key constraints."""
    return quality.sink_constraints(read_star(spark, data_dir))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published row counts against the next refresh's source rows."""
    return quality.checks_of_kind(read_star(spark, data_dir), star_sources(spark, data_dir),
                                  "row_count")


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, per published table."""
    return quality.checks_of_kind(read_star(spark, data_dir), None, "duplicate_keys")


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a NULL key part, per published table."""
    return quality.checks_of_kind(read_star(spark, data_dir), None, "null_keys")


def check_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct published keys against the next refresh's source keys, both ways."""
    return quality.checks_of_kind(read_star(spark, data_dir), star_sources(spark, data_dir),
                                  "source_key_reconciliation")


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows without a parent row, per foreign key."""
    return quality.relationship_checks(read_star(spark, data_dir)).select(*quality.CHECK_COLUMNS)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen checks, published tables against the next refresh's sources."""
    return quality.check_suite(read_star(spark, data_dir), star_sources(spark, data_dir))


def snapshot_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players the next refresh would add, remove or change."""
    return player_key_diff(read_star(spark, data_dir)["players"],
                           star_sources(spark, data_dir)["players"])
