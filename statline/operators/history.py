"""What successive requests said over time: player versions and what to ask again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

VERSIONED = ["display_first_last", "display_last_comma_first", "roster_status", "from_year", "to_year",
             "current_team_id", "games_played_flag"]


def player_versions(roster_rows: DataFrame) -> DataFrame:
    """One row per run of equal player rows, in the order in which their replies arrived.

    A version holds from its first row until the next version's first row. A player
    occurs once in each list, so the rows of one player are as few as the lists.
    """
    arrival = Window.partitionBy("player_id").orderBy("final_received_at", "request_id")
    state = F.struct(*VERSIONED)
    changed = ~F.lag(state).over(arrival).eqNullSafe(state)
    versions = (
        roster_rows.select("player_id", "request_id", "final_received_at", *VERSIONED, changed.alias("changed"))
        .withColumn("version", F.sum(F.col("changed").cast("int")).over(arrival).cast("int"))
        .groupBy("player_id", "version").agg(
            F.min("final_received_at").alias("valid_from"), F.count(F.lit(1)).alias("listings"),
            *[F.first(c).alias(c) for c in VERSIONED]))
    following = F.lead("valid_from").over(Window.partitionBy("player_id").orderBy("version"))
    return versions.select("player_id", "version", "valid_from", following.alias("valid_to"), *VERSIONED, "listings")


def unanswered(requests: DataFrame, key: list[str], wanted: DataFrame | None = None) -> DataFrame:
    """Keys without a clean request: how often they were asked for, and why the latest request failed.

    ``requests`` has one row per request with ``clean``, ``reason`` and ``last_seen``. With
    ``wanted``, its keys are judged, including those never requested, and no others.
    """
    asked = requests.groupBy(*key).agg(
        F.count(F.lit(1)).alias("requests"), F.bool_or("clean").alias("answered"),
        F.max_by("reason", F.struct("last_seen", "request_id")).alias("reason"))
    if wanted is not None:
        asked = wanted.join(asked, key, "left")
    return asked.where(~F.coalesce("answered", F.lit(False))).select(
        *key, F.coalesce("requests", F.lit(0)).alias("requests"), F.coalesce("reason", F.lit("never_requested")).alias("reason"))
