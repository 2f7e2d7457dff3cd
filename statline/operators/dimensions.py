"""Team dimension derived from player-list rows and career rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

TEAM_ATTRIBUTES = ("team_abbreviation", "team_city", "team_name")


def _first_value(attr: str):
    """First non-NULL value by (request_id, row_position); partial-aggregatable."""
    order = F.when(F.col(attr).isNotNull(), F.struct("request_id", "row_position"))
    return F.min_by(F.col(attr), order).alias(attr)


def build_team_dimension(roster_rows: DataFrame, career_rows: DataFrame) -> DataFrame:
    """One row per team id seen in player rows or career rows.

    ``roster_rows`` carries ``current_team_id``, ``request_id``,
    ``row_position`` and the cleaned team attributes; ``career_rows`` carries
    ``team_id``. Each attribute is the first non-NULL value in input order,
    chosen independently, so later conflicting values are ignored. Ids seen only
    in career rows get NULL attributes. The aggregation is partial before the
    shuffle, so a team holding a large share of rows (team 0) stays cheap.
    """
    from_roster = (roster_rows.where(F.col("current_team_id").isNotNull())
                   .groupBy(F.col("current_team_id").alias("team_id"))
                   .agg(*[_first_value(a) for a in TEAM_ATTRIBUTES]))
    career_ids = (career_rows.where(F.col("team_id").isNotNull())
                  .select("team_id").distinct())
    return (from_roster.join(career_ids, "team_id", "full")
            .select("team_id", *TEAM_ATTRIBUTES))


def team_attribute_conflicts(roster_rows: DataFrame) -> DataFrame:
    """Team attributes with several distinct cleaned values, and the value kept."""
    long = roster_rows.where(F.col("current_team_id").isNotNull()).select(
        F.col("current_team_id").alias("team_id"), "request_id", "row_position",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                            for a in TEAM_ATTRIBUTES])).alias("x"))
    return (long.where(F.col("x.value").isNotNull())
            .groupBy("team_id", F.col("x.attribute").alias("attribute"))
            .agg(F.count_distinct("x.value").alias("distinct_values"),
                 F.min_by("x.value", F.struct("request_id", "row_position")).alias("chosen"))
            .where(F.col("distinct_values") >= 2))
