"""Data-quality checks over published tables, and the gates built on them.

Every check yields rows ``(name, passed, detail)``. Row count, duplicate key,
NULL key and key reconciliation checks of one table share a single
aggregation: published and source keys are tagged, unioned and grouped by
key once, giving per key the published row count and whether the source has
it. NULL key parts group together, as the checks require.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from statline.spec import STAR_TABLES, TABLES, TableSpec

CHECK_COLUMNS = ["name", "passed", "detail"]


class CheckFailed(RuntimeError):
    """Raised once by a gate, naming every failed check."""


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_profile(published: DataFrame, source: DataFrame | None, table: TableSpec) -> DataFrame:
    """One row of counts for a table: rows, source rows, duplicate groups,
    NULL-key rows, and keys missing from or extra to the published table."""
    keys = list(table.key)
    pub = published.select(*keys, F.lit(1).alias("_p"), F.lit(0).alias("_s"))
    if source is not None:
        pub = pub.unionByName(source.select(*keys, F.lit(0).alias("_p"), F.lit(1).alias("_s")))
    per_key = pub.groupBy(*keys).agg(F.sum("_p").alias("np"), F.sum("_s").alias("ns"))
    return per_key.agg(
        F.coalesce(F.sum("np"), F.lit(0)).alias("actual"),
        F.coalesce(F.sum("ns"), F.lit(0)).alias("expected"),
        F.count_if(F.col("np") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(_any_null(keys), F.col("np"))), F.lit(0)).alias("null_rows"),
        F.count_if((F.col("ns") > 0) & (F.col("np") == 0)).alias("missing"),
        F.count_if((F.col("np") > 0) & (F.col("ns") == 0)).alias("extra"),
    )


def _check(name: str, passed: Column, detail: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), passed.alias("passed"), detail.alias("detail"))


def profile_checks(profile: DataFrame, table: TableSpec, kinds: tuple) -> DataFrame:
    """Check rows of one table from its profile, for the requested kinds."""
    t = table.name
    made = {
        "row_count": _check(f"{t}.row_count", F.col("expected") == F.col("actual"),
                            F.format_string("expected=%d, actual=%d", "expected", "actual")),
        "duplicate_keys": _check(f"{t}.duplicate_keys", F.col("duplicate_groups") == 0,
                                 F.format_string("duplicate_key_groups=%d", "duplicate_groups")),
        "null_keys": _check(f"{t}.null_keys", F.col("null_rows") == 0,
                            F.format_string("null_key_rows=%d", "null_rows")),
        "source_key_reconciliation": _check(
            f"{t}.source_key_reconciliation", (F.col("missing") == 0) & (F.col("extra") == 0),
            F.format_string("missing_in_db=%d, extra_in_db=%d", "missing", "extra")),
    }
    return profile.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), made[k].alias("c")) for k in kinds]))).select(
        "kind", "c.*")


def relationship_checks(published: dict[str, DataFrame]) -> DataFrame:
    """Child rows without a parent row, for each declared foreign key."""
    rows = []
    for table in STAR_TABLES:
        for column, parent, parent_column, null_ok in table.foreign_keys:
            # Count per reference first: the join sees each value once, however hot it is.
            counted = published[table.name].groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            orphans = orphan_child_rows({**published, table.name: counted}, table, column, parent,
                                        parent_column, null_ok)
            n = orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n"))
            rows.append(n.select(
                F.lit("relationship").alias("kind"),
                F.lit(f"{table.name}.{column}_relationship").alias("name"),
                (F.col("n") == 0).alias("passed"),
                F.format_string("missing_parent_rows=%d", "n").alias("detail")))
    return reduce(DataFrame.unionByName, rows)


def orphan_child_rows(published: dict[str, DataFrame], table: TableSpec, column: str,
                      parent: str, parent_column: str, null_ok: bool) -> DataFrame:
    """Child rows whose reference has no parent; a NULL reference is an orphan
    unless ``null_ok``."""
    child = published[table.name]
    if null_ok:
        child = child.where(F.col(column).isNotNull())
    parents = published[parent].select(F.col(parent_column).alias("_parent")).distinct()
    return child.join(parents, child[column] == parents["_parent"], "left_anti")


def check_suite(published: dict[str, DataFrame], source: dict[str, DataFrame]) -> DataFrame:
    """The fifteen checks in their fixed order, numbered by ``seq``."""
    kinds = ("row_count", "duplicate_keys", "null_keys", "source_key_reconciliation")
    parts = []
    for ti, table in enumerate(STAR_TABLES):
        profile = key_profile(published[table.name], source[table.name], table)
        part = profile_checks(profile, table, kinds)
        parts.append(part.withColumn(
            "seq", F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind")) * 3
            - 2 + ti))
    rel = relationship_checks(published)
    names = [f"{t.name}.{c}_relationship" for t in STAR_TABLES for c, *_ in t.foreign_keys]
    rel = rel.withColumn("seq", F.array_position(F.array(*[F.lit(n) for n in names]),
                                                 F.col("name")) + 12)
    suite = reduce(DataFrame.unionByName, parts + [rel])
    return suite.select(F.col("seq").cast("int"), *CHECK_COLUMNS).orderBy("seq")


def checks_of_kind(published: dict[str, DataFrame], source: dict[str, DataFrame] | None,
                   kind: str) -> DataFrame:
    """One check kind for players, teams and career totals, in that order."""
    parts = []
    for table in STAR_TABLES:
        src = source[table.name] if source is not None else None
        parts.append(profile_checks(key_profile(published[table.name], src, table), table, (kind,)))
    return reduce(DataFrame.unionByName, parts).select(*CHECK_COLUMNS)


def gate(checks: DataFrame) -> list[str]:
    """Failed check names (the check rows are bounded: one per check)."""
    failed = [r["name"] for r in checks.where(~F.col("passed")).select("name").collect()]
    return failed


def raise_on_failures(checks: DataFrame) -> None:
    """Raise once, listing every failed check."""
    failed = gate(checks)
    if failed:
        raise CheckFailed("data-quality checks failed: " + ", ".join(failed))


def orphan_rows(published: dict[str, DataFrame]) -> DataFrame:
    """Each child row whose reference has no parent, labelled by relationship."""
    parts = []
    for table in STAR_TABLES:
        for column, parent, parent_column, null_ok in table.foreign_keys:
            rows = orphan_child_rows(published, table, column, parent, parent_column, null_ok)
            name = f"{table.name}.{column}_relationship"
            if table.name == "players":
                rows = rows.select(F.lit(name).alias("relationship"), "player_id",
                                   F.lit(None).cast("string").alias("league_id"),
                                   F.col("current_team_id").alias("team_id"))
            else:
                rows = rows.select(F.lit(name).alias("relationship"), "player_id",
                                   "league_id", "team_id")
            parts.append(rows)
    return reduce(DataFrame.unionByName, parts)


def sink_constraints(published: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking NOT NULL, primary key and foreign key constraints."""
    parts = []
    for table in STAR_TABLES:
        df = published[table.name]
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.not_null])
        parts.append(nulls.select(F.inline(F.array(*[
            F.struct(F.lit(f"not_null:{c}").alias("constraint_name"),
                     F.lit(None).cast("string").alias("key_text"),
                     F.col(c).cast("bigint").alias("violating_rows")) for c in table.not_null])))
            .where(F.col("violating_rows") > 0)
            .select(F.lit(table.name).alias("table_name"), "*"))
        keys = list(table.key)
        pk = (df.where(~_any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))
        parts.append(pk.select(F.lit(table.name).alias("table_name"),
                               F.lit("primary_key").alias("constraint_name"),
                               F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
                               .alias("key_text"), F.col("n").alias("violating_rows")))
        for column, parent, parent_column, _ in table.foreign_keys:
            values = (df.where(F.col(column).isNotNull()).groupBy(column)
                      .agg(F.count(F.lit(1)).alias("n")))
            parents = published[parent].select(F.col(parent_column).alias("_parent")).distinct()
            missing = values.join(parents, values[column] == parents["_parent"], "left_anti")
            parts.append(missing.select(F.lit(table.name).alias("table_name"),
                                        F.lit(f"foreign_key:{column}").alias("constraint_name"),
                                        F.col(column).cast("string").alias("key_text"),
                                        F.col("n").alias("violating_rows")))
    return reduce(DataFrame.unionByName, parts)


def data_quality_summary(published: dict[str, DataFrame], approximate: bool = False,
                         rsd: float = 0.005) -> DataFrame:
    """Ten row, distinct-key and NULL-key metrics, as (metric, value) rows.

    With ``approximate`` the three distinct counts are HyperLogLog estimates
    (relative standard deviation ``rsd``), for tables too large to count exactly.
    """
    players, teams, career = (published[n] for n in
                              ("players", "teams", "career_totals_regular_season"))

    def distinct(col: Column) -> Column:
        return F.approx_count_distinct(col, rsd) if approximate else F.count_distinct(col)

    career_key = F.struct(*[c for k in TABLES["career_totals_regular_season"].key
                            for c in (F.col(k), F.col(k).isNull())])
    p = players.agg(F.count(F.lit(1)).alias("players.row_count"),
                    distinct(F.col("player_id")).alias("players.distinct_player_ids"),
                    F.count_if(F.col("player_id").isNull()).alias("players.null_key_rows"))
    t = teams.agg(F.count(F.lit(1)).alias("teams.row_count"),
                  distinct(F.col("team_id")).alias("teams.distinct_team_ids"),
                  F.count_if(F.col("team_id").isNull()).alias("teams.null_key_rows"))
    c = career.agg(
        F.count(F.lit(1)).alias("career_totals_regular_season.row_count"),
        distinct(career_key).alias("career_totals_regular_season.distinct_keys"),
        F.count_if(_any_null(["player_id", "league_id", "team_id"]))
        .alias("career_totals_regular_season.null_key_rows"))
    career_ids = career.select("player_id").distinct()
    w = (players.join(career_ids, "player_id", "left_anti")
         .agg(F.count(F.lit(1)).alias("players_without_career_totals")))
    wide = p.crossJoin(t).crossJoin(c).crossJoin(w)
    value_type = "double" if approximate else "bigint"
    metrics = sorted(wide.columns)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast(value_type).alias("value"))
        for m in metrics])))
