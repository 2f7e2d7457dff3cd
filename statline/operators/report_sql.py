"""Independent SQL statements (DuckDB dialect) of the reports and checks.

Each statement reads views named after the published tables (``players``,
``teams``, ``career_totals_regular_season``) and states what the matching
DataFrame operator returns. The tests run both and compare.
"""

PLAYERS_WITHOUT_CAREER_TOTALS = """
SELECT p.player_id, p.display_first_last, p.current_team_id, p.source_season
FROM players p
WHERE NOT EXISTS (SELECT 1 FROM career_totals_regular_season c WHERE c.player_id = p.player_id)
ORDER BY p.display_first_last"""

DATA_QUALITY_SUMMARY = """
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'players.row_count' AS metric, COUNT(*) AS value FROM players
  UNION ALL SELECT 'players.distinct_player_ids', COUNT(DISTINCT player_id) FROM players
  UNION ALL SELECT 'players.null_key_rows', COUNT(*) FILTER (WHERE player_id IS NULL) FROM players
  UNION ALL SELECT 'teams.row_count', COUNT(*) FROM teams
  UNION ALL SELECT 'teams.distinct_team_ids', COUNT(DISTINCT team_id) FROM teams
  UNION ALL SELECT 'teams.null_key_rows', COUNT(*) FILTER (WHERE team_id IS NULL) FROM teams
  UNION ALL SELECT 'career_totals_regular_season.row_count', COUNT(*)
            FROM career_totals_regular_season
  UNION ALL SELECT 'career_totals_regular_season.distinct_keys', COUNT(*)
            FROM (SELECT DISTINCT player_id, league_id, team_id FROM career_totals_regular_season)
  UNION ALL SELECT 'career_totals_regular_season.null_key_rows',
            COUNT(*) FILTER (WHERE player_id IS NULL OR league_id IS NULL OR team_id IS NULL)
            FROM career_totals_regular_season
  UNION ALL SELECT 'players_without_career_totals', COUNT(*) FROM players p
            WHERE NOT EXISTS (SELECT 1 FROM career_totals_regular_season c
                              WHERE c.player_id = p.player_id))
ORDER BY metric"""

CAREER_TOTALS_BY_LEAGUE = """
SELECT league_id, COUNT(*) AS career_rows, COUNT(DISTINCT player_id) AS distinct_players,
       COUNT(DISTINCT CASE WHEN team_id <> 0 THEN team_id END) AS distinct_teams,
       CAST(SUM(gp) AS BIGINT) AS total_games, CAST(SUM(pts) AS BIGINT) AS total_points
FROM career_totals_regular_season
GROUP BY league_id"""

_PCT_CHECK = """
  SELECT player_id, league_id, team_id, '{name}' AS formula, {name} AS stored,
         {num} / {den} AS expected
  FROM career_totals_regular_season
  WHERE {num} IS NOT NULL AND {den} IS NOT NULL AND {name} IS NOT NULL AND {den} > 0
    AND ABS({name} - {num} / {den}) > 0.0005"""

STAT_FORMULA_CONSISTENCY = """
SELECT player_id, league_id, team_id, 'reb' AS formula, CAST(reb AS DOUBLE) AS stored,
       CAST(oreb + dreb AS DOUBLE) AS expected
FROM career_totals_regular_season
WHERE oreb IS NOT NULL AND dreb IS NOT NULL AND reb IS NOT NULL AND reb <> oreb + dreb
UNION ALL""" + "\nUNION ALL".join(_PCT_CHECK.format(name=n, num=a, den=b) for n, a, b in (
    ("fg_pct", "fgm", "fga"), ("fg3_pct", "fg3m", "fg3a"), ("ft_pct", "ftm", "fta")))

CHECK_DUPLICATE_KEYS = """
SELECT name, n = 0 AS passed, 'duplicate_key_groups=' || CAST(n AS VARCHAR) AS detail FROM (
  SELECT 1 AS o, 'players.duplicate_keys' AS name,
         (SELECT COUNT(*) FROM (SELECT player_id FROM players GROUP BY player_id
                                HAVING COUNT(*) > 1)) AS n
  UNION ALL SELECT 2, 'teams.duplicate_keys',
         (SELECT COUNT(*) FROM (SELECT team_id FROM teams GROUP BY team_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 3, 'career_totals_regular_season.duplicate_keys',
         (SELECT COUNT(*) FROM (SELECT player_id, league_id, team_id
                                FROM career_totals_regular_season
                                GROUP BY player_id, league_id, team_id HAVING COUNT(*) > 1)))
ORDER BY o"""

CHECK_NULL_KEYS = """
SELECT name, n = 0 AS passed, 'null_key_rows=' || CAST(n AS VARCHAR) AS detail FROM (
  SELECT 1 AS o, 'players.null_keys' AS name,
         (SELECT COUNT(*) FROM players WHERE player_id IS NULL) AS n
  UNION ALL SELECT 2, 'teams.null_keys', (SELECT COUNT(*) FROM teams WHERE team_id IS NULL)
  UNION ALL SELECT 3, 'career_totals_regular_season.null_keys',
         (SELECT COUNT(*) FROM career_totals_regular_season
          WHERE player_id IS NULL OR league_id IS NULL OR team_id IS NULL))
ORDER BY o"""

_ORPHANS = {
    "players.current_team_id_relationship": """
      SELECT p.player_id, CAST(NULL AS VARCHAR) AS league_id, p.current_team_id AS team_id
      FROM players p WHERE p.current_team_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = p.current_team_id)""",
    "career_totals_regular_season.player_id_relationship": """
      SELECT c.player_id, c.league_id, c.team_id FROM career_totals_regular_season c
      WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = c.player_id)""",
    "career_totals_regular_season.team_id_relationship": """
      SELECT c.player_id, c.league_id, c.team_id FROM career_totals_regular_season c
      WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = c.team_id)""",
}

ORPHAN_ROWS = "\nUNION ALL".join(
    f"\nSELECT '{name}' AS relationship, * FROM ({body})" for name, body in _ORPHANS.items())

CHECK_RELATIONSHIP = "SELECT name, n = 0 AS passed, 'missing_parent_rows=' || CAST(n AS VARCHAR) " \
    "AS detail FROM (" + "\nUNION ALL".join(
        f"\nSELECT {i} AS o, '{name}' AS name, (SELECT COUNT(*) FROM ({body})) AS n"
        for i, (name, body) in enumerate(_ORPHANS.items())) + ") ORDER BY o"

_NOT_NULL = (("teams", "team_id"), ("players", "player_id"), ("players", "display_first_last"),
             ("players", "source_season"), ("career_totals_regular_season", "player_id"),
             ("career_totals_regular_season", "league_id"),
             ("career_totals_regular_season", "team_id"))

SINK_CONSTRAINTS = "\nUNION ALL".join(
    [f"""
SELECT '{t}' AS table_name, 'not_null:{c}' AS constraint_name, CAST(NULL AS VARCHAR) AS key_text,
       COUNT(*) AS violating_rows
FROM {t} WHERE {c} IS NULL HAVING COUNT(*) > 0""" for t, c in _NOT_NULL]
    + ["""
SELECT 'teams', 'primary_key', CAST(team_id AS VARCHAR), COUNT(*) FROM teams
WHERE team_id IS NOT NULL GROUP BY team_id HAVING COUNT(*) > 1""", """
SELECT 'players', 'primary_key', CAST(player_id AS VARCHAR), COUNT(*) FROM players
WHERE player_id IS NOT NULL GROUP BY player_id HAVING COUNT(*) > 1""", """
SELECT 'career_totals_regular_season', 'primary_key',
       CAST(player_id AS VARCHAR) || '|' || league_id || '|' || CAST(team_id AS VARCHAR), COUNT(*)
FROM career_totals_regular_season
WHERE player_id IS NOT NULL AND league_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY player_id, league_id, team_id HAVING COUNT(*) > 1""", """
SELECT 'players', 'foreign_key:current_team_id', CAST(current_team_id AS VARCHAR), COUNT(*)
FROM players p WHERE current_team_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = p.current_team_id)
GROUP BY current_team_id""", """
SELECT 'career_totals_regular_season', 'foreign_key:player_id', CAST(player_id AS VARCHAR), COUNT(*)
FROM career_totals_regular_season c WHERE player_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = c.player_id)
GROUP BY player_id""", """
SELECT 'career_totals_regular_season', 'foreign_key:team_id', CAST(team_id AS VARCHAR), COUNT(*)
FROM career_totals_regular_season c WHERE team_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = c.team_id)
GROUP BY team_id"""])

PLAYERS_AS_DECLARED = """
SELECT player_id, display_first_last, display_last_comma_first, roster_status, from_year,
       to_year, current_team_id, games_played_flag, source_season
FROM players"""
