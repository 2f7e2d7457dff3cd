"""Declared shapes: the two reply endpoints and the three published tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Landed reply rows: one row per HTTP attempt.
REPLY_COMMON = [
    ("reply_id", T.LongType()),
    ("request_id", T.LongType()),
    ("league_code", T.StringType()),
    ("attempt", T.IntegerType()),
    ("http_status", T.IntegerType()),
    ("retry_after", T.StringType()),
    ("body", T.StringType()),
    ("error", T.StringType()),
    ("received_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
]


@dataclass(frozen=True)
class SourceSpec:
    """What one endpoint returns and how its raw rows are read."""

    name: str                       # 'roster' or 'career'
    table: str                      # landed reply table name
    request_columns: tuple          # extra request parameters landed per row
    set_name: str                   # wanted result set
    required: tuple                 # headers that must be present
    known: tuple                    # headers that raise no drift warning
    int_fields: tuple               # (header, required) read as integers
    float_fields: tuple = ()        # headers read as doubles
    code_field: str | None = None   # header normalized as a league code
    text_fields: tuple = ()         # headers read as text that must not be blank
    key_fields: tuple = ()          # headers forming the row key
    keys_may_repeat: bool = False   # rows of one reply may share a key
    empty_payload_ok: bool = False  # an empty object body means "no rows"
    failure_key: str = "request_id"  # key named in failure samples

    def reply_schema(self) -> T.StructType:
        fields = [T.StructField(n, t, True) for n, t in REPLY_COMMON[:3]]
        fields += [T.StructField(n, t, True) for n, t in self.request_columns]
        fields += [T.StructField(n, t, True) for n, t in REPLY_COMMON[3:]]
        return T.StructType(fields)


# Player-list headers: required ones, then the known but unused ones.
ROSTER_REQUIRED = (
    "PERSON_ID", "DISPLAY_FIRST_LAST", "DISPLAY_LAST_COMMA_FIRST", "ROSTERSTATUS",
    "FROM_YEAR", "TO_YEAR", "TEAM_ID", "TEAM_CITY", "TEAM_NAME", "TEAM_ABBREVIATION",
    "GAMES_PLAYED_FLAG",
)
ROSTER_UNUSED = ("PLAYERCODE", "PLAYER_SLUG", "TEAM_CODE", "TEAM_SLUG",
                 "OTHERLEAGUE_EXPERIENCE_CH")

# Career-total headers: the 24 fact columns in upper case, all required.
CAREER_HEADERS = (
    "PLAYER_ID", "LEAGUE_ID", "TEAM_ID", "GP", "GS", "MIN", "FGM", "FGA", "FG_PCT",
    "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT", "OREB", "DREB", "REB", "AST",
    "STL", "BLK", "TOV", "PF", "PTS",
)
CAREER_FLOATS = ("MIN", "FG_PCT", "FG3_PCT", "FT_PCT")

ROSTER = SourceSpec(
    name="roster",
    table="roster_replies",
    request_columns=(("season", T.StringType()),),
    set_name="CommonAllPlayers",
    required=ROSTER_REQUIRED,
    known=ROSTER_REQUIRED + ROSTER_UNUSED,
    int_fields=(("PERSON_ID", True), ("ROSTERSTATUS", False), ("FROM_YEAR", False),
                ("TO_YEAR", False), ("TEAM_ID", False)),
    key_fields=("PERSON_ID",),
    failure_key="request_id",
)

CAREER = SourceSpec(
    name="career",
    table="career_replies",
    request_columns=(("requested_player_id", T.LongType()),),
    set_name="CareerTotalsRegularSeason",
    required=CAREER_HEADERS,
    known=CAREER_HEADERS,
    int_fields=tuple((h, h in ("PLAYER_ID", "TEAM_ID")) for h in CAREER_HEADERS
                     if h not in CAREER_FLOATS and h != "LEAGUE_ID"),
    float_fields=CAREER_FLOATS,
    code_field="LEAGUE_ID",
    key_fields=("PLAYER_ID", "LEAGUE_ID", "TEAM_ID"),
    empty_payload_ok=True,
    failure_key="requested_player_id",
)

SOURCES = {"roster": ROSTER, "career": CAREER}

# The same replies also list figures per season, one row per team.
SEASONS = SourceSpec(
    name="seasons",
    table=CAREER.table,
    request_columns=CAREER.request_columns,
    set_name="SeasonTotalsRegularSeason",
    required=("PLAYER_ID", "SEASON_ID", "LEAGUE_ID", "TEAM_ID", "GP", "PTS"),
    known=("PLAYER_ID", "SEASON_ID", "LEAGUE_ID", "TEAM_ID", "GP", "PTS"),
    int_fields=(("PLAYER_ID", True), ("TEAM_ID", True), ("GP", False), ("PTS", False)),
    code_field="LEAGUE_ID",
    text_fields=("SEASON_ID",),
    key_fields=("PLAYER_ID", "LEAGUE_ID", "TEAM_ID"),
    keys_may_repeat=True,
    empty_payload_ok=True,
    failure_key="requested_player_id",
)


@dataclass(frozen=True)
class TableSpec:
    """A published table: declared schema, NOT NULL columns and keys."""

    name: str
    schema: T.StructType
    key: tuple
    not_null: tuple
    foreign_keys: tuple = ()  # (column, parent table, parent column, null allowed)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ddl])


TEAMS = TableSpec(
    name="teams",
    schema=_schema([("team_id", T.LongType()), ("team_abbreviation", T.StringType()),
                    ("team_city", T.StringType()), ("team_name", T.StringType())]),
    key=("team_id",),
    not_null=("team_id",),
)

PLAYERS = TableSpec(
    name="players",
    schema=_schema([
        ("player_id", T.LongType()), ("display_first_last", T.StringType()),
        ("display_last_comma_first", T.StringType()), ("roster_status", T.IntegerType()),
        ("from_year", T.IntegerType()), ("to_year", T.IntegerType()),
        ("current_team_id", T.LongType()), ("games_played_flag", T.StringType()),
        ("source_season", T.StringType())]),
    key=("player_id",),
    not_null=("player_id", "display_first_last", "source_season"),
    foreign_keys=(("current_team_id", "teams", "team_id", True),),
)

_CAREER_TYPES = {"PLAYER_ID": T.LongType(), "LEAGUE_ID": T.StringType(),
                 "TEAM_ID": T.LongType()}
CAREER_TOTALS = TableSpec(
    name="career_totals_regular_season",
    schema=_schema([(h.lower(), _CAREER_TYPES.get(
        h, T.DoubleType() if h in CAREER_FLOATS else T.IntegerType()))
        for h in CAREER_HEADERS]),
    key=("player_id", "league_id", "team_id"),
    not_null=("player_id", "league_id", "team_id"),
    foreign_keys=(("player_id", "players", "player_id", False),
                  ("team_id", "teams", "team_id", False)),
)

STAR_TABLES = (PLAYERS, TEAMS, CAREER_TOTALS)
TABLES = {t.name: t for t in STAR_TABLES}
