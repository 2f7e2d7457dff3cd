"""Typed ingestion of landed replies, with per-request checks and quarantine.

A request is *clean* when its fetch succeeded, the wanted result set was
found with valid headers, every row is a list of the right width, every value
can be read, and no row key repeats within the reply (player lists must also
list someone). Only clean requests give rows; every other request is kept
apart with the first check it fails, so it can be reprocessed.

Plan shape: per reply, the wanted set is selected and each header's position
found once. The rows are then exploded (``posexplode_outer``, so a request
without rows keeps one placeholder row), cells are read by position and typed
in generated projections with common subexpressions shared; unusual number
forms are evaluated outside them. Per-request checks are window aggregates over
``request_id``: the rows of a request already sit in one partition after the
single shuffle that chose the final reply, so this needs a local sort only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from statline.functions.numbers import (double_reject, integer_reject, normalize_code,
                                        read_double, read_integer)
from statline.functions.text import clean_text, is_missing
from statline.functions.variants import as_array, cell_text
from statline.sources.fetch import final_replies
from statline.sources.resultsets import build_records, check_headers, select_sets
from statline.spec import CAREER_HEADERS, SourceSpec

ROSTER_ROW_COLUMNS = ["request_id", "row_position", "player_id", "display_first_last",
                      "display_last_comma_first", "roster_status", "from_year", "to_year",
                      "current_team_id", "games_played_flag", "source_season", "league_code"]
#: Ids keep 64 bits; other integers are stored in 32.
WIDE_FIELDS = ("PERSON_ID", "PLAYER_ID", "TEAM_ID")
CAREER_ROW_COLUMNS = (["request_id", "requested_player_id", "row_position"]
                      + [h.lower() for h in CAREER_HEADERS])


def request_frame(replies: DataFrame, spec: SourceSpec, row_limit: int | None = None) -> DataFrame:
    """One row per request with its outcome, chosen set, findings and ``recs``
    (header-to-text records, as listed by the explode report)."""
    return build_records(check_headers(select_sets(final_replies(replies), spec), spec), row_limit)


def _request_columns(spec: SourceSpec) -> list[str]:
    return [c for c, _ in spec.request_columns] + ["league_code"]


def _raw(h: str) -> str:
    return f"raw_{h}"


def _headers_used(spec: SourceSpec) -> list[str]:
    return list(spec.required)


def is_explodable() -> Column:
    """The set was found with valid headers and a row list."""
    return F.coalesce((F.col("status") == "found") & ~F.col("drift_error"), F.lit(False))


def _typed_columns(spec: SourceSpec) -> list[Column]:
    """Typed values of a good raw row, read from its ``raw_*`` text columns."""
    raw = {h: F.col(_raw(h)) for h in _headers_used(spec)}
    if spec.name == "roster":
        player_id = read_integer(raw["PERSON_ID"])
        first_last = clean_text(raw["DISPLAY_FIRST_LAST"])
        last_first = clean_text(raw["DISPLAY_LAST_COMMA_FIRST"])
        return [
            player_id.alias("player_id"),
            F.coalesce(first_last, last_first, player_id.cast("string")).alias("display_first_last"),
            last_first.alias("display_last_comma_first"),
            read_integer(raw["ROSTERSTATUS"]).try_cast("int").alias("roster_status"),
            read_integer(raw["FROM_YEAR"]).try_cast("int").alias("from_year"),
            read_integer(raw["TO_YEAR"]).try_cast("int").alias("to_year"),
            read_integer(raw["TEAM_ID"]).alias("current_team_id"),
            clean_text(raw["GAMES_PLAYED_FLAG"]).alias("games_played_flag"),
            first_last.alias("cleaned_display_first_last"),
            clean_text(raw["TEAM_ABBREVIATION"]).alias("team_abbreviation"),
            clean_text(raw["TEAM_CITY"]).alias("team_city"),
            clean_text(raw["TEAM_NAME"]).alias("team_name"),
        ]
    out = []
    for h in spec.required:
        if h == spec.code_field:
            value = normalize_code(clean_text(raw[h]))
        elif h in spec.text_fields:
            value = clean_text(raw[h])
        elif h in spec.float_fields:
            value = read_double(raw[h])
        elif h in WIDE_FIELDS:
            value = read_integer(raw[h])
        else:
            value = read_integer(raw[h]).try_cast("int")
        out.append(value.alias(h.lower()))
    return out


def _key_columns(spec: SourceSpec) -> list[Column]:
    """Key text (NULL when a part is NULL) and whether a raw key part is missing."""
    if spec.name == "roster":
        key_text = F.col("player_id").cast("string")
    else:
        parts = [F.col("player_id"), F.col("league_id"), F.col("team_id")]
        key_text = F.when(reduce(lambda a, b: a & b, [p.isNotNull() for p in parts]),
                          F.concat_ws("|", *[p.cast("string") for p in parts]))
    missing = [clean_text(F.col(_raw(h))).isNull() if h == spec.code_field
               else is_missing(F.col(_raw(h))) for h in spec.key_fields]
    return [key_text.alias("key_text"), reduce(lambda a, b: a | b, missing).alias("null_key")]


def _checked_fields(spec: SourceSpec) -> list[tuple[str, str, bool]]:
    """(header, kind, required) of every value that is read and may be rejected."""
    fields = [(h, "int", req) for h, req in spec.int_fields]
    fields += [(h, "float", False) for h in spec.float_fields]
    if spec.code_field:
        fields.append((spec.code_field, "code", True))
    fields += [(h, "text", True) for h in spec.text_fields]
    return fields


def _reject_reason(kind: Column, required: Column, value: Column) -> Column:
    """Why a raw value is rejected, or NULL; one expression for every field."""
    missing = is_missing(value)
    return (F.when(kind.isin("code", "text") & clean_text(value).isNull(), F.lit("required_missing"))
            .when(kind.isin("code", "text"), F.lit(None).cast("string"))
            .when(missing & required, F.lit("required_missing"))
            .when(missing, F.lit(None).cast("string"))
            .when((kind == "int") & read_integer(value).isNull(), F.lit("not_integer"))
            .when((kind == "float") & read_double(value).isNull(), F.lit("not_number")))


def _has_reject(spec: SourceSpec) -> Column:
    flags = []
    for header, kind, required in _checked_fields(spec):
        raw = F.col(_raw(header))
        if kind == "int":
            flags.append(integer_reject(raw, required).isNotNull())
        elif kind == "float":
            flags.append(double_reject(raw).isNotNull())
        else:
            flags.append(clean_text(raw).isNull())
    return reduce(lambda a, b: a | b, flags).alias("has_reject")


def value_rejects(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per rejected value of good raw rows: field, untrimmed value, reason, kind.

    Each row's checked values are first unpivoted to (field, kind, value), so
    the reject rule is a single expression evaluated once per value.
    """
    pairs = F.array(*[F.struct(F.lit(h).alias("field"), F.lit(kind).alias("kind"),
                               F.lit(required).alias("required"), F.col(_raw(h)).alias("value"))
                      for h, kind, required in _checked_fields(spec)])
    values = rows.select("request_id", "row_position", F.inline(pairs))
    reason = _reject_reason(F.col("kind"), F.col("required"), F.col("value"))
    return (values.select("request_id", "row_position", "field", "value",
                          reason.alias("reason"), "kind")
            .where(F.col("reason").isNotNull()))


def out_of_range_values(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per integer of good raw rows that its 32-bit column cannot hold."""
    fields = F.array(*[F.struct(F.lit(h).alias("field"), F.col(_raw(h)).alias("text"))
                       for h, _ in spec.int_fields if h not in WIDE_FIELDS])
    values = rows.select("request_id", "row_position", F.inline(fields)).withColumn("value", read_integer(F.col("text")))
    return values.where(~F.col("value").between(-(1 << 31), (1 << 31) - 1)).drop("text")


_COLUMN_CACHE: dict = {}


def _ingest_columns(spark: SparkSession, spec: SourceSpec, row_limit: int | None) -> dict:
    """Every column expression of the ingest plan of an endpoint.

    They are large, so they are built once per application and reused by every
    plan instead of being rebuilt on the Python side each time.
    """
    key = (spec.name, row_limit, spark.sparkContext.applicationId)
    if key in _COLUMN_CACHE:
        return _COLUMN_CACHE[key]
    h = F.col("headers")
    n = F.size(h)
    positions = {}
    for header in _headers_used(spec):
        from_end = F.array_position(F.reverse(h), F.lit(header))
        positions[f"pos_{header}"] = F.when(from_end > 0, n + 1 - from_end).otherwise(F.lit(0))
    rows = F.col("rows") if row_limit is None else F.slice("rows", 1, row_limit)
    problem = (F.when(F.col("_pos").isNull(), F.lit(None).cast("string"))
               .when(F.col("_cells").isNull(), F.lit("not_a_list"))
               .when(F.size("_cells") != F.col("n_headers"), F.lit("wrong_width")))
    good = F.col("_pos").isNotNull() & problem.isNull()
    raw_cols = [F.when(good & (F.col(f"pos_{hd}") > 0),
                       F.element_at("_cells", F.col(f"pos_{hd}"))).alias(_raw(hd))
                for hd in _headers_used(spec)]
    w = Window.partitionBy("request_id")
    # Equal keys are neighbours; a set of all keys would be copied to every row of a long reply.
    same_key = F.coalesce(F.col("key_text") == F.lag("key_text").over(w.orderBy("key_text")), F.lit(False))
    flags = [
        F.max(F.col("problem").isNotNull()).over(w).alias("any_problem"),
        F.max(F.col("good") & F.col("has_reject")).over(w).alias("any_reject"),
        F.count("row_position").over(w).alias("n_elements"),
        F.max("same_key").over(w).alias("repeated_key")]
    ok = F.col("outcome") == "ok"
    empty_ok = F.lit(spec.empty_payload_ok)
    reason = (
        F.when(~ok, F.lit("fetch_failed"))
        .when((F.col("status") == "empty_payload") & ~empty_ok, F.lit("empty_payload"))
        .when(F.col("status") == "empty_payload", F.lit(None).cast("string"))
        .when(F.col("status") == "missing", F.lit("set_missing"))
        .when(F.col("drift_error"), F.lit("shape_error"))
        .when(F.col("any_problem"), F.lit("bad_row"))
        .when(F.col("any_reject"), F.lit("bad_value"))
        .when((F.col("n_elements") == 0) & ~empty_ok, F.lit("empty_rowset"))
        .when(F.col("repeated_key") & ~F.lit(spec.keys_may_repeat), F.lit("repeated_key")))
    _COLUMN_CACHE[key] = {
        "staged": [n.alias("n_headers"), *[c.cast("int").alias(k) for k, c in positions.items()],
                   F.when(is_explodable(), rows).alias("_rows")],
        "positions": list(positions),
        "explode": F.posexplode_outer("_rows").alias("_pos", "_element"),
        # One lambda for all cells keeps the generated code of the many columns small.
        "cells": F.transform(as_array(F.col("_element")), cell_text),
        "rows": [(F.col("_pos") + 1).cast("int").alias("row_position"), problem.alias("problem"),
                 good.alias("good"), *raw_cols],
        "typed": _typed_columns(spec),
        "keys": [*_key_columns(spec), _has_reject(spec)],
        "same_key": same_key,
        "flags": flags,
        "reason": reason,
    }
    return _COLUMN_CACHE[key]


def ingest_frame(replies: DataFrame, spec: SourceSpec, row_limit: int | None = None) -> DataFrame:
    """One row per raw row of each request (one placeholder row for a request
    without rows), with typed values, rejects and the request's verdict:
    ``reason`` (first failing check) and ``clean``."""
    return ingest_final(final_replies(replies), spec, row_limit)


def ingest_final(final: DataFrame, spec: SourceSpec, row_limit: int | None = None) -> DataFrame:
    """``ingest_frame`` on parsed final replies, of which several sets can be read."""
    cols = _ingest_columns(final.sparkSession, spec, row_limit)
    checked = check_headers(select_sets(final, spec), spec)
    request_cols = ["request_id", *_request_columns(spec), "final_reply_id", "received_at",
                    "outcome", "status", "findings", "drift_error"]
    staged = checked.select(*request_cols, *cols["staged"])
    exploded = staged.select(*request_cols, "n_headers", *cols["positions"], cols["explode"])
    exploded = exploded.withColumn("_cells", cols["cells"])
    typed = exploded.select(*request_cols, *cols["rows"]).select("*", *cols["typed"])
    flagged = typed.select("*", *cols["keys"]).withColumn("same_key", cols["same_key"]).select("*", *cols["flags"])
    return flagged.drop("same_key").withColumn("reason", cols["reason"]).withColumn("clean", F.col("reason").isNull())


def request_rows(frame: DataFrame) -> DataFrame:
    """One row per request (its first raw row, or its placeholder)."""
    return frame.where(F.col("row_position").isNull() | (F.col("row_position") == 1))


def good_rows(frame: DataFrame) -> DataFrame:
    """Good raw rows (no problem) of explodable requests."""
    return frame.where(F.col("good"))


def ingested_rows(frame: DataFrame, spec: SourceSpec) -> DataFrame:
    """Typed rows of clean requests, with request columns and the final reply time."""
    return (frame.where(F.col("clean") & F.col("row_position").isNotNull())
            .withColumnRenamed("received_at", "final_received_at"))


def roster_rows(frame: DataFrame, spec: SourceSpec) -> DataFrame:
    """Player rows of clean player-list requests (all internal columns kept)."""
    return ingested_rows(frame, spec).withColumnRenamed("season", "source_season")


def career_rows(frame: DataFrame, spec: SourceSpec) -> DataFrame:
    """Career-total rows of clean career requests (all internal columns kept)."""
    return ingested_rows(frame, spec)


def quarantine(frame: DataFrame, spec: SourceSpec) -> DataFrame:
    """Requests an ingest leaves out, with the first failing check."""
    return request_rows(frame).where(~F.col("clean")).select(
        F.lit(spec.name).alias("source"), "request_id", "final_reply_id", "reason")


def clean_requests(frame: DataFrame, spec: SourceSpec) -> DataFrame:
    """Clean requests with request keys, final reply time and row count."""
    return request_rows(frame).where(F.col("clean")).select(
        "request_id", *_request_columns(spec), "final_reply_id",
        F.col("received_at").alias("final_received_at"),
        F.col("n_elements").alias("row_count"), "status")


def compact(frame: DataFrame, spec: SourceSpec) -> DataFrame:
    """The ingest result without raw texts: typed rows and request verdicts."""
    typed_names = [c for c in frame.columns if c in set(
        ROSTER_ROW_COLUMNS + CAREER_ROW_COLUMNS + ["cleaned_display_first_last",
                                                   "team_abbreviation", "team_city",
                                                   "team_name", "key_text", "season_id"])]
    keep = ["request_id", *_request_columns(spec), "final_reply_id", "received_at", "outcome",
            "status", "reason", "clean", "n_elements", "row_position"]
    return frame.select(*dict.fromkeys(keep + typed_names))


def generated(column: str) -> Column:
    """An array column to feed a generator (explode, inline).

    Generating from a bare column would let the optimizer infer a
    ``size(column) > 0`` filter and push it down through the per-request
    projections, inlining every derived column into it; the pass-through
    ``when`` keeps the generator input an expression.
    """
    return F.when(F.col(column).isNotNull(), F.col(column))


def keep_requests(frame: DataFrame, condition: Column, columns: list) -> DataFrame:
    """Request rows meeting ``condition``, projected to ``columns``.

    Rows are kept by generating a one-element array only when the condition
    holds, instead of a Filter: the optimizer would push a Filter down through
    the per-request projections and inline every derived column into it.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return frame.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))
