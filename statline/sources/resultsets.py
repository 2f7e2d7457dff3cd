"""Result sets inside reply bodies: selection, header drift and row records.

All work here is per reply: each final reply body becomes one row whose
arrays (candidate sets, headers, rows, findings) are handled with
higher-order functions. Nothing is shuffled, and the cost of a reply is
bounded by the reply itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from statline.functions.variants import (as_array, cell_text, is_object, is_string, member,
                                         string_value)
from statline.spec import SourceSpec

FINDING = "struct<severity:string,issue:string,column_name:string>"


def _empty(type_ddl: str) -> Column:
    return F.from_json(F.lit("[]"), f"array<{type_ddl}>")


def _finding(severity: str, issue: str, column: Column | None = None) -> Column:
    col = column if column is not None else F.lit(None).cast("string")
    return F.struct(F.lit(severity).alias("severity"), F.lit(issue).alias("issue"),
                    col.alias("column_name"))


def _entry_name(e: Column) -> Column:
    """An entry's name: its ``name`` member if present, else ``Name``; text only."""
    own = member(e, "name")
    return string_value(F.when(own.isNotNull(), own).otherwise(member(e, "Name")))


_STEP_CACHE: dict = {}


def _cached_steps(spark: SparkSession, kind: str, spec: SourceSpec, build) -> list:
    """Plan steps (column expressions) of an endpoint, built once per application."""
    key = (kind, spec.name, spark.sparkContext.applicationId)
    if key not in _STEP_CACHE:
        _STEP_CACHE[key] = build(spec)
    return _STEP_CACHE[key]


def _apply(df: DataFrame, steps: list) -> DataFrame:
    for op, arg in steps:
        if op == "with":
            df = df.withColumns(arg)
        elif op == "select":
            df = df.select("*", *arg)
        else:
            df = df.drop(*arg)
    return df


def _selection_steps(spec: SourceSpec) -> list:
    v = F.col("parsed")
    wanted = spec.set_name.lower()
    has_sets = member(v, "resultSets").isNotNull()
    idx = F.array_position(
        F.transform("_names", lambda n: F.coalesce(F.lower(n["n"]) == F.lit(wanted), F.lit(False))),
        True)
    found = F.col("set_index") > 0
    status = (F.when(F.col("outcome") != "ok", F.lit(None).cast("string"))
              .when(F.col("empty_body"), F.lit("empty_payload"))
              .when(found, F.lit("found")).otherwise(F.lit("missing")))
    available = F.transform(F.filter("_names", lambda n: n.isNotNull()), lambda n: n["n"])
    return [
        ("with", {"_cand": F.when(has_sets, member(v, "resultSets"))
                  .otherwise(member(v, "resultSet"))}),
        ("with", {"_cand_list": as_array(F.col("_cand"))}),
        ("with", {"_cands": F.coalesce(F.col("_cand_list"), F.array(F.col("_cand")))}),
        ("with", {"_names": F.transform("_cands", lambda e: F.when(
            is_object(e), F.struct(_entry_name(e).alias("n"))))}),
        ("with", {"set_index": idx.cast("int")}),
        ("select", [
            status.alias("status"),
            F.when(found, F.element_at("_names", F.col("set_index"))["n"]).alias("set_name"),
            F.when(~F.col("empty_body") & (F.col("outcome") == "ok"), available).alias("available"),
            F.when(found, F.element_at("_cands", F.col("set_index"))).alias("set")]),
        ("drop", ["_cand", "_cand_list", "_cands", "_names"]),
    ]


def select_sets(final: DataFrame, spec: SourceSpec) -> DataFrame:
    """Add the selection of the wanted result set to final reply rows.

    Adds ``status`` ('found', 'empty_payload', 'missing'), ``set_name``,
    ``available``, ``set`` (the chosen entry) and ``set_index``.
    """
    return _apply(final, _cached_steps(final.sparkSession, "select", spec, _selection_steps))


def _header_steps(spec: SourceSpec) -> list:
    s = F.col("set")
    headers_ok = F.col("_hdr").isNotNull() & F.forall("_hdr", is_string)
    required = F.array(*[F.lit(c) for c in spec.required])
    known = F.array(*[F.lit(c) for c in spec.known])
    h = F.col("headers")
    missing = F.transform(F.filter(required, lambda c: ~F.array_contains(h, c)),
                          lambda c: _finding("error", "missing_column", c))
    unknown = F.transform(F.array_distinct(F.filter(h, lambda c: ~F.array_contains(known, c))),
                          lambda c: _finding("warning", "unknown_column", c))
    bad_headers = F.when(h.isNull(), F.array(_finding("error", "bad_headers"))) \
        .otherwise(_empty(FINDING))
    bad_rowset = F.when(F.col("rows").isNull(), F.array(_finding("error", "bad_rowset"))) \
        .otherwise(_empty(FINDING))
    findings = F.concat(bad_headers, F.coalesce(missing, _empty(FINDING)), bad_rowset,
                        F.coalesce(unknown, _empty(FINDING)))
    return [
        ("with", {"_hdr": as_array(member(s, "headers"))}),
        ("with", {"headers": F.when(headers_ok, F.transform(
            "_hdr", lambda x: F.variant_get(x, "$", "string")))}),
        ("with", {"rows": as_array(member(s, "rowSet"))}),
        ("with", {"findings": F.when(F.col("status") == "found", findings)}),
        ("with", {"drift_error": F.exists("findings", lambda f: f["severity"] == "error")}),
        ("drop", ["_hdr"]),
    ]


def check_headers(selected: DataFrame, spec: SourceSpec) -> DataFrame:
    """Add ``headers``, ``rows`` and ``findings`` (drift errors and warnings) for found sets."""
    return _apply(selected, _cached_steps(selected.sparkSession, "headers", spec, _header_steps))


def build_records(checked: DataFrame, row_limit: int | None = None) -> DataFrame:
    """Add ``recs``: one struct per rowSet element of a found, drift-free set.

    A list element as wide as the headers becomes a header-to-text map in which
    the later of two equal headers wins; other elements get a ``problem``. With
    ``row_limit`` only the first elements are kept. Numbers keep their spelling.
    """
    explodable = F.coalesce((F.col("status") == "found") & ~F.col("drift_error"), F.lit(False))
    staged = checked.withColumn("_rows", F.when(explodable, F.col("rows")))
    if row_limit is not None:
        staged = staged.withColumn("_rows", F.slice("_rows", 1, row_limit))
    h = F.col("headers")
    n = F.size(h)
    # Positions whose header does not occur again later: the later one wins.
    keep = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                    lambda i: (i <= n) & ((n + 1 - F.array_position(F.reverse(h), F.element_at(h, i))) == i))
    staged = staged.withColumn("_keep", F.when(explodable, keep))
    staged = staged.withColumn("_keys", F.transform("_keep", lambda i: F.element_at(h, i)))

    def record(e: Column, i: Column) -> Column:
        cells = as_array(e)
        problem = (F.when(cells.isNull(), F.lit("not_a_list"))
                   .when(F.size(cells) != n, F.lit("wrong_width")))
        values = F.transform("_keep", lambda j: cell_text(F.element_at(cells, j)))
        return F.struct((i + 1).cast("int").alias("row_position"), problem.alias("problem"),
                        F.when(problem.isNull(), F.map_from_arrays("_keys", values)).alias("record"))

    staged = staged.withColumn("recs", F.transform("_rows", record))
    return staged.drop("_rows", "_keep", "_keys")
