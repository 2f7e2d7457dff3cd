"""Replay of the request retry policy over landed attempts.

Policy: attempts are numbered from 1 and read in order; a gap in numbering
ends the reading and at most ``MAX_ATTEMPTS`` are read. When one attempt
number was landed under several reply ids, the smallest reply id counts. An
attempt is *ok* when the status is 200 and the body is a JSON object, *retry*
when the connection failed, the status is transient, or a 200 body is not a
JSON object, and *fatal* otherwise. A request ends at its first ok or fatal
attempt.

The same aggregate expressions serve two plans: a hash aggregate by
``request_id`` over light columns (``fetch_outcomes``), and a window over
``request_id`` that keeps each attempt's parsed body so the final reply can be
used without parsing it again (``final_replies``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from statline.functions.numbers import read_double
from statline.functions.variants import (EMPTY_OBJECT_TEXT, END_MARK, OBJECT_TEXT, mark_numbers,
                                         string_value)
from statline.session import stage_table
from statline.spec import SourceSpec

MAX_ATTEMPTS = 3
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
OK, RETRY, FATAL = 0, 1, 2
OUTCOMES = ("ok", "http_error", "exhausted", "incomplete")
JITTER_SECONDS = 0.25


def with_attempt_class(replies: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Add ``attempt_class`` (OK, RETRY, FATAL) and ``empty_body`` to reply rows.

    The body of a 200 reply is parsed once; with ``keep_parsed`` the parsed
    value is kept as ``parsed`` for later steps.
    """
    status = F.col("http_status")
    # The parser stops after the first value. As the first of two list elements, before a
    # text that no body holds, a body has nothing behind it. A repeated member is valid
    # JSON; its last value counts.
    replies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), mark_numbers(F.col("body")), F.lit(f',"{END_MARK}"]')))
    out = replies.withColumn("listed", F.try_variant_get(F.when(status == 200, listed), "$", "array<variant>")) \
        .withColumn("parsed", F.when(string_value(F.get("listed", F.lit(1))) == END_MARK, F.get("listed", F.lit(0)))) \
        .drop("listed")
    is_obj = F.col("parsed").isNotNull() & F.col("body").rlike(OBJECT_TEXT)
    cls = (F.when((status == 200) & is_obj, F.lit(OK))
           .when(status.isNull() | status.isin(*TRANSIENT_STATUSES) | (status == 200), F.lit(RETRY))
           .otherwise(F.lit(FATAL)))
    out = (out.withColumn("attempt_class", cls)
              .withColumn("empty_body", is_obj & F.col("body").rlike(EMPTY_OBJECT_TEXT)))
    return out if keep_parsed else out.drop("parsed")


def attempt_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Aggregates over one request's reply rows that the policy needs.

    For each attempt number: the smallest reply id landed for it (``r``), and
    that reply's status (``s``), class (``c``) and Retry-After header (``w``).
    """
    aggs = []
    for a in range(1, MAX_ATTEMPTS + 1):
        this_reply = F.when(F.col("attempt") == a, F.col("reply_id"))
        aggs += [(f"r{a}", F.min(this_reply)),
                 (f"s{a}", F.min_by(F.col("http_status"), this_reply)),
                 (f"c{a}", F.min_by(F.col("attempt_class"), this_reply)),
                 (f"w{a}", F.min_by(F.col("retry_after"), this_reply))]
    if window is not None:
        return [agg.over(window).alias(name) for name, agg in aggs]
    return [agg.alias(name) for name, agg in aggs]


def _pick(prefix: str, used: Column) -> Column:
    expr = F.lit(None)
    for a in range(MAX_ATTEMPTS, 0, -1):
        expr = F.when(used == a, F.col(f"{prefix}{a}")).otherwise(expr)
    return expr


def outcome_columns() -> list[Column]:
    """attempts_used, final_reply_id, final_status and outcome from the aggregates."""
    read = F.lit(MAX_ATTEMPTS)
    for a in range(MAX_ATTEMPTS, 0, -1):
        read = F.when(F.col(f"r{a}").isNull(), F.lit(a - 1)).otherwise(read)
    used = read
    for a in range(MAX_ATTEMPTS, 0, -1):
        used = F.when((read >= a) & (F.col(f"c{a}") != RETRY), F.lit(a)).otherwise(used)
    final_class = _pick("c", used)
    outcome = (F.when(final_class == OK, F.lit("ok"))
               .when(final_class == FATAL, F.lit("http_error"))
               .when(used == MAX_ATTEMPTS, F.lit("exhausted"))
               .otherwise(F.lit("incomplete")))
    return [used.cast("int").alias("attempts_used"),
            _pick("r", used).cast("bigint").alias("final_reply_id"),
            _pick("s", used).cast("int").alias("final_status"),
            outcome.alias("outcome")]


def request_states(replies: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per request: per-attempt aggregates, outcome and request keys."""
    keys = [F.max(c).alias(c) for c, _ in spec.request_columns]
    keys.append(F.max("league_code").alias("league_code"))
    agg = (with_attempt_class(replies.select(
        "reply_id", "request_id", "attempt", "http_status", "retry_after", "body",
        "league_code", *[c for c, _ in spec.request_columns]))
        .groupBy("request_id").agg(*attempt_aggregates(), *keys))
    return agg.select("*", *outcome_columns())


def fetch_outcomes(replies: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per request with attempts read, final reply, final status and outcome."""
    return request_states(replies, spec).select(
        F.lit(spec.name).alias("source"), "request_id", "attempts_used",
        "final_reply_id", "final_status", "outcome")


def final_replies(replies: DataFrame) -> DataFrame:
    """One row per request: its final reply (parsed) and the request's outcome.

    One shuffle by ``request_id`` brings a request's attempts together; the
    policy is evaluated as window aggregates, so each body is parsed once and
    no second scan or join is needed. Copies of one reply keep a single row.
    A request without a readable attempt keeps its first row, with NULL final
    reply. ``parsed`` is set only when the outcome is 'ok'.
    """
    frame = Window.partitionBy("request_id").orderBy("reply_id", "landed_at")
    whole = frame.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    classified = with_attempt_class(replies, keep_parsed=True)
    aggs = attempt_aggregates(whole)
    staged = classified.select(
        "*", *aggs, F.lag("reply_id").over(frame).alias("_previous_reply"),
        F.row_number().over(frame).alias("_n"))
    decided = staged.select("*", *outcome_columns())
    first_copy = ~F.col("_previous_reply").eqNullSafe(F.col("reply_id"))
    keep = first_copy & (
        (F.col("reply_id") == F.col("final_reply_id"))
        | (F.col("final_reply_id").isNull() & (F.col("_n") == 1)))
    drop = [f"{p}{a}" for p in "rscw" for a in range(1, MAX_ATTEMPTS + 1)]
    drop += ["_previous_reply", "_n", "retry_after", "error", "attempt_class", "body"]
    ok = F.col("outcome") == "ok"
    return (decided.filter(keep).drop(*drop)
            .withColumn("parsed", F.when(ok, F.col("parsed")))
            .withColumn("empty_body", ok & F.col("empty_body")))


def failure_rollup(replies: DataFrame, spec: SourceSpec, sample_size: int = 5) -> DataFrame:
    """Failed request count and the smallest distinct failure keys of one source.

    Failures are counted per key and written once, so bodies are read only once.
    """
    failed = request_states(replies, spec).filter(F.col("outcome") != "ok")
    per_key = stage_table(failed.groupBy(F.col(spec.failure_key).alias("k")).agg(
        F.count(F.lit(1)).alias("requests")), f"failed-{spec.name}")
    counts = per_key.agg(F.coalesce(F.sum("requests"), F.lit(0)).alias("failed_requests"))
    # A top-k: the sample never holds more than sample_size keys.
    keys = (per_key.where(F.col("k").isNotNull()).orderBy("k").limit(sample_size)
            .agg(F.sort_array(F.collect_list("k")).alias("sample_keys")))
    return (counts.crossJoin(keys).select(
        F.lit(spec.name).alias("source"), "failed_requests",
        F.coalesce("sample_keys", F.array().cast("array<bigint>")).alias("sample_keys"),
        (F.col("failed_requests") == 0).alias("passed")))


def retry_wait_schedule(replies: DataFrame, spec: SourceSpec) -> DataFrame:
    """Wait the policy prescribes before each repeated attempt of each request."""
    states = request_states(replies, spec)
    rows = F.filter(
        F.array(*[F.struct(F.lit(a).alias("attempt"), F.col(f"w{a}").alias("retry_after"))
                  for a in range(1, MAX_ATTEMPTS)]),
        lambda x: x["attempt"] < F.col("attempts_used"))
    waits = states.select("request_id", F.explode(rows).alias("x")).select(
        "request_id", "x.attempt", read_double(F.col("x.retry_after")).alias("header"))
    # NaN counts as larger than infinity.
    from_header = F.coalesce((F.col("header") >= 0) & (F.col("header") < float("inf")), F.lit(False))
    # Deterministic jitter in [0, JITTER_SECONDS], so reruns give the same schedule.
    jitter = (F.pmod(F.xxhash64(F.lit(spec.name), "request_id", "attempt"), F.lit(1_000_001))
              / F.lit(1_000_000.0) * F.lit(JITTER_SECONDS))
    backoff = F.pow(F.lit(2.0), F.col("attempt") - 1)
    return waits.select(
        F.lit(spec.name).alias("source"), "request_id", F.col("attempt").cast("int"),
        F.when(from_header, F.col("header")).otherwise(backoff + jitter)
        .alias("wait_seconds"),
        from_header.alias("from_header"))


def dedupe_landed(replies: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per reply id; copies collapse to the earliest landing."""
    w = Window.partitionBy("reply_id").orderBy("landed_at", "body")
    whole = Window.partitionBy("reply_id")
    return (replies.select(
        "reply_id", "request_id", "attempt", "http_status", "body", "received_at", "landed_at",
        F.row_number().over(w).alias("_n"), F.count(F.lit(1)).over(whole).alias("landings"))
        .filter("_n = 1")
        .select(F.lit(spec.name).alias("source"), "reply_id", "request_id", "attempt",
                "http_status", "body", "received_at", "landed_at",
                F.col("landings").cast("int")))


def volume_summary(replies: DataFrame, spec: SourceSpec) -> DataFrame:
    """Requests, attempts, landings and outcomes of one endpoint, as one row."""
    states = request_states(replies, spec)
    if spec.name == "career":
        key_count = F.count_distinct("requested_player_id")
    else:
        key_count = F.count_distinct("season", "league_code")
    per_request = states.agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("outcome") == o).alias(f"{o}_requests") for o in OUTCOMES],
        key_count.alias("distinct_keys"))
    landed = replies.agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("reply_id").alias("replies"),
        F.count_distinct("request_id", "attempt").alias("attempts"))
    return per_request.crossJoin(landed).select(
        F.lit(spec.name).alias("source"), "requests", "attempts", "landed_rows",
        (F.col("landed_rows") - F.col("replies")).alias("repeated_landings"),
        "ok_requests", "http_error_requests", "exhausted_requests", "incomplete_requests",
        "distinct_keys")


class FetchFailed(RuntimeError):
    """Raised once, after every request was tried, when any request failed."""


def require_fetch_success(rollup: DataFrame) -> None:
    """Fail the run when any request of any endpoint failed (rollup rows are few)."""
    failed = [r for r in rollup.collect() if not r["passed"]]
    if failed:
        raise FetchFailed("; ".join(
            f"{r['source']}: {r['failed_requests']} failed requests, e.g. {r['sample_keys']}"
            for r in failed))
