"""Live fetching: one request per key, with the retry policy, landed as attempt rows.

The request itself is the only Python step of the library: each partition
opens one transport (so connections are reused within a task) and performs
the requests of its keys, recording every attempt. Concurrency is the number
of partitions. The output has the landed-reply schema, so everything
downstream (policy replay, ingest, refresh) works on it unchanged.

Spark may re-run a task, which repeats its requests; land the result once
(``write.parquet``) and build on the landed table, never on this DataFrame
directly. Requests are therefore at-least-once.
"""

from __future__ import annotations

import json
import math
import random
import re
import time
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from statline.functions.numbers import DECIMAL_PATTERN
from statline.sources.fetch import MAX_ATTEMPTS, TRANSIENT_STATUSES
from statline.spec import SourceSpec

# transport(params) -> (http_status or None, retry_after header or None, body or None,
#                       transport error text or None)
Transport = Callable[[dict], tuple]
#: Replies that a task holds before it hands them on.
REPLIES_AT_ONCE = 64


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON")


def attempt_class(status: int | None, body: str | None) -> str:
    """'ok', 'retry' or 'fatal' for one attempt, as in the policy replay."""
    if status == 200:
        try:
            if isinstance(json.loads(body, parse_constant=_refuse), dict):
                return "ok"
        except (TypeError, ValueError):
            pass
        return "retry"
    if status is None or status in TRANSIENT_STATUSES:
        return "retry"
    return "fatal"


def retry_delay(attempt: int, retry_after: str | None, backoff: float,
                rng: random.Random) -> float:
    """A numeric Retry-After header wins, uncapped; else exponential backoff with jitter."""
    header = (retry_after or "").strip()
    if re.match(DECIMAL_PATTERN, header) and 0 <= float(header) < math.inf:
        return float(header)
    return backoff * 2 ** (attempt - 1) + rng.uniform(0, 0.25)


def fetch_replies(keys: DataFrame, spec: SourceSpec, transport_factory: Callable[[], Transport],
                  workers: int = 8, attempts: int = MAX_ATTEMPTS, backoff: float = 1.0,
                  sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Request every key and return one landed row per attempt.

    ``keys`` holds ``request_id``, ``league_code`` and the endpoint's request
    columns (``season`` or ``requested_player_id``). ``transport_factory`` is
    called once per partition on the executors, so it must be importable there.
    Further columns of ``keys`` are handed to the transport, too, but don't land.
    """
    if attempts > MAX_ATTEMPTS:
        raise ValueError(f"the policy reads at most {MAX_ATTEMPTS} attempts per request")
    schema = spec.reply_schema()
    request_cols = [c for c, _ in spec.request_columns]
    land_cols = ["league_code", *request_cols]
    n_keys = keys.count()
    parallel = max(1, min(workers, n_keys))
    # Reply ids follow from the request and attempt, so a re-run task lands the same ids.
    reply_stride = 16

    def run(batches):
        transport = transport_factory()
        rng = random.Random()
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                if len(out) >= REPLIES_AT_ONCE:
                    yield pd.DataFrame(out, columns=schema.fieldNames())
                    out = []
                params = {c: v for c, v in rec.items() if c != "request_id"}
                for attempt in range(1, attempts + 1):
                    status, retry_after, body, error = transport(params)
                    now = datetime.now(timezone.utc)
                    out.append({"reply_id": rec["request_id"] * reply_stride + attempt,
                                "request_id": rec["request_id"], "attempt": attempt,
                                "http_status": status, "retry_after": retry_after,
                                "body": body, "error": error, "received_at": now,
                                "landed_at": now, **{c: rec[c] for c in land_cols}})
                    if attempt_class(status, body) != "retry" or attempt == attempts:
                        break
                    sleep(retry_delay(attempt, retry_after, backoff, rng))
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return keys.repartition(parallel).mapInPandas(run, schema)


def career_request_keys(players: DataFrame, league_code: str, id_base: int = 0) -> DataFrame:
    """One career request per listed player id.

    Request ids are ``id_base`` plus a distributed unique id (no global sort
    or single-partition numbering); land the keys before fetching so every
    later step sees the same ids.
    """
    ids = players.select(F.col("player_id").alias("requested_player_id")).distinct()
    return ids.select((F.monotonically_increasing_id() + F.lit(id_base)).alias("request_id"),
                      F.lit(league_code).alias("league_code"), "requested_player_id")
