"""A refresh from a live service: request, land, check, then publish.

1. Request the player list and land every attempt.
2. Request the career totals of each listed player and land every attempt.
3. Refresh the star schema from the landed replies.

Each step starts only if all requests before it were tried and none finally
failed; otherwise the run fails, naming them, and publishes nothing. What has
landed stays, so a failed run can be examined or replayed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from statline.operators import ingest as ing
from statline.operators.quality import CheckFailed
from statline.plans.ingest_jobs import NoPlayersListed
from statline.plans.refresh import refresh_star_schema
from statline.plans.store import SnapshotStore
from statline.session import COMPILED_METHODS, settings, stage_table
from statline.sources.fetch import failure_rollup, require_fetch_success
from statline.sources.http_fetch import Transport, career_request_keys, fetch_replies
from statline.sources.tables import read_replies, table_path
from statline.spec import CAREER, ROSTER, SourceSpec


class NothingPublished(RuntimeError):
    """The loaded tables failed a gate, so the previous ones stay current."""


def refresh_from_service(spark: SparkSession, store: SnapshotStore, season: str, league_code: str,
                         connect: Callable[[], Transport], workers: int = 8,
                         complete: Callable[[DataFrame, SourceSpec], DataFrame] = lambda keys, spec: keys) -> DataFrame:
    """Refresh ``store`` from a service and return the refresh's one-row summary.

    ``connect`` opens a transport in each task; at most ``workers`` requests run at
    once. ``complete`` may add columns to the requests that the transport needs. Raises
    ``FetchFailed``, ``NoPlayersListed``, ``NothingPublished`` or, if published tables
    fail their audit, ``CheckFailed``; the last three name everything that failed.
    """
    landing = f"{store.root}/landing/{uuid.uuid4().hex}"

    def land(keys: DataFrame, spec: SourceSpec) -> DataFrame:
        requests = stage_table(complete(keys, spec), f"{spec.name}-requests")
        fetch_replies(requests, spec, connect, workers=workers).write.parquet(table_path(landing, spec.table))
        replies = read_replies(spark, landing, spec)
        require_fetch_success(failure_rollup(replies, spec))
        return replies

    one_list = spark.createDataFrame([(0, league_code, season)], "request_id long, league_code string, season string")
    listed = ing.roster_rows(ing.ingest_frame(land(one_list, ROSTER), ROSTER), ROSTER).where(F.col("player_id").isNotNull())
    with settings(spark, COMPILED_METHODS):
        listed = stage_table(listed.select("player_id"), "listed-players")
    if listed.isEmpty():
        raise NoPlayersListed(f"the list of season {season} in league {league_code} names no player")
    land(career_request_keys(listed, league_code), CAREER)

    summary = refresh_star_schema(spark, landing, store)
    outcome = summary.first()
    if outcome["failed_gates"]:
        raise NothingPublished("nothing was published; failed: " + ", ".join(outcome["failed_gates"]))
    if outcome["failed_checks"]:
        raise CheckFailed("data-quality checks failed: " + ", ".join(outcome["failed_checks"]))
    return summary
