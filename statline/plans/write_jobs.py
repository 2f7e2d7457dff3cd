"""Jobs that write: the refresh, a typed table round trip and the stream ingests.

They keep their output under the session's shared work folder (see
``statline.session.work_root``), in a sub-folder named after the input
folder, so reruns on the same input reuse the same store or stream state.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from statline.plans.refresh import refresh_star_schema
from statline.plans.store import SnapshotStore, typed_write_roundtrip
from statline.session import work_root
from statline.sources.tables import read_table, table_path
from statline.spec import CAREER, PLAYERS, ROSTER
from statline.streaming.ingest_stream import ingest_table


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def refresh_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star schema kept for ``data_dir`` from its landed replies.

    Before the first refresh, the tables published in ``data_dir`` are current.
    """
    store = SnapshotStore(spark, f"{work_root(spark)}/star_schema/{_tag(data_dir)}")
    return refresh_star_schema(spark, data_dir, store, seed_dir=data_dir)


def sink_typed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the players table in declared order and types, and read it back."""
    folder = f"{work_root(spark)}/typed_write/{uuid.uuid4().hex}"
    return typed_write_roundtrip(spark, read_table(spark, data_dir, PLAYERS), "players", folder)


def roster_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-ingest the landed player-list replies and return the current rows."""
    return ingest_table(spark, table_path(data_dir, ROSTER.table), ROSTER,
                        f"{work_root(spark)}/streams/roster/{_tag(data_dir)}")


def career_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-ingest the landed career replies and return the current rows."""
    return ingest_table(spark, table_path(data_dir, CAREER.table), CAREER,
                        f"{work_root(spark)}/streams/career/{_tag(data_dir)}")
