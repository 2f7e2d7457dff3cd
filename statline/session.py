"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

#: Lets Spark remove a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The JVM never compiles longer methods. Spark runs a query whose generated code has one in smaller steps.
COMPILED_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

#: Folder of each staged table that is still in use.
_staged: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(app_name: str = "statline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries that run within the block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, snapshots and stream state.

    It is the configured ``spark.checkpoint.dir``, the same for every session
    that names it, so later sessions find what earlier ones kept. Without that
    setting it is the folder given to ``SparkContext.setCheckpointDir``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not sc.getCheckpointDir() and re.match(r"local(\[|$)", sc.master):
        # A single-machine session has no shared storage to name; use a fresh
        # folder of its own, as a test would.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="statline-"))
    if not root and sc.getCheckpointDir():
        # Spark adds a random folder per session below the one it was given.
        root = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write")
    return root.rstrip("/")


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    This cuts the lineage like a checkpoint but computes the plan only once
    (a checkpoint of an uncached plan computes it twice), and the written
    table survives the loss of any executor. Its known size lets the planner
    decide on a broadcast. The shuffle files behind it are removed at once, as
    only the written table is read from then on. The folder is removed by
    ``free_table`` or when the session ends.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/staged/{label}-{uuid.uuid4().hex}"
    with settings(spark, {SHUFFLE_CLEANUP: "true"}):
        df.write.option("compression", "zstd").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    _staged[table] = path
    return table


def free_table(staged: DataFrame) -> None:
    """Remove the files of a table from ``stage_table`` when nothing will read it again.

    What was computed from it must have been written, too: a lost executor's
    work is done anew from the last written tables.
    """
    spark = staged.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(_staged.pop(staged))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
