"""Snapshot publishing of several tables at once, on plain Parquet folders.

Layout under a root folder::

    snapshots/<id>/<table>/   Parquet files of one table of snapshot <id>
    commits/<number>          names the snapshot that this commit made current
    readers/<id>/<any>        someone reads snapshot <id>
    leaving/<id>              snapshot <id> is about to be removed

Readers take the snapshot of the newest commit and read every table from it; so
tables are replaced together, and a failed or rejected load leaves the previous
snapshot current.

A load takes the commit number after the newest one when it begins, and creates
that file when it ends. Only one load can create it: of two that ran at the same
time, the later one fails and changes nothing. A commit that was killed before it
named its snapshot is passed over.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, functions as F

from statline.spec import TABLES

#: Marks of readers older than this were left by readers that died.
READER_SECONDS = 24 * 3600


class CommitConflict(RuntimeError):
    """Another load was published since this one began; nothing was changed."""


class SnapshotStore:
    """Snapshots of the star schema under one root folder (see module docs)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: list[str] = []

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    @property
    def _files(self):
        return self._path("").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _listed(self, folder: str) -> list:
        path = self._path(folder)
        return list(self._files.listStatus(path)) if self._files.exists(path) else []

    def _create(self, name: str, content: str) -> bool:
        """Write a small file unless it exists; of several writers, one succeeds."""
        path, files = self._path(name), self._files
        local = files.getUri().getScheme() == "file"
        if local:
            # Hadoop's local files are not created atomically, Java's are.
            files.mkdirs(path.getParent())
            if not self.spark._jvm.java.io.File(path.toUri().getPath()).createNewFile():
                return False
        try:
            stream = files.create(path, local)
        except Py4JJavaError:
            if files.exists(path):
                return False
            raise
        stream.writeBytes(content)
        stream.close()
        return True

    def table_path(self, snapshot_id: str, table: str) -> str:
        return f"{self.root}/snapshots/{snapshot_id}/{table}"

    def new_snapshot_id(self) -> str:
        """An id for a load that begins now; it starts with the number of its commit."""
        numbers = [int(m.getPath().getName()) for m in self._listed("commits")]
        return f"{max(numbers, default=0) + 1:012d}-{uuid.uuid4().hex[:8]}"

    def current_id(self) -> str | None:
        markers = [m for m in self._listed("commits") if m.getLen() > 0]
        if not markers:
            return None
        stream = self._files.open(max(markers, key=lambda m: m.getPath().getName()).getPath())
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def read(self, snapshot_id: str, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table].schema).parquet(
            self.table_path(snapshot_id, table))

    def current_tables(self) -> dict[str, DataFrame] | None:
        sid = self.current_id()
        if sid is None:
            return None
        return {name: self.read(sid, name) for name in TABLES}

    def write_table(self, snapshot_id: str, table: str, df: DataFrame) -> DataFrame:
        """Write one table of a staged snapshot in declared order and types; read it back."""
        spec = TABLES[table]
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema])
        typed.write.mode("errorifexists").parquet(self.table_path(snapshot_id, table))
        return self.read(snapshot_id, table)

    def commit(self, snapshot_id: str) -> None:
        """Make a snapshot current, or raise ``CommitConflict`` if another load was faster."""
        number = snapshot_id.partition("-")[0]
        if not self._create(f"commits/{number}", snapshot_id):
            raise CommitConflict(f"commit {int(number)} was taken while snapshot {snapshot_id} was loaded")
        self._published.append(snapshot_id)

    @contextmanager
    def reading(self) -> Iterator[dict[str, DataFrame] | None]:
        """The current tables, which stay in place until the block ends."""
        while True:
            sid = self.current_id()
            if sid is None:
                yield None
                return
            mark = f"readers/{sid}/{uuid.uuid4().hex}"
            self._create(mark, "")
            try:
                # Whoever removes a snapshot says so first and then looks for readers, so one sees the other.
                if not self._files.exists(self._path(f"leaving/{sid}")):
                    yield {name: self.read(sid, name) for name in TABLES}
                    return
            finally:
                self._files.delete(self._path(mark), False)

    def remove_replaced(self, keep: int = 1) -> list[str]:
        """Remove snapshots that this object published, but for the current one, ``keep`` before it and those being read."""
        removed = []
        for sid in self._published[:-1 - keep]:
            if not self._create(f"leaving/{sid}", ""):
                continue
            oldest = (time.time() - READER_SECONDS) * 1000
            if any(m.getModificationTime() > oldest for m in self._listed(f"readers/{sid}")):
                self._files.delete(self._path(f"leaving/{sid}"), False)
                continue
            self._files.delete(self._path(f"snapshots/{sid}"), True)
            self._published.remove(sid)
            removed.append(sid)
        return removed


def typed_write_roundtrip(spark: SparkSession, df: DataFrame, table: str, folder: str) -> DataFrame:
    """Write ``df`` as ``table`` (declared column order and types) and read it back."""
    spec = TABLES[table]
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema])
    typed.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(spec.schema).parquet(folder)
