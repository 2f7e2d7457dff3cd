"""Continuous ingest of landed replies, equal in the end to the batch ingest.

A request's result depends on all of its attempts, and attempts may land late
or twice, so results are kept per request and replaced whenever one of its
attempts lands. Each micro-batch (epoch):

1. lands its rows under ``landed/epoch=<n>/bucket=<b>``, the bucket being a
   hash of the request id;
2. takes the request ids it touched and re-ingests those requests from all
   rows landed up to and including this epoch, reading only the buckets it
   touched;
3. writes the touched ids under ``touched/epoch=<n>`` and their current rows
   under ``results/epoch=<n>``.

The current result holds, per request, the rows of the latest epoch that
touched it. Every write of an epoch overwrites that epoch's folders, so a
replayed epoch after a failure gives the same files (exactly-once output);
the stream's checkpoint records progress, so a restart continues where the
previous run stopped. Repeated landings are harmless because the ingest
itself counts one row per reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from statline.operators import ingest as ing
from statline.spec import SourceSpec


class StreamIngest:
    """Stream ingest of one endpoint, keeping its state under ``state_root``."""

    def __init__(self, spark: SparkSession, spec: SourceSpec, state_root: str,
                 buckets: int = 64):
        self.spark = spark
        self.spec = spec
        self.root = state_root.rstrip("/")
        self.buckets = buckets

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("request_id"), F.lit(self.buckets)).cast("int")

    def _landed(self, epoch_id: int, buckets: list[int]) -> DataFrame:
        """Rows landed up to ``epoch_id`` in the given request-id buckets.

        Both filters are on partition columns, so only those folders are read.
        """
        schema = (self.spec.reply_schema().add("epoch", T.LongType())
                  .add("bucket", T.IntegerType()))
        landed = self.spark.read.schema(schema).parquet(f"{self.root}/landed")
        return (landed.where((F.col("epoch") <= epoch_id) & F.col("bucket").isin(buckets))
                .drop("epoch", "bucket"))

    def rows_of(self, replies: DataFrame) -> DataFrame:
        frame = ing.ingest_frame(replies, self.spec)
        rows = ing.roster_rows(frame, self.spec) if self.spec.name == "roster" \
            else ing.career_rows(frame, self.spec)
        cols = ing.ROSTER_ROW_COLUMNS if self.spec.name == "roster" else ing.CAREER_ROW_COLUMNS
        return rows.select(*cols)

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        # Landed rows are laid out by request-id bucket, then epoch, so a batch
        # re-reads only the buckets it touched, not the whole history.
        with_bucket = batch.withColumn("bucket", self._bucket())
        (with_bucket.write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.root}/landed/epoch={epoch_id}"))
        touched = with_bucket.select("request_id", "bucket").distinct()
        touched.write.mode("overwrite").parquet(f"{self.root}/touched/epoch={epoch_id}")
        touched = self.spark.read.parquet(f"{self.root}/touched/epoch={epoch_id}")
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        replies = (self._landed(epoch_id, buckets)
                   .join(touched.drop("bucket", "epoch"), "request_id", "left_semi"))
        self.rows_of(replies).write.mode("overwrite").parquet(
            f"{self.root}/results/epoch={epoch_id}")

    def start(self, replies_stream: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        writer = (replies_stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def result(self) -> DataFrame:
        """Current rows: per request, those written by the latest epoch touching it."""
        touched = self.spark.read.parquet(f"{self.root}/touched")
        latest = touched.groupBy("request_id").agg(F.max("epoch").alias("epoch"))
        results = self.spark.read.parquet(f"{self.root}/results")
        cols = ing.ROSTER_ROW_COLUMNS if self.spec.name == "roster" else ing.CAREER_ROW_COLUMNS
        return results.join(latest, ["request_id", "epoch"], "left_semi").select(*cols)


def read_table_stream(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """A table of landed replies, one file or a folder of files, as a stream."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if system.getFileStatus(place).isDirectory():
        return read_reply_stream(spark, path, spec)
    folder, _, name = path.rpartition("/")
    return read_reply_stream(spark, folder, spec, file_glob=name)


def read_reply_stream(spark: SparkSession, folder: str, spec: SourceSpec,
                      file_glob: str = "*.parquet",
                      files_per_trigger: int | None = None) -> DataFrame:
    """Landed reply files in ``folder`` (names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(spec.reply_schema()).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_to_end(spark: SparkSession, folder: str, spec: SourceSpec, state_root: str,
               file_glob: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every reply file landed in ``folder`` so far, then return the current rows."""
    job = StreamIngest(spark, spec, state_root)
    query = job.start(read_reply_stream(spark, folder, spec, file_glob, files_per_trigger))
    query.awaitTermination()
    return job.result()


def ingest_table(spark: SparkSession, path: str, spec: SourceSpec, state_root: str) -> DataFrame:
    """Ingest what a table holds beyond the last run with the same state, then return the current rows."""
    job = StreamIngest(spark, spec, state_root)
    job.start(read_table_stream(spark, path, spec)).awaitTermination()
    return job.result()
