"""Read landed replies and published tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statline.spec import SOURCES, STAR_TABLES, SourceSpec, TableSpec


def table_path(data_dir: str, table: str) -> str:
    """Path of a table's Parquet data inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_replies(spark: SparkSession, data_dir: str, source: SourceSpec | str) -> DataFrame:
    """Landed reply rows of one endpoint, read with the declared reply schema."""
    spec = SOURCES[source] if isinstance(source, str) else source
    return spark.read.schema(spec.reply_schema()).parquet(table_path(data_dir, spec.table))


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """A published table, read with its declared schema and column order."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table.name))


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three published tables keyed by name."""
    return {t.name: read_table(spark, data_dir, t) for t in STAR_TABLES}
