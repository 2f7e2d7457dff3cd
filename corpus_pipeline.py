"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) that works on all documents
its predecessor kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from statline.llm.mixing import mixed_documents
from statline.llm.packing import pack
from statline.llm.perplexity import judge_by_perplexity
from statline.llm.simhash import keep_one_per_group
from statline.llm.templates import drop_recurring_lines
from statline.session import stage_table
from statline.sources.tables import table_path


def keep_fluent(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as predictable as trusted text of their language."""
    trusted = spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1")
    return judge_by_perplexity(docs, trusted).where("kept").select("doc.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across them."""
    return drop_recurring_lines(docs).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return keep_one_per_group(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in sequences of 2048 with an even mixture."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_fluent),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), f"stage-{uuid.uuid4().hex[:8]}")
    return docs
