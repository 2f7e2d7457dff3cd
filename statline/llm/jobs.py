"""Each operator applied to its whole table: functions of (spark, data_dir).

``data_dir`` holds the Parquet tables ``documents``, ``labels`` and ``embeddings``.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from statline.llm.codes import compress_vectors
from statline.llm.collisions import link_near_vectors
from statline.llm.divergence import judge_by_divergence
from statline.llm.joins import broadcast_if_small
from statline.llm.mixing import mix_sources
from statline.llm.neighbours import nearest_neighbours
from statline.llm.packing import pack
from statline.llm.passages import remove_repeated_passages
from statline.llm.perplexity import judge_by_perplexity
from statline.llm.simhash import near_duplicate_groups
from statline.llm.surrogates import replace_personal_data
from statline.llm.templates import drop_recurring_lines
from statline.llm.toxicity import score_toxicity
from statline.session import stage_table
from statline.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th id."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, count=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and whether a document's character and word use is that of its language."""
    return judge_by_divergence(_table(spark, data_dir, "documents"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with personal data replaced. The key comes from SURROGATE_KEY; without it, each call draws its own."""
    return replace_personal_data(_table(spark, data_dir, "documents"), os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a checksum of what stays."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of all ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), learn=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and groups of near-duplicate documents."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of documents labelled as good, and whether it is kept."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    judged = judge_by_perplexity(_table(spark, data_dir, "documents"), trusted)
    return judged.select("doc.doc_id", "doc.lang", "perplexity", "excess", "kept")


def template_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts without lines whose template recurs across documents."""
    return drop_recurring_lines(_table(spark, data_dir, "documents")).select("doc.doc_id", "doc.text", "n_lines", "n_dropped")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of one and a half times the corpus takes."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector in four bytes, how far off these are, in total per label too, and a checksum of the codebooks."""
    codes, books = compress_vectors(_table(spark, data_dir, "embeddings"), parts=4, entries=256, rounds=4, scale=1024)
    per_label = stage_table(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    checksum = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return codes.join(broadcast_if_small(per_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each vector has among those of its label, and whether it is the one to keep."""
    linked = link_near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
