"""The corpus pipeline on small made-up tables."""

import corpus_pipeline
import pytest

from tests.llm.rows import SCHEMA, odd_documents, prose, row


def _folder(spark, path, docs):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100, 160)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_takes_effect(spark, tmp_path):
    clean = [row(i, prose(i, 120), source="ab"[i % 2]) for i in range(100, 180)]
    # Made-up junk that no fluent text resembles, and a copy of a clean document.
    docs = clean + [row(200, "&% $$ XQ " * 40), row(201, prose(101, 120), source="b")] + odd_documents()
    folder = _folder(spark, tmp_path, docs)
    kept, stages = spark.read.parquet(f"{folder}/documents.parquet"), dict(corpus_pipeline.STAGES)
    columns = kept.columns
    ids = {}
    for name, stage in list(stages.items())[:-1]:
        kept = stage(spark, kept, folder).cache()
        assert kept.columns == columns
        ids[name] = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 200 not in ids["quality classifier"]
    assert 201 in ids["line dedup"] and 201 not in ids["near duplicates"]
    assert {r[0] for r in clean} <= ids["near duplicates"]
    pieces = stages["packing"](spark, kept, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == ids["source mixing"]


@pytest.mark.parametrize("docs", [[], [row(1, None), row(1, None), row(None, "")]])
def test_tables_without_text(spark, tmp_path, docs):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, docs)).count() == 0
