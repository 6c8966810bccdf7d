"""The corpus pipeline on the small tables and on odd ones."""

import pytest
from corpus import frame

import corpus_pipeline
from connlens.streaming.storage import stored


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").collect()
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    long_enough = {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").where("size(split(text, ' ')) >= 60").select("doc_id").collect()}
    clean = [r.doc_id for r in labels if not r.toxic and r.quality and r.doc_id in long_enough]
    assert sum(i in left for i in clean) >= 0.97 * len(clean)
    toxic = [r.doc_id for r in labels if r.toxic]
    assert sum(i in left for i in toxic) <= 0.2 * len(toxic)


@pytest.mark.parametrize("data", [None, []])
def test_stages_run_on_odd_tables(spark, sf001, data):
    docs = frame(spark, data)
    if data is None:
        docs = docs.union(frame(spark, [(None, None, None, None, None, None, None)] * 2)).union(docs.limit(3))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == frame(spark, []).columns
    packed = stored(corpus_pipeline.STAGES[-1][1](spark, docs, sf001), "packed")
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
