"""All stages together: bad, copied and leaked documents go, the others stay whole."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, data_root):
    base_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    current, schema = docs, docs.schema
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, base_dir)
        assert current.schema.names == schema.names, name
    result = corpus_pipeline.run(spark, base_dir)
    ids = {r.doc_id for r in result.select("doc_id").collect()}
    good = {r.doc_id for r in spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 0").collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count() and len(ids & good) <= 0.2 * len(good)
    assert result.where("n_tokens = 0").count() <= docs.where("coalesce(text, '') = ''").count()
