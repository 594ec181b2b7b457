"""The corpus pipeline on odd rows: each stage keeps the columns of documents, and every stage takes what is left."""

import corpus_pipeline


def test_stages(spark, corpus, scratch):
    docs = corpus
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, scratch)
        if name != "packing":
            assert kept.columns == docs.columns, name
        docs = kept
    assert docs.count() > 0
    assert "a text without an id" not in {r.text for r in corpus_pipeline.apply_quality_rules(spark, corpus, scratch).collect()}
