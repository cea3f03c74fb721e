"""The whole pipeline on stored tables: what must go goes, and clean documents reach the sequences."""

import corpus_pipeline


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before, name
    kept = {r.doc_id for r in docs.collect()}
    pieces = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == kept
