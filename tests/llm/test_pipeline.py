"""The document pipeline on a small table and on none."""

import corpus_pipeline


def test_stages_keep_columns_and_hand_over(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.toPandas(), docs.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_no_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tiny).count() == 0
