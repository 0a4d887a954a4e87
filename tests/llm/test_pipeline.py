import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, tiny)
        assert rows.columns == docs.columns, name
    pieces = corpus_pipeline.run(spark, tiny)
    assert 0 < pieces.select("doc_id").distinct().count() < before
    assert pieces.agg({"length": "max"}).first()[0] <= 2048
