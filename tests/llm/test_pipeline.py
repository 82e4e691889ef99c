import corpus_pipeline


def test_stages_keep_columns_and_remove_what_they_should(spark, odd):
    source = spark.read.parquet(f"{odd}/documents.parquet")
    docs, left = source, [source.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), name)
        left.append(docs.count())
        assert docs.columns == source.columns or name == "sharding"
    assert left[0] > left[1] > left[2] > left[3] == left[4] == left[5] > 0.7 * left[0]
    assert {"shard", "slot"} <= set(docs.columns)
