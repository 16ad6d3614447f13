"""The corpus pipeline, stage by stage, on the small tables with odd rows."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        assert after.schema.names == docs.schema.names
        assert 0.5 * left < after.count() <= left
        docs, left = after, after.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.where("piece = 0").count() == left
