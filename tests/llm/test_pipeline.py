import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.select("doc_id", "piece").distinct().count() == packed.count()
    assert {"sequence_id", "offset", "ids_crc32"} <= set(packed.columns)
