"""The corpus pipeline over the smallest stored tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_return_token_digests(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), root).columns == docs.columns
    result = corpus_pipeline.run(spark, root)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    ordered = sorted(tuple(r)[1:3] for r in result.collect())
    assert ordered and all(a[0] + a[1] == b[0] for a, b in zip(ordered, ordered[1:], strict=False))
