"""The corpus pipeline over made-up documents, stage by stage."""

import corpus_pipeline


def test_pipeline_runs_on_odd_documents(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    items = [(1, "the keeper of the old mill walked down to the river and saw"), (None, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    kept = corpus_pipeline.keep_one_of_similar_texts(spark, docs, folder)
    cleaned = corpus_pipeline.remove_benchmark_passages(spark, kept, folder)
    assert kept.columns == cleaned.columns == docs.columns
    assert not [r for r in cleaned.collect() if "keeper of the old mill walked down to the river" in (r.text or "").lower()]
