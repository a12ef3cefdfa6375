"""Stages of the corpus pipeline on made-up documents."""

import corpus_pipeline


def test_documents_with_a_whole_short_benchmark_item_are_dropped(spark, tmp_path):
    items = [("a", "Why is the évening sky red?"), ("b", "of the day")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "He asked: why is the évening sky red? Nobody knew."), (2, "why is the évening sky blue"), (3, "best of the day, of the day"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == rows[1:]
