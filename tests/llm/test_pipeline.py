"""The corpus pipeline from documents to token ids on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_documents_on(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    clean = corpus_pipeline.known_language(spark, docs, small_dir)
    assert clean.columns == columns and clean.count() >= 0.97 * docs.count()
    assert corpus_pipeline.run(spark, small_dir).columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]


def test_one_of_each_with_shared_and_missing_keys(spark, small_dir):
    one, two, three = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abc")
    rows = [(1, one), (1, two), (2, one + " more"), (None, two), (None, three), (None, three), (3, two), (3, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, small_dir).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, one), (1, two), (None, three)]
