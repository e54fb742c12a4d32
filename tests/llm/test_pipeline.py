"""The whole corpus pipeline on a few documents with odd ones among them, made up for the test."""

import os
import random

import pytest

import corpus_pipeline


def test_pipeline_over_a_small_table(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(120)) + "." for _ in range(40)]
    texts += [None, "", "too short", texts[0], texts[1] + " And one more sentence.", "spam " * 300]
    spark.createDataFrame([(i, text, "en", None if i % 9 == 0 else f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    documents = spark.read.parquet(str(tmp_path / "documents.parquet"))
    docs, ids = documents, set(range(len(texts)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == documents.columns and left <= ids, name
        ids = left
    assert ids and ids <= set(range(40)) | {44}
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in tokens} == ids
