"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from bellgap.llm.tables import read_corpus
from bellgap.sources.locations import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sha256,
    with_clashing_columns,
)


def test_each_stage_applies_its_transformation(spark, sample_dir):
    dfs = [read_corpus(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], sample_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    raw, filtered, deduplicated, sanitized, mixed, encoded = (
        df.collect() for df in dfs
    )

    quality = dict(
        read_corpus(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    before, after = (
        Counter(quality.get(row.doc_id) for row in rows) for rows in (raw, filtered)
    )
    assert after[1] >= 0.99 * before[1] and after[0] <= 0.1 * before[0]

    assert set(deduplicated) < set(filtered) < set(raw)
    assert len({row.text for row in deduplicated}) == len(deduplicated)

    assert len(sanitized) == len(deduplicated) and any(
        "@" in row.text for row in deduplicated
    )
    assert not any(re.search(r"\w@\w", row.text) for row in sanitized)
    assert {row for row in deduplicated if not re.search("[0-9@]", row.text)} <= set(
        sanitized
    )
    assert all(row.n_chars == len(row.text) for row in sanitized)

    assert set(mixed) < set(sanitized) and max(Counter(mixed).values()) == 2
    words_in, words_out = (
        sum(len(row.text.split()) for row in rows) for rows in (sanitized, mixed)
    )
    assert words_out == pytest.approx(1.5 * words_in, rel=0.02)

    decoded = sorted((row.doc_id, row.decoded_sha256) for row in encoded)
    assert decoded == sorted((row.doc_id, sha256(row.text)) for row in mixed)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, texts):
    docs = make_documents(spark, texts).withColumn(
        "source", when(col("doc_id") > 4, "web")
    )
    with_clashing_columns(docs.union(docs)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    expected_ids = [0, 3, 4, 5, 7, 8, 9] if texts else []
    assert dict(encoded.collect()) == {
        doc_id: sha256(texts[doc_id] or "") for doc_id in expected_ids
    }
