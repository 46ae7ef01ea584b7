"""Tests for the quality and toxicity classifiers on held-out and synthetic documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bellgap.llm import jobs
from bellgap.llm.quality import train_quality_model, with_quality
from bellgap.llm.tables import read_corpus
from bellgap.llm.toxicity import train_toxicity_model, with_toxicity
from bellgap.llm.training import TrainingSet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    "train, score",
    [(train_quality_model, with_quality), (train_toxicity_model, with_toxicity)],
    ids=["quality", "toxicity"],
)


@pytest.mark.parametrize(
    "job, label, rare_class, folds, fold, least_recall",
    [
        (jobs.quality_scores, "quality", 0, 5, 0, 0.95),
        (jobs.toxicity_scores, "toxic", 1, 3, 1, 0.8),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_precision_and_recall(
    spark, large_dir, job, label, rare_class, folds, fold, least_recall
):
    rows = (
        job(spark, large_dir)
        .join(read_corpus(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    held_out = [
        row for row in rows if zlib.crc32(str(row.doc_id).encode()) % folds == fold
    ]
    assert held_out == [row for row in rows if row.held_out]
    predicted_ids = {row.doc_id for row in held_out if row.predicted == rare_class}
    true_ids = {row.doc_id for row in held_out if row[label] == rare_class}
    assert len(predicted_ids & true_ids) >= least_recall * len(true_ids)
    assert len(predicted_ids & true_ids) >= 0.95 * len(predicted_ids)


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path, job
):
    scores = job(spark, sample_dir)
    labels = read_corpus(spark, sample_dir, "labels").join(
        scores.drop("score"), "doc_id"
    )
    flip = col("held_out").cast("int")
    flipped = labels.withColumns(
        {name: F.abs(col(name) - flip) for name in ["quality", "toxic"]}
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(scores.collect())


def test_shard_averaged_models_detect_repetition_and_insults(spark):
    # Nonsense words stand in for real insults.
    rng = random.Random(0)
    insults = ["zzyzx", "qwopt", "vrxik"]

    def make_text(doc_id: int) -> str:
        words = random_text(rng, 60).split()
        if doc_id % 4 == 0:
            words = [word for word in words[:12] for _ in range(5)]
        return " ".join(words + rng.sample(insults, 2 * (doc_id % 5 == 0)))

    docs = make_documents(spark, map(make_text, range(600)))
    rows = [(n, int(n % 4 > 0), int(n % 5 == 0)) for n in range(600)]
    labels = spark.createDataFrame(rows, LABEL_SCHEMA)
    unseen_texts = [make_text(n) for n in range(40)]
    quality_scores = train_quality_model(docs, labels, shard_documents=200).scores(
        unseen_texts
    )
    assert (quality_scores >= 0.3).tolist() == [n % 4 > 0 for n in range(40)]
    model = train_toxicity_model(docs, labels, shard_documents=200)
    assert (model.scores(unseen_texts) >= 0.7).tolist() == [
        n % 5 == 0 for n in range(40)
    ]
    filler = "an be ca " * 30_000
    assert (model.scores([filler, filler + "ZZYZX Qwopt"]) >= 0.7).tolist() == [
        False,
        True,
    ]


@PARAMETRIZE_CLASSIFIERS
def test_edge_case_rows_are_scored(spark, train, score):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    docs = with_clashing_columns(docs.union(docs))
    rows = [(n, n % 2, n % 2) for n in range(12)] + [
        (3, None, None),
        (None, 1, 1),
        (4, 1, 7),
    ]
    model = train(
        docs, with_clashing_columns(spark.createDataFrame(rows, LABEL_SCHEMA))
    )
    scored = score(docs, model)
    scores = np.array(column_by_id(scored, "score"))
    assert scored.columns == docs.columns
    assert ((scores >= 0) & (scores <= 1)).all() and (scores[::2] == scores[1::2]).all()
    assert scores[0] == scores[2] == scores[4] and scores[10] == scores[12]


@PARAMETRIZE_CLASSIFIERS
def test_scores_default_to_one_half_without_labels(spark, train, score):
    model = train(make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert score(make_documents(spark, []), model).count() == 0
    assert model.scores(["any text", ""]).tolist() == [0.5, 0.5]


@PARAMETRIZE_CLASSIFIERS
def test_model_trained_on_single_class_predicts_that_class(spark, train, score):
    docs = make_documents(spark, ["first text", "second text", "unlabelled"])
    model = train(docs, spark.createDataFrame([(0, 0, 0), (1, 0, 0)], LABEL_SCHEMA))
    assert max(column_by_id(score(docs, model), "score")) < 0.1


def test_training_sample_size_is_capped(spark):
    docs = make_documents(spark, map(str, range(100)))
    labels = spark.createDataFrame([(n, 1, 0) for n in range(1000)], LABEL_SCHEMA)
    assert TrainingSet.choose(docs, labels, "quality", 30, 10).table.count() == 30
