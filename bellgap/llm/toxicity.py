"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

An n-gram that occurs n times in a text has the feature value 1 + log n, multiplied by its
toxic-to-clean log-count ratio; see Wang and Manning, "Baselines and Bigrams" (2012). As a result,
discriminative n-grams are regularized less than others. Features are not length-normalized, so a
few insults carry the same weight in a long text as in a short one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, when

from bellgap.llm.expressions import to_valid_text
from bellgap.llm.kernels import apply_kernel, broadcast_model
from bellgap.llm.ngrams import blocks, buckets
from bellgap.llm.training import TrainingSet, read_vector
from bellgap.sources.locations import materialize, release_materialized

NGRAM_LENGTHS = (5, 6, 7, 8, 9, 10)
BUCKET_BITS = 22

# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# Pseudocount for each n-gram, split between the classes in their observed proportions.
_SMOOTHING = 2.0

# Gradient descent with momentum and per-parameter adaptive learning rates.
_ITERATIONS = 300
_MOMENTUM = 0.9
_WEIGHT_LEARNING_RATE = 0.02
_BIAS_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class SparseFeatureMatrix:
    """A COO matrix with one row per text and one column per n-gram. `texts` is the row count."""

    texts: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hash `buckets` of selected n-grams, with their log-count ratios and weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def features(self, texts: Sequence[str]) -> SparseFeatureMatrix:
        """Return the scaled counts of the selected n-grams in each text."""
        is_selected = np.zeros(1 << BUCKET_BITS, bool)
        is_selected[self.buckets] = True
        packed_pairs = [np.zeros(0, np.int64)]
        for text_ids, bucket_ids in _hash_ngrams(texts):
            selected = np.flatnonzero(is_selected.take(bucket_ids))
            packed_pairs.append(
                text_ids[selected] << BUCKET_BITS | bucket_ids[selected]
            )
        pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
        rows, bucket_ids = np.divmod(pairs, 1 << BUCKET_BITS)
        columns = np.searchsorted(self.buckets, bucket_ids)
        return SparseFeatureMatrix(
            len(texts), rows, columns, (1 + np.log(counts)) * self.ratios[columns]
        )

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.predict(self.features(texts))

    def predict(self, features: SparseFeatureMatrix) -> np.ndarray:
        """Return the probability that each row of `features` is toxic."""
        terms = features.values * self.weights[features.columns]
        logits = self.bias + np.bincount(features.rows, terms, features.texts)
        return np.exp(-np.logaddexp(0, -logits))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_documents: int = 32_000,
    shard_documents: int = 8_000,
    max_features: int = 1 << 16,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train on the texts of `docs` to predict the 0/1 column `label` of `labels`.

    Args:
        max_documents: Maximum number of labelled documents to train on. Texts are not truncated.
        shard_documents: Target number of documents per task. Ratios are computed across all
            shards, and the per-shard regression coefficients are averaged.
        max_features: Maximum number of features. The most discriminative n-grams are selected
            first, and those that are not statistically significant are dropped.
        penalty: L2 regularization strength. Half the sum of squared weights is multiplied by this
            and added to each shard's total loss.

    The inputs are joined on `doc_id`, and null labels are ignored. If only one class is present,
    the model predicts that class. With no labels, it scores every text 0.5.
    """
    training_set = TrainingSet.choose(
        docs, labels, label, max_documents, shard_documents
    )
    top_features = (
        _log_count_ratios(training_set, max_features).toArrow().sort_by("bucket")
    )
    ratios = top_features["ratio"].to_numpy()
    model = ToxicityModel(
        top_features["bucket"].to_numpy(), ratios, np.zeros_like(ratios)
    )
    params = read_vector(
        training_set.mean_fit(
            lambda texts, y, _: _fit_logistic_regression(model, penalty, texts, y)
        )
    )
    release_materialized(training_set.table)
    return (
        model
        if params is None
        else replace(model, bias=float(params[0]), weights=params[1:])
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add the probability that the full `text` is toxic. Scoring is case-insensitive.

    The score depends only on the text, so identical texts get identical scores. Null and blank
    texts have no features and are scored from the bias alone. Long texts are processed in blocks.
    All rows are preserved, and empty input gives empty output. Other columns pass through, and an
    existing `output` column is overwritten.
    """
    broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast.value.scores(texts.to_pylist()))

    return docs.withColumn(output, apply_kernel(score_batch, to_valid_text(), "double"))


def _hash_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in blocks(text.lower() for text in texts):
        for text_ids, hashes in block.ngrams(NGRAM_LENGTHS):
            yield text_ids, buckets(hashes, BUCKET_BITS)


def _log_count_ratios(training_set: TrainingSet, max_features: int) -> DataFrame:
    """Return the `bucket` and `ratio` of the most discriminative n-grams, ranked by G statistic."""
    counts = materialize(
        training_set.by_shard(training_set.table)
        .applyInArrow(_count_texts_per_bucket, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean, toxic = col("clean"), col("toxic")
    toxic_fraction = (F.sum(toxic) + 1) / (F.sum(clean + toxic) + 2)
    (base_rate,) = counts.agg(coalesce(toxic_fraction, lit(0.5))).first()
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed / ((clean + toxic) * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in [(toxic, base_rate), (clean, 1 - base_rate)]
    )
    ratio = log(
        (toxic / base_rate + _SMOOTHING) / (clean / (1 - base_rate) + _SMOOTHING)
    )
    return (
        counts.filter(g_statistic >= _SIGNIFICANCE_THRESHOLD)
        .orderBy(g_statistic.desc(), "bucket")
        .limit(max_features)
        .select("bucket", ratio.alias("ratio"))
    )


def _count_texts_per_bucket(shard: pa.Table) -> pa.Table:
    """Count the clean and toxic texts in which each bucket occurs."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for text, label in zip(shard["text"].to_pylist(), shard["label"].to_pylist()):
        # Fancy indexing increments a repeated index only once, so each text counts once per bucket.
        counts[label][
            np.concatenate([bucket_ids for _, bucket_ids in _hash_ngrams([text])])
        ] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    return pa.table(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _fit_logistic_regression(
    model: ToxicityModel, penalty: float, texts: list[str], labels: np.ndarray
) -> np.ndarray:
    """Return the bias and weights that minimize the L2-regularized logistic loss."""
    features = model.features(texts)
    num_features = len(model.buckets)
    learning_rates = np.append(
        _BIAS_LEARNING_RATE, np.full(num_features, _WEIGHT_LEARNING_RATE)
    )
    params, velocity, squared_grad_sum = np.zeros((3, num_features + 1))
    for _ in range(_ITERATIONS):
        model = replace(model, bias=params[0], weights=params[1:])
        errors = model.predict(features) - labels
        weight_grad = np.bincount(
            features.columns, errors[features.rows] * features.values, num_features
        )
        gradient = np.append(errors.sum(), weight_grad + penalty * model.weights)
        squared_grad_sum += gradient**2
        velocity = _MOMENTUM * velocity + gradient / np.sqrt(squared_grad_sum + 1e-12)
        params = params - learning_rates * velocity
    return params
