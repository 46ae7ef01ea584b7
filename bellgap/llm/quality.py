"""A fastText-style quality classifier based on learned subword embeddings.

Each word and each of its character n-grams is hashed to an embedding. A text's embeddings are
mean-pooled, and a softmax layer produces class probabilities; see Joulin et al., "Bag of Tricks
for Efficient Text Classification" (2017). Stochastic gradient descent runs in parallel on shards
of the labelled texts, and the shard models are averaged after each round.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bellgap.llm.expressions import to_valid_text
from bellgap.llm.kernels import apply_kernel, broadcast_model
from bellgap.llm.ngrams import TextBlock, blocks, buckets
from bellgap.llm.training import TrainingSet, read_vector
from bellgap.sources.locations import release_materialized

NGRAM_LENGTHS = (2, 3, 4)
BUCKET_BITS = 18
EMBEDDING_DIM = 8
NUM_CLASSES = 2

# Number of preceding words to check when detecting a repeated word.
_REPETITION_WINDOW = 3
_REPETITION_HASH = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, with each bucket's embedding already multiplied by the weights.

    Both layers are linear, so the logits of a text are the mean of the logits of its features.
    """

    feature_logits: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        logit_sums = np.zeros((NUM_CLASSES, len(texts)))
        counts = np.zeros(len(texts))
        for block in blocks(texts):
            for text_indices, features in _extract_features(block):
                unique_indices, run_starts, run_lengths = _run_length_encode(
                    text_indices
                )
                counts[unique_indices] += run_lengths
                logit_sums[:, unique_indices] += np.add.reduceat(
                    self.feature_logits.take(features, axis=1),
                    run_starts,
                    axis=1,
                    dtype=np.float64,
                )
        return _softmax((logit_sums / np.maximum(counts, 1)).T + self.bias)[:, 1]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_documents: int = 16_000,
    shard_documents: int = 4_000,
    rounds: int = 2,
    steps: int = 8_000,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train on the texts in `docs` and the binary `label` column of `labels`, joined on `doc_id`.

    Args:
        max_documents: Maximum number of labelled documents to train on. Texts are not truncated.
        shard_documents: Number of documents per task.
        rounds: Number of training rounds. Shard models are averaged after each round.
        steps: Number of gradient steps per shard per round, each on a single text.
        learning_rate: Initial learning rate, which decays linearly to zero.

    Null labels are ignored. If there are no labels, the model scores every text 0.5.
    """
    examples = TrainingSet.choose(docs, labels, label, max_documents, shard_documents)
    fitted = None
    for round_index, rates in enumerate(
        np.split(np.linspace(learning_rate, 0, rounds * steps), rounds)
    ):
        fitted = examples.mean_fit(partial(_run_sgd, rates, seed + round_index), fitted)
    parameters = read_vector(fitted)
    release_materialized(examples.table, fitted)
    embeddings, weights, bias = _unpack_parameters(
        _init_parameters(seed) if parameters is None else parameters
    )
    return QualityModel(weights.T @ embeddings.T, bias.copy())


def with_quality(
    docs: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add the probability that the full `text` is high quality.

    The score depends only on the text, so identical texts get identical scores. A null or blank
    text has no features and is scored from the bias alone. Long texts are processed in blocks. All
    rows are preserved, and empty input produces empty output. Other columns pass through; an
    existing `output` column is overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model_broadcast.value.scores(texts.to_pylist()))

    return docs.withColumn(output, apply_kernel(score_batch, to_valid_text(), "double"))


def _extract_features(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of words and n-grams.

    Mean pooling cannot capture repetition, so each repeated word also emits a repetition feature.
    """
    text_indices, words = block.words()
    is_repeat = np.zeros(len(words), bool)
    for lag in range(1, _REPETITION_WINDOW + 1):
        is_repeat[lag:] |= (words[lag:] == words[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
    repeats = text_indices[is_repeat], np.full(
        is_repeat.sum(), _REPETITION_HASH, np.uint64
    )
    for indices, hashes in [
        (text_indices, words),
        repeats,
        *block.ngrams(NGRAM_LENGTHS),
    ]:
        yield indices, buckets(hashes, BUCKET_BITS)


def _feature_frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    features = np.concatenate(
        [
            bucket_ids
            for block in blocks([text])
            for _, bucket_ids in _extract_features(block)
        ]
    )
    unique_buckets, _, counts = _run_length_encode(np.sort(features.astype(np.int32)))
    return unique_buckets, (counts / max(len(features), 1)).astype(np.float32)


def _unpack_parameters(
    parameters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a flat parameter vector into views of the embeddings, softmax weights and bias."""
    embeddings, weights, bias = np.split(
        parameters, [EMBEDDING_DIM << BUCKET_BITS, -NUM_CLASSES]
    )
    return (
        embeddings.reshape(-1, EMBEDDING_DIM),
        weights.reshape(EMBEDDING_DIM, NUM_CLASSES),
        bias,
    )


def _init_parameters(seed: int) -> np.ndarray:
    """Initialize random weights and zero embeddings, so unseen features contribute no signal."""
    parameters = np.zeros(
        (EMBEDDING_DIM << BUCKET_BITS) + (EMBEDDING_DIM + 1) * NUM_CLASSES, np.float32
    )
    _, weights, _ = _unpack_parameters(parameters)
    weights[:] = np.random.default_rng(seed).normal(
        0, EMBEDDING_DIM**-0.5, weights.shape
    )
    return parameters


def _run_sgd(
    rates: np.ndarray,
    seed: int,
    texts: list[str],
    labels: np.ndarray,
    start: np.ndarray | None,
) -> np.ndarray:
    """Run one SGD step per learning rate in `rates`, on the cross-entropy loss of a random text."""
    parameters = _init_parameters(seed) if start is None else start
    embeddings, weights, bias = _unpack_parameters(parameters)
    examples = [_feature_frequencies(text) for text in texts]
    order = np.random.default_rng(seed).permutation(
        np.arange(max(len(rates), len(texts)))
    )
    for rate, text_index in zip(rates.tolist(), order % len(texts)):
        features, frequencies = examples[text_index]
        vectors = embeddings.take(features, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights + bias)
        error[labels[text_index]] -= 1
        embeddings[features] = vectors - np.outer(frequencies, rate * (weights @ error))
        weights -= np.outer(mean_embedding, rate * error)
        bias -= rate * error
    return parameters


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the value, start index and length of each run. Values must be non-negative."""
    run_starts = np.flatnonzero(np.diff(values, prepend=-1))
    return values[run_starts], run_starts, np.diff(run_starts, append=len(values))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
