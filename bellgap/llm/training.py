"""Sample labelled texts and train classifiers by averaging per-shard parameters."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    explode,
    lit,
    pmod,
    xxhash64,
)

from bellgap.llm.expressions import to_valid_text
from bellgap.sources.locations import materialize

FitFunction = Callable[[list[str], np.ndarray, np.ndarray | None], np.ndarray]

_VECTOR_SCHEMA = "block long, values binary"
_BLOCK_VALUES = 1 << 12


def assign_fold(num_folds: int) -> Column:
    """Return the fold index: the CRC-32 of `doc_id` as a string, modulo `num_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


@dataclass(frozen=True)
class TrainingSet:
    """A materialized table of distinct `text` values and their `label`, split into shards."""

    table: DataFrame
    shards: int

    @classmethod
    def choose(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        max_documents: int,
        shard_size: int,
    ) -> TrainingSet:
        """Sample up to `max_documents` labelled documents by a hash of their id.

        Only this bounded sample is broadcast, so unsampled texts are never shuffled. Labels other
        than 0 and 1, including null, are ignored. Multiple labels for the same document or text are
        resolved by majority vote, with ties going to 1.
        """
        majority_label = (avg("label") >= 0.5).cast("int").alias("label")
        sampled_labels = materialize(
            labels.select("doc_id", col(label_col).alias("label"))
            .filter(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(majority_label)
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_documents)
        )
        num_shards = max(1, -(-sampled_labels.count() // shard_size))
        table = materialize(
            docs.select("doc_id", to_valid_text().alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(majority_label)
            .withColumn("shard", pmod(xxhash64("text"), lit(num_shards)).cast("int"))
        )
        return cls(table, num_shards)

    def by_shard(self, df: DataFrame) -> GroupedData:
        """Group rows by `shard`, with one partition each to avoid skew from hash collisions."""
        return df.repartitionById(self.shards, "shard").groupBy("shard")

    def mean_fit(
        self, fit: FitFunction, initial_params: DataFrame | None = None
    ) -> DataFrame:
        """Run `fit(texts, labels, initial_params)` per shard in parallel and average the vectors.

        Vectors are stored as DataFrames of blocks and stay on the executors between rounds. Texts
        and shards are processed in sorted order, so the result does not depend on the data layout.
        """

        def fit_shard(shard: pa.Table, vector: np.ndarray | None) -> pa.Table:
            shard = shard.sort_by("text")
            vector = fit(shard["text"].to_pylist(), shard["label"].to_numpy(), vector)
            return _vector_to_blocks(vector, shard["shard"][0])

        def resume_fit(shard: pa.Table, blocks: pa.Table) -> pa.Table:
            return (
                fit_shard(shard, _blocks_to_vector(blocks))
                if len(shard)
                else blocks[:0]
            )

        shards = self.by_shard(self.table)
        output_schema = f"{_VECTOR_SCHEMA}, shard int"
        if initial_params is None:
            fitted = shards.applyInArrow(
                lambda shard: fit_shard(shard, None), output_schema
            )
        else:
            replicated = initial_params.withColumn(
                "shard", explode(lit(list(range(self.shards))))
            )
            fitted = shards.cogroup(self.by_shard(replicated)).applyInArrow(
                resume_fit, output_schema
            )
        # A vector is only a few megabytes, so coalesce to avoid writing many small files.
        averaged = fitted.groupBy("block").applyInArrow(_average_block, _VECTOR_SCHEMA)
        return materialize(averaged.coalesce(self.shards))


def read_vector(blocks: DataFrame) -> np.ndarray | None:
    """Collect the vector produced by `mean_fit`, or return None if there were no examples."""
    return _blocks_to_vector(blocks.toArrow())


def _vector_to_blocks(vector: np.ndarray, shard_id: pa.Scalar) -> pa.Table:
    parts = np.split(
        vector.astype("<f4"), range(_BLOCK_VALUES, len(vector), _BLOCK_VALUES)
    )
    columns = {
        "block": np.arange(len(parts)),
        "values": [part.tobytes() for part in parts],
    }
    return pa.table({**columns, "shard": pa.repeat(shard_id, len(parts))})


def _blocks_to_vector(blocks: pa.Table, sort_col: str = "block") -> np.ndarray | None:
    parts = [part.as_buffer() for part in blocks.sort_by(sort_col)["values"]]
    return (
        np.concatenate([np.frombuffer(part, "<f4") for part in parts])
        if parts
        else None
    )


def _average_block(of_shards: pa.Table) -> pa.Table:
    mean = (
        _blocks_to_vector(of_shards, "shard").reshape(len(of_shards), -1).mean(axis=0)
    )
    return pa.table({"block": of_shards["block"][:1], "values": [mean.tobytes()]})
