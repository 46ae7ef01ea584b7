"""Run NumPy kernels over a column in sub-batches of bounded size."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Target sub-batch size, in bytes of text or list elements. Individual values are never split.
SUB_BATCH_SIZE = 1 << 21

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply a kernel that maps an Arrow array of strings or lists to one result per row."""

    @arrow_udf(return_type)
    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, _split_batch(batch))
        # Workers are reused across tasks and would otherwise hold peak memory during later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return kernel_udf(values)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at twice the sub-batch size, unless the session already sets a limit.

    By default Spark sends up to 64 MB of text, and each task holds several off-heap copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(2 * SUB_BATCH_SIZE))


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a fixed-size model. Each worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(lengths.sum())


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _split_batch(batch: pa.Array) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    )
    value_offsets = offsets(length_fn(batch).fill_null(0).to_numpy())
    start = 0
    while start < len(batch):
        stop = np.searchsorted(value_offsets, value_offsets[start] + SUB_BATCH_SIZE)
        yield batch[start:stop]
        start = stop


class _PickleByValue:
    """Wrap an object so the standard pickler used for broadcasts includes its class definition."""

    def __init__(self, model: Any) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)
