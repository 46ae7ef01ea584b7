"""Mix sources to target weights using pivotal dependent rounding.

A source's target implies a fractional copy count for each of its documents. Rounding these
independently would let the source's total drift. The pivotal method (Deville and Tillé, 1998)
pairs documents and randomly shifts their word allocations until one has an integer copy count.
This preserves their sum and each one's expected value. The other carries over to the next pair.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from bellgap.llm.expressions import row_as_struct, to_valid_text, word_count
from bellgap.llm.ordering import with_global_position
from bellgap.operators.skew import salted_join
from bellgap.sources.locations import materialize


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern`, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    weight = lit(list(map(float, pattern)))[
        (col("position") % len(pattern)).cast("int")
    ]
    return with_global_position(sources, asc_nulls_last("source")).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.5,
    max_copies: int = 2,
    fan_in: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Compute the integer number of copies of each document to include in the mix.

    Args:
        docs: Documents with `doc_id`, `source` and `text`. A document's size is its word count.
        weights: Table of `source` and `weight`. Sources without a positive weight get no copies.
        total_share: Size of the mix, as a multiple of the total corpus size.
        max_copies: Caps each target at this multiple of its source size; excess is redistributed.
        fan_in: Number of documents rounded together in one node of the reduction tree.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` (in words).
    A source deviates from its target by at most half the size of one of its documents. The result
    depends only on the seed and the rows, not on their partitioning or order.

    A null source is treated like any other. A text with no words has size 0, and its copy count is
    its source's sampling rate rounded to the nearest integer. Rows with the same `doc_id` and
    `source` (null-safe) count as one document, and their sizes are summed. Ties in size are broken
    by `doc_id`. Long texts are never truncated. Other columns are ignored, and empty input produces
    an empty plan.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    doc_sizes = materialize(
        docs.groupBy("doc_id", "source").agg(
            F.sum(word_count(to_valid_text())).alias("size")
        )
    )
    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source").alias("key")
    sources = (
        doc_sizes.groupBy(join_key)
        .agg(
            F.sum("size").alias("source_size"), ceil(count("*") / fan_in).alias("nodes")
        )
        .join(
            weights.groupBy(join_key).agg(F.max("weight").alias("weight")),
            "key",
            "left",
        )
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    targets = _with_source_targets(materialize(sources), total_share, max_copies)
    leaves = salted_join(
        doc_sizes.select("*", join_key), targets, ["key"], "doc_id"
    ).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        coalesce(try_divide("target", "source_size"), lit(0.0)).alias("copies"),
        "nodes",
        pmod(xxhash64("doc_id", lit(seed)), "nodes").alias("node"),
    )
    copies = col("copies").cast("long")
    return (
        _round_hierarchically(leaves, fan_in, seed)
        .drop("nodes", "node")
        .withColumns({"copies": copies, "taken": copies * col("size")})
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs`, unchanged, by its copy count in the plan from `plan_mix`."""
    join_key = struct("doc_id", "source").alias("key")
    return (
        docs.select(join_key, row_as_struct(docs))
        .join(plan.filter(col("copies") > 0).select(join_key, "copies"), "key")
        .select(inline(array_repeat("row", col("copies").cast("int"))))
    )


def pivotal_round(
    copies: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round all but at most one of `copies`, preserving `copies @ sizes` and expected values."""
    base_copies = np.where(sizes > 0, np.floor(copies), np.rint(copies))
    capacity = sizes.tolist()
    words = ((copies - base_copies) * sizes).tolist()
    pivot = None
    for i, draw in enumerate(draws.tolist()):
        if not 0 < words[i] < capacity[i]:
            continue
        if pivot is None:
            pivot = i
            continue
        total = words[pivot] + words[i]
        gain = min(capacity[pivot], total) - words[pivot]
        loss = min(capacity[i], total) - words[i]
        winner, loser = (pivot, i) if draw * (gain + loss) < loss else (i, pivot)
        words[winner] = min(capacity[winner], total)
        words[loser] = min(capacity[loser], total - words[winner])
        pivot = next((j for j in (winner, loser) if 0 < words[j] < capacity[j]), None)
    return base_copies + np.array(words) / np.maximum(sizes, 1)


def _with_source_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add `target` by water-filling: redistribute capped sources' excess to the rest by weight."""
    cap = max_copies * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight > cap
        remaining = total_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (candidate,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if candidate is None or candidate <= words_per_weight:
            return sources.withColumn("target", least(words_per_weight * weight, cap))
        words_per_weight = candidate


def _round_hierarchically(pending: DataFrame, fan_in: int, seed: int) -> DataFrame:
    """Round within each node, then pass its remaining fractional document to the parent node."""
    seeded = pending.withColumn("seed", xxhash64("doc_id", "nodes", lit(seed)))
    rounded = materialize(
        seeded.groupBy("source", "node").applyInArrow(_round_node, pending.schema)
    )
    is_integer = col("copies") == floor("copies")
    fractional = rounded.filter(~is_integer).withColumns(
        {"node": floor(col("node") / fan_in), "nodes": ceil(col("nodes") / fan_in)}
    )
    if fractional.isEmpty():
        return rounded
    return rounded.filter(is_integer).unionByName(
        _round_hierarchically(fractional, fan_in, seed)
    )


def _round_node(node: pa.Table) -> pa.Table:
    """Round a node's copy counts, largest documents first so the remaining one tends to be small."""
    node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
    draws = np.random.default_rng(abs(node["seed"][0].as_py())).random(len(node))
    copies = pivotal_round(node["copies"].to_numpy(), node["size"].to_numpy(), draws)
    is_root = node["nodes"][0].as_py() == 1
    rounded = pa.array(np.rint(copies) if is_root else copies)
    return node.set_column(node.column_names.index("copies"), "copies", rounded).drop(
        ["seed"]
    )
