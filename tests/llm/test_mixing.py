"""Tests for source mixing with pivotal rounding."""

import random
from collections import defaultdict

import numpy as np
import pytest

from bellgap.llm.mixing import (
    pivotal_round,
    plan_mix,
    assign_cyclic_weights,
    apply_mix_plan,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns

SCHEMA = "doc_id long, source string, text string"


def plan_weighted_mix(docs, **options):
    return plan_mix(docs, assign_cyclic_weights(docs, [5, 2, 1]), **options)


def test_pivotal_round_preserves_total_and_expected_values():
    rng = np.random.default_rng(0)
    sizes = np.array([90, 40, 40, 7, 3, 1])
    copies = np.array([0.3, 1.5, 0.9, 1.1, 2.0, 0.5])
    trials = np.array(
        [pivotal_round(copies, sizes, rng.random(6)) for _ in range(8000)]
    )
    assert trials @ sizes == pytest.approx(np.full(8000, copies @ sizes))
    assert (trials != np.floor(trials)).sum(axis=1).max() == 1
    assert (trials >= np.floor(copies)).all() and (trials <= np.ceil(copies)).all()
    assert trials.mean(axis=0) == pytest.approx(copies, abs=0.02)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = [None, "é", "b", "B", "a10", "a2", "😀", "～", "b"]
    docs = spark.createDataFrame(
        [(n, source, "") for n, source in enumerate(sources)], SCHEMA
    )
    assert dict(assign_cyclic_weights(docs, [5, 2, 1]).collect()) == {
        "B": 5,
        "a10": 2,
        "a2": 1,
        "b": 5,
        "é": 2,
        "～": 1,
        "😀": 5,
        None: 2,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 450 words, a's share of 281 is capped at 40, then b's 273 at 260, leaving 150 for c.
    rows = [(0, "a", "w " * 20), (1, "b", "w " * 130), (2, "c", "w " * 150)]
    plan = plan_weighted_mix(spark.createDataFrame(rows, SCHEMA)).select(
        "source", "target", "taken"
    )
    assert sorted(plan.collect()) == [("a", 40, 40), ("b", 260, 260), ("c", 150, 150)]


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 3 + ["a", "b", "c", None]
    rows = [(n, rng.choice(sources), "w " * rng.randint(0, 60)) for n in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = sorted(plan_weighted_mix(docs, fan_in=8).collect())
    assert plan == sorted(plan_weighted_mix(docs.repartition(5), fan_in=8).collect())
    assert [row.doc_id for row in plan] == list(range(900))
    assert {row.copies for row in plan} <= {0, 1, 2}
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source, row.target, row.source_size].append(row)
    for (_, target, source_size), source_rows in by_source.items():
        assert sum(row.size for row in source_rows) == source_size
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=30)
    assert sum(key[1] for key in by_source) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )


def test_edge_case_rows_are_planned_and_replicated_with_all_columns(spark):
    rows = [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[4], (None, None, "no id")]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    plan = plan_weighted_mix(docs, total_share=2.0)
    expected_sizes = dict(
        zip([*range(10), None], [0, 0, 0, 1, 4, 4, 4, 4, 60_000, 1, 2])
    )
    assert dict(plan.select("doc_id", "size").collect()) == expected_sizes
    mixed = apply_mix_plan(docs, plan)
    assert mixed.dtypes == docs.dtypes
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, docs.collect() * 2))


def test_source_without_weight_is_excluded(spark):
    docs = spark.createDataFrame([(0, "a", "x y"), (1, "b", "x y")], SCHEMA)
    plan = plan_mix(
        docs, spark.createDataFrame([("a", 1.0)], "source string, weight double")
    )
    assert dict(plan.select("source", "copies").collect()) == {"a": 2, "b": 0}


def test_empty_input_returns_empty_plan(spark):
    assert plan_weighted_mix(spark.createDataFrame([], SCHEMA)).count() == 0
