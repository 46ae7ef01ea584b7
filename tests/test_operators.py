"""Tests for the skew-handling operators against naive reference implementations."""

import math
import random
import statistics
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from bellgap.operators import co_gaps, neighbours, ranks, set_similarity, skew
from bellgap.operators.asof import asof_join
from bellgap.operators.components import connected_components
from tests.comparison import assert_same_rows
from tests.markets import october


def make_skewed_df(spark, n_rows: int):
    """Build a DataFrame in which the key `hot` holds a third of the rows."""
    return spark.range(n_rows).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 500)) AS key", "id"
    )


def test_salting_spreads_hot_key_and_replicates_only_its_lookup_row(spark):
    lookup_df = spark.createDataFrame([("hot",), ("7",)], ["key"])
    facts_df, replicated_df = skew.with_salt(
        make_skewed_df(spark, 30_000), lookup_df, ["key"], "id"
    )
    assert facts_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 400
    assert dict(replicated_df.groupBy("key").count().collect()) == {"hot": 32, "7": 1}


def test_salted_join_matches_unsalted_join(spark):
    facts_df = make_skewed_df(spark, 3000)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), ("none", 4)], ["key", "n"]
    )
    joined_df = skew.salted_join(facts_df, lookup_df, ["key"], "id")
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key"))


def test_finds_previous_row_across_hot_key_bucket_boundaries(spark):
    rng = random.Random(0)
    rows = [(rng.choice("aaaaaabc"), time, rng.randrange(3)) for time in range(3000)]
    rows.append(("alone", 0, 0))
    sorted_rows = sorted(rows)
    expected = [
        (*row, previous[1:])
        for previous, row in zip(sorted_rows, sorted_rows[1:])
        if previous[0] == row[0] and previous[2] != row[2]
    ]
    df = spark.createDataFrame(
        rows + rows[:1] * 2000, "key string, time int, value int"
    )

    value_changed = col("value") != col("previous.value")
    changes_df = skew.compare_with_previous(
        df, "key", ["time"], floor(col("time") / 9), value_changed
    )
    assert_same_rows(changes_df, expected)


def test_ranks_and_medians_are_exact_with_ties_and_extremes(spark):
    rng = random.Random(0)
    groups = {
        "one": [3.0],
        "even": [-1e300, -0.0, 0.0, 1e-300, 0.004, 1e300],
        "tied": [0.0] * 500 + [round(rng.gauss(0, 2), 2) for _ in range(1001)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, value double")

    ranked_df = ranks.rank_values(df, ["name"], "value")

    assert_same_rows(
        ranked_df,
        [
            (
                name,
                value,
                values.count(value),
                sum(other < value for other in values),
                len(values),
            )
            for name, values in groups.items()
            for value in set(values)
        ],
    )
    assert_same_rows(
        ranked_df.groupBy("name").agg(ranks.median_of_ranked("value")),
        [(name, statistics.median(values)) for name, values in groups.items()],
    )


def test_median_by_date_is_exact_when_middle_values_span_buckets(spark):
    rng = random.Random(0)
    values_by_date = {
        october(size): [rng.gauss(0, 0.02) for _ in range(size)]
        for size in range(1, 30)
    }
    values_by_date[october(30)] = [-1e300, -5.0, 7.0, 1e300]
    values_by_date[october(31)] = [0.0] * 500 + [1.0] * 500
    rows = [
        (day, value)
        for day, values in values_by_date.items()
        for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "trade_date date, value double")

    assert_same_rows(
        ranks.median_by_date(df, "value", positive=col("value") > 0),
        [
            (
                day,
                len(values),
                sum(value > 0 for value in values),
                statistics.median(values),
            )
            for day, values in values_by_date.items()
        ],
    )


def test_asof_join_uses_latest_strictly_earlier_row_even_if_null(spark):
    key_schema = "ticker string, trade_date date"
    history = [("A", october(1), 1), ("A", october(3), None), ("B", october(1), 9)]
    days_df = spark.createDataFrame(
        [("A", october(day)) for day in (1, 3, 20)], key_schema
    )

    joined_df = asof_join(
        days_df, spark.createDataFrame(history, f"{key_schema}, value int")
    )

    assert [row.value for row in joined_df.orderBy("trade_date").collect()] == [
        None,
        1,
        None,
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    star = [(150, leaf) for leaf in range(100, 150)]
    edges = [*zip(chain, chain[1:]), *star, (201, 200), (200, 201)]

    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))

    assert_same_rows(
        components_df, [(node, node // 100 * 100) for node in [*range(151), 200, 201]]
    )


def make_similar_sets(sizes: list[int]) -> dict[str, set[int]]:
    """Generate groups of similar sets by randomly removing and adding members of a base set."""
    rng, sets = random.Random(0), {}
    for group_id, size in enumerate(sizes):
        base_members = rng.sample(range(120), size)
        for variant_id in range(12):
            retained_members = rng.sample(
                base_members, size - rng.randrange(size // 4 + 1)
            )
            sets[f"{group_id}-{variant_id}"] = {
                *retained_members,
                *rng.sample(range(120), rng.randrange(4)),
            }
    return sets


def brute_force_similar_pairs(
    sets: dict[str, set[int]], threshold: Fraction
) -> list[tuple]:
    return [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b in combinations(sorted(sets), 2)
        for intersection_size, union_size in [
            (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        ]
        if Fraction(intersection_size, union_size) >= threshold
    ]


@pytest.mark.parametrize(
    ("threshold", "mask_bits"),
    [(Fraction(7, 10), 8), (Fraction(7, 10), 2), (Fraction(1, 2), 5)],
)
def test_similar_sets_match_brute_force(spark, monkeypatch, threshold, mask_bits):
    monkeypatch.setattr(set_similarity, "_TILE", 4)
    sets = make_similar_sets([1, 10, 14, 20, 45, 110])
    rows = [(name, sorted(members)) for name, members in sets.items()]
    df = spark.createDataFrame(rows, "set_id string, members array<int>")

    pairs_df = set_similarity.find_similar_sets(df, threshold, mask_bits)

    assert_same_rows(pairs_df, brute_force_similar_pairs(sets, threshold))


def test_large_group_of_identical_tickers_is_fully_connected(spark, monkeypatch):
    monkeypatch.setattr(co_gaps, "_SLICE", 7)
    sets = {f"same-{index:02d}": set(range(14)) for index in range(30)}
    sets |= {
        "at-limit": set(range(20)),
        "chained": set(range(26)),
        "apart": set(range(50, 70)),
    }
    undersized_sets = {"short": set(range(9)), "short-too": set(range(9))}
    rows = [
        (name, october(day))
        for name, days in (sets | undersized_sets).items()
        for day in days
    ]
    days_df = spark.createDataFrame(rows, "ticker string, trade_date date")

    assert_same_rows(
        co_gaps.find_similar_ticker_pairs(days_df),
        brute_force_similar_pairs(sets, co_gaps.MIN_SIMILARITY),
    )
    degrees = {name: 30 for name in sets if name.startswith("same")} | {
        "at-limit": 31,
        "chained": 1,
    }
    assert_same_rows(
        co_gaps.cluster_tickers(days_df),
        [(name, "at-limit", 32, n) for name, n in degrees.items()],
    )


@pytest.mark.parametrize("depth_per_level", [2, 12])
def test_nearest_earlier_days_match_brute_force(spark, monkeypatch, depth_per_level):
    monkeypatch.setattr(neighbours, "_DEPTH_PER_LEVEL", depth_per_level)
    monkeypatch.setattr(neighbours, "_VISITORS_PER_GROUP", 60)
    rng = random.Random(0)
    points = [[0.0] * 3] * 200 + [
        [rng.gauss(0, 1) for _ in range(3)] for _ in range(400)
    ]
    days = [
        (f"T{n}", october(rng.randint(3, 9)), point) for n, point in enumerate(points)
    ]
    days += [
        ("FIRST", october(1), [50.0, 0.0, 0.0]),
        ("SECOND", october(2), [0.0, -9.0, 0.0]),
    ]
    expected = []
    for ticker, day, point in days:
        candidates = sorted((math.dist(point, p), d, t) for t, d, p in days if d < day)
        for rank, (distance, match_date, match_ticker) in enumerate(
            candidates[:5], start=1
        ):
            expected.append((ticker, day, rank, match_ticker, match_date, distance))
    df = spark.createDataFrame(
        days, "ticker string, trade_date date, shape array<double>"
    )

    assert_same_rows(
        neighbours.nearest_earlier_days(df, "shape", k=5, cell_points=12), expected
    )
