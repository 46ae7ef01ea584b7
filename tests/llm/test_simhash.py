"""Tests for SimHash clustering and Golay-code keys, checked against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from bellgap.llm import jobs
from bellgap.llm.golay import GolayKeys
from bellgap.llm.simhash import (
    cluster_fingerprints,
    deduplicate_by_simhash,
    cluster_by_simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_documents,
    reference_component_ids,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def reference_components(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return list(reference_component_ids(range(len(fingerprints)), edges).values())


def to_signed_int64(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def test_fingerprints_within_hamming_distance_three_share_a_key():
    golay, rng = GolayKeys(), random.Random(0)
    bits = [1 << position for position in range(64)]
    error_masks = [
        sum(subset) for size in range(4) for subset in combinations(bits, size)
    ]
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        keys = golay.keys(to_signed_int64([fingerprint ^ mask for mask in error_masks]))
        assert np.isin(keys, keys[0][keys[0] >= 0]).any(axis=1).all()


def test_candidate_rate_for_unrelated_pairs_is_below_one_in_a_million():
    keys = GolayKeys().keys(np.random.default_rng(0).integers(-(2**63), 2**63, 20_000))
    _, bucket_sizes = np.unique(keys[keys >= 0], return_counts=True)
    assert bucket_sizes.sum() < 55 * len(keys)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / len(keys) ** 2 < 1e-6


@pytest.mark.parametrize("distance", [1, 3])
def test_dense_and_chained_clusters_match_brute_force(spark, distance):
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(
            1 << position for position in rng.sample(range(64), num_bits)
        )

    centre = rng.getrandbits(64)
    fingerprints = [flip_bits(centre, rng.randint(0, 5)) for _ in range(700)] + [
        rng.getrandbits(64)
    ]
    for _ in range(200):
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.choice([1, 2, 3, 3, 3, 3, 4]))
        )
    rng.shuffle(fingerprints)
    rows = list(enumerate(to_signed_int64(fingerprints).tolist()))
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    clusters = cluster_fingerprints(df, distance, block_rows=16)
    assert column_by_id(clusters, "component_id") == reference_components(
        fingerprints, distance
    )


def test_job_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    fingerprints = [reference_simhash(text) for text in texts]
    expected = zip(
        range(len(texts)),
        map("{:016x}".format, fingerprints),
        reference_components(fingerprints),
    )
    assert sorted(jobs.simhash_duplicates(spark, sample_dir).collect()) == list(
        expected
    )


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    docs = with_clashing_columns(docs.union(docs))
    clusters = cluster_by_simhash(docs)
    fingerprints = [reference_simhash(text) for text in EDGE_CASE_TEXTS]
    assert (
        column_by_id(clusters, "fingerprint")[::2]
        == to_signed_int64(fingerprints).tolist()
    )
    assert column_by_id(clusters, "component_id")[::2] == [0, 0, 0, 3, 4, 5, 5, 7, 8, 9]
    deduplicated = deduplicate_by_simhash(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert column_by_id(deduplicated, "doc_id") == [0, 3, 4, 5, 7, 8, 9]


def test_null_id_inherits_component_id_when_available(spark):
    docs = spark.createDataFrame(
        [(None, "a"), (None, "b"), (7, "b")], "doc_id long, text string"
    )
    actual = cluster_by_simhash(docs).select("doc_id", "component_id").collect()
    assert set(actual) == {(None, None), (None, 7), (7, 7)}


def test_null_id_rows_link_transitively_and_duplicate_ids_do_not_merge_clusters(spark):
    chain = [(5, 0b000000, 5), (None, 0b000111, 5), (9, 0b111111, 5)]
    other_clusters = [(9, -1, 2), (2, -2, 2), (9, 0xFF << 20, 9)]
    rows = [row[:2] for row in chain + other_clusters]
    clusters = cluster_fingerprints(
        spark.createDataFrame(rows, "doc_id long, fingerprint long")
    )
    assert set(clusters.collect()) == {*chain, *other_clusters}


def test_unique_texts_are_retained_with_null_or_duplicate_ids(spark):
    unique = [
        (None, "a", {}),
        (None, "b", {}),
        (1, "c", {}),
        (1, "null", {}),
        (1, None, {}),
    ]
    duplicates = [
        (None, "d", {}),
        (8, "d", {}),
        *((7, "D", {"crawl": n}) for n in range(9)),
    ]
    schema = "doc_id long, text string, tags map<string, int>"
    actual, actual_reordered = (
        deduplicate_by_simhash(spark.createDataFrame(rows, schema))
        .orderBy("doc_id", "text")
        .collect()
        for rows in (unique + duplicates, duplicates[::-1] + unique + unique)
    )
    assert actual == actual_reordered
    assert [row[:2] for row in actual] == [
        (None, "a"),
        (None, "b"),
        (1, None),
        (1, "c"),
        (1, "null"),
        (7, "D"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(make_documents(spark, [])).count() == 0
