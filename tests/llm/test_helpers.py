"""Tests for the utilities shared by the corpus operators."""

import operator
from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql.functions import col, collect_list, desc, greatest, lit

from bellgap.llm import ngrams
from bellgap.llm.expressions import prefix_scan, to_valid_text
from bellgap.llm.hash_table import MISSING, HashTable
from bellgap.llm.ordering import with_global_position
from bellgap.llm.tiles import replicate_into_tiles


def test_hash_table_returns_values_only_for_inserted_keys():
    keys = np.random.default_rng(0).choice(10**6, 30_000, replace=False)
    table = HashTable()
    for batch in np.array_split(keys[:20_000], 40):
        table.put(batch, batch * 3)
    assert len(table) == 20_000
    assert table.get(keys).tolist() == [*(keys[:20_000] * 3), *[MISSING] * 10_000]


def test_ngram_counts_match_padded_words_regardless_of_block_size(monkeypatch):
    texts = ["a bb\tccc\n dddd é漢😀 bb " * 9, "", "ccc", "x" * 50]
    expected = Counter(
        (text_index, padded[start : start + length])
        for text_index, text in enumerate(texts)
        for padded in (f" {word} " for word in text.split())
        for length in (2, 4, 5)
        for start in range(len(padded) - length + 1)
    )
    actual = []
    for block_chars in (16, 1 << 16):
        monkeypatch.setattr(ngrams, "BLOCK_CHARS", block_chars)
        batches = (
            zip(*arrays)
            for block in ngrams.blocks(texts)
            for arrays in block.ngrams((2, 4, 5))
        )
        actual.append(Counter(pair for batch in batches for pair in batch))
    assert actual[0] == actual[1]
    assert sorted(actual[0].values()) == sorted(expected.values())


def test_prefix_scan_computes_running_totals_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + size)) for size in range(35)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    totals = [
        row[0] for row in df.select(prefix_scan(col("values"), operator.add)).collect()
    ]
    assert totals == [list(accumulate(values)) for values in arrays]


def test_malformed_bytes_become_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert df.select(to_valid_text()).first()[0] == "a\ufffdb"


def test_global_positions_are_contiguous_across_partitions(spark):
    indexed = with_global_position(spark.range(500), desc("id"))
    assert sorted(indexed.select("id", "position").collect()) == [
        (n, 499 - n) for n in range(500)
    ]


def test_tiles_of_skewed_group_are_bounded_and_cover_all_pairs(spark):
    df = spark.range(600).withColumn("group", greatest("id", lit(199)))
    tiles = replicate_into_tiles(df, ["group"], "id", 10, 20).groupBy(
        "group", "low_block", "high_block"
    )
    members = [row[-1] for row in tiles.agg(collect_list("id")).collect()]
    assert max(map(len, members)) < 70
    pairs = {
        (left, right)
        for tile in members
        for left in tile
        for right in tile
        if left < right
    }
    assert pairs == {(left, right) for right in range(200) for left in range(right)}
