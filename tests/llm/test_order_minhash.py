"""Tests for Order MinHash: parity with a reference implementation and sensitivity to edits."""

import random
import runpy
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from bellgap.llm.order_minhash import signature_similarity, with_order_minhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_documents,
    random_text,
    uses_python_udf,
    with_clashing_columns,
)


def chained_hash(*parts: bytes) -> int:
    """Return the upper 32 bits of a chained XXH64, where each part's hash seeds the next."""
    digest = 42
    for part in parts:
        digest = xxh64_intdigest(part, digest)
    return digest >> 32


def reference_signature(text: str | None, num_slots: int) -> str:
    data = (text or "").encode()
    occurrences = Counter()
    hashes = []
    for offset in range(max(1, len(data) - 11)):
        kmer_hash = base_hash = chained_hash(data[offset : offset + 12])
        if occurrences[base_hash]:
            kmer_hash = chained_hash(
                struct.pack("<Q", base_hash << 32),
                struct.pack("<i", occurrences[base_hash]),
            )
        occurrences[base_hash] += 1
        hashes.append(kmer_hash)
    slot_digests = []
    for slot in range(num_slots):
        slot_origin = (slot << 32) // num_slots + (1 << 31)
        ranked = sorted(
            range(len(hashes)), key=lambda i: (hashes[i] - slot_origin) % (1 << 32)
        )
        in_text_order = [
            struct.pack("<Q", hashes[i] << 32) for i in sorted((ranked * 2)[:2])
        ]
        slot_digests.append(f"{chained_hash(*in_text_order):08x}")
    return "".join(slot_digests)


def compute_similarities(spark, pairs: list[tuple[str, str]], **options) -> list[float]:
    df = spark.createDataFrame(pairs, "one string, other string")
    for column in df.columns:
        df = with_order_minhash(df, column, column, slots=256, **options)
    return [
        row[0]
        for row in df.select(signature_similarity(col("one"), col("other"))).collect()
    ]


def test_signatures_match_reference_on_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(0), 400), "ab" * 40]
    docs = make_documents(spark, texts)
    docs = with_clashing_columns(docs.union(docs))
    fingerprinted = with_order_minhash(docs, slots=12)
    assert fingerprinted.columns == docs.columns and not uses_python_udf(fingerprinted)
    actual = column_by_id(fingerprinted, "fingerprint")
    assert (
        actual[::2] == actual[1::2] == [reference_signature(text, 12) for text in texts]
    )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(1)
    text = random_text(rng, 1000)

    def mutate(num_edits: int) -> str:
        positions = set(rng.sample(range(len(text)), num_edits))
        return "".join("#" if i in positions else char for i, char in enumerate(text))

    variants = [text, mutate(10), mutate(60), mutate(200), random_text(rng, 1000)]
    similarities = compute_similarities(
        spark, [(text, variant) for variant in variants]
    )
    assert similarities[0] == 1 and similarities[-1] == 0
    assert similarities == sorted(set(similarities), reverse=True)


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    rng = random.Random(2)
    passages = [random_text(rng, 300) for _ in range(10)]
    pairs = [
        (" ".join(passages), " ".join(passages[::-1])),
        (passages[0], passages[0] * 3),
    ]
    reordered, repeated = compute_similarities(spark, pairs)
    assert reordered < 0.2 and repeated < 0.2
    assert compute_similarities(spark, pairs, tuple_kmers=1)[0] > 0.95


def test_empty_input_returns_no_signatures(spark):
    assert with_order_minhash(make_documents(spark, [])).collect() == []


def test_cli_saves_signatures(spark, tmp_path, monkeypatch):
    make_documents(spark, ["some text"]).write.parquet(f"{tmp_path}/documents.parquet")
    args = ["document_fingerprints", str(tmp_path), "--save-to", f"{tmp_path}/saved"]
    monkeypatch.setattr("sys.argv", ["bellgap.llm", *args])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("bellgap.llm", run_name="__main__")
    assert spark.read.parquet(args[-1]).collect() == [
        (0, reference_signature("some text", 64))
    ]
