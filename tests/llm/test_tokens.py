"""Tests for token counting and byte-pair encoding against the reference libraries."""

import base64
import random
import sys
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from bellgap.llm import jobs, token_counts
from bellgap.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    with_decoded_bytes,
    with_round_trip,
    with_token_ids,
)
from bellgap.llm.tables import resolve_tokenizer_path
from bellgap.llm.token_counts import count_tokens, with_token_count
from bellgap.llm.transducer import CountingTransducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_documents,
    sha256,
    with_clashing_columns,
)

FRAGMENTS = [
    *"abe rstlvmd'''  \n\t\r\xa0\u3000\x1c\x85!=-.0123é漢😀<|>",
    "<|endoftext|>",
    "<|end",
]
REPETITIVE_TEXTS = [
    "x" + "a" * 30_001,
    "b" + "=" * 20_003,
    "\n" * 5001 + "x",
    "abcdefg" * 3000,
]


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random strings that frequently hit edge cases of the split pattern."""
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(count)
    ]
    return [*texts, "".join(rng.choices("abcdefghij", k=20_000)), *REPETITIVE_TEXTS]


def reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, resolve_tokenizer_path(None, name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_counts(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(None, jobs.TOKENIZER_FILENAME))
    )
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def transducer():
    return CountingTransducer.from_file(
        resolve_tokenizer_path(None, jobs.TOKENIZER_FILENAME)
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(resolve_tokenizer_path(None, jobs.RANKS_FILENAME))


@pytest.mark.parametrize("chunk_chars", [3, 7, 120])
def test_counts_are_independent_of_chunk_boundaries(transducer, chunk_chars):
    texts = generate_fuzz_texts(1500)
    assert count_tokens(
        transducer, texts, chunk_chars
    ).tolist() == reference_token_counts(texts)


def test_counts_are_correct_with_multiple_scans_and_transition_eviction(
    transducer, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 50)
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 100)
    texts = generate_fuzz_texts(100)
    assert count_tokens(transducer, texts, 16).tolist() == reference_token_counts(texts)


def test_higher_priority_merge_blocks_overlapping_merge():
    toy_transducer = CountingTransducer(
        [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c"), (b"a", b"a")]
    )
    assert count_tokens(toy_transducer, ["abc", "ab", "aab", "aaaaa", ""]).tolist() == [
        2,
        1,
        2,
        3,
        0,
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        CountingTransducer.from_file(resolve_tokenizer_path(None, "word_bpe_49k.json"))


@pytest.mark.parametrize("name", [jobs.RANKS_FILENAME, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(name):
    bpe_codec = BytePairCodec.from_file(resolve_tokenizer_path(None, name))
    texts = generate_fuzz_texts(3000)
    ids = bpe_codec.encode(texts)
    assert ids.to_pylist() == reference_encoding(name).encode_ordinary_batch(texts)
    assert bpe_codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_new_unicode_letters_and_numbers_tokenize_like_reference(transducer, codec):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    newly_assigned = [
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    # An apostrophe starts a contraction after a letter or number, but is grouped with other symbols.
    texts = [
        f"a{char}'s 1{char}'ll" for char in [*newly_assigned, *alphanumerics[::50]]
    ]
    assert count_tokens(transducer, texts).tolist() == reference_token_counts(texts)
    reference = reference_encoding(jobs.RANKS_FILENAME)
    assert codec.encode(texts).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_leftmost_pair_merges_first_on_tie():
    toy_codec = BytePairCodec(
        {**{bytes([byte]): byte for byte in range(256)}, b"aa": 256}
    )
    assert toy_codec.encode(["aaa", "b" + "a" * 1001]).to_pylist() == [
        [256, 97],
        [98, *[256] * 500, 97],
    ]


def test_unknown_and_null_ids_decode_to_null(codec):
    ids = pa.array(
        [[0], None, [], [0, 10**6], [-1], [0, None], [1]], pa.list_(pa.int32())
    )
    assert codec.decode(ids[1:]).to_pylist() == [None, b"", None, None, None, b'"']


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_dataframe_transforms_count_encode_and_decode(spark, transducer, codec, texts):
    docs_df = make_documents(spark, texts)
    docs_df = with_clashing_columns(docs_df.union(docs_df))
    texts = [text or "" for text in texts for _ in range(2)]
    counts_df = with_token_count(docs_df, transducer)
    assert counts_df.columns == docs_df.columns
    assert column_by_id(counts_df, "n_tokens") == reference_token_counts(texts)
    expected = reference_encoding(jobs.RANKS_FILENAME).encode_ordinary_batch(texts)
    two_step_df = with_decoded_bytes(with_token_ids(docs_df, codec), codec)
    for result_df in [two_step_df, with_round_trip(docs_df, codec)]:
        assert column_by_id(result_df, "token_ids") == expected
        assert column_by_id(result_df, "decoded") == [text.encode() for text in texts]


def test_jobs_match_reference_on_sample_data(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    counts = [row[1:] for row in sorted(jobs.token_counts(spark, sample_dir).collect())]
    assert counts == [
        (len(text.encode()), n_tokens, n_tokens > 1024)
        for text, n_tokens in zip(texts, reference_token_counts(texts))
    ]
    round_trips = [
        row[1:] for row in sorted(jobs.token_round_trips(spark, sample_dir).collect())
    ]
    assert round_trips == [
        (len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for text, ids in zip(
            texts, reference_encoding(jobs.RANKS_FILENAME).encode_ordinary_batch(texts)
        )
    ]
