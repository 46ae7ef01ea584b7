"""Vectorized byte-level BPE encoding and decoding using padded matrices.

Each batch of texts is pre-tokenized into pieces, which are deduplicated and bucketed by length,
one piece per matrix row. In each iteration, every row merges its leftmost lowest-rank pair and
shifts the remaining tokens left. Finished rows are removed from the matrix.
"""

import base64
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bellgap.llm.characters import compile_split_pattern
from bellgap.llm.expressions import to_valid_text
from bellgap.llm.hash_table import HashTable
from bellgap.llm.kernels import apply_kernel, offsets, broadcast_model

# Pre-tokenization regex for byte-level vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merge cost is quadratic in row length, so longer pieces are merged in overlapping windows.
WINDOW_BYTES = 256
_OVERLAP_BYTES = 64

# Row lengths within a bucket differ by less than this factor.
_BUCKET_GROWTH_FACTOR = 1.4

# Marks padding and unmergeable pairs. Equal to the hash table's `MISSING` cast to uint32.
_SENTINEL = np.uint32(0xFFFFFFFF)


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which each token's id is also its merge rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must have a token for every single byte")
        self._pattern = compile_split_pattern(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.uint32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._lengths = pc.binary_length(self._tokens).to_pylist()
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = HashTable()
        self._pairs.put(_pack_pair_keys(left, right), merged)

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a rank file containing one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as token ids. Special tokens are treated as ordinary text."""
        pieces = pa.array(map(self._pattern.findall, texts), pa.list_(pa.string()))
        dict_encoded = pieces.values.cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        starts = offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(starts, tokens, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode pieces by direct vocabulary lookup, falling back to BPE merges."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > WINDOW_BYTES
        masks = [vocab_ids >= 0, (vocab_ids < 0) & ~is_long, (vocab_ids < 0) & is_long]
        in_vocab, short, long = map(np.flatnonzero, masks)
        ids = [
            pa.ListArray.from_arrays(np.arange(len(in_vocab) + 1), vocab_ids[in_vocab]),
            self._merge(pieces.take(short)),
            pa.array(
                map(self._merge_windows, pieces.take(long).tolist()),
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([in_vocab, short, long]))
        )

    def _merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode pieces by length bucket, overwriting their byte ids with the merged token ids."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = offsets(lengths)
        flat_ids = self._byte_ids[np.frombuffer(b"".join(pieces.tolist()), np.uint8)]
        buckets = (np.log1p(lengths) / np.log(_BUCKET_GROWTH_FACTOR)).astype(int)
        for bucket in np.unique(buckets):
            rows = np.flatnonzero(buckets == bucket)
            columns = np.arange(lengths[rows].max() + 1)
            is_byte = columns < lengths[rows, None]
            positions = (starts[rows, None] + columns)[is_byte]
            matrix = np.full(is_byte.shape, _SENTINEL)
            matrix[is_byte] = flat_ids[positions]
            flat_ids[positions] = self._merge_rows(matrix)[is_byte]
        is_id = flat_ids != _SENTINEL
        return pa.ListArray.from_arrays(
            offsets(is_id)[starts], flat_ids[is_id].view(np.int32)
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge until no mergeable pairs remain. The last column pads both ends of each row."""
        result, active_rows = np.full(ids.shape, _SENTINEL), np.arange(len(ids))
        ranks = self._rank(ids.ravel(), np.roll(ids, -1).ravel()).reshape(ids.shape)
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), merge_pos]
            if (done := merged == _SENTINEL).any():
                result[active_rows[done], : ids.shape[1]] = ids[done]
                remaining = (
                    arr[~done] for arr in (active_rows, ids, ranks, merge_pos, merged)
                )
                active_rows, ids, ranks, merge_pos, merged = remaining
            shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
            ids, ranks = (
                np.where(shift_mask, arr[:, 1:], arr[:, :-1]) for arr in (ids, ranks)
            )
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = merged
            ranks[rows, merge_pos] = self._rank(merged, ids[rows, merge_pos + 1])
            ranks[rows, merge_pos - 1] = self._rank(ids[rows, merge_pos - 1], merged)
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get(_pack_pair_keys(left, right)).astype(np.uint32)

    def _merge_windows(self, piece: bytes) -> list[int]:
        """Encode a long piece exactly by splicing overlapping windows at a common token.

        A token sequence is the correct encoding of its bytes if every adjacent pair is, and
        splicing at a common token creates no new pairs. A window with no common token is
        re-encoded from an earlier offset.
        """
        starts = range(0, len(piece) - _OVERLAP_BYTES, WINDOW_BYTES - _OVERLAP_BYTES)
        windows = list({piece[start : start + WINDOW_BYTES] for start in starts})
        cache = dict(zip(windows, self._merge(pa.array(windows)).tolist()))

        def encode_with_offsets(start: int, end: int) -> list[tuple[int, int]]:
            if (window := piece[start:end]) not in cache:
                (cache[window],) = self._merge(pa.array([window])).tolist()
            lengths = (self._lengths[token] for token in cache[window])
            return list(zip(accumulate(lengths, initial=start), cache[window]))

        tokens = encode_with_offsets(0, WINDOW_BYTES)
        for start in starts[1:]:
            end, lookback = start + WINDOW_BYTES, 2
            while True:
                window = encode_with_offsets(start, end)
                common = set(tokens[bisect_left(tokens, (start,)) :]).intersection(
                    window
                )
                if common or start == 0:
                    break
                start, lookback = (
                    tokens[max(0, len(tokens) - lookback)][0],
                    2 * lookback,
                )
            splice_at = min(common, default=(0,))
            tokens[bisect_left(tokens, splice_at) :] = window[
                bisect_left(window, splice_at) :
            ]
        return [token for _, token in tokens]


def with_token_ids(
    df: DataFrame, codec: BytePairCodec, output_col: str = "token_ids"
) -> DataFrame:
    """Add a column of token ids for `text`, without truncation or a shuffle.

    Null and empty texts produce an empty array. Rank ties are broken by merging the leftmost pair.
    All rows are preserved, including duplicates, and empty input gives empty output. Other columns
    pass through, except that an existing `output_col` is overwritten.
    """
    codec_bc = broadcast_model(df.sparkSession, codec)

    def encode(texts: pa.Array) -> pa.Array:
        return codec_bc.value.encode(texts.to_pylist())

    return df.withColumn(
        output_col, apply_kernel(encode, to_valid_text(), "array<int>")
    )


def with_decoded_bytes(
    df: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of bytes decoded from `ids_col`. A null list or unknown id produces null."""
    codec_bc = broadcast_model(df.sparkSession, codec)
    decoded = apply_kernel(
        lambda ids: codec_bc.value.decode(ids), col(ids_col), "binary"
    )
    return df.withColumn(output_col, decoded)


def with_round_trip(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids` and their `decoded` bytes using a single Python UDF."""
    codec_bc = broadcast_model(df.sparkSession, codec)
    output_cols = ["token_ids", "decoded"]

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec_bc.value.encode(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [ids, codec_bc.value.decode(ids)], output_cols
        )

    result = apply_kernel(
        round_trip, to_valid_text(), "token_ids array<int>, decoded binary"
    )
    return df.withColumns({name: result[name] for name in output_cols})


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into a non-negative 64-bit key. Valid token ids fit in 31 bits."""
    return left.astype(np.int64) << 31 | right
