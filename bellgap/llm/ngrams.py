"""Vectorized feature hashing of words and character n-grams for the two classifiers.

Words are delimited by ASCII whitespace. Each word is padded with a space on both sides before
n-grams are extracted, so prefixes and suffixes become distinct features.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Number of code points hashed per block, small enough to fit in the CPU cache.
BLOCK_CHARS = 1 << 16

_SPACE_CODE_POINT = ord(" ")
_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]")
# Odd 64-bit multipliers: the first combines characters, the second mixes them into the high bits.
_FNV_PRIME = np.uint64(0x100000001B3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TextBlock:
    """Code points of consecutive texts, or a chunk of a long text, each padded with spaces.

    Attributes:
        chars: The code points, with all whitespace normalized to spaces.
        owners: Index of the text that each code point belongs to.
    """

    chars: np.ndarray
    owners: np.ndarray

    def ngrams(self, lengths: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and hashes of all n-grams, for each length of two or more."""
        is_space = self.chars == _SPACE_CODE_POINT
        hashes = self.chars[:-1] * _FNV_PRIME + self.chars[1:]
        within_word = ~(is_space[:-1] & is_space[1:])
        for length in range(2, max(lengths) + 1):
            if length in lengths:
                starts = np.flatnonzero(within_word)
                yield self.owners[starts], hashes[starts]
            hashes = hashes[:-1] * _FNV_PRIME + self.chars[length:]
            within_word = within_word[:-1] & ~is_space[length - 1 : -1]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every word, in order."""
        is_space = self.chars == _SPACE_CODE_POINT
        starts, ends = (
            (np.flatnonzero(is_space[:-1] != is_space[1:]) + 1).reshape(-1, 2).T
        )
        lengths = ends - starts
        offsets = np.cumsum(lengths) - lengths
        positions = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
        powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_MULTIPLIER))
        return self.owners[starts], np.add.reduceat(
            self.chars[~is_space] * powers[positions], offsets
        )


def blocks(texts: Iterable[str]) -> Iterator[TextBlock]:
    """Pack texts into blocks. Long texts are split at word boundaries, so no feature is lost."""
    parts, text_indices, size = [], [], 0
    for text_index, text in enumerate(texts):
        for part in _parts(text):
            parts.append(f" {part} ")
            text_indices.append(text_index)
            size += len(part) + 2
            if size >= BLOCK_CHARS:
                yield _build_block(parts, text_indices)
                parts, text_indices, size = [], [], 0
    if parts:
        yield _build_block(parts, text_indices)


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes uniformly to bucket indices in `[0, 2 ** bits)`."""
    return ((hashes * _HASH_MULTIPLIER) >> np.uint64(64 - bits)).view(np.int64)


def _parts(text: str) -> Iterator[str]:
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + BLOCK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.end()
    yield text[start:]


def _build_block(parts: list[str], text_indices: list[int]) -> TextBlock:
    chars = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    chars[(chars >= 0x09) & (chars <= 0x0D)] = _SPACE_CODE_POINT
    return TextBlock(chars, np.repeat(text_indices, [len(part) for part in parts]))
