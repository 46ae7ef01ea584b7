"""Blocking keys such that any two 64-bit fingerprints within Hamming distance 3 share a key.

The perfect Golay code decodes every 23-bit word to one of 4096 codewords. Each fingerprint is split
into three segments of at most 23 bits. If two segments differ by one bit, exactly one has odd
parity. The odd segment is indexed under the codewords of all its neighbors (at most six codewords),
and the even segment under its own, so segments within distance 1 share a codeword index.

By the pigeonhole principle, three bit errors either leave one segment identical and another within
distance 1, or put one error in each segment. A key is therefore either one exact segment combined
with another's index, or the indices of all three. Keys have at least 33 bits, so unrelated
fingerprints rarely collide.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# Generator polynomial of the (23, 12) Golay code, and the number of index and check bits per word.
_GENERATOR_POLYNOMIAL = 0b110001110101
_INDEX_BITS = 12
_CHECK_BITS = 11
_WORD_BITS = _INDEX_BITS + _CHECK_BITS

# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))

_MAX_NEARBY_CODEWORDS = 6
_PADDING = -1


class GolayKeys:
    """Generates blocking keys from precomputed Golay decoding tables."""

    def __init__(self) -> None:
        bits = [1 << shift for shift in range(_WORD_BITS)]
        errors = np.array(
            [sum(flips) for weight in range(4) for flips in combinations(bits, weight)]
        )
        self._errors = errors[np.argsort(_compute_syndromes(errors))]
        # The code is linear, so a word's nearby codewords can be derived from its error pattern's.
        nearby = self.decode(self._errors[:, None] ^ np.array([0, *bits]))
        self._nearby = np.full((len(errors), _MAX_NEARBY_CODEWORDS), _PADDING)
        for row, indices in zip(self._nearby, map(np.unique, nearby)):
            row[: len(indices)] = indices

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the unique codeword within Hamming distance 3 of each word."""
        return (words ^ self._errors[_compute_syndromes(words)]) >> _CHECK_BITS

    def indices(self, words: np.ndarray) -> np.ndarray:
        """Return the codeword indices assigned to each word, one row per word, padded with -1."""
        deltas = self._nearby[_compute_syndromes(words)]
        deltas[np.bitwise_count(words) % 2 == 0, 1:] = _PADDING
        return np.where(
            deltas == _PADDING, _PADDING, self.decode(words)[:, None] ^ deltas
        )

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a row of about 50 blocking keys per fingerprint. Negative entries are padding."""
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        indices = [self.indices(segment) for segment in segments]
        key_groups = [
            _concat_indices(segments[exact][:, None], indices[fuzzy])
            for exact, fuzzy in permutations(range(len(segments)), 2)
        ]
        key_groups.append(
            _concat_indices(_concat_indices(indices[0], indices[1]), indices[2])
        )
        return np.hstack(
            [keys | tag << (3 * _INDEX_BITS) for tag, keys in enumerate(key_groups)]
        )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome, its remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _concat_indices(prefixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Bit-pack every (prefix, index) pair per row. The result is negative if either is padding."""
    packed = prefixes[:, :, None] << _INDEX_BITS | indices[:, None, :]
    return packed.reshape(len(prefixes), prefixes.shape[1] * indices.shape[1])
