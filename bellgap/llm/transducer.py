"""Compile a byte-level BPE tokenizer into a deterministic transducer that counts tokens.

Three state machines run in sequence: special-token matching, pre-tokenization, and BPE within each
pre-token. The product automaton reads one code point at a time, and each transition emits the
number of tokens it finalizes. The state space is finite but very large, so transitions are
compiled lazily on first use and cached in a lookup table.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, groupby, permutations
from pathlib import Path

import numpy as np
from regex import Pattern

from bellgap.llm.characters import compile_split_pattern
from bellgap.llm.hash_table import MISSING, HashTable

# Sentinel one past the last Unicode code point. It resets any state to the start state.
END_OF_TEXT = 0x110000
START_STATE = 0

# Transition table keys pack (state, symbol); values pack (next state, emitted token count).
_SYMBOL_BITS = 21
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1

# Byte-level pre-tokenization: contractions are separate pre-tokens; character classes form runs.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CHAR_CLASS_PATTERN = r"(?P<letter>\p{L})|(?P<number>\p{N})|(?P<space>\s)|(?P<other>.)|"

# The empty string is passed between stages to mark the end of a text or pre-token.
_PIECE_BOUNDARY = ""
_NO_RUN = (None, "")
_EMPTY_PIECE = ((), b"", 0)
_LEFT, _RIGHT = 0, 1


class BpeStateMachine:
    """Counts the BPE tokens in a pre-token byte by byte, without applying merges.

    A token sequence is the BPE encoding of its bytes if and only if no merge crosses the boundary
    between adjacent tokens (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). A state
    tracks every way the bytes read so far can begin such a sequence. It holds the partial tokens,
    each with a bitmask of its possible completions and the preceding token count, plus the last
    token and total count if the pre-token ends here. Each step emits the minimum of these counts.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._parts: dict[bytes, tuple] = {bytes([byte]): () for byte in range(256)}
        self._ranks: dict[tuple[bytes, bytes], int] = {}
        vocab = set(self._parts)
        for rank, pair in enumerate(merges):
            if not vocab.issuperset(pair):
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            vocab.add(token := b"".join(pair))
            if all(part in self._parts for part in pair) and not self._is_crossed(
                *pair
            ):
                self._parts[token], self._ranks[pair] = pair, rank
        self._spans = self._number_tokens()
        self._crossings = self._find_crossings()

    def step(self, state: tuple, byte: bytes) -> tuple[tuple, int]:
        """Consume one byte and return the next state and the number of tokens emitted."""
        partials, last_token, total = state
        candidates = []
        for prefix, mask, n_before in partials:
            if span := self._spans.get(prefix + byte):
                mask = (mask >> (span.start - self._spans[prefix].start)) & (
                    (1 << len(span)) - 1
                )
                candidates.append((prefix + byte, mask, n_before))
        candidates.append((byte, self._followers(last_token, byte), total))
        partials = []
        for prefix, mask, n_before in candidates:
            if mask & 1 and prefix in self._parts:
                last_token, total, mask = prefix, n_before + 1, mask - 1
            if mask:
                partials.append((prefix, mask, n_before))
        emitted = min([total, *(n_before for _, _, n_before in partials)])
        remaining = tuple(
            (prefix, mask, n_before - emitted) for prefix, mask, n_before in partials
        )
        return (remaining, last_token, total - emitted), emitted

    def _edge(self, token: bytes, side: int) -> Iterator[tuple[bytes, float]]:
        """Yield each token along one side of the merge tree, with the rank that consumes it."""
        yield token, math.inf
        while parts := self._parts.get(token):
            token = parts[side]
            yield token, self._ranks[parts]

    def _is_crossed(self, left: bytes, right: bytes) -> bool:
        """Return whether a merge crosses the token boundary. Rank ties go to the leftmost merge."""
        return any(
            (rank := self._ranks.get((suffix, prefix), math.inf)) < left_rank
            and rank <= right_rank
            for suffix, left_rank in self._edge(left, _RIGHT)
            for prefix, right_rank in self._edge(right, _LEFT)
        )

    def _number_tokens(self) -> dict[bytes, range]:
        """Map each prefix to its index range among the sorted tokens with the same first byte."""
        spans = {}
        for _, tokens in groupby(sorted(self._parts), key=lambda token: token[0]):
            for index, token in enumerate(tokens):
                for prefix in (token[:end] for end in range(1, len(token) + 1)):
                    spans[prefix] = range(spans.get(prefix, [index])[0], index + 1)
        return spans

    def _find_crossings(self) -> dict[tuple[bytes, bytes], list[tuple[int, int]]]:
        """Map (left token, next byte) to each merge's rank and a bitmask of tokens it rules out."""
        crossings, prefix_masks = defaultdict(list), {}

        def token_bit(token: bytes) -> int:
            return 1 << self._spans[token].start

        for (left, right), rank in reversed(self._ranks.items()):
            merged_mask = prefix_masks.pop(left + right, 0) | token_bit(left + right)
            prefix_masks[left] = prefix_masks.get(left, 0) | merged_mask
            crossings[left, right[:1]].append(
                (rank, prefix_masks.get(right, 0) | token_bit(right))
            )
        return dict(crossings)

    def _followers(self, token: bytes, byte: bytes) -> int:
        """Return a bitmask of the tokens that start with `byte` and can follow `token`."""
        mask = (1 << len(self._spans[byte])) - 1
        for suffix, end_rank in self._edge(token, _RIGHT):
            for rank, excluded_mask in self._crossings.get((suffix, byte), ()):
                if rank < end_rank:
                    mask &= ~excluded_mask
        return mask


class CountingTransducer:
    """Product automaton of the three stages, with integer state IDs and a transition table."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[str] = ()
    ) -> None:
        if any(inner in outer for inner, outer in permutations(special_tokens, 2)):
            raise ValueError("one special string contains another")
        self._merges = BpeStateMachine(merges)
        self._specials = tuple(special_tokens)
        self._classes = compile_split_pattern(_CHAR_CLASS_PATTERN)
        self._states = [("", _NO_RUN, _EMPTY_PIECE)]
        self.forget_all_but(START_STATE)

    @classmethod
    def from_file(cls, path: str | Path) -> CountingTransducer:
        """Compile a byte-level BPE tokenizer from the JSON format of the `tokenizers` library."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        added_tokens = tokenizer["added_tokens"]
        unsupported = [
            model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
            tokenizer["normalizer"] or pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex") is False,
            *map(model.get, ["dropout", "ignore_merges", "end_of_word_suffix"]),
            *(
                token[flag]
                for token in added_tokens
                for flag in ["lstrip", "rstrip", "single_word"]
            ),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = _unicode_to_bytes()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            tuple(bytes(map(byte_decoder.get, part)) for part in pair) for pair in pairs
        ]
        return cls(merges, [token["content"] for token in added_tokens])

    def __len__(self) -> int:
        """Return the number of transitions compiled so far."""
        return len(self._table)

    def forget_all_but(self, state_id: int) -> int:
        """Clear the transition cache and return the new ID of the given state."""
        start = self._states[START_STATE]
        retained = self._states[state_id]
        self._states, self._numbers, self._table = (
            [start],
            {start: START_STATE},
            HashTable(),
        )
        return self._number(retained)

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of `symbols` from its own state; return final states and token counts."""
        states, counts = states << _SYMBOL_BITS, np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            keys = states | column
            transitions = self._table.get(keys)
            if len(misses := np.flatnonzero(transitions == MISSING)):
                new_keys, inverse = np.unique(keys[misses], return_inverse=True)
                compiled = np.array([self._compile(key) for key in new_keys.tolist()])
                self._table.put(new_keys, compiled)
                transitions[misses] = compiled[inverse]
            states = transitions & ~_SYMBOL_MASK
            counts += transitions & _SYMBOL_MASK
        return states >> _SYMBOL_BITS, counts

    def _compile(self, key: int) -> int:
        buffer, split_state, bpe_state = self._states[key >> _SYMBOL_BITS]
        buffer, flushed, emitted = self._match_specials(buffer, key & _SYMBOL_MASK)
        split_state, chars = _pretokenize(split_state, flushed, self._classes)
        for char in chars:
            if char == _PIECE_BOUNDARY:
                bpe_state, emitted = _EMPTY_PIECE, emitted + bpe_state[-1]
            for byte in char.encode():
                bpe_state, finalized = self._merges.step(bpe_state, bytes([byte]))
                emitted += finalized
        return self._number((buffer, split_state, bpe_state)) << _SYMBOL_BITS | emitted

    def _match_specials(self, buffer: str, symbol: int) -> tuple[str, list[str], int]:
        """Buffer special-token prefixes. A full match is one token and ends the preceding text."""
        if symbol == END_OF_TEXT:
            return "", [*buffer, _PIECE_BOUNDARY], 0
        buffer, flushed = buffer + chr(symbol), []
        while buffer and not any(
            special.startswith(buffer) for special in self._specials
        ):
            buffer, flushed = buffer[1:], [*flushed, buffer[0]]
        return (
            ("", [*flushed, _PIECE_BOUNDARY], 1)
            if buffer in self._specials
            else (buffer, flushed, 0)
        )

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id


def _pretokenize(
    state: tuple, chars: list[str], class_pattern: Pattern
) -> tuple[tuple, list[str]]:
    """Return the next state and the characters with pre-token boundaries inserted.

    The state is the character class of the current run and a buffer. The buffer holds either
    whitespace, whose pre-token depends on the next character, or a contraction prefix.
    """
    (run_class, buffer), stack, output = state, chars[::-1], []
    while stack:
        char = stack.pop()
        char_class = class_pattern.match(char).lastgroup
        if run_class == "space":
            if char_class == "space":
                output, buffer = [*output, buffer], char
            elif char == _PIECE_BOUNDARY:
                output, (run_class, buffer) = [
                    *output,
                    buffer,
                    _PIECE_BOUNDARY,
                ], _NO_RUN
            elif buffer == " ":
                output, run_class, buffer = (
                    [*output, _PIECE_BOUNDARY, buffer, char],
                    char_class,
                    "",
                )
            else:
                stack.append(char)
                output, (run_class, buffer) = [
                    *output,
                    _PIECE_BOUNDARY,
                    buffer,
                ], _NO_RUN
        elif buffer:
            if buffer + char in _CONTRACTIONS:
                output, (run_class, buffer) = [*output, *buffer, char], _NO_RUN
            elif char != _PIECE_BOUNDARY and any(
                suffix.startswith(buffer + char) for suffix in _CONTRACTIONS
            ):
                buffer += char
            else:
                stack += [char, *buffer[1:]]
                output, buffer = [*output, buffer[0]], ""
        elif char_class == run_class:
            output.append(char)
        elif char_class == "space" or char == "'":
            output, run_class, buffer = [*output, _PIECE_BOUNDARY], char_class, char
        else:
            output = [*output, _PIECE_BOUNDARY, char]
            run_class = char_class
    return (run_class, buffer), output


def _unicode_to_bytes() -> dict[str, int]:
    """Build the byte decoder. Printable bytes are stored as themselves, others from U+0100 up."""
    extra_code_points = count(256)
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return {
        chr(byte if byte in printable else next(extra_code_points)): byte
        for byte in range(256)
    }
