"""Exact token counts from a compiled transducer, without producing the tokens.

Texts are split at arbitrary code points into fixed-length chunks, which are processed in parallel.
Each chunk yields a map from its possible entry states to its exit state and emitted token count.
A parallel prefix scan composes these maps to get the cumulative count before each chunk.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bellgap.llm.expressions import to_valid_text
from bellgap.llm.hash_table import MISSING, HashTable
from bellgap.llm.kernels import apply_kernel, offsets, concat_ranges, broadcast_model
from bellgap.llm.transducer import END_OF_TEXT, START_STATE, CountingTransducer

CHUNK_CHARS = 120
CHUNKS_PER_SCAN = 1 << 15

# Above this limit, a worker evicts its cached transitions and recompiles them on demand.
MAX_TRANSITIONS = 1 << 20

# The state depends mostly on recent input, so a short lookback predicts a chunk's entry state.
_LOOKBACK_CHARS = 12

# A state map entry packs the state into its high bits and the chunk index into its low bits.
_CHUNK_BITS = 24
_CHUNK_MASK = (1 << _CHUNK_BITS) - 1


def with_token_count(
    docs: DataFrame, transducer: CountingTransducer, output: str = "n_tokens"
) -> DataFrame:
    """Add the token count of the full `text`, in one scan and without a shuffle.

    A special token in the text counts as one token, and none are added. Null and empty texts have
    0 tokens, and long texts are scanned in batches. All rows are preserved, including duplicates,
    and empty input gives empty output. Other columns pass through, and an existing `output` column
    is overwritten.
    """
    broadcast = broadcast_model(docs.sparkSession, transducer)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(broadcast.value, texts.to_pylist()))

    return docs.withColumn(output, apply_kernel(count_batch, to_valid_text(), "long"))


def count_tokens(
    transducer: CountingTransducer, texts: Sequence[str], chunk_chars: int = CHUNK_CHARS
) -> np.ndarray:
    """Count the tokens in each text, padding its last chunk with `END_OF_TEXT`."""
    chunk_offsets = offsets(np.array([len(text) // chunk_chars + 1 for text in texts]))
    symbols = np.full(chunk_offsets[-1] * chunk_chars, END_OF_TEXT, np.int32)
    for start, text in zip(chunk_offsets * chunk_chars, texts):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<i4"
        )
    chunks = symbols.reshape(-1, chunk_chars)
    prefix_counts = np.zeros(len(chunks) + 1, np.int64)
    state = START_STATE
    for batch_start in range(0, len(chunks), CHUNKS_PER_SCAN):
        if len(transducer) > MAX_TRANSITIONS:
            state = transducer.forget_all_but(state)
        batch = chunks[batch_start : batch_start + CHUNKS_PER_SCAN]
        entries, successors, emitted = _build_state_maps(transducer, batch, state)
        path, totals = _prefix_scan(successors, emitted, len(batch))
        prefix_counts[batch_start : batch_start + len(totals)] = (
            prefix_counts[batch_start] + totals
        )
        state = int(entries[path[-1]]) >> _CHUNK_BITS
    return np.diff(prefix_counts[chunk_offsets])


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all chunks' state maps as flat arrays of entries, successor indices and token counts.

    Each map starts with only the predicted state and grows until it covers every exit state of the
    previous map, so predictions save work but never affect the result. In repetitive text the same
    missing state recurs, so each round speculatively adds it to twice as many chunks, up to the
    cost of one pass over all chunks.
    """
    predicted, _ = transducer.run(
        np.full(len(chunks), START_STATE), chunks[:, -_LOOKBACK_CHARS:]
    )
    frontier = np.append(initial_state, predicted) << _CHUNK_BITS | np.arange(
        len(chunks) + 1
    )
    entry_index = HashTable()
    rounds = []
    lookahead = 1
    while len(frontier):
        entry_index.put(frontier, len(entry_index) + np.arange(len(frontier)))
        # Entries past the last chunk map to themselves.
        next_entries = frontier.copy()
        emitted = np.zeros(len(frontier), np.int64)
        in_bounds = np.flatnonzero((frontier & _CHUNK_MASK) < len(chunks))
        chunk_ids = frontier[in_bounds] & _CHUNK_MASK
        states, emitted[in_bounds] = transducer.run(
            frontier[in_bounds] >> _CHUNK_BITS, chunks[chunk_ids]
        )
        next_entries[in_bounds] = states << _CHUNK_BITS | (chunk_ids + 1)
        rounds.append((frontier, next_entries, emitted))

        missing = np.unique(next_entries[entry_index.get(next_entries) == MISSING])
        gap_to_end = len(chunks) + 1 - (missing & _CHUNK_MASK)
        gap_to_next = np.diff(missing, append=np.iinfo(np.int64).max)
        lookahead = min(lookahead, 1 + len(chunks) // (1 + len(missing)))
        candidates = concat_ranges(
            missing, np.minimum(lookahead, np.minimum(gap_to_end, gap_to_next))
        )
        frontier = candidates[entry_index.get(candidates) == MISSING]
        lookahead = 2 * lookahead
    entries, next_entries, emitted = map(np.concatenate, zip(*rounds))
    return entries, entry_index.get(next_entries), emitted


def _prefix_scan(
    successors: np.ndarray, emitted: np.ndarray, num_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry index and cumulative token count after 0 to `num_chunks` chunks.

    The scan starts at the first entry. Each round composes every map with its successor, doubling
    the number of known prefixes.
    """
    path = np.zeros(1, np.int64)
    totals = np.zeros(1, np.int64)
    while len(path) <= num_chunks:
        totals = np.append(totals, totals + emitted[path])
        path = np.append(path, successors[path])
        successors, emitted = successors[successors], emitted + emitted[successors]
    return path[: num_chunks + 1], totals[: num_chunks + 1]
