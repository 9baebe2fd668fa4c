"""Build the suffix array of a shard using the two-stage sort of Itoh and Tanaka (1999)."""

from collections import defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leasecast.llm.batches import lengths_to_offsets, starts_run

_COMPARE_BATCH_SIZE = 1 << 15


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than the next suffix) are sorted by comparison. Each L-type
    suffix sorts after its next suffix, so one scan over the first-byte buckets induces their order.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    is_s_type = _s_type_mask(data)
    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(_prefix_view(data, depth)[s_suffixes].view(f"S{depth}").ravel())
    ]
    bucket_offsets = lengths_to_offsets(np.bincount(data[s_suffixes], minlength=256))

    # Seed with the last suffix, which is induced by the empty suffix (the smallest of all).
    induced = defaultdict(list, {int(data[-1]): [np.array([len(data) - 1])]})
    sorted_chunks = []

    def emit_and_induce(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        run_offsets = [
            *np.flatnonzero(starts_run(data[predecessors])).tolist(),
            len(predecessors),
        ]
        for start, end in zip(run_offsets, run_offsets[1:]):
            induced[int(data[predecessors[start]])].append(predecessors[start:end])

    for byte in np.flatnonzero(np.bincount(data)).tolist():
        # Induced suffixes come first in their bucket. Loop because a run of the same byte induces
        # more suffixes into the bucket being scanned.
        while byte in induced:
            emit_and_induce(np.concatenate(induced.pop(byte)))
        emit_and_induce(s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]])
    return np.concatenate(sorted_chunks)


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    prefixes = _prefix_view(data, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    for batch_start in range(1, len(suffixes), _COMPARE_BATCH_SIZE):
        starts = suffixes[batch_start - 1 : batch_start + _COMPARE_BATCH_SIZE]
        rows = prefixes[starts]
        mismatches = rows[1:] != rows[:-1]
        lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
        min_suffix_lengths = len(data) - np.maximum(starts[1:], starts[:-1])
        lcp[batch_start : batch_start + len(lengths)] = np.minimum(
            lengths, min_suffix_lengths
        )
    return lcp


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view whose rows are the first ``depth`` bytes of each suffix, zero-padded."""
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, whose first byte is less than the next distinct one."""
    run_starts = np.flatnonzero(starts_run(data))
    is_s_type_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(data)))
