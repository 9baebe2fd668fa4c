"""Build frequency-ordered shingle sets for a batch of texts and check the overlap of set pairs."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leasecast.llm.batches import (
    hash_pairs,
    hash_strings,
    lengths_to_offsets,
    split_words,
    starts_run,
)
from leasecast.llm.corpus_counts import CountLookup
from leasecast.llm.joins import DOCUMENT_KEY_COLUMNS

PROFILE_SCHEMA = "rank bigint, variant bigint, size bigint, set_id binary, prefix array<bigint>, tokens binary"

SUFFIX_FILTER_DEPTH = 2


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.ids]
    n_starts = max(len(hashes) - shingle_words + 1, 0)
    shingles = reduce(
        hash_pairs, (hashes[i : i + n_starts] for i in range(shingle_words))
    )

    def distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_words:
            return (
                reduce(hash_pairs, hashes[start:end, None])
                if end > start
                else hashes[:0]
            )
        sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
        return sorted_shingles[starts_run(sorted_shingles)]

    offsets = words.offsets.tolist()
    return [distinct_shingles(start, end) for start, end in zip(offsets, offsets[1:])]


def build_profiles(
    docs: pa.RecordBatch,
    lookup_counts: CountLookup,
    shingle_words: int,
    min_percent: int,
) -> pa.RecordBatch:
    """Return each document's set size and, if it could match another, its similarity join columns.

    A token packs a shingle's frequency class above 56 bits of its hash, so rare shingles sort
    first. Shingles unique to one document are dropped because they would sort first and never
    match. ``prefix`` holds the prefix filter tokens: a matching document must share at least one.
    """
    sets = shingle_sets(docs["text"], shingle_words)
    sizes = [len(shingles) for shingles in sets]
    counts_per_doc = np.split(
        lookup_counts(np.concatenate(sets)), lengths_to_offsets(sizes)[1:-1]
    )
    set_ids, prefixes, packed_tokens = ([None] * len(sets) for _ in range(3))
    for row_idx, (shingles, counts) in enumerate(zip(sets, counts_per_doc)):
        is_shared = counts > 1
        min_overlap = max(1, -(-min_percent * len(shingles) // 100))
        if np.count_nonzero(is_shared) >= min_overlap:
            freq_classes = np.minimum(4 * np.log2(counts[is_shared]), 127).astype(
                np.int64
            )
            tokens = np.sort(
                freq_classes << 56
                | (shingles[is_shared] >> np.uint64(8)).view(np.int64)
            )
            set_ids[row_idx] = xxhash.xxh3_128_digest(shingles.tobytes())
            prefixes[row_idx] = tokens[: len(tokens) - min_overlap + 1]
            packed_tokens[row_idx] = tokens.tobytes()
    return pa.record_batch(
        {
            **{name: docs[name] for name in DOCUMENT_KEY_COLUMNS},
            "size": pa.array(sizes, pa.int64()),
            "set_id": pa.array(set_ids, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "tokens": pa.array(packed_tokens, pa.binary()),
        }
    )


def has_min_overlap(first: pa.Array, second: pa.Array, needed: pa.Array) -> pa.Array:
    """Return whether each pair of packed token sets shares at least ``needed`` tokens."""

    def check_pair(left: np.ndarray, right: np.ndarray, min_overlap: int) -> bool:
        if (
            hamming_lower_bound(left, right, SUFFIX_FILTER_DEPTH)
            > len(left) + len(right) - 2 * min_overlap
        ):
            return False
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        return np.count_nonzero(merged[1:] == merged[:-1]) >= min_overlap

    def unpack_tokens(packed_sets: pa.Array):
        return (np.frombuffer(tokens.as_buffer(), np.int64) for tokens in packed_sets)

    results = map(
        check_pair, unpack_tokens(first), unpack_tokens(second), needed.to_pylist()
    )
    return pa.array(list(results), pa.bool_())


def hamming_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance between two sorted sets (the suffix filter).

    Both sets are partitioned around the middle token of ``left``. Each pair of partitions differs
    by at least the difference in their sizes.
    """
    if depth == 0 or not len(left) or not len(right):
        return abs(len(left) - len(right))
    middle = len(left) // 2
    split = int(right.searchsorted(left[middle]))
    is_common = int(split < len(right) and right[split] == left[middle])
    distance_below = hamming_lower_bound(left[:middle], right[:split], depth - 1)
    distance_above = hamming_lower_bound(
        left[middle + 1 :], right[split + is_common :], depth - 1
    )
    return distance_below + distance_above + 1 - is_common
