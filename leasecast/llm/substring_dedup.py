"""Deduplicate long substrings across a corpus using sharded suffix arrays.

The suffix array of a full corpus does not fit in one task, so the corpus is sharded to co-locate
identical windows. A window's anchor is its minimizer (the minimum hash of its n-grams), and
consecutive windows with the same anchor form a piece. A piece whose anchor occurs only once cannot
contain a duplicate. The remaining pieces are sharded by anchor, and each shard's suffix array
identifies which of its windows are first occurrences.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    explode,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from leasecast.functions.common import explode_records
from leasecast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    hash_pairs,
    lengths_to_offsets,
    slice_by_bytes,
)
from leasecast.llm.corpus_counts import CountLookup, map_with_counts
from leasecast.llm.expressions import bind_once, array_or_empty, text_or_empty
from leasecast.llm.joins import (
    DOCUMENT_KEY_COLUMNS,
    attach,
    document_key,
    select_with_document_key,
)
from leasecast.llm.suffix_array import compute_lcp_array, sort_suffixes
from leasecast.llm.tables import Materializer, materialize, scratch_workspace

WINDOW_BYTES = 100
MIN_WINDOW_BYTES = 8

# Limits on per-task memory: windows per chunk of a long text, windows per piece, distinct pieces
# per anchor, and average pieces per shard.
CHUNK_WINDOWS = 1 << 18
MAX_PIECE_WINDOWS = 128
MAX_ANCHOR_PIECES = 8192
SHARD_PIECES = 2048

_PIECE_SCHEMA = (
    "anchor bigint, piece binary, rank bigint, variant bigint, start int, windows int"
)
_BOUNDARY_SCHEMA = "rank bigint, variant bigint, position int, change int"


def remove_repeated_substrings(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    max_anchor_pieces: int = MAX_ANCHOR_PIECES,
) -> DataFrame:
    """Add ``removed_spans``, ``kept_bytes`` and ``kept_text`` columns to the documents.

    A UTF-8 byte is removed if it lies in a window of ``window_bytes`` bytes that also occurs
    earlier, ordered by ``document_key`` and then by position in the text. Windows may overlap,
    never cross documents, and are compared on the original input. ``removed_spans`` lists the
    maximal removed ranges as ``(start, end)``. In ``kept_text``, a character split by a removal is
    replaced with U+FFFD.

    Duplicate rows are treated as one document and get the same result. Null text is treated as
    empty, and texts shorter than a window are unchanged. ``max_anchor_pieces`` affects only how
    the work is partitioned.
    """
    if window_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"window_bytes must be at least {MIN_WINDOW_BYTES}")
    ngram_bytes = max(MIN_WINDOW_BYTES, window_bytes // 24 * 8)
    with scratch_workspace(docs.sparkSession) as materialize_temp:
        candidates = materialize_temp(
            _find_candidate_pieces(
                _split_into_chunks(docs, window_bytes), window_bytes, ngram_bytes
            )
        )
        shards = _assign_shards(
            candidates, window_bytes, ngram_bytes, max_anchor_pieces, materialize_temp
        )
        first_boundaries = shards.groupBy("shard").applyInArrow(
            lambda shard: _first_occurrence_boundaries(shard, window_bytes),
            _BOUNDARY_SCHEMA,
        )
        spans = materialize(
            _compute_removed_spans(candidates, first_boundaries, window_bytes)
        )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        removed_spans = array_or_empty(matched.spans)
        deduplicated_text = _remove_spans(text_or_empty().cast("binary"), removed_spans)
        return {
            "removed_spans": removed_spans,
            "kept_bytes": deduplicated_text.cast("binary"),
            "kept_text": make_valid_utf8(deduplicated_text),
        }

    return attach(docs, document_key(), spans, build_output_columns)


class _Anchors(NamedTuple):
    """A flattened batch of texts with the anchor of the window, if any, starting at each byte."""

    data: np.ndarray
    offsets: np.ndarray
    anchors: np.ndarray
    is_window: np.ndarray
    starts_run: np.ndarray
    meets_anchor: np.ndarray


def _window_start_mask(offsets: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits within the same text."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - window_bytes + 1, 0)
    run_lengths = np.column_stack([n_windows, lengths - n_windows]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Combine sliding-window values of size ``width`` into values of size ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _compute_anchors(texts: pa.Array, window_bytes: int, ngram_bytes: int) -> _Anchors:
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([data, np.zeros(window_bytes - 1, np.uint8)])
    uint64_words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)).copy()
    ngram_hashes = _sliding_reduce(uint64_words, 8, ngram_bytes, hash_pairs)
    if ngram_bytes == 8:
        ngram_hashes = hash_pairs(ngram_hashes, ngram_hashes)
    anchors = _sliding_reduce(
        ngram_hashes, 1, window_bytes - ngram_bytes + 1, np.minimum
    )
    is_window = _window_start_mask(offsets, window_bytes)
    is_run_start = is_window.copy()
    is_run_start[1:] &= (anchors[1:] != anchors[:-1]) | ~is_window[:-1]
    # Periodic text can repeat within a single run. Detect this by the anchor n-gram reappearing at
    # the end of the window.
    anchor_recurs = is_window & (ngram_hashes[window_bytes - ngram_bytes :] == anchors)
    return _Anchors(
        data, offsets, anchors, is_window, is_run_start, is_run_start | anchor_recurs
    )


def _split_into_pieces(
    batch: pa.RecordBatch,
    window_bytes: int,
    ngram_bytes: int,
    lookup_counts: CountLookup | None = None,
) -> pa.RecordBatch:
    """Split texts into pieces. With ``lookup_counts``, drop those whose anchor occurs only once."""
    anchored = _compute_anchors(batch["text"], window_bytes, ngram_bytes)
    starts = np.flatnonzero(anchored.starts_run)
    row_indices = np.searchsorted(anchored.offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts, len(anchored.data))[1:],
        anchored.offsets[row_indices + 1] - window_bytes + 1,
    )
    n_pieces = -((starts - ends) // MAX_PIECE_WINDOWS)
    if lookup_counts:
        n_pieces[lookup_counts(anchored.anchors[starts]) == 1] = 0
    row_indices, ends = np.repeat(row_indices, n_pieces), np.repeat(ends, n_pieces)
    starts = np.repeat(starts, n_pieces) + MAX_PIECE_WINDOWS * _concat_ranges(n_pieces)
    n_windows = np.minimum(ends - starts, MAX_PIECE_WINDOWS)
    lengths = n_windows + window_bytes - 1
    content = anchored.data[np.repeat(starts, lengths) + _concat_ranges(lengths)]
    starts_in_text = (
        batch["start"].to_numpy()[row_indices] + starts - anchored.offsets[row_indices]
    )
    return pa.record_batch(
        {
            "anchor": anchored.anchors[starts].view(np.int64),
            "piece": to_binary_array(content, lengths_to_offsets(lengths)),
            **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS},
            "start": starts_in_text.astype(np.int32),
            "windows": n_windows.astype(np.int32),
        }
    )


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def _split_into_chunks(docs: DataFrame, window_bytes: int) -> DataFrame:
    """Split texts into overlapping, size-limited byte chunks, with each window in exactly one."""
    last_start = length("text") - window_bytes
    chunk = substring("text", col("start") + 1, lit(CHUNK_WINDOWS + window_bytes - 1))
    return (
        select_with_document_key(docs, text=col("text").cast("binary"))
        .filter(last_start >= 0)
        .withColumn("start", explode(sequence(lit(0), last_start, lit(CHUNK_WINDOWS))))
        .withColumn("text", chunk)
    )


def _find_candidate_pieces(
    chunks: DataFrame, window_bytes: int, ngram_bytes: int
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once in the corpus."""

    def extract_anchor_occurrences(texts: pa.Array) -> np.ndarray:
        anchored = _compute_anchors(texts, window_bytes, ngram_bytes)
        return anchored.anchors[anchored.meets_anchor]

    return map_with_counts(
        chunks,
        extract_anchor_occurrences,
        lambda batch, lookup_counts: _split_into_pieces(
            batch, window_bytes, ngram_bytes, lookup_counts
        ),
        _PIECE_SCHEMA,
    )


def _assign_shards(
    pieces: DataFrame,
    window_bytes: int,
    ngram_bytes: int,
    max_anchor_pieces: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Keep the earliest copy of each piece and add a ``shard`` that co-locates identical windows.

    A frequent phrase causes skew because it anchors a distinct piece for every context it appears
    in. Pieces with skewed anchors are re-split using progressively longer n-grams, which include
    more of the context, until the skew is gone or an n-gram spans the whole window.
    """
    unskewed_dfs, n_pieces = [], 0
    while True:
        earliest = F.min(struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("place")
        distinct_pieces = pieces.groupBy("anchor", "piece").agg(earliest)
        pieces = materialize_temp(distinct_pieces.select("anchor", "piece", "place.*"))
        n_pieces += pieces.count()
        skewed_anchors = materialize_temp(
            pieces.groupBy("anchor").count().filter(col("count") > max_anchor_pieces)
        )
        if ngram_bytes == window_bytes or skewed_anchors.isEmpty():
            break
        unskewed_dfs.append(pieces.join(skewed_anchors, "anchor", "left_anti"))
        ngram_bytes = window_bytes - (window_bytes - ngram_bytes) // 4
        pieces = _resplit_pieces(
            pieces.join(skewed_anchors, "anchor", "left_semi"),
            window_bytes,
            ngram_bytes,
        )
    shard = pmod(xxhash64("anchor"), lit(max(1, math.ceil(n_pieces / SHARD_PIECES))))
    return (
        reduce(DataFrame.unionByName, unskewed_dfs, pieces)
        .withColumn("shard", shard)
        .drop("anchor")
    )


def _resplit_pieces(
    pieces: DataFrame, window_bytes: int, ngram_bytes: int
) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], CHUNK_WINDOWS // 4):
                yield _split_into_pieces(batch[row_slice], window_bytes, ngram_bytes)

    return pieces.withColumnRenamed("piece", "text").mapInArrow(
        split_batches, _PIECE_SCHEMA
    )


def _first_occurrence_boundaries(shard: pa.Table, window_bytes: int) -> pa.Table:
    """Return the positions where runs of first-occurrence windows start (+1) and end (-1)."""
    shard = shard.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
    )
    data, offsets = flatten_bytes(shard["piece"].combine_chunks())
    suffixes = sort_suffixes(data, window_bytes)
    window_starts = suffixes[_window_start_mask(offsets, window_bytes)[suffixes]]
    group_starts = np.flatnonzero(
        compute_lcp_array(data, window_starts, window_bytes) < window_bytes
    )
    is_first = np.zeros(len(data), np.int8)
    is_first[np.minimum.reduceat(window_starts, group_starts)] = 1

    changes = np.diff(is_first, prepend=np.int8(0))
    boundaries = np.flatnonzero(changes)
    row_indices = np.searchsorted(offsets, boundaries, side="right") - 1
    positions = (
        shard["start"].to_numpy()[row_indices] + boundaries - offsets[row_indices]
    )
    return pa.table(
        {
            **{name: shard[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS},
            "position": positions.astype(np.int32),
            "change": changes[boundaries].astype(np.int32),
        }
    )


def _compute_removed_spans(
    candidates: DataFrame, first_boundaries: DataFrame, window_bytes: int
) -> DataFrame:
    """Return each document's byte spans covered by candidate windows that also occur earlier."""
    start = col("start")
    candidate_boundaries = explode_records(
        [
            {"position": start, "change": 1},
            {"position": start + col("windows"), "change": -1},
        ]
    )
    boundaries = (
        candidates.select(*DOCUMENT_KEY_COLUMNS, candidate_boundaries)
        .unionByName(first_boundaries.withColumn("change", -col("change")))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "position")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    position = col("position")
    is_run_start = col("change") > 0
    runs = boundaries.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(when(is_run_start, position))).alias("starts"),
        sort_array(
            collect_list(when(~is_run_start, position + window_bytes - 1))
        ).alias("ends"),
    )
    starts, ends = col("starts"), col("ends")
    spans = zip_with(
        F.filter(starts, lambda pos, i: (i == 0) | (pos > get(ends, i - 1))),
        F.filter(
            ends, lambda pos, i: (i == size(ends) - 1) | (pos < get(starts, i + 1))
        ),
        lambda span_start, span_end: struct(
            span_start.alias("start"), span_end.alias("end")
        ),
    )
    return runs.select(*DOCUMENT_KEY_COLUMNS, spans.alias("spans"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted ``spans`` from ``data``. The resulting string may not be valid UTF-8."""

    def extract_gaps(text_bytes: Column) -> Column:
        return zip_with(
            array_prepend(spans.end, 0),
            array_append(spans.start, length(text_bytes)),
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return array_join(bind_once(data, extract_gaps), "")
