"""Compute exact similarity link counts for every set without materializing a row per pair.

Links only occur within a connected component. Each component's sets are hash-partitioned into
blocks, and each pair of blocks forms a tile, in which one task compares all pairs by matrix
multiplication. A set is shuffled as its ``delta``, the symmetric difference between its tokens and
those of the component's root, which is small for near duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from leasecast.llm.batches import flatten_bytes, offsets_to_segment_ids
from leasecast.llm.tables import Materializer

# Approximate limits on sets and tokens per block. These only affect how work is partitioned.
BLOCK_SETS = 1024
BLOCK_TOKENS = 2_000_000
PRODUCT_TOKENS = 2048


def count_linked_documents(
    sets: DataFrame, min_percent: int, store: Materializer
) -> DataFrame:
    """For each ``set_id`` linked to other sets, return their total document count as ``linked``.

    ``sets`` has one row per ``set_id``, with its ``node``, ``size``, packed ``tokens``, number of
    ``copies``, and the node of its root as ``component``.
    """
    n_blocks = greatest(count("*") / BLOCK_SETS, F.sum("size") / BLOCK_TOKENS)
    components_df = sets.groupBy("component").agg(
        count("*").alias("n"), ceil(n_blocks).alias("blocks")
    )
    roots = sets.filter("node = component").select(
        "component", col("tokens").alias("root")
    )
    roots = store(components_df.filter("n > 1").join(roots, "component"))
    members_df = store(
        sets.join(roots, "component").select(
            *("component", "set_id", "size", "copies", "blocks"),
            pmod(xxhash64("set_id"), "blocks").alias("block"),
            (length("tokens") / 8).cast("bigint").alias("n_tokens"),
            arrow_udf(_delta_encode, "binary")("tokens", "root").alias("delta"),
        )
    )
    replicated_df = members_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_key = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiles = replicated_df.withColumns(tile_key).groupBy("component", *tile_key)

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, min_percent)

    partial_df = tiles.applyInArrow(count_links, "set_id binary, linked bigint")
    return partial_df.groupBy("set_id").agg(F.sum("linked").alias("linked"))


def _delta_encode(sets: pa.Array, roots: pa.Array) -> pa.Array:
    def compute_delta(*pair: pa.Scalar) -> bytes:
        set_tokens, root_tokens = (
            np.frombuffer(tokens.as_buffer(), np.int64) for tokens in pair
        )
        return np.setxor1d(set_tokens, root_tokens, assume_unique=True).tobytes()

    return pa.array(list(map(compute_delta, sets, roots)), pa.binary())


def _count_tile_links(tile: pa.Table, min_percent: int) -> pa.Table:
    """For each set in a tile, count the linked documents in the opposite block."""
    column_names = ("block", "low", "high", "size", "copies", "n_tokens")
    block, low, high, size, copies, n_tokens = (
        tile[name].to_numpy() for name in column_names
    )
    is_left, is_right = block == low, block == high
    delta_bytes, byte_offsets = flatten_bytes(tile["delta"].combine_chunks())
    deltas = delta_bytes.view(np.int64)
    offsets = byte_offsets // 8

    # The symmetric difference of two sets equals the symmetric difference of their deltas.
    size_diff = n_tokens - np.diff(offsets)
    overlaps = (
        size_diff[is_left, None] + size_diff[is_right]
    ) // 2 + _intersection_sizes(deltas, offsets, is_left, is_right)
    is_link = (100 + min_percent) * overlaps >= min_percent * (
        size[is_left, None] + size[is_right]
    )
    if low[0] == high[0]:
        np.fill_diagonal(is_link, False)
    n_linked = np.zeros(len(tile), np.int64)
    n_linked[is_left], n_linked[is_right] = (
        is_link @ copies[is_right],
        copies[is_left] @ is_link,
    )
    return pa.table({"set_id": tile["set_id"], "linked": n_linked})


def _intersection_sizes(
    tokens: np.ndarray, offsets: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Count the tokens shared by each pair of left and right segments. Self-pairs are not exact."""
    segment_ids = offsets_to_segment_ids(offsets)
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    for side_mask in (is_left, is_right):
        is_shared &= (
            np.bincount(token_ids[side_mask[segment_ids]], minlength=len(counts)) > 0
        )
    shared_mask = is_shared[token_ids]
    n_columns = np.count_nonzero(is_shared)
    segment_ids = segment_ids[shared_mask]
    columns = np.cumsum(is_shared)[token_ids[shared_mask]] - 1
    intersections = np.zeros(
        (np.count_nonzero(is_left), np.count_nonzero(is_right)), np.int64
    )
    for start in range(0, n_columns, PRODUCT_TOKENS):
        in_chunk = (columns >= start) & (columns < start + PRODUCT_TOKENS)
        incidence = np.zeros(
            (len(is_left), min(PRODUCT_TOKENS, n_columns - start)), np.float32
        )
        incidence[segment_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence[is_left] @ incidence[is_right].T).astype(np.int64)
    return intersections
