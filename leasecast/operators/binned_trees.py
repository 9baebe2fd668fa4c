"""Random forest training for large datasets, using one Spark job per tree level.

Examples are binned and materialized once, at one byte per feature slot. At each level, tasks build
class histograms by node, candidate slot and bin; a shuffle by tree merges them and selects the
splits. The algorithm follows Spark ML's random forest: Poisson bootstrap, per-node feature
sampling, categories ordered by impurity, maximum Gini gain, and pruning of splits whose leaves all
predict the same class.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leasecast.operators.ordered import with_running
from leasecast.recipe import FIT_SEED, FOREST_BINS, FOREST_SLOTS_PER_SPLIT
from leasecast.runtime import repartition_for_fitting, checkpoint, create_local_df
from leasecast.schema import CLASSES, SLOTS

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task uses under 200 bytes per row and processes rows in blocks that fit in the CPU cache.
ROWS_PER_TASK = 500_000
ROWS_PER_BLOCK = 32_768

# Number of levels (at most 7) traversed with bit sets, at 64 examples per machine word. Deeper
# nodes have so few examples that routing each one individually is faster.
UPPER_LEVELS = 6

# Up to this many open nodes, candidate bins are also read from bit sets.
MAX_BIT_SET_NODES = 32

# Candidates share a joint histogram, so one addition per example updates all of them. To fit in
# the CPU cache, it is capped at the size needed for two full-width candidates at this many nodes.
MAX_PAIRED_NODES = 32

# Maximum number of duplicate rows sharing one bootstrap draw; further duplicates start a new group.
MAX_MERGED_COPIES = 8

# A node's split slot (-1 for a leaf), left-bin mask, gain, and class counts for each child.
_SPLIT = np.dtype(
    [
        ("slot", "i1"),
        ("left", "?", FOREST_BINS),
        ("gain", "f8"),
        ("sides", "i8", (2, len(CLASSES))),
    ]
)

_SAVED_NODES = (
    "tree_no int, id int, prediction double, impurityStats array<double>, gain double, "
    "leftChild int, rightChild int, split struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>"
)

# The levels of each tree. A level lists the left and right child of each split in the previous one.
Trees = dict[int, list[np.ndarray]]
SlotValues = Mapping[int, Sequence[float | None]]

# Node ids, labels, weights and per-candidate bins for a block of examples.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]


class BitSets(NamedTuple):
    """Bitmap indexes over a task's examples, with one list of bit sets per slot."""

    # Range encoding: for each bin, the examples in that bin or a lower one.
    up_to: list[list[np.ndarray]]
    # Bit planes, least significant first: the examples whose bin index has that bit set.
    digits: list[list[np.ndarray]]


def count_values(examples: DataFrame, slots: Sequence[int]) -> DataFrame:
    """Return value counts for each of ``slots`` as ``(slot, value, n)``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["slots"].flatten().to_numpy().reshape(-1, len(SLOTS)).T
            values, counts = zip(
                *(np.unique(columns[slot], return_counts=True) for slot in slots)
            )
            slot_ids = np.repeat(slots, list(map(len, values)))
            yield pa.record_batch(
                {
                    "slot": slot_ids,
                    "value": np.concatenate(values),
                    "n": np.concatenate(counts),
                }
            )

    batch_counts = examples.select("slots").mapInArrow(
        count_batches, "slot bigint, value double, n bigint"
    )
    return batch_counts.groupBy("slot", "value").agg(F.sum("n").alias("n"))


def learn_thresholds(
    df: DataFrame, row_count: int, slots: Sequence[int], counts: DataFrame | None = None
) -> SlotValues:
    """Compute the upper bound of every bin but the last for each of ``slots``.

    Thresholds are exact quantiles over all ``row_count`` rows of ``df``, or the distinct values if
    a slot has no more values than bins. Pass the result of ``count_values`` as ``counts`` to avoid
    rescanning ``df``.
    """
    if counts is None:
        counts = count_values(df, slots)
    counts = counts.where(col("slot").isin(*slots)).withColumn("one", lit(1))
    ends_bin = expr(
        f"rank * {FOREST_BINS} div {row_count} > (rank - n) * {FOREST_BINS} div {row_count}"
    )
    boundaries = (
        with_running(counts, ["slot"], ["value"], F.sum, rank="n", place="one")
        .select("slot", "place", "value", ends_bin.alias("ends_bin"))
        .where(col("ends_bin") | (col("place") <= FOREST_BINS + 1))
        .collect()
    )
    thresholds = {}
    for slot in slots:
        # Frequent values can span several quantiles; assign the spare bins to the lowest values.
        ranked = sorted(
            (b for b in boundaries if b.slot == slot),
            key=lambda b: (not b.ends_bin, b.place),
        )
        thresholds[slot] = [
            boundary.value for boundary in sorted(ranked[:FOREST_BINS])[:-1]
        ]
    return thresholds


def bin_examples(
    df: DataFrame,
    key: str,
    row_count: int,
    categories: SlotValues,
    thresholds: SlotValues,
) -> DataFrame:
    """Pack each example's bins, label and duplicate count into one checkpointed row per task."""

    def to_bins(slot: int, values: np.ndarray) -> np.ndarray:
        if slot in thresholds:
            return np.searchsorted(thresholds[slot], values).astype(np.uint8)
        codes = np.full(len(values), len(categories[slot]) - 1, np.uint8)
        for code, value in enumerate(categories[slot][:-1]):
            codes[values == value] = code
        return codes

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        columns = batch["slots"].flatten().to_numpy().reshape(-1, len(SLOTS)).T.copy()
        bins = [to_bins(slot, values) for slot, values in enumerate(columns)]
        return np.column_stack([*bins, batch["label"].to_numpy().astype(np.uint8)])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (chunks := [bin_batch(batch) for batch in batches]):
            return
        binned = np.concatenate(chunks)
        indices = np.arange(len(binned))
        is_run_start = np.append(True, (binned[1:] != binned[:-1]).any(axis=1))
        starts = indices[
            (indices - np.maximum.accumulate(indices * is_run_start))
            % MAX_MERGED_COPIES
            == 0
        ]
        run_lengths = np.diff(starts, append=len(binned)).astype(np.uint8)
        column_major = np.column_stack([binned[starts], run_lengths]).tobytes(order="F")
        yield pa.record_batch({"examples": [column_major]})

    examples = df.select(key, "label", "slots")
    partitioned = repartition_for_fitting(
        examples, [key], tasks=row_count / ROWS_PER_TASK
    )
    packed = partitioned.select("label", "slots").mapInArrow(
        pack_partition, "examples binary"
    )
    return checkpoint(packed.withColumn("part_no", spark_partition_id()))


def grow_trees(
    binned: DataFrame, tree_nos: range, depth: int, categories: SlotValues
) -> Trees:
    """Train the given trees on the output of ``bin_examples``, seeding each by its tree number."""
    is_category = np.isin(range(len(SLOTS)), list(categories))
    trees: Trees = {tree_no: [] for tree_no in tree_nos}
    active_trees = trees
    for level in range(max(1, depth)):
        for tree_no, serialized in _find_next_splits(
            binned, active_trees, is_category
        ).collect():
            splits = np.frombuffer(serialized, _SPLIT).copy()
            if level == depth:
                splits["slot"] = -1
            trees[tree_no].append(splits)
        if not (
            active_trees := {
                no: levels
                for no, levels in active_trees.items()
                if _count_open_nodes(levels)
            }
        ):
            break
    return trees


def _find_next_splits(
    binned: DataFrame, trees: Trees, is_category: np.ndarray
) -> DataFrame:
    """Return ``(tree_no, splits)`` for the next level of each tree."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        poisson = _poisson_quantiles()
        for serialized, part_no in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            examples = (
                np.frombuffer(serialized.as_buffer(), np.uint8)
                .reshape(len(SLOTS) + 2, -1)
                .T
            )
            offsets = (examples[:, -1].astype(np.intp) - 1) << 16
            indices = np.empty_like(offsets)
            bit_sets = _build_bit_sets(examples)
            for tree_no, levels in trees.items():
                rng = np.random.default_rng([FIT_SEED, 0, tree_no, part_no.as_py()])
                draws = rng.bit_generator.random_raw(len(offsets) // 4 + 1).view(
                    np.uint16
                )
                weights = poisson.take(
                    np.add(offsets, draws[: len(offsets)], out=indices), mode="wrap"
                )
                candidates = _sample_candidate_slots(tree_no, levels)
                counts = _build_class_histograms(
                    examples, weights, levels, candidates, bit_sets
                )
                compressed = pa.compress(counts.tobytes(), "zstd", asbytes=True)
                yield pa.record_batch({"tree_no": [tree_no], "counts": [compressed]})

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            if totals is None:
                tree_no = batch["tree_no"][0].as_py()
                candidates = _sample_candidate_slots(tree_no, trees[tree_no])
                totals = np.zeros((*candidates.shape, len(CLASSES), FOREST_BINS))
            for compressed in batch["counts"]:
                counts = pa.decompress(compressed.as_buffer(), 4 * totals.size, "zstd")
                totals += np.frombuffer(counts, np.int32).reshape(totals.shape)
        splits = _find_best_splits(totals, candidates, is_category)
        yield pa.record_batch({"tree_no": [tree_no], "splits": [splits.tobytes()]})

    histograms = binned.mapInArrow(build_histograms, "tree_no bigint, counts binary")
    return histograms.groupBy("tree_no").applyInArrow(
        select_splits, "tree_no bigint, splits binary"
    )


def _poisson_quantiles() -> np.ndarray:
    """Return 2^16 Poisson quantiles for each mean from 1 to ``MAX_MERGED_COPIES``.

    The sum of n Poisson(1) draws is Poisson(n), so n duplicate rows need only one draw.
    """
    means = np.arange(1, MAX_MERGED_COPIES + 1)
    probs = (np.arange(1 << 16) + 0.5) / (1 << 16)
    pmfs = (np.cumprod([np.exp(-mean), *(mean / np.arange(1, 64))]) for mean in means)
    return np.concatenate(
        [np.searchsorted(pmf.cumsum(), probs) for pmf in pmfs]
    ).astype(np.uint8)


def _count_open_nodes(levels: list[np.ndarray]) -> int:
    return 2 * np.count_nonzero(levels[-1]["slot"] >= 0) if levels else 1


def _sample_candidate_slots(tree_no: int, levels: list[np.ndarray]) -> np.ndarray:
    """Sample the slots that each open node may split on, with one column per node."""
    rng = np.random.default_rng([FIT_SEED, 1, tree_no, len(levels)])
    return (
        rng.random((_count_open_nodes(levels), len(SLOTS)))
        .argsort()
        .T[:FOREST_SLOTS_PER_SPLIT]
    )


def _build_bit_sets(examples: np.ndarray) -> BitSets:
    """Build the bit sets for ``examples``. Column-major input is fastest."""
    bit_sets = BitSets([], [])
    for column in examples.T[: len(SLOTS)]:
        max_bin = int(column.max())
        masks = [np.packbits(column <= bin_no) for bin_no in range(max_bin + 1)]
        bit_sets.up_to.append(masks + masks[-1:] * (FOREST_BINS - len(masks)))
        bit_sets.digits.append(
            [np.packbits(column & 1 << bit) for bit in range(max_bin.bit_length())]
        )
    return bit_sets


def _route_examples(bit_sets: BitSets, levels: list[np.ndarray]) -> list[np.ndarray]:
    """Return a bit set of the examples that reach each node below ``levels``."""
    node_masks = [bit_sets.up_to[0][-1]]
    for splits in levels:
        # An example goes left if there is an odd number of left/right transitions above its bin.
        transitions = np.diff(splits["left"], append=False).tolist()
        child_masks = []
        for node_mask, slot, is_transition in zip(
            node_masks, splits["slot"].tolist(), transitions
        ):
            if slot >= 0:
                left = node_mask & reduce(
                    np.bitwise_xor, compress(bit_sets.up_to[slot], is_transition)
                )
                child_masks += [left, node_mask ^ left]
        node_masks = child_masks
    return node_masks


def _node_bit_planes(node_masks: list[np.ndarray]) -> list[np.ndarray]:
    """Encode each example's 1-based node id as bit planes, least significant first."""
    return [
        reduce(
            np.bitwise_or,
            (mask for node, mask in enumerate(node_masks, 1) if node >> bit & 1),
        )
        for bit in range(len(node_masks).bit_length())
    ]


def _iter_node_blocks(
    examples: np.ndarray,
    weights: np.ndarray,
    levels: list[np.ndarray],
    candidates: np.ndarray,
    bit_sets: BitSets,
) -> Iterator[_Block]:
    """Yield all examples in blocks, decoding their bins from bit planes masked by node."""
    node_masks = _route_examples(bit_sets, levels)
    plane_groups = [_node_bit_planes(node_masks)]
    for slots in candidates.tolist():
        slot_planes = [bit_sets.digits[slot] for slot in slots]
        plane_groups.append(
            [np.zeros_like(node_masks[0]) for _ in max(slot_planes, key=len)]
        )
        for node_mask, planes in zip(node_masks, slot_planes):
            for merged, plane in zip(plane_groups[-1], planes):
                merged |= node_mask & plane
    block_size = 8 * math.ceil(ROWS_PER_BLOCK / 4)
    for start in range(0, len(examples), block_size):
        end = min(start + block_size, len(examples))
        nodes, *candidate_bins = (
            _decode_bit_planes(planes, start, end) for planes in plane_groups
        )
        yield nodes, examples[start:end, len(SLOTS)], weights[start:end], candidate_bins


def _decode_bit_planes(planes: list[np.ndarray], first: int, end: int) -> np.ndarray:
    """Decode the integers for examples ``[first, end)``. ``first`` must be a multiple of 8."""
    values = np.zeros(end - first, np.uint8)
    for plane in reversed(planes):
        values += values
        values += np.unpackbits(plane[first // 8 : (end + 7) // 8], count=end - first)
    return values


def _read_by_example(
    examples: np.ndarray,
    weights: np.ndarray,
    levels: list[np.ndarray],
    candidates: np.ndarray,
    bit_sets: BitSets,
) -> Iterator[_Block]:
    """Yield sampled examples in blocks, using per-example lookups for the lower levels and bins."""
    row_count = len(examples)
    flat_bins = examples.T.ravel()
    upper_nodes = _decode_bit_planes(
        _node_bit_planes(_route_examples(bit_sets, levels[:UPPER_LEVELS])), 0, row_count
    )
    routing_tables = []
    for splits in levels[UPPER_LEVELS:]:
        is_split = splits["slot"] >= 0
        children = (2 * is_split.cumsum()[:, None] - splits["left"]) * is_split[:, None]
        column_offsets = (
            np.append(0, splits["slot"] * is_split).astype(np.intp) * row_count
        )
        routing_tables.append(
            (column_offsets, np.append(np.zeros(FOREST_BINS, np.intp), children))
        )
    candidate_offsets = [np.append(slots[0], slots) * row_count for slots in candidates]

    def gather_bins(column_offsets: np.ndarray) -> np.ndarray:
        indices = column_offsets.take(nodes, mode="wrap")
        indices += sampled
        return flat_bins.take(indices, mode="wrap")

    for start in range(0, row_count, ROWS_PER_BLOCK):
        sampled = (weights[start : start + ROWS_PER_BLOCK] > 0).nonzero()[0]
        sampled += start
        nodes = upper_nodes.take(sampled, mode="wrap").astype(np.intp)
        for column_offsets, children in routing_tables:
            split_bins = gather_bins(column_offsets)
            nodes *= FOREST_BINS
            nodes += split_bins
            nodes = children.take(nodes, mode="wrap")
        labels = examples[:, len(SLOTS)].take(sampled, mode="wrap")
        yield nodes, labels, weights.take(sampled, mode="wrap"), list(
            map(gather_bins, candidate_offsets)
        )


def _build_class_histograms(
    examples: np.ndarray,
    weights: np.ndarray,
    levels: list[np.ndarray],
    candidates: np.ndarray,
    bit_sets: BitSets | None = None,
) -> np.ndarray:
    """Sum example weights by candidate, open node, class and bin. Trees may share ``bit_sets``."""
    bit_sets, nodes = bit_sets or _build_bit_sets(examples), np.arange(
        candidates.shape[1]
    )
    num_bins = np.array([1 << len(planes) for planes in bit_sets.digits])[candidates]
    widest_first = np.argsort(-num_bins, axis=0), nodes
    read_blocks = (
        _iter_node_blocks if len(nodes) <= MAX_BIT_SET_NODES else _read_by_example
    )
    blocks = read_blocks(examples, weights, levels, candidates[widest_first], bit_sets)
    counts = np.empty((*candidates.shape, len(CLASSES), FOREST_BINS), np.int32)
    counts[widest_first] = _sum_by_bin(
        blocks, len(nodes), num_bins[widest_first].max(axis=1).tolist()
    )
    return counts


def _pack_histogram_tables(num_nodes: int, num_bins: list[int]) -> list[list[int]]:
    """Assign candidates round-robin to the fewest tables that fit, given descending bin counts."""
    capacity = MAX_PAIRED_NODES * FOREST_BINS // num_nodes
    indices = list(range(len(num_bins)))
    for num_tables in range(1, len(num_bins)):
        tables = [
            [first, *indices[num_tables + first :: num_tables]]
            for first in range(num_tables)
        ]
        if math.prod(num_bins[other] for other in tables[0][1:]) <= capacity:
            return tables
    return [[index] for index in indices]


def _sum_by_bin(
    blocks: Iterator[_Block], num_nodes: int, num_bins: list[int]
) -> np.ndarray:
    """Sum weights by candidate, open node, class and bin; ``num_bins`` bounds each candidate's bins.

    Node ids in the blocks are 1-based. Node 0 holds the examples that have already reached a leaf.
    """
    shape = num_nodes + 1, len(CLASSES), FOREST_BINS
    groups = _pack_histogram_tables(num_nodes, num_bins)
    tables = [
        np.zeros([*(num_bins[i] for i in group[1:]), *shape], np.int32)
        for group in groups
    ]
    index_dtype = np.min_scalar_type(tables[0].size)
    for nodes, labels, weights, candidate_bins in blocks:
        offsets = nodes.astype(index_dtype)
        increments = weights.astype(np.int32)
        offsets *= len(CLASSES) * FOREST_BINS
        offsets += labels * FOREST_BINS
        for (first, *others), table in zip(groups, tables):
            indices = offsets + candidate_bins[first]
            for other, stride in zip(others, table.strides):
                indices += np.multiply(
                    candidate_bins[other], stride // table.itemsize, dtype=index_dtype
                )
            np.add.at(table.ravel(), indices.astype(np.intp), increments)
    sums = np.zeros((len(num_bins), *shape), np.int32)
    for (first, *others), table in zip(groups, tables):
        for other in others:
            by_bin = table.reshape(len(table), -1, *shape)
            sums[other, ..., : len(table)] = np.einsum("boncf->ncb", by_bin)
            table = table.sum(axis=0, dtype=np.int32)
        sums[first] = table
    return sums[:, 1:]


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return ``weight * (1 - Gini impurity)`` for counts indexed by class and bin."""
    return np.square(counts).sum(axis=-2) / np.maximum(counts.sum(axis=-2), 1)


def _find_best_splits(
    counts: np.ndarray, candidates: np.ndarray, is_category: np.ndarray
) -> np.ndarray:
    """Find each node's best split over its candidates' ordered bins, or a leaf if none has gain."""
    bin_weights = counts.sum(axis=2)
    impurities = 1 - _weighted_purity(counts) / np.maximum(bin_weights, 1)
    order = (impurities * is_category[candidates][..., None]).argsort(kind="stable")
    left = np.take_along_axis(counts, order[:, :, None], axis=3).cumsum(axis=3)
    total = left[..., -1:]
    gains = (
        _weighted_purity(left)
        + _weighted_purity(total - left)
        - _weighted_purity(total)
    )
    gains /= np.maximum(total.sum(axis=2), 1)

    nodes = np.arange(candidates.shape[1])
    best, cut = np.divmod(
        gains.swapaxes(0, 1).reshape(len(nodes), -1).argmax(axis=1), FOREST_BINS
    )
    splits = np.zeros(len(nodes), _SPLIT)
    splits["gain"] = gains[best, nodes, cut]
    splits["slot"] = np.where(splits["gain"] > 0, candidates[best, nodes], -1)
    splits["left"] = order[best, nodes].argsort() <= cut[:, None]
    splits["sides"][:, 0] = left[best, nodes, :, cut]
    splits["sides"][:, 1] = total[best, nodes, :, 0] - left[best, nodes, :, cut]
    return splits


def to_spark_ml_nodes(
    spark: SparkSession, trees: Trees, categories: SlotValues, thresholds: SlotValues
) -> DataFrame:
    """Convert trained trees to node rows in Spark ML's persistence format."""
    schema = to_arrow_schema(StructType.fromDDL(_SAVED_NODES))

    def build_nodes(tree_no: int, splits: np.ndarray) -> list[dict]:
        slots, gains, child_counts = (
            splits[name].tolist() for name in ("slot", "gain", "sides")
        )
        right_indices = (2 * np.cumsum(splits["slot"] >= 0)).tolist()
        nodes = []

        def add_subtree(index: int, counts: list[int]) -> dict:
            node = {
                "tree_no": tree_no,
                "id": len(nodes),
                "leftChild": -1,
                "rightChild": -1,
            }
            node.update(prediction=counts.index(max(counts)), impurityStats=counts)
            node.update(gain=-1.0, split=(-1, [], -1))
            nodes.append(node)
            if index >= len(slots) or (slot := slots[index]) < 0:
                return node
            left, right = map(
                add_subtree,
                (right_indices[index] - 1, right_indices[index]),
                child_counts[index],
            )
            if (
                len(nodes) == node["id"] + 3
                and left["prediction"] == right["prediction"]
            ):
                del nodes[-2:]
                return node
            left_bins = np.flatnonzero(splits["left"][index]).tolist()
            if slot in categories:
                split = slot, left_bins, len(categories[slot])
            else:
                split = slot, [thresholds[slot][left_bins[-1]]], -1
            node.update(gain=gains[index], split=split)
            node.update(leftChild=left["id"], rightChild=right["id"])
            return node

        add_subtree(0, splits["sides"][0].sum(axis=0).tolist())
        return nodes

    def to_node_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in (tree for batch in batches for tree in batch.to_pylist()):
            nodes = build_nodes(tree["tree_no"], np.frombuffer(tree["splits"], _SPLIT))
            yield pa.RecordBatch.from_pylist(nodes, schema)

    rows = [
        (tree_no, np.concatenate(levels).tobytes()) for tree_no, levels in trees.items()
    ]
    trees_df = create_local_df(spark, rows, "tree_no int, splits binary")
    return trees_df.mapInArrow(to_node_batches, _SAVED_NODES)
