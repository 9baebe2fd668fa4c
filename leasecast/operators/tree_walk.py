"""Vectorised decision tree traversal for a batch of examples within a Spark task.

The examples at each node are stored as a bitset, so one word operation applies a split to 64 rows.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trees are traversed breadth-first, in groups small enough for their bitsets to fit in CPU cache.
NODES_PER_GROUP = 4096


class _TreeGroup(NamedTuple):
    """Trees traversed together. Node bitsets are stored by level, left children before right."""

    # Entry n holds the ID of the nth condition of every split that has one.
    conditions: list[np.ndarray]
    # Per level, the splits' bitset indices and their positions in ``conditions``.
    levels: list[tuple[np.ndarray, np.ndarray]]
    # Per tree, the leaves' bitset indices and their row indices in the node table.
    leaves: list[tuple[np.ndarray, np.ndarray]]
    size: int


class TreeTraverser:
    """Batch traversal of a forest, built from a node table sorted by tree and node."""

    def __init__(self, nodes: pa.Table):
        self._is_leaf = nodes["is_leaf"].to_numpy()
        node_no = nodes["node_no"].to_numpy()
        node_keys = (nodes["tree_no"].to_numpy().astype(np.int64) << 32) + node_no
        self._left_child = np.searchsorted(node_keys, node_keys + node_no)
        self.roots = np.flatnonzero(node_no == 1)
        # A root is its own parent.
        self.parents = np.searchsorted(node_keys, node_keys - node_no + node_no // 2)
        self.depths = np.log2(node_no).astype(np.int8)
        tree_starts = np.repeat(self.roots, np.diff(self.roots, append=len(node_no)))
        node_offsets = np.arange(len(node_no)) - tree_starts
        self._places = node_offsets.astype(np.min_scalar_type(node_offsets.max()))

        # A continuous split has one "<= threshold" condition; a categorical split has one equality
        # condition per category.
        categories = nodes["categories"].combine_chunks()
        lengths = categories.value_lengths().to_numpy()
        counts = np.maximum(lengths, 1)
        op_codes = np.repeat(
            2 * np.maximum(nodes["slot"].to_numpy(), 0) + (lengths > 0), counts
        )
        values = np.repeat(nodes["threshold"].to_numpy(), counts)
        values[op_codes % 2 == 1] = categories.flatten().to_numpy()

        self._comparisons = []
        condition_ids = np.empty(len(values), np.int32)
        next_id = 0
        for code in np.unique(op_codes):
            distinct, inverse = np.unique(values[op_codes == code], return_inverse=True)
            condition_ids[op_codes == code] = next_id + inverse
            next_id += len(distinct)
            self._comparisons.append(
                (code // 2, np.equal if code % 2 else np.less_equal, distinct)
            )
        conditions = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)), condition_ids
        )

        group_starts = np.flatnonzero(np.diff(self.roots // NODES_PER_GROUP)) + 1
        self._groups = [
            self._group(r, conditions) for r in np.split(self.roots, group_starts)
        ]

    def _group(self, roots: np.ndarray, conditions: pa.ListArray) -> _TreeGroup:
        levels = [roots]
        while len(left := self._left_child[levels[-1][~self._is_leaf[levels[-1]]]]):
            levels.append(np.concatenate([left, left + 1]))
        rows = np.concatenate(levels, dtype=np.int32)
        bitset_idx = np.arange(len(rows), dtype=np.min_scalar_type(len(rows)))
        splits = bitset_idx[~self._is_leaf[rows]]
        leaves = bitset_idx[self._is_leaf[rows]]

        split_conditions = conditions.take(rows[splits])
        ids = split_conditions.values.to_numpy()
        offsets = split_conditions.offsets.to_numpy()
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[longest_first]
        counts = np.diff(offsets)[longest_first]
        nth_ids = [ids[starts[counts > n] + n] for n in range(counts.max(initial=1))]
        condition_idx = np.argsort(longest_first).astype(bitset_idx.dtype)

        level_starts = np.searchsorted(splits, np.cumsum(list(map(len, levels[:-2]))))
        by_level = zip(
            np.split(splits, level_starts), np.split(condition_idx, level_starts)
        )
        leaves = leaves[np.argsort(rows[leaves])]
        by_tree = np.split(leaves, np.searchsorted(rows[leaves], roots[1:]))
        return _TreeGroup(
            nth_ids, list(by_level), [(idx, rows[idx]) for idx in by_tree], len(rows)
        )

    def find_leaves(self, examples: np.ndarray) -> np.ndarray:
        """Return the node table row index of the leaf reached, for each tree and example."""
        return np.stack(list(self.leaves_by_tree(examples)))

    def leaves_by_tree(self, examples: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the result of ``find_leaves`` one tree at a time to limit memory use."""
        return map(
            np.add, self.roots[:, None], self.marks_by_tree(examples, self._places)
        )

    def read_leaves(self, examples: np.ndarray, node_values: np.ndarray) -> np.ndarray:
        """Return the ``node_values`` entry of the leaf reached, for each tree and example."""
        return np.stack(list(self.marks_by_tree(examples, node_values)))

    def marks_by_tree(
        self, examples: np.ndarray, node_values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the ``node_values`` entry of the leaf each example reaches, one tree at a time.

        Each bit of the result is the union of the bitsets of the leaves whose value has it set.
        """
        for group, bitsets in self._walk_groups(examples):
            for leaf_idx, rows in group.leaves:
                leaf_values = node_values[rows]
                result = np.zeros(len(examples), node_values.dtype)
                for bit in reversed(range(int(leaf_values.max()).bit_length())):
                    union = np.bitwise_or.reduce(
                        bitsets.take(leaf_idx[leaf_values >> bit & 1 > 0], axis=0)
                    )
                    result += result
                    result += np.unpackbits(union.view(np.uint8), count=len(examples))
                yield result

    def _walk_groups(
        self, examples: np.ndarray
    ) -> Iterator[tuple[_TreeGroup, np.ndarray]]:
        """Yield each group with its node bitsets. The buffer is overwritten by the next group."""
        columns = np.pad(examples, ((0, -len(examples) % 64), (0, 0))).T.copy()
        condition_masks = np.concatenate(
            [
                np.packbits(compare(columns[slot], values[:, None]), axis=1).view(
                    np.uint64
                )
                for slot, compare, values in self._comparisons
            ]
        )
        shape = max(group.size for group in self._groups), condition_masks.shape[1]
        node_bitsets, left_masks, scratch = np.empty((3, *shape), np.uint64)

        def gather(
            bitsets: np.ndarray, indices: np.ndarray, out: np.ndarray
        ) -> np.ndarray:
            return bitsets.take(indices, axis=0, out=out[: len(indices)], mode="wrap")

        for group in self._groups:
            gather(condition_masks, group.conditions[0], left_masks)
            for condition_ids in group.conditions[1:]:
                left_masks[: len(condition_ids)] |= gather(
                    condition_masks, condition_ids, scratch
                )
            offset = len(group.leaves)
            node_bitsets[:offset] = ~np.uint64(0)
            for split_idx, condition_idx in group.levels:
                left = gather(left_masks, condition_idx, node_bitsets[offset:])
                right = gather(
                    node_bitsets[:offset], split_idx, node_bitsets[offset + len(left) :]
                )
                left &= right
                right ^= left
                offset += 2 * len(left)
            yield group, node_bitsets
