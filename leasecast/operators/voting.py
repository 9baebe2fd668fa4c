"""Random forest scoring. Scoring is map-only, so the examples are never shuffled."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from leasecast.functions.labels import argmax_class
from leasecast.operators.tree_walk import TreeTraverser
from leasecast.schema import CLASSES, SLOTS

# Every task receives the whole forest. Its size is bounded by tree count and depth, not by data
# volume: the interest forest has at most 1,023,500 nodes.
MAX_NODES = 4_000_000

_VOTING_COLUMNS = ("is_leaf", "slot", "threshold", "categories", "prediction")


def _collect_nodes(nodes: DataFrame, *columns: str) -> pa.Table:
    """Collect the given columns of a node table to the driver, sorted by tree and node."""
    table = nodes.select("tree_no", "node_no", *columns).limit(MAX_NODES + 1).toArrow()
    if not 0 < len(table) <= MAX_NODES:
        raise ValueError(f"a forest must have between 1 and {MAX_NODES:,} nodes")
    return table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])


class Forest:
    """A random forest loaded from a node table, used to score the ``slots`` column."""

    def __init__(self, nodes: DataFrame):
        self._table = nodes
        self._nodes = _collect_nodes(nodes, *_VOTING_COLUMNS)
        self._walk = TreeTraverser(self._nodes)
        self.trees = len(self._walk.roots)

    def votes(self, tree_limits: Sequence[int] | None = None) -> Column:
        """Return vote counts per class, where each tree votes for the class of the leaf reached.

        With ``tree_limits``, concatenate the three class counts for each limit, using only the
        trees with ``tree_no`` below that limit.
        """
        traverser = self._walk
        num_slots = len(SLOTS)
        classes = CLASSES
        leaf_classes = self._nodes["prediction"].to_numpy().astype(np.uint8)
        tree_nos = self._nodes["tree_no"].to_numpy()[traverser.roots]
        tree_counts = (
            np.searchsorted(tree_nos, tree_limits) if tree_limits else [self.trees]
        )

        @arrow_udf("array<int>")
        def tree_votes(slots: pa.Array) -> pa.Array:
            examples = (
                slots.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_slots)
            )
            preds = traverser.read_leaves(examples, leaf_classes)
            counts = [
                (preds[:n] == c).sum(axis=0, dtype=np.int32)
                for n in tree_counts
                for c in classes
            ]
            flat = np.stack(counts, axis=1).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat) + 1, len(counts)), flat
            )

        return tree_votes("slots")

    def shares(self) -> Column:
        """Return class probabilities: each leaf's training class distribution, averaged over trees."""
        if "shares" not in self._table.columns:
            raise ValueError(
                "this forest was saved without the class shares of its leaves"
            )
        traverser = self._walk
        num_slots = len(SLOTS)
        num_classes = len(CLASSES)
        probs = (
            _collect_nodes(self._table, "shares")["shares"].combine_chunks().flatten()
        )
        node_probs = (
            probs.fill_null(1 / num_classes).to_numpy().reshape(-1, num_classes)
        )

        @arrow_udf("array<double>")
        def class_probabilities(slots: pa.Array) -> pa.Array:
            examples = (
                slots.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_slots)
            )
            totals = np.zeros((len(examples), num_classes))
            for leaves in traverser.leaves_by_tree(examples):
                totals += node_probs.take(leaves, axis=0)
            flat = totals.ravel() / len(traverser.roots)
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat) + 1, num_classes), flat
            )

        return class_probabilities("slots")

    def node_values(self, examples: DataFrame) -> np.ndarray:
        """Compute, for each node, its tree's mean prediction over the examples that reach it.

        Leaves use their own prediction, and unvisited internal nodes inherit their parent's value.
        All values are NaN if ``examples`` is empty.
        """
        traverser = self._walk
        num_nodes = len(self._nodes)
        num_slots = len(SLOTS)

        def count_leaf_visits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            visits = np.zeros(num_nodes, np.int64)
            for batch in batches:
                leaves = traverser.find_leaves(
                    batch["slots"].flatten().to_numpy().reshape(-1, num_slots)
                )
                visits += np.bincount(leaves.ravel(), minlength=num_nodes)
            yield pa.record_batch(
                {"leaf": np.flatnonzero(visits), "n": visits[visits > 0]}
            )

        partial_counts = examples.select("slots").mapInArrow(
            count_leaf_visits, "leaf bigint, n bigint"
        )
        leaves, counts = partial_counts.groupBy("leaf").sum("n").toArrow().columns
        if not len(leaves):
            return np.full(num_nodes, np.nan)
        predictions, is_leaf = (
            self._nodes[name].to_numpy() for name in ("prediction", "is_leaf")
        )
        node_counts = np.bincount(leaves.to_numpy(), counts.to_numpy(), num_nodes)
        totals = node_counts * predictions
        levels = [
            np.flatnonzero(traverser.depths == depth)
            for depth in range(1, traverser.depths.max() + 1)
        ]
        for level in reversed(levels):
            for sums in (node_counts, totals):
                np.add.at(sums, traverser.parents[level], sums[level])
        values = np.where(is_leaf, predictions, totals / np.maximum(node_counts, 1))
        for level in levels:
            unvisited = level[~is_leaf[level] & (node_counts[level] == 0)]
            values[unvisited] = values[traverser.parents[unvisited]]
        return values

    def base_value(self, node_values: np.ndarray) -> float:
        """Return the mean value of the root nodes."""
        return float(node_values[self._walk.roots].mean())

    def contributions(self, node_values: np.ndarray) -> Column:
        """Return per-slot feature contributions, averaged over the trees.

        Each change in node value along the decision path is attributed to the slot of that split.
        """
        traverser, num_slots = self._walk, len(SLOTS)
        deltas = (node_values - node_values[traverser.parents]) / self.trees
        parent_slots = np.maximum(self._nodes["slot"].to_numpy()[traverser.parents], 0)

        @arrow_udf("array<double>")
        def path_contributions(slots: pa.Array) -> pa.Array:
            examples = (
                slots.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_slots)
            )
            offsets = np.arange(0, examples.size + 1, num_slots)
            sums = np.zeros(examples.size)
            for nodes in traverser.find_leaves(examples):
                for _ in range(traverser.depths[nodes].max()):
                    sums[offsets[:-1] + parent_slots[nodes]] += deltas[nodes]
                    nodes = traverser.parents[nodes]
            return pa.ListArray.from_arrays(offsets, sums)

        return path_contributions("slots")


def predict_class(forest: Forest, examples: DataFrame) -> DataFrame:
    """Add ``votes`` and the most-voted class as ``prediction``. Ties go to the lowest class."""
    votes_df = examples.withColumn("votes", forest.votes())
    return votes_df.withColumn("prediction", argmax_class(col("votes")))
