"""Test per-tree forest traversal against a pure-Python reference implementation."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from leasecast.operators import tree_walk, voting
from tests.awkward_tables import make_random_forest
from tests.support import tree_votes
from tests.test_forest import make_example_rows


def to_sorted_arrow_table(nodes: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(nodes).sort_by(
        [("tree_no", "ascending"), ("node_no", "ascending")]
    )


@pytest.mark.parametrize("nodes_per_group", [1, 300, 1_000_000])
def test_tree_votes_are_independent_of_group_size(monkeypatch, nodes_per_group):
    monkeypatch.setattr(tree_walk, "NODES_PER_GROUP", nodes_per_group)
    nodes = make_random_forest(trees=30, depth=10)
    nodes.append(
        next(node for node in nodes if node["is_leaf"]) | {"tree_no": 99, "node_no": 1}
    )
    table = to_sorted_arrow_table(nodes)
    traverser = tree_walk.TreeTraverser(table)
    classes = table["prediction"].to_numpy().astype(np.uint8)
    examples = np.array(
        [features for *_, features in make_example_rows(130, seed=3)] + [[np.nan] * 35]
    )
    expected = np.array(
        [tree_votes(nodes, features) for features in examples.tolist()]
    ).T
    assert np.array_equal(list(traverser.marks_by_tree(examples, classes)), expected)
    assert np.array_equal(classes[traverser.find_leaves(examples)], expected)


def test_probabilities_do_not_materialize_all_leaves_at_once(spark, monkeypatch):
    num_trees = 400
    num_rows = 5000
    probabilities = [0.5, 0.25, 0.25]
    nodes = to_sorted_arrow_table(
        [
            node | {"shares": probabilities}
            for node in make_random_forest(trees=num_trees, depth=2)
        ]
    )
    monkeypatch.setattr(tree_walk, "NODES_PER_GROUP", 100)
    forest = voting.Forest(spark.createDataFrame(nodes))
    batch = pa.array([[1.0] * 35] * num_rows)
    monkeypatch.setattr(voting.F, "arrow_udf", lambda _: lambda func: lambda _: func)
    predict_probabilities = forest.shares()
    tracemalloc.start()
    try:
        actual = predict_probabilities(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual.to_pylist() == [probabilities] * num_rows
    assert peak_bytes < 4 * num_trees * num_rows
