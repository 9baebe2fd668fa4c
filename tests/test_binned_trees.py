"""Test binned forest training against brute-force counts and Spark ML's random forest."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from leasecast.operators import binned_trees
from leasecast.operators import forest as training
from leasecast.operators.sampling import rebalance
from leasecast.operators.voting import Forest, predict_class
from leasecast.runtime import create_local_df
from tests.support import rows_of, override_conf
from tests.test_forest import EXAMPLES_SCHEMA, make_example_rows


@pytest.fixture(scope="module")
def copies(spark):
    return rebalance(
        create_local_df(spark, make_example_rows(900, seed=1), EXAMPLES_SCHEMA),
        "line_id",
    )


def train_with_binned_trees(copies, trees: int, depth: int):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "FEW_COPIES", 0)
        patch.setattr(binned_trees, "ROWS_PER_TASK", 1500)
        patch.setattr(binned_trees, "ROWS_PER_BLOCK", 150)
        return training.train_forest(copies, "line_id", trees, depth)


@pytest.fixture(scope="module")
def nodes(copies):
    return train_with_binned_trees(copies, trees=60, depth=5)


def test_large_input_uses_binned_training_on_all_rows(spark, monkeypatch):
    monkeypatch.delattr(training, "fit_trees")
    large_df = spark.range(120_000).selectExpr(
        "id % 6000 AS line_id",
        "int(id % 2) AS label",
        "array_repeat(double(id % 2), 35) AS slots",
    )
    roots = (
        training.train_forest(large_df, "line_id", trees=3)
        .filter("NOT is_leaf")
        .collect()
    )
    assert [root.impurity_decrease for root in roots] == pytest.approx(
        [60_000] * 3, rel=0.02
    )


def test_binned_trees_approximate_spark_ml(spark, copies, nodes):
    holdout_df = create_local_df(
        spark, make_example_rows(2000, seed=2), EXAMPLES_SCHEMA
    )
    spark_ml_nodes = training.train_forest(copies, "line_id", trees=60, depth=5)
    expected, share = (
        holdout_df.select(avg(Forest(n).shares()[col("label")])).first()[0]
        for n in (spark_ml_nodes, nodes)
    )
    assert share > 0.45 and share == pytest.approx(expected, abs=0.06)
    importances = training.slot_importances(spark_ml_nodes)
    assert training.slot_importances(nodes) == pytest.approx(importances, abs=0.12)


def test_binned_splits_are_independent_of_partitioning_and_max_depth(
    spark, copies, nodes
):
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "65"}):
        shallow = train_with_binned_trees(copies.repartition(5), trees=9, depth=2)
    pruned = training.prune_to_depth(nodes.filter("tree_no < 9"), 2)
    votes = copies.select(Forest(pruned).votes(), Forest(shallow).votes())
    assert all(
        pruned_votes == shallow_votes for pruned_votes, shallow_votes in votes.collect()
    )
    assert rows_of(nodes.filter("node_no = 1").select("tree_no")) == rows_of(
        spark.range(60)
    )


def test_thresholds_are_exact_quantiles_or_distinct_values(spark):
    slots = "concat(array(double(id), double(greatest(id, 317))), array_repeat(0d, 33)) AS slots"
    thresholds = binned_trees.learn_thresholds(
        spark.range(320).selectExpr(slots), 320, [0, 1, 2]
    )
    assert thresholds == {0: list(range(9, 310, 10)), 1: [317, 318], 2: []}


def test_split_gains_match_brute_force():
    def impurity(labels: list[int]) -> float:
        return len(labels) - sum(n * n / len(labels) for n in Counter(labels).values())

    rng = np.random.default_rng(1)
    examples = rng.integers(0, 6, (200, 37), "u1")
    weights = rng.integers(0, 3, 200, "u1")
    examples[:, 35] %= 3
    levels = []
    node_rows = [np.repeat(examples, weights, axis=0)]
    for _ in range(6):
        candidates = binned_trees._sample_candidate_slots(0, levels)
        child_rows = []
        counts = binned_trees._build_class_histograms(
            examples, weights, levels, candidates
        )
        levels.append(
            binned_trees._find_best_splits(counts, candidates, np.zeros(35, bool))
        )
        for rows, slots, split in zip(node_rows, candidates.T, levels[-1], strict=True):
            labels = rows[:, 35]
            left_masks = (
                rows[:, slot] <= threshold for slot in slots for threshold in range(6)
            )
            min_impurity = min(
                impurity(labels[left]) + impurity(labels[~left]) for left in left_masks
            )
            assert split["gain"] == pytest.approx(
                (impurity(labels) - min_impurity) / len(rows)
            )
            if split["slot"] >= 0:
                goes_left = split["left"][rows[:, split["slot"]]]
                child_rows += [rows[goes_left], rows[~goes_left]]
        node_rows = child_rows


@pytest.mark.parametrize("depth, label", [(0, "if(id < 20, 0, 2)"), (3, "2")])
def test_binned_tree_can_be_single_leaf(spark, depth, label):
    df = spark.range(200).selectExpr(
        "id AS line_id", f"{label} AS label", "array_repeat(double(id), 35) AS slots"
    )
    leaves = train_with_binned_trees(df, trees=2, depth=depth)
    assert leaves.count() == 2
    assert {row.prediction for row in predict_class(Forest(leaves), df).collect()} == {
        2
    }


def test_shared_bit_set_histograms_match_brute_force_at_every_level(monkeypatch):
    monkeypatch.setattr(binned_trees, "ROWS_PER_BLOCK", 700)
    rng = np.random.default_rng(2)
    examples = rng.integers(0, [*[32, 2, 7, 1, 32] * 7, 3, 1], (3001, 37)).astype("u1")
    examples[examples[:, 1] == 0, 35] = 0
    weights = rng.integers(0, 3, 3001, "u1")
    bit_sets = binned_trees._build_bit_sets(examples)
    levels = []
    node_rows = [np.repeat(examples, weights, axis=0)]
    for _ in range(10):
        candidates = binned_trees._sample_candidate_slots(0, levels)
        child_rows = []
        counts = binned_trees._build_class_histograms(
            examples, weights, levels, candidates, bit_sets
        )
        levels.append(
            binned_trees._find_best_splits(counts, candidates, np.arange(35) < 26)
        )
        expected = np.zeros_like(counts)
        for node, (rows, split) in enumerate(zip(node_rows, levels[-1], strict=True)):
            for histogram, slot in zip(expected[:, node], candidates[:, node]):
                np.add.at(histogram, (rows[:, 35], rows[:, slot]), 1)
            if split["slot"] >= 0:
                goes_left = split["left"][rows[:, split["slot"]]]
                child_rows += [rows[goes_left], rows[~goes_left]]
        assert np.array_equal(counts, expected)
        node_rows = child_rows
    assert max(map(len, levels)) > binned_trees.MAX_PAIRED_NODES


def test_training_scans_input_only_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    examples = create_local_df(spark, make_example_rows(200, seed=1), EXAMPLES_SCHEMA)
    train_with_binned_trees(
        examples.mapInArrow(count_rows, EXAMPLES_SCHEMA), trees=2, depth=1
    ).collect()
    assert rows_read.value == 2 * 200


@pytest.mark.parametrize("bins", [[2] * 35, [32] * 35, [1, 2, 2, 21, 32] * 7])
def test_per_node_and_per_example_histograms_match(monkeypatch, bins):
    monkeypatch.setattr(binned_trees, "ROWS_PER_BLOCK", 150)
    rng = np.random.default_rng(3)
    examples = rng.integers(0, [*bins, 3, 1], (1003, 37)).astype("u1", order="F")
    examples[examples[:, 1] == 0, 35] = 0
    weights = rng.integers(0, 9, 1003, "u1")
    levels = []
    for _ in range(6):
        candidates = binned_trees._sample_candidate_slots(1, levels)
        with monkeypatch.context() as patch:
            patch.delattr(binned_trees, "_read_by_example")
            by_node = binned_trees._build_class_histograms(
                examples, weights, levels, candidates
            )
        with monkeypatch.context() as patch:
            patch.setattr(binned_trees, "MAX_BIT_SET_NODES", 0)
            patch.setattr(binned_trees, "MAX_PAIRED_NODES", 0)
            patch.setattr(binned_trees, "UPPER_LEVELS", 0)
            by_example = binned_trees._build_class_histograms(
                examples, weights, levels, candidates
            )
        assert np.array_equal(by_node, by_example)
        levels.append(
            binned_trees._find_best_splits(by_node, candidates, np.arange(35) < 26)
        )


def test_larger_inputs_use_fewer_fits_without_changing_trees(
    monkeypatch, copies, nodes
):
    assert [training._bulk_fits(500, num_rows, 12) for num_rows in (2e5, 3e6, 2e7)] == [
        8,
        4,
        2,
    ]
    monkeypatch.setattr(training, "_bulk_fits", lambda *_: 1)
    assert sorted(
        train_with_binned_trees(copies, trees=60, depth=5).collect()
    ) == sorted(nodes.collect())
