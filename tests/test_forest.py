"""Test the node table and tree traversal against a Python reference and Spark's own models."""

import random

import pytest
from pyspark.mllib.clustering import KMeansModel
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import RandomForest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from leasecast.functions.labels import label_with_metadata
from leasecast.operators import forest as training
from leasecast.operators.voting import Forest, predict_class
from leasecast.plans.exchange import export_text_artifacts, import_model
from leasecast.plans.features import build_scoring_set
from leasecast.plans.features_sql import BUILD_SCORING_SET
from leasecast.runtime import create_local_df
from leasecast.schema import TABLE_SCHEMAS
from leasecast.sources.folders import require_latest_run
from leasecast.sources.models import saved_centers, saved_forest, write_forest
from tests.awkward_tables import make_random_forest
from tests.support import assert_matches_sql, rows_of, override_conf, tree_votes

EXAMPLES_SCHEMA = "line_id bigint, label int, slots array<double>"


def make_example_rows(count: int, seed: int) -> list[tuple]:
    """Generate examples labelled by neighborhood and price, with up to 60 bathroom values."""
    rng, rows = random.Random(seed), []
    for line_id in range(count):
        slots = [float(rng.randrange(2)) for _ in range(35)]
        slots[0], slots[2] = float(rng.randrange(21)), float(rng.randrange(1, 13))
        slots[5], slots[28] = rng.randrange(-4, 56) / 2, rng.uniform(0, 6000)
        rows.append((line_id, (slots[0] % 2 == 0) + (slots[28] < 3000), slots))
    return rows


def count_votes(votes) -> list[int]:
    return [list(votes).count(c) for c in range(3)]


@pytest.fixture(scope="module")
def examples(spark):
    return create_local_df(spark, make_example_rows(600, seed=1), EXAMPLES_SCHEMA)


@pytest.fixture(scope="module")
def unseen(spark):
    """Return held-out examples, including one with unseen values in every categorical feature."""
    return create_local_df(
        spark, [*make_example_rows(70, seed=2), (70, 0, [77.5] * 35)], EXAMPLES_SCHEMA
    )


@pytest.fixture(scope="module")
def fitted(spark, examples, tmp_path_factory):
    """Return a fitted Spark ML forest, its categories and its reloaded node table."""
    categories = training.learn_categories(examples)
    vectors = examples.select(
        label_with_metadata(), training.to_indexed_vector(categories)
    )
    model = training.fit_trees(vectors, trees=7, depth=6, seed=1)
    nodes = training.node_table(training.export_trees(spark, model), categories)
    return (
        model,
        categories,
        write_forest(nodes, str(tmp_path_factory.mktemp("forest"))),
    )


def test_votes_match_reference_traversal(spark, unseen):
    nodes = make_random_forest(trees=30, depth=10)
    forest = Forest(
        create_local_df(
            spark, [node.values() for node in nodes], TABLE_SCHEMAS["saved_forest"]
        )
    )
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "65"}):
        rows = (
            unseen.coalesce(1)
            .select("slots", forest.votes(), forest.votes([4, 99]))
            .collect()
        )
    for slots, votes, by_limit in rows:
        expected = tree_votes(nodes, slots)
        assert (votes, by_limit) == (
            count_votes(expected),
            count_votes(expected[:4]) + count_votes(expected),
        )


def test_reloaded_forest_matches_fitted_model(fitted, unseen):
    model, categories, nodes = fitted
    forest = Forest(nodes)
    vectors = training.to_indexed_vector(categories)
    scored = unseen.select(vectors, forest.votes(), forest.shares())
    for features, votes, shares in scored.collect():
        assert votes == count_votes([tree.predict(features) for tree in model.trees])
        assert shares == pytest.approx(model.predictProbability(features).toArray())


def test_categorical_features_split_on_sets_and_continuous_on_thresholds(fitted):
    for node in fitted[2].filter("NOT is_leaf").collect():
        assert bool(node.categories) == (node.slot == 0 or 2 <= node.slot <= 25)


def test_rare_values_are_grouped_into_separate_category(fitted):
    neighborhoods = fitted[1][0]
    bathrooms = fitted[1][5]
    assert (
        len(bathrooms) == 32
        and bathrooms.index(None) == 31
        and None not in neighborhoods
    )


def test_feature_importances_match_fitted_model(fitted):
    model, _, nodes = fitted
    assert training.slot_importances(nodes) == pytest.approx(
        model.featureImportances.toArray()
    )


def test_pruned_deep_forest_matches_shallow_forest(examples, unseen):
    deep = training.train_forest(examples, "line_id", trees=9, depth=7)
    shallow = training.train_forest(examples, "line_id", trees=9, depth=3)
    votes = unseen.select(
        Forest(training.prune_to_depth(deep, 3)).votes(), Forest(shallow).votes()
    )
    assert all(
        pruned_votes == shallow_votes for pruned_votes, shallow_votes in votes.collect()
    )


def test_concurrent_fits_produce_reproducible_forest(examples):
    nodes = training.train_forest(examples, "line_id", trees=77)
    reordered_df = examples.repartition(5).sortWithinPartitions(desc("line_id"))
    assert rows_of(training.train_forest(reordered_df, "line_id", trees=77)) == rows_of(
        nodes
    )

    trees = (
        nodes.groupBy("tree_no")
        .agg(F.sum(F.hash("node_no", "slot", "threshold")))
        .collect()
    )
    assert sorted(tree_no for tree_no, _ in trees) == list(range(77))
    assert len({fingerprint for _, fingerprint in trees}) == 77


def test_concurrent_fits_match_single_fit_accuracy(spark, examples):
    holdout_df = create_local_df(
        spark, make_example_rows(2000, seed=2), EXAMPLES_SCHEMA
    )
    vectors = training.to_indexed_vector(training.learn_categories(examples))
    baseline = training.fit_trees(
        examples.select(label_with_metadata(), vectors), 77, depth=10, seed=1
    )
    forest = Forest(training.train_forest(examples, "line_id", trees=77))
    expected, accuracy = (
        predictions.filter("prediction = label").count() / 2000
        for predictions in (
            baseline.transform(holdout_df.select("label", vectors)),
            predict_class(forest, holdout_df),
        )
    )
    # Always predicting the majority class would give 50% accuracy.
    assert accuracy > 0.65 and accuracy == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize("labels, expected", [([], 0), ([1], 1), ([2, 2, 2], 2)])
def test_trains_forest_on_empty_or_tiny_input(spark, unseen, labels, expected):
    rows = [(n, label, [1.0] * 35) for n, label in enumerate(labels)]
    nodes = training.train_forest(
        create_local_df(spark, rows, EXAMPLES_SCHEMA), "line_id", trees=49
    )
    assert {
        row.prediction for row in predict_class(Forest(nodes), unseen).collect()
    } == {expected}


def test_imported_model_matches_mllib_predictions(
    spark, small_dir, unseen, tmp_path, out_dir
):
    sc = spark.sparkContext
    paths = {name: str(tmp_path / name) for name in "abc"}
    points = sc.parallelize(
        [LabeledPoint(*row[1:]) for row in make_example_rows(300, seed=3)], 2
    )
    model = RandomForest.trainClassifier(
        points, 3, {0: 21, 7: 2}, numTrees=9, maxDepth=6, seed=1
    )
    model.save(sc, paths["a"])
    KMeansModel(list(map(list, saved_centers(spark, small_dir)))).save(sc, paths["b"])
    entries = export_text_artifacts(spark, small_dir, paths["c"])
    text_dir = require_latest_run(spark, paths["c"])

    imported = import_model(
        spark, out_dir, f"{text_dir}/vocabulary", text_dir, paths["b"], paths["a"]
    )
    assert rows_of(imported) == rows_of(entries)
    scoring_set = build_scoring_set(spark, small_dir, model_dir=out_dir)
    assert_matches_sql(scoring_set, BUILD_SCORING_SET, small_dir)
    for row in predict_class(
        Forest(saved_forest(spark, small_dir, out_dir)), unseen
    ).collect():
        assert row.votes[int(model.predict(row.slots))] == max(row.votes)
