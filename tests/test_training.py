"""Test training jobs with their full hyperparameters for exact counts and holdout accuracy."""

from collections import Counter
from statistics import fmean

import pytest

from leasecast.cli import JOBS
from leasecast.operators import classifiers
from leasecast.plans import experiments, scoring, training
from leasecast.plans.examples_sql import HOLDOUT_SPLIT, SPLIT_LEAKAGE_AUDIT
from leasecast.plans.features_sql import with_features
from leasecast.plans.track_records_sql import ALL_LABELLED_LISTINGS, lookups_sql
from leasecast.runtime import create_local_df
from leasecast.schema import SLOTS, TAG_SLOTS
from leasecast.sources.examples import read_labelled_examples
from leasecast.sources.folders import require_latest_run
from leasecast.sources.models import saved_forest, write_model
from leasecast.sources.tables import read_labelled_listings
from tests.support import (
    area_under_roc,
    assert_matches_sql,
    rows_of,
    run_sql,
    read_table_rows,
    write_tables,
)

SPLIT_SQL = f"SELECT line_id, label, subset FROM ({HOLDOUT_SPLIT})"


def mean_recall(confusion: Counter) -> float:
    return fmean(
        confusion[c, c] / sum(confusion[c, p] for p in range(3)) for c in range(3)
    )


def assert_valid_probabilities(rows, prediction_col="prediction"):
    for row in rows:
        probabilities = [row.p_low, row.p_medium, row.p_high]
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)
        assert row[prediction_col] == probabilities.index(max(probabilities))


def low_class_validation_auc(rows) -> float:
    return area_under_roc(
        [(r.p_low, r.label == 0) for r in rows if r.subset == "validation"]
    )


def test_interest_forest(spark, medium_dir, out_dir):
    report = training.train_interest_forest(spark, medium_dir, out_dir)
    label_counts = (
        report.groupBy("label", "examples").sum("n").toDF("label", "examples", "n")
    )
    audit_sql = (
        f"SELECT label, examples, validation_copies AS n FROM ({SPLIT_LEAKAGE_AUDIT})"
    )
    assert_matches_sql(label_counts, audit_sql, medium_dir)

    cells = report.collect()
    accuracy = sum(c.n for c in cells if c.label == c.prediction) / sum(
        c.n for c in cells
    )
    assert [cell.accuracy for cell in cells] == [accuracy] * 9
    assert accuracy > 0.6
    nodes = saved_forest(spark, medium_dir, out_dir)
    assert nodes.filter("node_no = 1").count() == 500
    assert 2**10 <= nodes.groupBy().max("node_no").first()[0] < 2**11


def test_model_trained_from_column_files_can_score_them(spark, awkward_dir, out_dir):
    report = training.train_from_column_files(spark, awkward_dir, out_dir)
    features = spark.read.parquet(f"{require_latest_run(spark, out_dir)}/features")
    assert rows_of(report.select("label", "examples").distinct()) == rows_of(
        features.groupBy("label").count()
    )
    new_model_scores, saved_model_scores = (
        scoring.score_column_files(spark, awkward_dir, model_dir=path)
        for path in (out_dir, None)
    )
    assert rows_of(new_model_scores.drop("prediction")) == rows_of(
        saved_model_scores.drop("prediction")
    )


def test_retraining_with_late_labels(spark, medium_dir):
    predictions = training.retrain_with_late_labels(spark, medium_dir)
    unlabelled_sql = "FROM test_listings ANTI JOIN label_events USING (row_id)"
    features_sql = with_features(
        unlabelled_sql, lookups=lookups_sql(ALL_LABELLED_LISTINGS)
    )
    scores_sql = f"SELECT row_id, manager_score, building_score FROM ({features_sql})"
    assert_matches_sql(predictions.drop("prediction"), scores_sql, medium_dir)
    rows = predictions.collect()
    assert fmean(r.manager_score for r in rows if r.prediction > 0) > fmean(
        r.manager_score for r in rows if r.prediction == 0
    )


def test_forest_probabilities(spark, medium_dir):
    result = training.forest_class_probabilities(spark, medium_dir)
    assert_matches_sql(
        result.select("line_id", "label", "subset"), SPLIT_SQL, medium_dir
    )
    rows = result.collect()
    assert_valid_probabilities(rows, "soft_prediction")
    assert low_class_validation_auc(rows) > 0.65
    assert fmean(row.soft_prediction == row.hard_prediction for row in rows) > 0.9


def test_logistic_model(spark, medium_dir):
    result = training.train_logistic_model(spark, medium_dir)
    assert_matches_sql(
        result.select("line_id", "label", "subset"), SPLIT_SQL, medium_dir
    )
    assert_valid_probabilities(result.collect())
    assert low_class_validation_auc(result.collect()) > 0.65


def test_boosted_trees(spark, medium_dir):
    rows = training.train_boosted_trees(spark, medium_dir).collect()
    assert all(
        row.prediction == (row.p_interest > 0.5) and row.label < 2 for row in rows
    )
    holdout = [
        (row.p_interest, row.label == 1) for row in rows if row.subset == "validation"
    ]
    assert area_under_roc(holdout) > 0.65


@pytest.mark.parametrize(
    "train", [classifiers.train_logistic, classifiers.train_boosting]
)
def test_reloaded_model_matches_fitted_model(spark, awkward_dir, out_dir, train):
    examples = read_labelled_examples(spark, awkward_dir).filter("label < 2")
    fitted = train(examples, "line_id")
    reloaded = write_model(spark, fitted, out_dir)
    assert rows_of(classifiers.with_probabilities(reloaded, examples)) == rows_of(
        classifiers.with_probabilities(fitted, examples)
    )


@pytest.mark.parametrize(
    "train",
    [
        classifiers.train_logistic,
        classifiers.train_boosting,
        classifiers.train_on_descriptions,
    ],
)
def test_model_trained_on_single_example_predicts_its_class(spark, out_dir, train):
    schema = "id int, label int, slots array<double>, description string"
    example = create_local_df(spark, [(1, 1, [0.0] * 35, "")], schema)
    model = write_model(spark, train(example, "id"), out_dir)
    probabilities = classifiers.with_probabilities(model, example).first().probabilities
    assert sum(probabilities) == pytest.approx(1) and probabilities[1] > 0.9


def write_altered_validation_rows(data_dir, result, target_dir) -> str:
    """Write a copy of the training listings with modified values in the validation rows."""
    holdout_ids = {row.row_id for row in result.collect() if row.subset == "validation"}
    overrides = {
        "interest_level": "high",
        "features": ["other"] * 99,
        "latitude": 40.94,
        "price": 1.0,
    }
    overrides["description"] = "Other words entirely"
    rows = read_table_rows(data_dir, "train_listings")
    return write_tables(
        target_dir,
        train_listings=[
            row | overrides if row["row_id"] in holdout_ids else row for row in rows
        ],
    )


def test_description_model(spark, medium_dir):
    rows = training.train_description_model(spark, medium_dir).collect()
    assert_valid_probabilities(rows)
    assert low_class_validation_auc(rows) > 0.58


def test_description_model_converges(spark, medium_dir):
    df = read_labelled_listings(spark, medium_dir).dropna(subset="description")
    losses = (
        classifiers.train_on_descriptions(df, "row_id")
        .stages[-1]
        .summary.objectiveHistory
    )
    assert losses[-2] - losses[-1] < 1e-6


def test_leak_free_evaluation(spark, medium_dir, out_dir):
    rows = experiments.leak_free_evaluation(spark, medium_dir, out_dir).collect()
    holdout = [
        row for row in rows if row.subset == "validation" and row.prediction is not None
    ]
    confusion = Counter((row.label, row.prediction) for row in holdout)
    assert mean_recall(confusion) > 0.4
    stored = spark.read.parquet(
        f"{require_latest_run(spark, out_dir)}/validation"
    ).collect()
    assert {
        (cell.label, cell.prediction): cell.n for cell in stored if cell.n
    } == confusion

    managers = {
        r["row_id"]: r["manager_id"]
        for r in read_table_rows(medium_dir, "train_listings")
    }
    labels_by_manager = {}
    for row in rows:
        if row.subset == "training" and managers[row.row_id] is not None:
            labels_by_manager.setdefault(managers[row.row_id], []).append(row.label)
    scores = {manager: fmean(labels) for manager, labels in labels_by_manager.items()}
    fallback, scores[None] = fmean(scores.values()), None
    assert {row.row_id: row.manager_score for row in rows} == pytest.approx(
        {row_id: scores.get(manager, fallback) for row_id, manager in managers.items()}
    )


@pytest.mark.parametrize("name", ["leak_free_evaluation", "train_description_model"])
def test_validation_rows_do_not_leak_into_training(spark, awkward_dir, tmp_path, name):
    result = JOBS[name](spark, awkward_dir)
    altered = JOBS[name](
        spark, write_altered_validation_rows(awkward_dir, result, tmp_path)
    )
    is_training = "subset = 'training'"
    assert rows_of(altered.filter(is_training)) == rows_of(result.filter(is_training))


def test_cross_validation(spark, medium_dir):
    rows = experiments.cross_validate_forest(spark, medium_dir).collect()
    assert [row[:2] for row in rows] == [
        (depth, fold) for depth in (4, 7, 10) for fold in range(3)
    ]
    total = run_sql(SPLIT_SQL, medium_dir).num_rows
    assert {row.examples for row in rows} == {total} and sum(
        row.n for row in rows
    ) == 3 * total
    recalls = {
        d: fmean(r.mean_recall for r in rows if r.max_depth == d) for d in (4, 7, 10)
    }
    assert [row.max_depth for row in rows if row.is_best] == [
        max(recalls, key=recalls.get)
    ] * 3
    assert max(recalls.values()) > 0.45


def test_oversampling_increases_high_interest_predictions(spark, medium_dir):
    confusion = {
        strategy: Counter() for strategy in ("none", "oversample", "undersample")
    }
    for row in experiments.compare_rebalancing(spark, medium_dir).collect():
        confusion[row.strategy][row.label, row.prediction] = row.n
    split = run_sql(SPLIT_SQL, medium_dir).to_pylist()
    holdout_counts = Counter(
        row["label"] for row in split if row["subset"] == "validation"
    )
    for counts in confusion.values():
        assert {
            c: sum(counts[c, p] for p in range(3)) for c in range(3)
        } == holdout_counts
    high_counts = {
        strategy: sum(counts[c, 2] for c in range(3))
        for strategy, counts in confusion.items()
    }
    assert high_counts["oversample"] > high_counts["none"]
    assert mean_recall(confusion["oversample"]) > 0.45


def test_price_and_manager_features_outrank_all_tags(spark, medium_dir):
    rows = sorted(experiments.forest_feature_importance(spark, medium_dir).collect())
    assert tuple(row.feature_name for row in rows) == SLOTS
    assert sum(row.importance for row in rows) == pytest.approx(1)
    ranked = sorted(rows, key=lambda row: -row.importance)
    assert [row.importance_rank for row in ranked] == list(range(1, 36))
    ranks = {row.feature_name: row.importance_rank for row in rows}
    assert max(ranks["price_per_room"], ranks["manager_score"]) < min(
        map(ranks.get, TAG_SLOTS)
    )


@pytest.mark.parametrize(
    "name, rows",
    {
        **dict.fromkeys(
            [*training.__all__, "leak_free_evaluation", "run_all_stages"], 0
        ),
        "train_interest_forest": 9,
        "train_from_column_files": 9,
        "cross_validate_forest": 9,
        "compare_rebalancing": 27,
        "forest_feature_importance": 35,
    }.items(),
)
def test_report_row_counts_on_empty_input(spark, empty_dir, name, rows):
    assert len(JOBS[name](spark, empty_dir).collect()) == rows
