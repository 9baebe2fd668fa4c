"""Classification metrics computed from the ``prediction`` and ``label`` columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    least,
    lit,
    posexplode,
    try_divide,
)

from leasecast.functions.common import explode_records
from leasecast.functions.labels import count_classes, argmax_class
from leasecast.operators.voting import Forest
from leasecast.schema import CLASSES

_CONFUSION_MATRIX_CELLS = [
    (label, prediction) for label in CLASSES for prediction in CLASSES
]


def _count_confusion_cells(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with a count for every confusion matrix cell, even empty ones."""
    counts = (
        expr(
            f"count_if(label = {label} AND prediction = {prediction}) AS n_{label}_{prediction}"
        )
        for label, prediction in _CONFUSION_MATRIX_CELLS
    )
    return predictions.groupBy(*keys).agg(count("*").alias("total"), *counts)


def _cell_count(label: int, prediction: int) -> Column:
    return col(f"n_{label}_{prediction}")


def _actual_count(label: int) -> Column:
    return sum(_cell_count(label, prediction) for prediction in CLASSES)


def _predicted_count(prediction: int) -> Column:
    return sum(_cell_count(label, prediction) for label in CLASSES)


def _accuracy() -> Column:
    return try_divide(sum(_cell_count(c, c) for c in CLASSES), col("total")).alias(
        "accuracy"
    )


def _recall(label: int) -> Column:
    return try_divide(_cell_count(label, label), _actual_count(label))


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return nine ``(label, prediction, n, accuracy)`` rows; accuracy is null for empty input."""
    cells = explode_records(
        {"label": a, "prediction": b, "n": _cell_count(a, b)}
        for a, b in _CONFUSION_MATRIX_CELLS
    )
    return _count_confusion_cells(predictions, []).select(cells, _accuracy())


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one ``(n, accuracy, mean_recall)`` row, averaging recall over the labels present."""
    recall_sum = sum(coalesce(_recall(c), lit(0.0)) for c in CLASSES)
    num_labels_present = sum((_actual_count(c) > 0).cast("int") for c in CLASSES)
    return _count_confusion_cells(predictions, []).select(
        col("total").alias("n"),
        _accuracy(),
        try_divide(recall_sum, num_labels_present).alias("mean_recall"),
    )


def compute_class_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute precision, recall and F1 per class and group; undefined metrics are null."""
    class_metrics = explode_records(
        {
            "interest_class": c,
            "actual": _actual_count(c),
            "predicted": _predicted_count(c),
            "correct": _cell_count(c, c),
            "class_precision": try_divide(_cell_count(c, c), _predicted_count(c)),
            "class_recall": _recall(c),
            "f1": try_divide(
                2 * _cell_count(c, c), _actual_count(c) + _predicted_count(c)
            ),
        }
        for c in CLASSES
    )
    return _count_confusion_cells(predictions, keys).select(*keys, class_metrics)


def compute_accuracy_by_tree_count(
    forest: Forest, examples: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Compute the accuracy of the first n trees and their agreement with the full forest.

    Returns one row per n in ``tree_counts``. Each tree is traversed only once for all counts.
    """
    num_classes = len(CLASSES)
    *partial_predictions, full_prediction = (
        argmax_class(F.slice("votes", 1 + num_classes * i, num_classes))
        for i in range(len(tree_counts) + 1)
    )
    metrics = explode_records(
        {
            "trees": num_trees,
            "correct": count_if(prediction == col("label")),
            "agreeing": count_if(prediction == full_prediction),
            "accuracy": try_divide(count_if(prediction == col("label")), count("*")),
        }
        for num_trees, prediction in zip(tree_counts, partial_predictions)
    )
    return examples.withColumn("votes", forest.votes([*tree_counts, math.inf])).select(
        metrics
    )


def compute_calibration(
    forest: Forest, examples: DataFrame, num_bins: int
) -> DataFrame:
    """Compute the mean vote share and observed class frequency per class and vote share bin."""
    votes = col("votes")
    share_bin = least(expr(f"{num_bins} * votes div {forest.trees}"), lit(num_bins - 1))
    return (
        examples.select(
            "label", posexplode(forest.votes()).alias("interest_class", "votes")
        )
        .groupBy("interest_class", share_bin.cast("int").alias("share_bin"))
        .agg(
            count("*").alias("n"),
            (avg(votes) / forest.trees).alias("mean_share"),
            avg((col("label") == col("interest_class")).cast("int")).alias(
                "observed_share"
            ),
        )
    )


def count_examples_per_label(examples: DataFrame) -> Column:
    """Return an ``examples`` column counting the examples with each report row's ``label``."""
    counts = examples.agg(array(*count_classes())).scalar()
    return get(counts, col("label")).alias("examples")
