"""Interest label encoding and statistics derived from class counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from leasecast.functions.common import translate
from leasecast.recipe import TRACK_RECORD_CODES, UNSEEN_CODE
from leasecast.schema import CLASS_NAMES, CLASSES, COUNT_COLUMNS, HIGH, LOW, MEDIUM


def encode_label(interest_level: Column) -> Column:
    """Encode exactly "low" as 0, exactly "high" as 2 and anything else, including null, as 1."""
    return coalesce(translate(interest_level, {"low": LOW, "high": HIGH}), lit(MEDIUM))


def count_classes(column: str = "label") -> list[Column]:
    """Return per-class count aggregates named ``n_low``, ``n_medium`` and ``n_high``."""
    return [
        count_if(col(column) == label).alias(COUNT_COLUMNS[label]) for label in CLASSES
    ]


def mean_label(count_columns: Sequence[str] = COUNT_COLUMNS) -> Column:
    """Compute the mean label from three class count columns, or null if all are 0."""
    low, medium, high = map(col, count_columns)
    return try_divide(medium * MEDIUM + high * HIGH, low + medium + high)


def label_mix_code(count_columns: Sequence[str] = COUNT_COLUMNS) -> Column:
    """Map three class count columns to a track-record code, or ``UNSEEN_CODE`` if all are 0.

    The code depends on which classes are present and which is dominant. The dominant class is the
    one with the strictly largest count or, if there is none, the highest class present.
    """
    low, medium, high = columns = [col(name) for name in count_columns]
    present_classes = [
        when(count > 0, name) for count, name in zip(columns, CLASS_NAMES)
    ]
    dominant_class = coalesce(
        when(low > greatest(medium, high), "low"),
        when(medium > greatest(low, high), "medium"),
        *reversed(present_classes),
    )
    codes = {"/".join(mix): code for mix, code in TRACK_RECORD_CODES.items()}
    code = translate(
        concat_ws("/", concat_ws(" ", *present_classes), dominant_class), codes
    )
    return coalesce(code, lit(UNSEEN_CODE))


def argmax_class(class_scores: Column) -> Column:
    """Return the argmax of an array of class votes or probabilities, the lowest class on ties."""
    return (array_position(class_scores, array_max(class_scores)) - 1).cast("int")


def expected_class(class_scores: Column) -> Column:
    """Compute the expected class, from 0 to 2, for an array of votes or probabilities."""
    return sum(class_scores[c] * c for c in CLASSES) / sum(
        class_scores[c] for c in CLASSES
    )


def class_columns(class_values: Column, prefix: str) -> list[Column]:
    """Expand a per-class array into the columns ``<prefix>_low`` to ``<prefix>_high``."""
    return [
        class_values[label].alias(f"{prefix}_{CLASS_NAMES[label]}") for label in CLASSES
    ]


def label_with_metadata(num_classes: int = len(CLASSES)) -> Column:
    """Add class metadata to ``label`` so Spark ML keeps the highest classes even if unobserved."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return col("label").cast("double").alias("label", metadata=metadata)
