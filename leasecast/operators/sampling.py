"""Resampling and data splits. Sampling is deterministic per row key, so it needs no shuffle."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    size,
    transform,
    when,
)

from leasecast.functions.common import explode_records, translate, deterministic_uniform
from leasecast.recipe import (
    OVERSAMPLING_RATES,
    SAMPLING_SEEDS,
    SPLIT_SEED,
    TRAINING_FRACTION,
)
from leasecast.schema import CLASSES, LOW

TRAINING, VALIDATION = "training", "validation"


def filter_class(labelled_df: DataFrame, label: int) -> DataFrame:
    """Return the rows with the given ``label``: 0 for low, 1 for medium or 2 for high interest."""
    if label not in CLASSES:
        raise ValueError(f"unknown class {label!r}; the classes are {CLASSES}")
    return labelled_df.filter(col("label") == label)


def _generate_copy_numbers(key: str, rates: Mapping[int, float]) -> Column:
    """Return an array of the 1-based copy numbers sampled for each example."""
    label = col("label")
    rate = translate(label, {c: float(rate) for c, rate in rates.items()})
    max_copies = translate(
        label, {c: max(1, math.ceil(rate)) for c, rate in rates.items()}
    )

    def is_sampled(copy_no: Column) -> Column:
        random_value = deterministic_uniform(
            translate(label, SAMPLING_SEEDS), col(key), copy_no
        )
        return (copy_no <= rate) | (random_value < rate - (copy_no - 1))

    return F.filter(sequence(lit(1), max_copies), is_sampled)


def rebalance(
    examples: DataFrame, key: str, rates: Mapping[int, float] = OVERSAMPLING_RATES
) -> DataFrame:
    """Resample each example to an expected ``rates[label]`` copies, numbered by ``copy_no``.

    The integer part of a rate is the guaranteed number of copies, and the fractional part is the
    probability of one more.
    """
    return examples.withColumn("copy_no", explode(_generate_copy_numbers(key, rates)))


def _is_training(*key_cols: Column) -> Column:
    return deterministic_uniform(SPLIT_SEED, *key_cols) < TRAINING_FRACTION


def with_train_validation_split(df: DataFrame, *keys: str) -> DataFrame:
    """Add a ``subset`` column: "training" for about 70% of keys, "validation" for the rest."""
    is_training = _is_training(*map(col, keys))
    return df.withColumn("subset", when(is_training, TRAINING).otherwise(VALIDATION))


def rebalance_then_split(examples: DataFrame, key: str) -> DataFrame:
    """Oversample ``examples``, then assign each copy to training or validation independently."""
    return with_train_validation_split(rebalance(examples, key), key, "copy_no")


def subset(df: DataFrame, name: str) -> DataFrame:
    """Return the rows that ``with_train_validation_split`` assigned to the named subset."""
    return df.filter(col("subset") == name)


def with_fold(df: DataFrame, key: str, num_folds: int) -> DataFrame:
    """Add a 0-based ``fold`` column, assigned uniformly by key."""
    random_value = deterministic_uniform(SPLIT_SEED, lit("fold"), col(key))
    return df.withColumn("fold", floor(random_value * num_folds).cast("int"))


def binarize_labels(examples: DataFrame) -> DataFrame:
    """Set ``label`` to 1 for medium or high interest, keeping the input as ``original_label``."""
    label = col("label")
    return examples.withColumns(
        {"original_label": label, "label": (label > LOW).cast("int")}
    )


def count_leaked_copies(examples: DataFrame, key: str) -> DataFrame:
    """Count validation copies per label, and how many have a duplicate in the training set.

    Reproduces the sampling of ``rebalance_then_split`` on arrays within each example's row.
    """
    copy_nos = _generate_copy_numbers(key, OVERSAMPLING_RATES)
    training_flags = transform(
        copy_nos, lambda copy_no: _is_training(col(key), copy_no)
    )
    per_example_df = examples.select(
        "label", training_flags.alias("is_training")
    ).select(
        "label",
        size(array_remove("is_training", True)).alias("copies"),
        array_contains("is_training", True).alias("is_trained_on"),
    )

    def sum_copies_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("copies"))), lit(0))

    has_label = {c: col("label") == c for c in CLASSES}
    return per_example_df.select(
        explode_records(
            {
                "label": c,
                "examples": count_if(has_label[c]),
                "validation_copies": sum_copies_if(has_label[c]),
                "leaked_copies": sum_copies_if(has_label[c] & col("is_trained_on")),
            }
            for c in CLASSES
        )
    )
