"""Sensitivity analysis and permutation importance for forest predictions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    explode,
    first,
    lead,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from leasecast.functions.listing import price_per_room
from leasecast.operators.voting import Forest, predict_class
from leasecast.runtime import get_shuffle_partitions, create_local_df
from leasecast.schema import SLOTS

# Values are permuted within random groups of about this size to avoid a global sort.
EXAMPLES_PER_GROUP = 1000

_NO_SLOT = -1


def with_rent_changes(features_df: DataFrame, percentages: Sequence[int]) -> DataFrame:
    """Repeat each encoded listing per ``rent_change`` percentage, updating both price features."""
    return (
        features_df.withColumn("rent_change", explode(lit(list(percentages))))
        .withColumn("price", col("price") * (1 + col("rent_change") / 100))
        .withColumn("price_per_room", price_per_room())
    )


def with_random_partner(examples: DataFrame, key: str) -> DataFrame:
    """Add ``partner_slots``, a random permutation of ``slots`` that uses each row exactly once."""
    num_groups = max(1, math.ceil(examples.count() / EXAMPLES_PER_GROUP))
    key_hash = xxhash64(key)
    window = Window.partitionBy("_group").orderBy(key_hash, key)
    next_slots = coalesce(lead("slots").over(window), first("slots").over(window))
    return (
        examples.withColumn("_group", pmod(key_hash, num_groups))
        .repartition(get_shuffle_partitions(examples.sparkSession), "_group")
        .withColumn("partner_slots", next_slots)
        .drop("_group")
    )


def compute_permutation_importance(
    forest: Forest, examples: DataFrame, key: str
) -> DataFrame:
    """Compute the ``accuracy`` after permuting each slot, and its drop from the baseline.

    ``examples`` is scanned twice, so it should be materialised or cheap to recompute.
    """
    slot = col("slot")
    permuted_slots = concat(
        F.slice("slots", 1, slot),
        F.slice("partner_slots", slot + 1, 1),
        F.slice("slots", slot + 2, len(SLOTS)),
    )
    permuted_df = (
        with_random_partner(examples, key)
        .withColumn("slot", explode(sequence(lit(_NO_SLOT), lit(len(SLOTS) - 1))))
        .withColumn(
            "slots", when(slot == _NO_SLOT, col("slots")).otherwise(permuted_slots)
        )
    )
    is_correct = (col("label") == col("prediction")).cast("int")
    accuracy_df = predict_class(forest, permuted_df).groupBy(slot).agg(avg(is_correct))
    accuracies = dict(accuracy_df.collect())
    rows = [(i, name, accuracies.get(i)) for i, name in enumerate(SLOTS)]
    schema = "slot int, feature_name string, accuracy double"
    report = create_local_df(examples.sparkSession, rows, schema)
    return report.withColumn(
        "accuracy_drop", lit(accuracies.get(_NO_SLOT)) - col("accuracy")
    )
