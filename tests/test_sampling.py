"""Check that resampling matches its target rates and is independent of row order and partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from leasecast.operators.sampling import rebalance, rebalance_then_split, with_fold
from leasecast.plans.examples import rebalance_classes
from leasecast.sources.examples import read_libsvm
from leasecast.sources.folders import require_latest_run
from leasecast.sources.text_lines import read_lines
from tests.support import physical_plan, rows_of

ROWS_PER_CLASS = 10_000


@pytest.fixture
def examples(spark):
    return spark.range(3 * ROWS_PER_CLASS).withColumn(
        "label", (col("id") % 3).cast("int")
    )


def approx_binomial_count(trials: int, probability: float):
    """Return the expected binomial count with a tolerance of four standard deviations."""
    return pytest.approx(
        trials * probability,
        abs=4 * math.sqrt(trials * probability * (1 - probability)),
    )


def test_rebalance_replicates_integer_rate_and_samples_remainder(examples):
    resampled_df = rebalance(examples, "id", {0: 0, 1: 0.35, 2: 2.5})
    assert Counter((row.label, row.copy_no) for row in resampled_df.collect()) == {
        (1, 1): approx_binomial_count(ROWS_PER_CLASS, 0.35),
        (2, 1): ROWS_PER_CLASS,
        (2, 2): ROWS_PER_CLASS,
        (2, 3): approx_binomial_count(ROWS_PER_CLASS, 0.5),
    }


def test_validation_split_is_independent_of_resampling(examples):
    validation_df = rebalance_then_split(examples, "id").filter("subset = 'validation'")
    assert Counter(row.label for row in validation_df.collect()) == {
        0: approx_binomial_count(ROWS_PER_CLASS, 0.55 * 0.3),
        1: approx_binomial_count(2 * ROWS_PER_CLASS, 0.3),
        2: approx_binomial_count(6 * ROWS_PER_CLASS, 0.3),
    }


def test_folds_are_uniformly_distributed(examples):
    fold_counts = Counter(row.fold for row in with_fold(examples, "id", 3).collect())
    assert fold_counts == dict.fromkeys(
        range(3), approx_binomial_count(3 * ROWS_PER_CLASS, 1 / 3)
    )


def test_sampling_ignores_order_and_partitioning_and_avoids_shuffle(examples):
    resampled_df = rebalance_then_split(examples, "id")
    reordered_df = examples.repartition(5).sortWithinPartitions(desc("id"))
    assert rows_of(rebalance_then_split(reordered_df, "id")) == rows_of(resampled_df)
    assert "Exchange" not in physical_plan(resampled_df)


def test_rebalanced_examples_round_trip_with_duplicates(spark, awkward_dir, out_dir):
    resampled_df = rebalance_classes(spark, awkward_dir, out_dir).select(
        "label", "slots"
    )
    lines = read_lines(
        spark, f"{require_latest_run(spark, out_dir)}/rebalanced_examples"
    )
    assert rows_of(read_libsvm(lines).select("label", "slots")) == rows_of(resampled_df)
