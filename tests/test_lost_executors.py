"""Check that results are unchanged when executors lose all cached and shuffle data mid-job."""

import pytest

from leasecast.cli import JOBS
from leasecast.operators import forest, neighborhoods
from leasecast.runtime import cached
from leasecast.sources.merged_tables import MergedTables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    lose_executor_data,
    rows_of,
    override_conf,
)


def test_executor_loss_forces_recomputation_of_cached_and_shuffled_rows(spark):
    timestamp_df = spark.range(1).selectExpr("reflect('java.lang.System', 'nanoTime')")
    with cached(timestamp_df.repartition(2)) as cached_df:
        before = cached_df.collect()
        assert cached_df.collect() == before
        lose_executor_data(spark)
        assert cached_df.collect() != before


@pytest.mark.parametrize(
    "name",
    [
        "point_in_time_scores",
        "feature_drift",
        "description_tfidf",
        "export_training_examples",
    ],
)
def test_recomputed_result_matches_after_executor_loss(spark, awkward_dir, name):
    with override_conf(spark, LARGE_DATA_CONF):
        result = JOBS[name](spark, awkward_dir)
        expected = rows_of(result)
        lose_executor_data(spark)
        assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name, options, owner, step",
    [
        ("refine_neighborhoods", {}, neighborhoods, "cluster_cost"),
        ("train_interest_forest", {"trees": 20}, forest, "node_table"),
        ("update_scores_with_labels", {}, MergedTables, "merge"),
        ("stream_attach_labels", {}, MergedTables, "merge"),
    ],
)
def test_job_recovers_from_executor_loss_before_each_step(
    spark, awkward_dir, monkeypatch, name, options, owner, step
):
    expected = rows_of(JOBS[name](spark, awkward_dir, **options))
    original_step = getattr(owner, step)

    def run_step_after_executor_loss(*args, **kwargs):
        lose_executor_data(spark)
        return original_step(*args, **kwargs)

    monkeypatch.setattr(owner, step, run_step_after_executor_loss)
    assert_same_rows(JOBS[name](spark, awkward_dir, **options), expected)
