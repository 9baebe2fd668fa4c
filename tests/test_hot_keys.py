"""Test correctness and partition balance of joins and ordered operators under key skew."""

import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, when

from leasecast.operators import text
from leasecast.operators.joins import (
    Lookup,
    fits_broadcast,
    join_derived_lookups,
    join_lookups,
)
from leasecast.operators.keyed import latest_per_key
from leasecast.operators.ordered import (
    compute_exact_medians,
    top_n_per_group,
    with_running,
)
from leasecast.plans.descriptions import description_tfidf
from leasecast.plans.descriptions_sql import DESCRIPTION_TFIDF
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    override_conf,
)

NUM_ROWS = 6000


@pytest.fixture(params=["hot", None])
def skewed(spark, request):
    """Return a DataFrame with a third of its rows on one key and many duplicate amounts."""
    key = when(col("id") % 3 == 0, lit(request.param)).otherwise(
        expr("string(id % 499)")
    )
    amount = expr("double(nullif(id * 7919 % 1009, 5))")
    return spark.range(NUM_ROWS).select(
        col("id").alias("row_id"), key.alias("key"), amount.alias("amount")
    )


def largest_task_share(df) -> float:
    sizes = df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    return max(sizes.field("counts").to_pylist()) / NUM_ROWS


def amounts_by_key(df) -> dict:
    groups = defaultdict(dict)
    for row in sorted(df.dropna(subset="amount").collect()):
        groups[row.key][row.row_id] = row.amount
    return groups


@pytest.mark.parametrize("is_large", [False, True])
def test_lookup_join(spark, skewed, is_large):
    values = {key: n for n, key in enumerate(["hot", "unused", *map(str, range(300))])}
    lookup_df = spark.createDataFrame(values.items(), "key string, value int")
    with override_conf(spark, LARGE_DATA_CONF if is_large else {}):
        lookup = Lookup.measured(lookup_df, ["key"])
        joined = join_lookups(skewed, lookup).select("row_id", "value")
        assert lookup.is_small != is_large
        assert_same_rows(
            joined, [(row.row_id, values.get(row.key)) for row in skewed.collect()]
        )
        assert largest_task_share(joined) < 0.25


def test_derived_lookup_join(spark, skewed):
    counts_df = skewed.dropna(subset="key").groupBy("key").count()
    sizes = dict(counts_df.collect())
    with override_conf(spark, LARGE_DATA_CONF):
        joined = join_derived_lookups(
            skewed, Lookup(counts_df, ["key"], False, row_count=col("count"))
        )
        assert_same_rows(
            joined, [(*row, sizes.get(row.key)) for row in skewed.collect()]
        )
        assert largest_task_share(joined) < 0.25


@pytest.mark.parametrize(
    "limit, most", [("10485760b", 10 << 20), ("2MB", 2 << 20), ("512", 512)]
)
def test_fits_broadcast_respects_session_threshold(spark, limit, most):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert fits_broadcast(spark, most) and not fits_broadcast(spark, most + 1)


@pytest.mark.parametrize("options", [{}, {"cut_hot_only": True}])
@pytest.mark.parametrize("aggregate, step", [(F.sum, float.__add__), (F.max, max)])
def test_running_aggregates(spark, skewed, aggregate, step, options):
    expected = [
        pair
        for amounts in amounts_by_key(skewed).values()
        for pair in zip(amounts, accumulate(amounts.values(), step))
    ]
    with override_conf(spark, LARGE_DATA_CONF):
        df = skewed.dropna(subset="amount")
        running = with_running(
            df, ["key"], ["row_id"], aggregate, **options, so_far="amount"
        )
        assert_same_rows(running.select("row_id", "so_far"), expected)
        assert largest_task_share(running) < 0.17


@pytest.mark.parametrize(
    "aggregate, total, cut_hot_only",
    [(F.sum, sum, True), (F.sum, sum, False), (F.max, max, True)],
)
def test_strict_running_aggregates_exclude_ties_across_ranges(
    spark, skewed, aggregate, total, cut_hot_only
):
    time_expr = "CASE WHEN row_id % 7 = 0 THEN NULL WHEN row_id % 7 < 5 THEN 20 ELSE row_id % 41 END"
    df = skewed.withColumn("moment", expr(time_expr))
    groups, expected = defaultdict(list), []
    for row in df.fillna({"moment": -1}).collect():
        groups[row.key].append(row)
    for group in groups.values():
        non_null_amounts = [
            (row.moment, row.amount) for row in group if row.amount is not None
        ]
        for row_id, _, _, current_time in group:
            earlier = [
                amount
                for event_time, amount in non_null_amounts
                if event_time < current_time
            ]
            expected.append((row_id, total(earlier) if earlier else None))
    with override_conf(spark, LARGE_DATA_CONF):
        order_cols = ["moment", "row_id"]
        options = {"strict": True, "cut_hot_only": cut_hot_only}
        running = with_running(
            df, ["key"], order_cols, aggregate, **options, before="amount"
        )
        assert running.columns == [*df.columns, "before"]
        assert_same_rows(running.select("row_id", "before"), expected)
        assert largest_task_share(running) < 0.17


def test_exact_medians(spark, skewed):
    df = skewed.fillna({"key": "none"})
    expected = [
        (key, statistics.median(v.values())) for key, v in amounts_by_key(df).items()
    ]
    with override_conf(spark, LARGE_DATA_CONF):
        assert_same_rows(compute_exact_medians(df, ["key"], "amount"), expected)


def test_groups_are_reduced_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("amount"), "row_id"], 3)
    assert "row_number(), 3, Partial" in physical_plan(top_df)
    assert "partial_max_by" in physical_plan(
        latest_per_key(skewed, ["key"], ["row_id"])
    )


def test_tfidf_weights_common_rare_and_long_terms(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(text, "COMMON_TERM_BYTES", len("park"))
    with override_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(3 * text.COMMON_ROW_BYTES)}
    ):
        weights = description_tfidf(spark, awkward_dir)
        assert_matches_sql(weights, DESCRIPTION_TFIDF, awkward_dir)
    assert "TakeOrderedAndProject(limit=3," in physical_plan(weights)
