"""Jobs that predict interest with a saved forest, by majority vote of its trees."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc, isnan, lit

from leasecast.functions.labels import class_columns, count_classes, expected_class
from leasecast.operators.features import assemble_vector
from leasecast.operators.ordered import top_n_per_group
from leasecast.operators.voting import Forest, predict_class
from leasecast.operators.what_if import with_rent_changes
from leasecast.plans import steps
from leasecast.runtime import run_concurrently
from leasecast.schema import TEST
from leasecast.sources.examples import (
    example_lines,
    read_labelled_examples,
    read_scoring_lines,
)
from leasecast.sources.folders import create_run
from leasecast.sources.models import (
    resolve_model_run,
    load_saved_artifacts,
    saved_forest,
    load_saved_model,
)
from leasecast.sources.predictions import write_predictions
from leasecast.sources.tables import read_table

__all__ = [
    "predict_interest",
    "score_column_files",
    "score_listings",
    "explain_predictions",
    "top_listings_per_neighborhood",
    "rent_sensitivity",
]

TOP_LISTINGS = 10
RENT_CHANGES = (-10, -5, 0, 5, 10)


def predict_interest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score unlabelled examples and write predictions as a keyed table and text in line order."""
    forest = Forest(saved_forest(spark, data_dir, model_dir))
    lines = example_lines(spark, data_dir, TEST).drop("dataset")
    with create_run(spark, out_dir) as run:
        return steps.score_batch(forest, lines, run, text_order="line_id")


def score_column_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Convert the unlabelled column files to example files, then write their keyed predictions."""
    model_dir = model_dir and resolve_model_run(spark, model_dir)
    artifacts = load_saved_artifacts(spark, data_dir, model_dir)
    with create_run(spark, out_dir) as run:
        forest, _ = run_concurrently(
            spark,
            partial(Forest, saved_forest(spark, data_dir, model_dir)),
            partial(steps.write_scoring_set, spark, data_dir, artifacts, run),
        )
        return steps.score_batch(forest, read_scoring_lines(spark, run), run)


def score_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the complete new listings and write the predictions with per-class vote counts."""
    listings = read_table(spark, data_dir, "test_listings", spread=True)
    scored = load_saved_model(spark, data_dir, model_dir).score_complete(listings)
    vote_columns = class_columns(col("votes"), "votes")
    with create_run(spark, out_dir) as run:
        return write_predictions(
            scored.select("row_id", "listing_id", *vote_columns, "prediction"), run
        )


def explain_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each new listing's mean vote into contributions from the 35 features.

    A node's value is the mean vote of the labelled examples that reach it. Each split on a decision
    path attributes its change in value to the split feature, so ``expected_interest`` equals
    ``base_interest`` plus the sum of ``contributions``. The result is empty if there are no
    labelled examples.
    """
    model = load_saved_model(spark, data_dir, model_dir)
    node_values = model.forest.node_values(read_labelled_examples(spark, data_dir))
    base_interest = model.forest.base_value(node_values)
    scored = model.score_complete(
        read_table(spark, data_dir, "test_listings", spread=True)
    )
    return scored.filter(~isnan(lit(base_interest))).select(
        "row_id",
        "prediction",
        expected_class(col("votes")).alias("expected_interest"),
        lit(base_interest).alias("base_interest"),
        model.forest.contributions(node_values).alias("contributions"),
    )


def top_listings_per_neighborhood(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the top ten new listings per neighborhood by mean vote, breaking ties by row ID."""
    listings = read_table(spark, data_dir, "test_listings", spread=True)
    scored = (
        load_saved_model(spark, data_dir, model_dir)
        .score_complete(listings)
        .withColumn("expected_interest", expected_class(col("votes")))
    )
    order_by = [desc("expected_interest"), "row_id"]
    top_listings = top_n_per_group(scored, ["neighborhood"], order_by, TOP_LISTINGS)
    return top_listings.select(
        "neighborhood", "place", "row_id", "listing_id", "expected_interest"
    )


def rent_sensitivity(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure how the new listings' predicted interest responds to rent changes, per neighborhood.

    Every complete listing is scored at five rent levels, from -10% to +10%. Counts are per
    predicted class, and ``expected_interest`` is the mean vote.
    """
    encoder, forest = load_saved_model(spark, data_dir, model_dir)
    features = encoder.encode_complete(
        read_table(spark, data_dir, "test_listings", spread=True)
    )
    scored = predict_class(
        forest, assemble_vector(with_rent_changes(features, RENT_CHANGES))
    )
    return scored.groupBy("neighborhood", "rent_change").agg(
        *count_classes("prediction"),
        avg(expected_class(col("votes"))).alias("expected_interest")
    )
