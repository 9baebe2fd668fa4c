"""Streaming jobs that consume label events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from leasecast.operators.encoders import MANAGER
from leasecast.operators.features import select_feature_inputs
from leasecast.operators.label_events import encode_events, update_as_of_join
from leasecast.runtime import cached, checkpoint
from leasecast.schema import COUNT_COLUMNS, UPDATE_ORDER
from leasecast.sources.key_layout import KeyLookup, get_or_create_keyed_copy
from leasecast.sources.merged_tables import MergedTables, Table
from leasecast.sources.models import load_saved_model
from leasecast.sources.score_ledger import ScoreLedger
from leasecast.streaming.feeds import (
    deduplicate_stream,
    merge_stream,
    read_table_stream,
)

__all__ = ["stream_manager_scores", "stream_accuracy_monitor", "stream_attach_labels"]

_OUTCOME = ["label_date", "label", "prediction"]
_OUTCOMES = Table.of_sums(
    "label_date date, label int, prediction int, n bigint", keys=_OUTCOME
)

_DETAILS = ("listing_id", "manager_id", "building_id", "price")
_LABEL_FIELDS = "labelled_at timestamp_ntz, event_id bigint, label int"
_VERSION_FIELDS = (
    "updated_at timestamp_ntz, update_id bigint, listing_id bigint, manager_id string, "
    "building_id string, price double"
)
_ALL_LABELS = Table.of_rows(f"row_id string, {_LABEL_FIELDS}", lookup_keys=["row_id"])
_ALL_VERSIONS = Table.of_rows(
    f"row_id string, {_VERSION_FIELDS}", lookup_keys=["row_id"]
)
# A late update can only match a label to a later version, so keeping the latest match is correct.
_LABELLED_VERSIONS = Table.of_latest(
    f"row_id string, {_LABEL_FIELDS}, {_VERSION_FIELDS}",
    keys=["event_id"],
    order=UPDATE_ORDER,
)


def stream_manager_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each manager's score and code from streamed labels and corrections.

    Each listing is counted once, using its latest label.
    """
    ledger = ScoreLedger(spark, out_dir, [MANAGER])
    merge_stream(
        encode_events(read_table_stream(spark, data_dir, "label_events")),
        ledger,
        partial(ledger.merge_labels, listing_ids=ledger.listing_ids(data_dir)),
    )
    return ledger.read("scores").select(
        col("entity_id").alias("manager_id"),
        *COUNT_COLUMNS,
        col("score").alias("manager_score"),
        col("code").alias("manager_code"),
    )


def stream_accuracy_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Build a daily confusion matrix of streamed labels against the saved model's predictions.

    Each event is counted once, including corrections. Events for unknown or incomplete listings
    are excluded. Each micro-batch looks up and scores only the listings it has labels for.
    """
    model = load_saved_model(spark, data_dir, model_dir)
    tables = MergedTables(spark, out_dir, outcomes=_OUTCOMES)
    listings_path = f"{tables.path}/listings"
    listings = get_or_create_keyed_copy(
        spark, data_dir, "test_listings", listings_path, select_feature_inputs
    )

    def merge_batch(batch_df: DataFrame) -> None:
        # Pre-aggregate to at most three rows per listing per day, regardless of event volume.
        label_date = to_date("labelled_at").alias("label_date")
        counts = checkpoint(batch_df.groupBy("row_id", label_date, "label").count())
        scored = model.score_complete(
            KeyLookup(counts.select("row_id")).rows_of(listings)
        )
        outcomes = (
            scored.select("row_id", "prediction")
            .join(counts, "row_id")
            .groupBy(*_OUTCOME)
        )
        tables.merge(outcomes=outcomes.agg(F.sum("count").alias("n")))

    labels = encode_events(read_table_stream(spark, data_dir, "label_events"))
    merge_stream(deduplicate_stream(labels, "event_id"), tables, merge_batch)
    day_window = Window.partitionBy("label_date")
    correct_count = when(col("label") == col("prediction"), col("n")).otherwise(0)
    day_accuracy = F.sum(correct_count).over(day_window) / F.sum("n").over(day_window)
    return tables.read("outcomes").withColumn("day_accuracy", day_accuracy)


def stream_attach_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """As-of join each label to the listing version in effect at label time, for retraining.

    Either stream can be arbitrarily late, so both are persisted and each micro-batch recomputes
    the join for the labels it can affect.
    """
    tables = MergedTables(
        spark,
        out_dir,
        labels=_ALL_LABELS,
        versions=_ALL_VERSIONS,
        labelled_versions=_LABELLED_VERSIONS,
    )
    labels = encode_events(read_table_stream(spark, data_dir, "label_events"))
    versions = read_table_stream(spark, data_dir, "listing_updates").select(
        "row_id", *UPDATE_ORDER, *_DETAILS
    )

    def merge_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as deduplicated_df:
            new_labels = deduplicated_df.dropna(subset="event_id").select(
                *labels.columns
            )
            new_versions = deduplicated_df.dropna(subset="update_id").select(
                *versions.columns
            )
            affected_keys = KeyLookup(
                checkpoint(deduplicated_df.select("row_id").distinct())
            )
            history = tables.read("labels", affected_keys), tables.read(
                "versions", affected_keys
            )
            joined_df = update_as_of_join(new_labels, new_versions, *history)
            tables.merge(
                labels=new_labels, versions=new_versions, labelled_versions=joined_df
            )

    merge_stream(
        labels.unionByName(versions, allowMissingColumns=True), tables, merge_batch
    )
    return tables.read("labelled_versions").select(
        "event_id", "row_id", "update_id", *_DETAILS, "label"
    )
