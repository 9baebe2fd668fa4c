"""Jobs that fit, apply and update the target encodings (track records) of managers and buildings.

A score is the mean label of an ID's listings, from 0 to 2. A manager's code indicates which classes
occur in their listings and which is most frequent. IDs are matched exactly, and "0" and "" are
treated as ordinary IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from leasecast.functions.labels import label_mix_code, mean_label
from leasecast.functions.listing import matches_timestamp_format, timestamp_sort_key
from leasecast.operators import encoders
from leasecast.operators.encoders import (
    BUILDING,
    MANAGER,
    count_classes_by_entity,
    lookups_from_counts,
)
from leasecast.operators.label_events import split_by_arrival_time, encode_events
from leasecast.operators.sampling import with_fold
from leasecast.runtime import checkpoint
from leasecast.schema import COUNT_COLUMNS
from leasecast.sources.folders import create_run
from leasecast.sources.key_layout import KeyLookup
from leasecast.sources.merged_tables import MergedTables, Table
from leasecast.sources.models import saved_lookups, write_lookups
from leasecast.sources.score_ledger import ScoreLedger
from leasecast.sources.tables import read_labelled_listings, read_table
from leasecast.sources.text_artifacts import quarantine_lookup_lines

__all__ = [
    "building_scores",
    "manager_scores_and_codes",
    "encode_new_listings",
    "leave_one_out_scores",
    "out_of_fold_scores",
    "point_in_time_scores",
    "read_saved_lookups",
    "lookup_coverage",
    "refresh_saved_lookups",
    "update_scores_with_labels",
]

_STORED_LOOKUPS = Table.of_replacements(
    "lookup_name string, lookup_key string, lookup_value double, batch_no bigint",
    keys=["lookup_name", "lookup_key"],
    order=["batch_no"],
)


def _fit_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups_from_counts(
        count_classes_by_entity(read_labelled_listings(spark, data_dir))
    )


def _fit_and_save_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None, entity: str
) -> DataFrame:
    """Fit and save one entity's lookups, and return the underlying class counts and scores."""
    counts = checkpoint(
        count_classes_by_entity(read_labelled_listings(spark, data_dir), [entity])
    )
    with create_run(spark, out_dir) as run:
        write_lookups(lookups_from_counts(counts), run)
    return counts.select(
        col("entity_id").alias(f"{entity}_id"),
        *COUNT_COLUMNS,
        mean_label().alias(f"{entity}_score"),
    )


def building_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and save each building's score, with the fallback for unseen buildings.

    The fallback is the mean over buildings, not over listings.
    """
    scores = _fit_and_save_lookups(spark, data_dir, out_dir, BUILDING)
    return scores.withColumn(
        "fallback_score", scores.agg(avg("building_score")).scalar()
    )


def manager_scores_and_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and save each manager's score and label mix code."""
    scores = _fit_and_save_lookups(spark, data_dir, out_dir, MANAGER)
    return scores.withColumn("manager_code", label_mix_code())


def encode_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each new listing's manager and building, using fallbacks for unseen IDs."""
    encoder = encoders.TrackRecordEncoder(_fit_lookups(spark, data_dir))
    return encoder.attach(read_table(spark, data_dir, "test_listings")).select(
        "row_id",
        "manager_seen",
        "building_seen",
        "manager_code",
        "manager_score",
        "building_score",
    )


def leave_one_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training listing without its own label, which the in-sample scores leak."""
    return encoders.encode_leave_one_out(
        read_labelled_listings(spark, data_dir)
    ).select("row_id", "label", "manager_code", "manager_score", "building_score")


def out_of_fold_scores(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Encode each training listing with scores computed from the other random folds.

    Leave-one-out scores can still leak the label to trees: for a manager with many listings, the
    score is slightly lower on each high-interest listing. Here, all listings with the same ID and
    fold get the same score.
    """
    listings = with_fold(read_labelled_listings(spark, data_dir), "row_id", folds)
    return encoders.encode_out_of_fold(listings, folds).select(
        "row_id", "label", "fold", "manager_score", "building_score"
    )


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training listing using only earlier listings from its manager and building.

    Listings whose ``created`` timestamp isn't in the expected format are excluded.
    """
    listings = read_labelled_listings(spark, data_dir).filter(
        matches_timestamp_format(col("created"))
    )
    return encoders.encode_point_in_time(listings, timestamp_sort_key(col("created")))


def read_saved_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the saved ``(key,value)`` lines into a typed table, quarantining the invalid ones."""
    with create_run(spark, out_dir) as run:
        quarantine_lookup_lines(
            read_table(spark, data_dir, "saved_lookups", spread=True), run
        )
    return saved_lookups(spark, data_dir)


def lookup_coverage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure how many new listings have no match in the saved lookups, to decide when to refit."""
    lookups = saved_lookups(spark, data_dir, model_dir)
    return encoders.measure_coverage(
        lookups, read_table(spark, data_dir, "test_listings")
    )


def refresh_saved_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert recomputed scores and codes into the stored lookups, leaving other keys unchanged.

    The first run initialises the target table from the saved lookups, and each run writes only new
    or changed values. ``old_value`` and ``status`` ("added", "replaced" or "kept") are relative to
    the original saved lookups.
    """
    tables = MergedTables(spark, out_dir, lookups=_STORED_LOOKUPS)
    old_lookups, new_lookups = map(
        checkpoint, (saved_lookups(spark, data_dir), _fit_lookups(spark, data_dir))
    )
    if tables.next_batch == 0:
        tables.merge(lookups=old_lookups.withColumn("batch_no", lit(0)))
    existing = tables.read(
        "lookups", KeyLookup(new_lookups.select(*_STORED_LOOKUPS.lookup_keys))
    )
    changed = new_lookups.join(existing, new_lookups.columns, "left_anti")
    tables.merge(lookups=changed.withColumn("batch_no", lit(tables.next_batch)))
    return encoders.describe_refresh(tables.read("lookups"), old_lookups, new_lookups)


def update_scores_with_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally merge late-arriving and corrected labels into the stored scores.

    The first run stores the class counts of the training listings. Label events are then split by
    arrival time into ``batches`` batches, each committed separately. The result matches a full
    recompute, regardless of how the events are batched, ordered or duplicated.
    """
    ledger = ScoreLedger(spark, out_dir)
    ledger.start_from(count_classes_by_entity(read_labelled_listings(spark, data_dir)))
    listing_ids = ledger.listing_ids(data_dir)
    for events in split_by_arrival_time(
        read_table(spark, data_dir, "label_events"), batches
    ):
        ledger.merge_labels(encode_events(events), listing_ids)
    return ledger.read("scores").select("entity", "entity_id", *COUNT_COLUMNS, "score")
