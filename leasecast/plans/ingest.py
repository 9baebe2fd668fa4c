"""Jobs that ingest and validate raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from leasecast.operators.cells import (
    CELL_KEY,
    CELL_ORDER,
    to_listings_table,
    count_file_entries,
    find_validation_errors,
)
from leasecast.operators.keyed import latest_per_key, filter_newer_rows
from leasecast.operators.validation import count_rule_violations
from leasecast.runtime import checkpoint
from leasecast.schema import (
    DATASETS,
    LENGTH_FEATURES,
    LENGTH_ONLY_COLUMNS,
    TABLE_SCHEMAS,
    UPDATE_ORDER,
)
from leasecast.sources.column_files import (
    quarantine_files,
    read_delivery,
    read_listings,
)
from leasecast.sources.folders import create_run, temporary_folder
from leasecast.sources.key_layout import KeyLookup
from leasecast.sources.merged_tables import MergedTables, Table
from leasecast.sources.tables import read_labelled_listings, read_table, write_table

__all__ = [
    "read_column_files",
    "load_listings_table",
    "load_selected_columns",
    "audit_column_files",
    "incomplete_listings",
    "validate_listings",
    "label_spellings",
    "upsert_listing_updates",
]

_STORED_LISTINGS = Table.of_replacements(
    f"{TABLE_SCHEMAS['test_listings']}, updated_at timestamp_ntz, update_id bigint",
    keys=["row_id"],
    order=UPDATE_ORDER,
)


def read_column_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the column files into typed cells, one per dataset, column and row key.

    Deduplication keeps the last entry from the file with the highest id, even if its value is null
    or of the wrong type. Malformed files are quarantined and produce no cells.
    """
    delivery = read_delivery(spark, data_dir)
    with create_run(spark, out_dir) as run_dir:
        quarantine_files(delivery, run_dir)
    value_cols = "number_value", "text_value", "list_value"
    cells = delivery.cells.select(*CELL_KEY, *CELL_ORDER, *value_cols)
    return latest_per_key(cells, CELL_KEY, CELL_ORDER).drop("entry_no")


def load_listings_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the column files into one typed listings table, partitioned by dataset.

    Listings with missing columns are kept, with nulls. ``has_label`` distinguishes a null label
    from a missing one. A rerun overwrites the entire table.
    """
    with create_run(spark, out_dir) as run_dir, temporary_folder(spark) as temp_dir:
        listings = to_listings_table(
            read_listings(spark, data_dir, run=run_dir, folder=temp_dir)
        )
        return write_table(listings, f"{run_dir}/listings", folder_per="dataset")


def load_selected_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: str = "bedrooms,bathrooms,price,description,photos",
) -> DataFrame:
    """Load selected columns from the column files, reducing descriptions and photos to lengths.

    ``columns`` is a comma-separated list. A listing must have an entry in every selected column,
    though it may be null. Files for other columns are neither parsed nor quarantined.
    """
    column_names = list(dict.fromkeys(name.strip() for name in columns.split(",")))
    with create_run(spark, out_dir) as run_dir:
        listings = read_listings(
            spark,
            data_dir,
            columns=column_names,
            measured=LENGTH_ONLY_COLUMNS,
            run=run_dir,
        )
    filtered = listings.filter(" AND ".join(f"has_{name}" for name in column_names))
    renames = {name: LENGTH_FEATURES[name] for name in LENGTH_ONLY_COLUMNS}
    return filtered.select("dataset", "row_id", *column_names).withColumnsRenamed(
        renames
    )


def audit_column_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each column file's validity and its duplicate, null, mistyped and superseded entries.

    Malformed files have null counts and are quarantined.
    """
    delivery = read_delivery(spark, data_dir)
    with create_run(spark, out_dir) as run_dir:
        quarantine_files(delivery, run_dir)
    counts = count_file_entries(delivery.cells)
    zero_if_valid = when(col("is_valid"), 0)
    return delivery.files.join(counts, "file_id", "left").withColumns(
        {
            name: coalesce(name, zero_if_valid)
            for name in counts.columns
            if name != "file_id"
        }
    )


def incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings that the feature jobs exclude, with one row per invalid column.

    A column is "absent" if no valid file has the key, and "unusable" if its value is null, has the
    wrong type or format, or (for bathrooms) makes the price-per-room denominator zero.
    """
    return find_validation_errors(
        read_listings(spark, data_dir, measured=list(LENGTH_FEATURES))
    )


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per dataset.

    Checks for nulls, invalid labels, malformed dates, out-of-bounds coordinates and duplicate
    listing ids.
    """
    train_violations, test_violations = (
        count_rule_violations(
            read_table(spark, data_dir, f"{dataset}_listings")
        ).select(lit(dataset).alias("dataset"), "*")
        for dataset in DATASETS
    )
    return train_violations.unionByName(test_violations)


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training listings by raw interest level and the label it maps to.

    Any value other than exactly "low" or "high" maps to medium, so this surfaces "HIGH" and typos.
    """
    listings = read_labelled_listings(spark, data_dir)
    return listings.groupBy("interest_level", "label").agg(count("*").alias("n"))


def upsert_listing_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed of new and edited listings into the stored table of listings to be scored.

    The first run initializes the table from ``test_listings``. Each row records its source update,
    so merges are idempotent and updates may arrive out of order, across any number of runs. Each
    run looks up only the updated listings and appends only the changed rows.
    """
    null_update_cols = {
        "updated_at": lit(None).cast("timestamp_ntz"),
        "update_id": lit(None).cast("bigint"),
    }
    listings = read_table(spark, data_dir, "test_listings")
    tables = MergedTables(spark, out_dir, listings=_STORED_LISTINGS)
    if tables.next_batch == 0:
        tables.merge(listings=listings.withColumns(null_update_cols))
    updates = read_table(spark, data_dir, "listing_updates")
    latest_updates = checkpoint(latest_per_key(updates, ["row_id"], UPDATE_ORDER))
    existing = tables.read("listings", KeyLookup(latest_updates.select("row_id")))
    tables.merge(
        listings=filter_newer_rows(latest_updates, existing, ["row_id"], UPDATE_ORDER)
    )
    return tables.read("listings").select("row_id", "update_id", *listings.columns[1:])
