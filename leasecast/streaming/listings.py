"""Streaming jobs that consume listing updates and column files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    lit,
    to_date,
    try_divide,
    weekday,
    window,
)

from leasecast.functions.geo import assign_neighborhood, has_location
from leasecast.functions.listing import (
    extract_created_parts,
    is_complete,
    price_per_room,
)
from leasecast.operators.cells import align_columns
from leasecast.operators.keyed import latest_per_key
from leasecast.operators.ordered import top_n_per_group
from leasecast.operators.tags import count_tags
from leasecast.runtime import cached
from leasecast.schema import (
    LABELLED_COLUMNS,
    LENGTH_FEATURES,
    REQUIRED_COLUMNS,
    UPDATE_ORDER,
    VOCABULARY_SIZE,
)
from leasecast.sources.column_files import CELLS, parse_files
from leasecast.sources.merged_tables import MergedTables, Table
from leasecast.sources.models import saved_centers, load_saved_model, saved_tags
from leasecast.sources.tables import repartition_if_small, get_table_path
from leasecast.streaming.feeds import (
    deduplicate_stream,
    merge_stream,
    read_table_stream,
    read_parquet_stream,
)

__all__ = [
    "stream_score_listings",
    "stream_assemble_listings",
    "stream_tag_vocabulary",
    "stream_neighborhood_activity",
]

WINDOW_LENGTH, WINDOW_STEP = "7 days", "1 day"

_PREDICTIONS = Table.of_latest(
    "row_id string, updated_at timestamp_ntz, update_id bigint, listing_id bigint, prediction int",
    keys=["row_id"],
    order=UPDATE_ORDER,
)
_ASSEMBLED = Table.of_latest(
    "dataset string, row_id string, listing_id bigint, manager_id string, building_id string, "
    "has_label boolean, num_tags int, num_photos int, price_per_room double, "
    "description_length int, created_month int, created_day int, created_hour int, "
    "is_complete boolean, batch_no bigint",
    keys=["dataset", "row_id"],
    order=["batch_no"],
)
_WEEKLY_TAGS = Table.of_sums(
    "week_start date, tag string, n bigint", keys=["week_start", "tag"]
)
_ACTIVITY = Table.of_sums(
    "window_start date, neighborhood int, updates bigint, priced bigint, price_total double",
    keys=["window_start", "neighborhood"],
)
_MALFORMED = Table.of_rows(
    "file_id bigint, dataset string, column_name string, part_no bigint, body string"
)


def stream_score_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score new and updated listings as they arrive and upsert each listing's latest prediction.

    An older version never overwrites a newer one. The prediction is null while the latest version
    is incomplete.
    """
    model = load_saved_model(spark, data_dir, model_dir)
    tables = MergedTables(spark, out_dir, predictions=_PREDICTIONS)

    def merge_batch(batch_df: DataFrame) -> None:
        with cached(latest_per_key(batch_df, ["row_id"], UPDATE_ORDER)) as latest_df:
            tables.merge(predictions=model.score_all(latest_df, *UPDATE_ORDER))

    updates = read_table_stream(spark, data_dir, "listing_updates")
    merge_stream(
        updates.select("row_id", *UPDATE_ORDER, *REQUIRED_COLUMNS), tables, merge_batch
    )
    return tables.read("predictions").drop("updated_at")


def stream_assemble_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble listings from incoming column files, emitting each listing once it is complete.

    The first stream parses each file once and quarantines malformed files. The second keeps each
    listing's highest-precedence cells as state, storing lengths instead of text and array values.
    A correction file can update or retract a previously emitted listing.
    """
    tables = MergedTables(spark, out_dir, listings=_ASSEMBLED)
    quarantine = MergedTables(
        spark, f"{tables.path}/quarantine", column_files=_MALFORMED
    )
    parsed_dir = f"{tables.path}/parsed"
    length_columns = list(LENGTH_FEATURES)

    def parse_batch(files_df: DataFrame) -> None:
        # A replayed batch writes duplicate cells, which does not change the resolved values.
        files_df = repartition_if_small(
            files_df, get_table_path(data_dir, "column_files")
        )
        parse_result = parse_files(
            files_df, f"{parsed_dir}/{uuid.uuid4().hex}", length_columns
        )
        quarantine.merge(column_files=parse_result.malformed)

    merge_stream(
        read_table_stream(spark, data_dir, "column_files"), quarantine, parse_batch
    )

    is_needed = col("row_id").isNotNull() & col("column_name").isin(*LABELLED_COLUMNS)
    cells = read_parquet_stream(spark, f"{parsed_dir}/*/*", CELLS).filter(is_needed)
    features = {
        "price_per_room": price_per_room(),
        **extract_created_parts(col("created")),
    }
    changed_listings = (
        align_columns(cells, LABELLED_COLUMNS, length_columns)
        .withColumns({**features, "is_complete": is_complete()})
        .withColumnsRenamed({**LENGTH_FEATURES, "has_interest_level": "has_label"})
    )

    def merge_batch(batch_df: DataFrame) -> None:
        tables.merge(listings=batch_df.withColumn("batch_no", lit(tables.next_batch)))

    merge_stream(changed_listings, tables, merge_batch)
    return tables.read("listings").filter("is_complete").drop("is_complete", "batch_no")


def stream_tag_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Track the 20 most frequent tags per week and flag those in the saved vocabulary.

    Weeks start on Monday. Each listing version is counted exactly once.
    """
    tables = MergedTables(spark, out_dir, weekly_tags=_WEEKLY_TAGS)
    update_date = to_date("updated_at")
    updates = read_table_stream(spark, data_dir, "listing_updates").select(
        "update_id",
        date_sub(update_date, weekday(update_date)).alias("week_start"),
        "features",
    )
    merge_stream(
        deduplicate_stream(updates, "update_id"),
        tables,
        lambda batch_df: tables.merge(weekly_tags=count_tags(batch_df, "week_start")),
    )
    vocabulary = saved_tags(spark, data_dir, model_dir)
    order = [desc("n"), "tag"]
    return top_n_per_group(
        tables.read("weekly_tags"), ["week_start"], order, VOCABULARY_SIZE
    ).select(
        "week_start",
        (col("place") - 1).alias("tag_no"),
        "tag",
        "n",
        col("tag").isin(vocabulary).alias("is_saved"),
    )


def stream_neighborhood_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Track update volume and mean price per room by neighborhood over sliding seven-day windows.

    A new window starts every midnight. Each listing version is counted exactly once per window.
    """
    tables = MergedTables(spark, out_dir, activity=_ACTIVITY)
    updates = (
        read_table_stream(spark, data_dir, "listing_updates")
        .filter(has_location())
        .select(
            "update_id",
            "updated_at",
            assign_neighborhood(saved_centers(spark, data_dir, model_dir)).alias(
                "neighborhood"
            ),
            price_per_room().alias("price_per_room"),
        )
    )

    def merge_batch(batch_df: DataFrame) -> None:
        totals = batch_df.groupBy(
            window("updated_at", WINDOW_LENGTH, WINDOW_STEP), "neighborhood"
        ).agg(
            count("*").alias("updates"),
            count("price_per_room").alias("priced"),
            F.sum("price_per_room").alias("price_total"),
        )
        tables.merge(
            activity=totals.withColumn("window_start", to_date("window.start"))
        )

    merge_stream(deduplicate_stream(updates, "update_id"), tables, merge_batch)
    mean_price = try_divide("price_total", "priced").alias("mean_price_per_room")
    return tables.read("activity").select(
        "window_start", "neighborhood", "updates", mean_price
    )
