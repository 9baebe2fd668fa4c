"""Process label events, which arrive after their listing and may be late, duplicated or revised."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from leasecast.functions.common import timestamp_ntz_lit
from leasecast.functions.labels import encode_label
from leasecast.operators.encoders import ENTITY_KEY, explode_entities
from leasecast.operators.joins import Lookup, join_lookups
from leasecast.operators.keyed import latest_per_key, filter_newer_rows, sum_per_key
from leasecast.operators.ordered import with_running
from leasecast.schema import CLASSES, COUNT_COLUMNS, LABEL_ORDER, UPDATE_ORDER


def split_by_arrival_time(events: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split events into batches covering equal ``arrived_at`` intervals, earliest first."""
    start, end = events.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if start is None:
        return []
    boundaries = [
        start + (end - start) * i / num_batches for i in range(1, num_batches)
    ]
    batch_no = sum(
        ((col("arrived_at") > timestamp_ntz_lit(ts)).cast("int") for ts in boundaries),
        lit(0),
    )
    return [events.filter(batch_no == i) for i in range(num_batches)]


def encode_events(events: DataFrame) -> DataFrame:
    """Encode batch or streaming events as ``(row_id, labelled_at, event_id, label)``."""
    label = encode_label(col("interest_level"))
    return events.select("row_id", *LABEL_ORDER, label.alias("label"))


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest encoded event per listing, so corrections supersede earlier labels."""
    return latest_per_key(labels, ["row_id"], LABEL_ORDER)


def attach_labels(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Add each listing's current ``label``, which is null if it has no event."""
    labels = get_latest_labels(encode_events(events)).select("row_id", "label")
    return listings.join(labels, "row_id", "left")


def detect_label_changes(incoming: DataFrame, known: DataFrame) -> DataFrame:
    """Return the ``incoming`` labels that are new or newer than ``known``, with ``old_label``."""
    return filter_newer_rows(incoming, known, ["row_id"], LABEL_ORDER, "label")


def compute_count_deltas(changes: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Compute class count deltas per entity: +1 for each new label and -1 for each old label."""
    new_label = col("label")
    old_label = col("old_label")
    deltas = {
        COUNT_COLUMNS[c]: (new_label == c).cast("int")
        - old_label.eqNullSafe(c).cast("int")
        for c in CLASSES
    }
    return sum_per_key(
        explode_entities(changes.withColumns(deltas), *deltas, entities=entities),
        ENTITY_KEY,
    )


def join_versions_as_of(labels: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each label to its listing's version as of ``labelled_at``, dropping unmatched labels.

    Both inputs must be deduplicated. They are unioned into one timeline per listing and the latest
    version is forward-filled, which avoids joining every label to every version of its listing.
    """
    value_cols = [
        name for name in versions.columns if name not in ("row_id", *UPDATE_ORDER)
    ]
    updates = versions.select(
        "row_id",
        col("updated_at").alias("moment"),
        col("update_id").alias("edit_id"),
        struct(*UPDATE_ORDER, *value_cols).alias("version"),
    )
    timeline = updates.unionByName(
        labels.withColumn("moment", col("labelled_at")), allowMissingColumns=True
    )
    # Updates have a null event_id, so they sort before labels with the same timestamp.
    order = ["moment", "event_id", "edit_id"]
    return (
        with_running(timeline, ["row_id"], order, F.max, judged="version")
        .filter(col("event_id").isNotNull() & col("judged").isNotNull())
        .select(*labels.columns, "judged.*")
    )


def update_as_of_join(
    new_labels: DataFrame,
    new_versions: DataFrame,
    labels: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    """Recompute the as-of join rows that new labels or versions may add or change.

    Results before a listing's earliest new row are unaffected, so only the latest version is needed
    from that part of its history. The inputs may contain duplicates.
    """
    change_times = new_labels.select("row_id", "labelled_at").union(
        new_versions.select("row_id", "updated_at")
    )
    earliest_changes = change_times.groupBy("row_id").agg(
        F.min("labelled_at").alias("since")
    )
    cutoff_lookup = Lookup.measured(earliest_changes, ["row_id"])
    labels = join_lookups(labels, cutoff_lookup, spread_by="event_id").filter(
        "labelled_at >= since"
    )
    versions = join_lookups(versions, cutoff_lookup, spread_by="update_id")
    prior_versions = latest_per_key(
        versions.filter("updated_at < since"), ["row_id"], UPDATE_ORDER
    )
    versions = versions.filter("updated_at >= since").union(prior_versions)
    return join_versions_as_of(
        new_labels.unionByName(labels.drop("since")).distinct(),
        new_versions.unionByName(versions.drop("since")).distinct(),
    )
