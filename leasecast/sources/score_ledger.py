"""Persisted scores that are updated incrementally from a label feed, without retraining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leasecast.functions.labels import label_mix_code, mean_label
from leasecast.operators.encoders import ENTITIES, ENTITY_KEY
from leasecast.operators.keyed import sum_per_key
from leasecast.operators.label_events import (
    compute_count_deltas,
    get_latest_labels,
    detect_label_changes,
)
from leasecast.runtime import checkpoint
from leasecast.schema import LABEL_ORDER
from leasecast.sources.key_layout import KeyLookup, get_or_create_keyed_copy
from leasecast.sources.merged_tables import MergedTables, Table

_LABELS_TABLE = Table.of_replacements(
    "row_id string, labelled_at timestamp_ntz, event_id bigint, label int",
    keys=["row_id"],
    order=LABEL_ORDER,
)
_SCORES_TABLE = Table.of_replacements(
    "entity string, entity_id string, n_low bigint, n_medium bigint, n_high bigint, "
    "score double, code int, batch_no bigint",
    keys=ENTITY_KEY,
    order=["batch_no"],
)


class ScoreLedger(MergedTables):
    """The ``scores`` table of class counts per entity id, and the underlying ``labels`` table.

    Tracking each listing's current label lets a correction retract the previous count, and makes
    duplicate or stale events no-ops.
    """

    def __init__(
        self, spark: SparkSession, path: str | None, entities: Sequence[str] = ENTITIES
    ):
        super().__init__(spark, path, labels=_LABELS_TABLE, scores=_SCORES_TABLE)
        self._entities = entities

    def start_from(self, counts: DataFrame) -> None:
        """Seed the ledger with class counts that no event retracts. No-op if already initialized."""
        if self.next_batch == 0:
            self.merge(labels=self.read("labels"), scores=self._scored(counts))

    def listing_ids(self, data_dir: str) -> DataFrame:
        """Return each test listing's entity ids, stored with the ledger and clustered by key."""
        id_columns = ["row_id", *(f"{entity}_id" for entity in self._entities)]
        folder = f"{self.path}/listings"
        return get_or_create_keyed_copy(
            self._spark,
            data_dir,
            "test_listings",
            folder,
            lambda df: df.select(id_columns),
        )

    def merge_labels(self, labels: DataFrame, listing_ids: DataFrame) -> None:
        """Merge one batch of encoded label events, ignoring events for unknown listings.

        Only the labels, listings and scores affected by the batch are looked up and written.
        """
        latest_labels = checkpoint(get_latest_labels(labels))
        key_lookup = KeyLookup(latest_labels.select("row_id"))
        changes = detect_label_changes(
            latest_labels, known=self.read("labels", key_lookup)
        )
        changes = checkpoint(changes.join(key_lookup.rows_of(listing_ids), "row_id"))
        deltas = compute_count_deltas(changes, self._entities)
        previous_scores = self.read("scores", KeyLookup(deltas.select(*ENTITY_KEY)))
        counts = sum_per_key(
            deltas.unionByName(previous_scores.select(*deltas.columns)), ENTITY_KEY
        )
        self.merge(labels=changes, scores=self._scored(counts))

    def _scored(self, counts: DataFrame) -> DataFrame:
        return counts.withColumns(
            {
                "score": mean_label(),
                "code": label_mix_code(),
                "batch_no": lit(self.next_batch),
            }
        )
