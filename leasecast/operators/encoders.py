"""Target encoding of managers and buildings by the interest level of their listings."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnull,
    lit,
    try_divide,
    when,
)

from leasecast.functions.common import explode_records, translate
from leasecast.functions.labels import count_classes, label_mix_code, mean_label
from leasecast.operators.joins import (
    Lookup,
    fits_broadcast,
    join_derived_lookups,
    join_lookups,
    estimate_row_bytes,
)
from leasecast.operators.ordered import with_running
from leasecast.recipe import UNSEEN_CODE
from leasecast.runtime import checkpoint, create_local_df
from leasecast.schema import CLASSES, COUNT_COLUMNS

MANAGER, BUILDING = ENTITIES = ("manager", "building")
ENTITY_KEY = ("entity", "entity_id")

# Maps each lookup name to the entity whose id it is keyed by.
LOOKUP_ENTITIES = {
    "building_score": BUILDING,
    "manager_score": MANAGER,
    "manager_code": MANAGER,
}


def explode_entities(
    listings: DataFrame, *extra_cols: str, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Return ``(entity, entity_id, *extra_cols)`` for each non-null manager and building id."""
    ids = explode_records(
        {"entity": entity, "entity_id": col(f"{entity}_id")} for entity in entities
    )
    return listings.select(ids, *extra_cols).filter(col("entity_id").isNotNull())


def count_classes_by_entity(
    labelled: DataFrame, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Return ``(entity, entity_id, n_low, n_medium, n_high)``, which fully determine the encodings."""
    labels = explode_entities(labelled, "label", entities=entities)
    return labels.groupBy(*ENTITY_KEY).agg(*count_classes())


def lookups_from_counts(counts: DataFrame) -> DataFrame:
    """Return mean labels and manager codes as ``(lookup_name, lookup_key, lookup_value)``."""
    values = explode_records(
        [
            {"kind": "score", "lookup_value": mean_label()},
            {"kind": "code", "lookup_value": label_mix_code().cast("double")},
        ]
    )
    return (
        counts.select("entity", "entity_id", values)
        .select(
            concat_ws("_", "entity", "kind").alias("lookup_name"),
            col("entity_id").alias("lookup_key"),
            "lookup_value",
        )
        .filter(col("lookup_name").isin(*LOOKUP_ENTITIES))
    )


def _split_by_entity(
    table: DataFrame, **extra_aggs: Column
) -> tuple[list[Lookup], dict[str, dict]]:
    """Split a table keyed by ``entity`` and ``entity_id`` into one lookup per entity.

    Value columns are renamed to ``<entity>_<column>``. The pass that estimates lookup sizes also
    computes ``extra_aggs`` for each entity.
    """
    spark = table.sparkSession
    value_columns = [name for name in table.columns if name not in ENTITY_KEY]
    aggregates = {"size": F.sum(estimate_row_bytes(table)), **extra_aggs}
    summary = table.groupBy("entity").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    stats = {entity: dict.fromkeys(aggregates) for entity in ENTITIES}
    stats.update({row.entity: row.asDict() for row in summary.collect()})

    def build_lookup(entity: str) -> Lookup:
        lookup_df = table.filter(col("entity") == entity).select(
            col("entity_id").alias(f"{entity}_id"),
            *(col(name).alias(f"{entity}_{name}") for name in value_columns),
        )
        can_broadcast = fits_broadcast(spark, stats[entity]["size"] or 0)
        return Lookup(lookup_df, [f"{entity}_id"], can_broadcast)

    return [build_lookup(entity) for entity in ENTITIES], stats


class TrackRecordEncoder:
    """Target encoder that prepares the three lookups once for joins to any number of DataFrames."""

    def __init__(self, lookups: DataFrame):
        name = col("lookup_name")
        value = col("lookup_value")
        encodings = lookups.groupBy(
            translate(name, LOOKUP_ENTITIES).alias("entity"),
            col("lookup_key").alias("entity_id"),
        ).agg(
            F.max(when(name.endswith("_score"), value)).alias("score"),
            F.max(when(name.endswith("_code"), value)).cast("int").alias("code"),
        )
        self._lookups, self._figures = _split_by_entity(
            checkpoint(encodings), mean=avg("score")
        )

    def fallback_score(self, entity: str) -> float | None:
        """Return the score for unseen ids: the mean over ids (not listings), or None if no ids."""
        return self._figures[entity]["mean"]

    def attach(self, listings: DataFrame) -> DataFrame:
        """Add ``manager_code`` and, for both entities, ``<entity>_score`` and ``<entity>_seen``.

        Unseen ids get the fallback values; null ids get a null score and code.
        """

        def with_fallback(entity: str, kind: str, fallback: float | None) -> Column:
            value = coalesce(f"{entity}_{kind}", lit(fallback))
            return when(col(f"{entity}_id").isNotNull(), value)

        columns = {"manager_code": with_fallback(MANAGER, "code", UNSEEN_CODE)}
        for entity in ENTITIES:
            columns[f"{entity}_seen"] = col(f"{entity}_score").isNotNull()
            columns[f"{entity}_score"] = with_fallback(
                entity, "score", self.fallback_score(entity)
            )
        return (
            join_lookups(listings, *self._lookups)
            .withColumns(columns)
            .drop("building_code")
        )


def encode_leave_one_out(labelled: DataFrame) -> DataFrame:
    """Add leave-one-out scores and the manager code, computed without each listing's own label.

    An id with a single listing gets the unseen code and the mean score of all other ids. Scores are
    summed as decimals so that subtracting the listing's own score is exact and can't leak its label.
    """
    decimal_type = "decimal(19, 18)"
    lookups, stats = _split_by_entity(
        checkpoint(count_classes_by_entity(labelled)),
        ids=count("*"),
        total=F.sum(mean_label().cast(decimal_type)),
    )
    counted_lookups = (
        replace(
            lookup, row_count=sum(col(f"{entity}_{name}") for name in COUNT_COLUMNS)
        )
        for entity, lookup in zip(ENTITIES, lookups)
    )
    label = col("label")
    encoded = join_derived_lookups(labelled, *counted_lookups)
    for entity in ENTITIES:
        count_cols = [f"{entity}_{name}" for name in COUNT_COLUMNS]
        loo_counts = {
            count_cols[c]: col(count_cols[c]) - (label == c).cast("int")
            for c in CLASSES
        }
        others_total = (lit(stats[entity]["total"]) - label).cast("double")
        others_mean = try_divide(others_total, lit(stats[entity]["ids"]) - 1)
        # Every non-null id has counts. Checking those avoids carrying the id string through the joins.
        has_id = col(count_cols[0]).isNotNull()
        encoded = encoded.withColumns(loo_counts).withColumns(
            {
                f"{entity}_score": when(
                    has_id, coalesce(mean_label(count_cols), others_mean)
                ),
                f"{entity}_code": when(has_id, label_mix_code(count_cols)),
            }
        )
    return encoded.select(
        *labelled.columns, "manager_code", "manager_score", "building_score"
    )


def encode_out_of_fold(labelled: DataFrame, num_folds: int) -> DataFrame:
    """Add out-of-fold scores, computed only from listings outside each listing's ``fold``."""
    fold = col("fold")
    score_cols = [f"score_{n}" for n in range(num_folds)]
    oof_means = (
        avg(when(fold != n, col("label"))).alias(score_cols[n])
        for n in range(num_folds)
    )
    scores_by_id = (
        explode_entities(labelled, "label", "fold").groupBy(*ENTITY_KEY).agg(*oof_means)
    )
    lookups, means = _split_by_entity(
        checkpoint(scores_by_id), **{name: avg(name) for name in score_cols}
    )

    def select_score(entity: str) -> Column:
        by_fold = (
            coalesce(f"{entity}_{name}", lit(means[entity][name]))
            for name in score_cols
        )
        score = when(col(f"{entity}_id").isNotNull(), get(array(*by_fold), fold))
        return score.alias(f"{entity}_score")

    return join_lookups(labelled, *lookups).select(
        *labelled.columns, *map(select_score, ENTITIES)
    )


def encode_point_in_time(
    labelled: DataFrame, moment: Column | None = None
) -> DataFrame:
    """Per ``row_id``, return each entity's listing count and mean label strictly before ``created``.

    These are running sums over each id's listings. Also ordering by ``row_id`` allows a heavily
    skewed timestamp to be split into ranges.

    Every listing is shuffled once per id, so rows are kept narrow: the entity is encoded as an
    integer, and ``moment``, if given, replaces ``created``. It must have the same ordering and ties.
    """
    if moment is not None:
        labelled = labelled.withColumn("created", moment)
    entity_codes = {entity: code for code, entity in enumerate(ENTITIES)}
    history = explode_entities(labelled, "created", "row_id", "label").withColumns(
        {"entity": translate(col("entity"), entity_codes), "n": lit(1)}
    )
    running_totals = with_running(
        history,
        ENTITY_KEY,
        ["created", "row_id"],
        F.sum,
        strict=True,
        cut_hot_only=True,
        earlier="n",
        earlier_points="label",
    )

    aggregates = []
    for entity in ENTITIES:
        prior_count, prior_label_sum = (
            F.max(when(col("entity") == entity_codes[entity], col(name)))
            for name in ("earlier", "earlier_points")
        )
        aggregates.append(coalesce(prior_count, lit(0)).alias(f"{entity}_listings"))
        aggregates.append((prior_label_sum / prior_count).alias(f"{entity}_score"))
    without_ids = labelled.filter(
        coalesce("manager_id", "building_id").isNull()
    ).select("row_id")
    combined = running_totals.dropna(subset="row_id").unionByName(
        without_ids, allowMissingColumns=True
    )
    return combined.groupBy("row_id").agg(*aggregates)


def describe_refresh(saved: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Annotate each ``saved`` lookup entry with its ``old_value`` and added/kept/replaced status."""
    join_keys = ["lookup_name", "lookup_key"]
    for name, lookups in (("old_value", old), ("new_value", new)):
        saved = saved.join(
            lookups.select(*join_keys, col("lookup_value").alias(name)),
            join_keys,
            "left",
        )
    status = when(isnull("old_value"), "added").when(isnull("new_value"), "kept")
    status = status.otherwise("replaced").alias("status")
    return saved.select(*join_keys, "old_value", "lookup_value", status)


def measure_coverage(lookups: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the unmatched listings, unseen ids and unused keys for each of the three lookups."""
    listing_keys = explode_records(
        {"lookup_name": name, "lookup_key": col(f"{entity}_id"), "n": 1}
        for name, entity in LOOKUP_ENTITIES.items()
    )
    key_stats = (
        listings.select(listing_keys)
        .filter(col("lookup_key").isNotNull())
        .unionByName(lookups, allowMissingColumns=True)
        .groupBy("lookup_name", "lookup_key")
        .agg(count("n").alias("n"), F.max("lookup_value").alias("lookup_value"))
    )
    zero_counts = [(name, 0) for name in LOOKUP_ENTITIES]
    placeholders = create_local_df(
        lookups.sparkSession, zero_counts, "lookup_name string, n bigint"
    )
    n = col("n")
    is_saved = col("lookup_value").isNotNull()
    is_code = col("lookup_name").endswith("_code")
    return (
        key_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("lookup_name")
        .agg(
            count_if(is_saved).alias("saved_keys"),
            F.sum(n).alias("listings"),
            F.sum(when(is_saved, 0).otherwise(n)).alias("unseen_listings"),
            count_if(~is_saved & (n > 0)).alias("unseen_keys"),
            count_if(is_saved & (n == 0)).alias("idle_keys"),
            when(is_code, UNSEEN_CODE).otherwise(avg("lookup_value")).alias("fallback"),
        )
    )
