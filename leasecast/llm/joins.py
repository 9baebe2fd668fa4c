"""Document keys, and helpers for joining results back to rows with heavily skewed keys."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from leasecast.runtime import get_shuffle_partitions

DOCUMENT_KEY_COLUMNS = ("rank", "variant")
NULL_ID_RANK = 2**63 - 1

# Maximum number of 64-bit hashes to broadcast as a set; their hash table takes about 130 MB.
MAX_BROADCAST_HASHES = 4_000_000


def document_key() -> dict[str, Column]:
    """Return the key columns that identify and order documents.

    Documents are ordered by ``doc_id``, nulls last. Rows with the same id and text count as one
    document. Different texts with the same id are separate documents, ordered by text hash.
    """
    rank = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_RANK))
    return {"rank": rank, "variant": xxhash64("text")}


def select_with_document_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only the document key and the given columns, to avoid column name collisions."""
    return docs.select(
        *(value.alias(name) for name, value in (document_key() | columns).items())
    )


def attach(
    df: DataFrame,
    join_key: Mapping[str, Column],
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` to ``df`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the single ``lookup_df`` row matching ``join_key`` as a struct, or
    null if there is no match. Temporary columns get unique names, so they cannot collide with those
    of ``df``. Pass a materialized ``lookup_df``: with a plain shuffle on both sides, Spark can
    split the rows of a hot key.
    """
    match_col = f"found_{uuid.uuid4().hex}"
    key_aliases = {name: f"{match_col}_{name}" for name in join_key}
    packed_df = lookup_df.select(
        *(col(name).alias(key_aliases[name]) for name in join_key),
        struct(*(name for name in lookup_df.columns if name not in join_key)).alias(
            match_col
        ),
    )
    keyed_df = df.withColumns(
        {key_aliases[name]: value for name, value in join_key.items()}
    )
    joined_df = keyed_df.join(packed_df, list(key_aliases.values()), "left")
    return joined_df.withColumns(build_columns(col(match_col))).drop(
        match_col, *key_aliases.values()
    )


def with_group_minima(
    df: DataFrame, key: str, salt_by: str, **values: Column
) -> DataFrame:
    """Add to each row the minimum of each of ``values`` over all rows with the same ``key``.

    A window over the rows would shuffle an entire group into one task. Instead, the rows are salted
    by ``salt_by``, and only one partial minimum per salt is combined.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)))
    partial_df = salted_df.groupBy(key, "salt").agg(
        *(F.min(v).alias(n) for n, v in values.items())
    )
    key_window = Window.partitionBy(key)
    minima_df = partial_df.withColumns(
        {name: F.min(name).over(key_window) for name in values}
    )
    return salted_df.join(minima_df, [key, "salt"]).drop("salt")
