"""Column expressions shared across formats and reports."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    conv,
    explode,
    inline,
    lit,
    map_from_arrays,
    md5,
    struct,
    substring,
    try_element_at,
)

# A decimal number with an optional exponent. Possessive quantifiers prevent backtracking on long
# digit sequences.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN."""
    return F.abs(number) < math.inf


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would apply the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown. Use it in a separate select.

    Pushing a filter through a projection duplicates the projected expression, which doubles the
    cost of parsing. Spark does not push filters on a generator's output below the generator.
    """
    return explode(array(value))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Generate one row per record in a fixed list. Record values may be columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def translate(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, key)


def deterministic_uniform(seed: int | Column, *key_columns: Column) -> Column:
    """Hash the seed and a row's key columns to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across reordering, repartitioning and recomputation.
    """
    digest = md5(
        concat_ws(":", *(lit(part).cast("string") for part in (seed, *key_columns)))
    )
    return conv(substring(digest, 1, 8), 16, 10).cast("double") / 2**32
