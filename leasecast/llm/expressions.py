"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
    zeroifnull,
)


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return coalesce(col("text"), lit(""))


def array_or_empty(values: Column) -> Column:
    """Return ``values``, replacing null with an empty array."""
    return coalesce(values, F.array())


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def array_indices(values: Column) -> Column:
    """Return the 0-based indices of an array."""
    return transform(values, lambda _, index: index)


def remove_at_indices(values: Column, indices: Column) -> Column:
    """Remove the array elements at the given 0-based ``indices``, in linear time."""
    return bind_once(
        values,
        lambda array: transform(
            array_except(array_indices(array), indices), lambda i: array[i]
        ),
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by stride doubling; appending one at a time would be quadratic."""

    def add_stride(totals: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            totals, lambda total, i: total + zeroifnull(get(totals, i - stride))
        )

    def add_all_strides(values: Column) -> Column:
        max_exponent = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), values, add_stride)

    return bind_once(numbers, add_all_strides)
