"""LIBSVM format: a label followed by ascending ``index:value`` pairs for nonzero features."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from leasecast.functions.common import DECIMAL_PATTERN, is_finite
from leasecast.schema import CLASSES, SLOTS

_FEATURE_INDEXES = range(1, len(SLOTS) + 1)

# One optional capture group per index, so a match validates range and order and aligns the values.
_PAIRS_PATTERN = "".join(
    rf"(?: ++0*+{index}:({DECIMAL_PATTERN}))?+" for index in _FEATURE_INDEXES
)
_LINE_PATTERN = rf"\A *+({DECIMAL_PATTERN}){_PAIRS_PATTERN} *+\z"

# Pad each group with spaces, so that a missing index appears as two consecutive spaces.
_DENSE_REPLACEMENT = ",".join(f" ${group} " for group in range(1, len(SLOTS) + 2))


def is_blank_or_comment(line: Column) -> Column:
    """Check whether a line is blank or a comment and should be skipped."""
    return line.rlike(r"\A *+(?:#|\z)")


def parse_line(line: Column) -> Column:
    """Parse a line into a dense array of the label and all features, or null if malformed."""
    dense = nullif(regexp_replace(line, _LINE_PATTERN, _DENSE_REPLACEMENT), line)
    return split(replace(dense, lit("  "), lit("0")), ",").cast("array<double>")


def is_valid_example(values: Column) -> Column:
    """Check whether the result of ``parse_line`` has a known label and only finite values."""
    all_finite = is_finite(array_min(values)) & is_finite(array_max(values))
    return values.isNotNull() & values[0].isin(*CLASSES) & all_finite


def format_line() -> Column:
    """Format the ``label`` and ``slots`` columns as a LIBSVM line. Doubles round-trip exactly."""

    def format_pair(value: Column, index: Column) -> Column:
        return when(value != 0, concat_ws(":", index + 1, value))

    return concat_ws(" ", col("label").cast("double"), transform("slots", format_pair))
