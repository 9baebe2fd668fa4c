"""Banded bit-parallel edit distance as a column expression.

Implements Myers' bit-vector algorithm with the diagonal band of Hyyrö (2003). Bit k of a vector
represents the cell k - max_edits rows below the main diagonal in the current column of the DP matrix.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    encode,
    getbit,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substring,
    when,
)

from leasecast.llm.expressions import bind_once

# The band plus an addition's carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30

_BYTES_PER_CODE_POINT = 4


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    # Appending the same sentinel to both strings avoids empty inputs without changing the distance.
    left_encoded, right_encoded = (
        encode_code_points(concat(s, lit("."))) for s in (left, right)
    )
    padding = lit(b"\xff" * (_BYTES_PER_CODE_POINT * max_edits))
    distance = bind_once(
        concat(padding, left_encoded),
        lambda rows: bind_once(
            right_encoded, lambda columns: _sweep_band(rows, columns, max_edits)
        ),
    )
    return when(F.abs(length(left) - length(right)) <= max_edits, distance)


def encode_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so ``slice_code_points`` can index it in constant time."""
    return encode(text, "UTF-32")


def slice_code_points(code_points: Column, position: Column, count: int = 1) -> Column:
    """Return ``count`` code points from a 0-based position, or fewer at the end of the text."""
    return substring(
        code_points,
        position * _BYTES_PER_CODE_POINT + 1,
        lit(count * _BYTES_PER_CODE_POINT),
    )


def _bitwise_or(*vectors: Column) -> Column:
    return reduce(lambda acc, vector: acc.bitwiseOR(vector), vectors)


def _bits(value: int) -> Column:
    return lit(value).cast("bigint")


def _band_state(vertical_pos: Column, vertical_neg: Column, distance: Column) -> Column:
    """Pack a DP column's vertical +1/-1 delta vectors and its value on the final cell's diagonal."""
    return struct(
        vertical_pos.alias("rises"),
        vertical_neg.alias("falls"),
        distance.alias("distance"),
    )


def _sweep_band(rows: Column, columns: Column, max_edits: int) -> Column:
    """Sweep the band across the DP matrix. ``rows`` is left-padded with ``max_edits`` unmatchable values."""
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    padding_mask = (1 << max_edits) - 1
    n_rows, n_columns = (
        (length(side) / _BYTES_PER_CODE_POINT).cast("int") for side in (rows, columns)
    )
    length_diff = n_rows - max_edits - n_columns

    def bitwise_nor(left: Column, right: Column) -> Column:
        return _bitwise_or(left, right).bitwiseXOR(_bits(band_mask))

    def compute_diagonal_zero(state: Column, match_mask: Column) -> Column:
        carried = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return _bitwise_or(carried, match_mask, state.falls).bitwiseAND(
            _bits(band_mask)
        )

    def next_state(state: Column, diagonal_zero: Column) -> Column:
        horizontal_pos = _bitwise_or(
            state.falls, bitwise_nor(diagonal_zero, state.rises)
        )
        horizontal_neg = diagonal_zero.bitwiseAND(state.rises)
        shifted_diagonal_zero = shiftright(diagonal_zero, 1)
        return _band_state(
            _bitwise_or(
                horizontal_neg, bitwise_nor(shifted_diagonal_zero, horizontal_pos)
            ),
            shifted_diagonal_zero.bitwiseAND(horizontal_pos),
            state.distance + 1 - getbit(diagonal_zero, length_diff + max_edits),
        )

    def step(state: Column, j: Column) -> Column:
        def build_match_mask(code_point: Column) -> Column:
            match_bits = (
                when(slice_code_points(rows, j + k) == code_point, _bits(1 << k))
                for k in range(width)
            )
            return _bitwise_or(*(bit.otherwise(_bits(0)) for bit in match_bits))

        diagonal_zero = bind_once(
            bind_once(slice_code_points(columns, j), build_match_mask),
            lambda bits: compute_diagonal_zero(state, bits),
        )
        # The distance never decreases along a diagonal, so stop updating once it exceeds the limit.
        return when(state.distance > max_edits, state).otherwise(
            bind_once(diagonal_zero, lambda bits: next_state(state, bits))
        )

    return aggregate(
        sequence(lit(0), n_columns - 1),
        _band_state(
            _bits(band_mask ^ padding_mask), _bits(padding_mask), F.abs(length_diff)
        ),
        step,
        lambda state: when(state.distance <= max_edits, state.distance),
    )
