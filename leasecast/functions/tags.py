"""Normalization and encoding of amenity tags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    getbit,
    lit,
    lower,
    replace,
    transform,
    when,
)

from leasecast.functions.common import translate
from leasecast.schema import TAG_SLOTS


def normalize_tag(tag: Column) -> Column:
    """Lowercase a tag and remove ASCII hyphens. Whitespace is not trimmed."""
    return replace(lower(tag), lit("-"), lit(""))


def normalize_tags(tags: Column) -> Column:
    """Drop nulls from a tag array and normalize the remaining tags."""
    return transform(array_compact(tags), normalize_tag)


def tag_bits(tags: Column, vocabulary: Sequence[str]) -> Column:
    """Encode tags as a bitmask where bit n marks vocabulary tag n. A null array yields null."""
    masks = dict.fromkeys(vocabulary, 0)
    for tag_index, tag in enumerate(vocabulary):
        masks[tag] |= 1 << tag_index
    if not masks:
        return when(tags.isNotNull(), 0)

    def set_tag_bits(acc: Column, tag: Column) -> Column:
        return acc.bitwiseOR(coalesce(translate(normalize_tag(tag), masks), lit(0)))

    return aggregate(tags, lit(0), set_tag_bits)


def multi_hot_encode(bitmask: Column) -> dict[str, Column]:
    """Expand a ``tag_bits`` bitmask into one 0/1 column per tag slot.

    Slots beyond the vocabulary size are zero-padded so that later features keep their indexes.
    """
    return {
        slot: getbit(bitmask, lit(n)).cast("int") for n, slot in enumerate(TAG_SLOTS)
    }
