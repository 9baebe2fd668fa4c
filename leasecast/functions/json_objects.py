"""Strict JSON object parsing on top of Spark's JSON functions, which are lenient by default."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_json,
    lit,
    map_entries,
    parse_json,
    replace,
    rint,
    schema_of_variant,
    struct,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from leasecast.functions.common import is_finite

# Accept only standard JSON and lift the length limits: by default, one long string or number makes
# the whole document fail to parse.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def is_json_object(text: Column) -> Column:
    """Check whether a string is exactly one valid JSON object, without decoding its values.

    Spark stops parsing after the first value, so the text is wrapped in an array and followed by a
    sentinel containing its hash. The sentinel is second only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"end of text":"'), sentinel, lit('"}]'))
    elements = from_json(
        wrapped, "array<struct<`end of text`: string>>", STRICT_JSON_OPTIONS
    )
    is_sentinel_second = array_position(elements["end of text"], sentinel).eqNullSafe(2)
    return text.rlike(r"\A\s*\{") & is_sentinel_second


def parse_object_entries(text: Column) -> Column:
    """Parse a valid object into ordered ``(key, value)`` variant entries, keeping duplicates."""
    entries = map_entries(from_json(text, "map<string, variant>", STRICT_JSON_OPTIONS))
    return coalesce(entries, _parse_entries_fallback(text))


def _parse_entries_fallback(text: Column) -> Column:
    """Parse an object whose nested objects have duplicate keys, which variants cannot represent.

    Such values become empty objects. To distinguish "3" from 3, the text is parsed a second time
    with a space after every quote, so that only string values start with a space.
    """

    def parse_string_entries(json_text: Column) -> Column:
        return map_entries(
            from_json(json_text, "map<string, string>", STRICT_JSON_OPTIONS)
        )

    def to_variant_entry(entry: Column, padded_entry: Column) -> Column:
        value = coalesce(
            when(padded_entry["value"].startswith(" "), entry["value"].cast("variant")),
            try_parse_json(coalesce(entry["value"], lit("null"))),
            parse_json(lit("{}")),
        )
        return struct(entry["key"].alias("key"), value.alias("value"))

    return zip_with(
        parse_string_entries(text),
        parse_string_entries(replace(text, lit('"'), lit('" '))),
        to_variant_entry,
    )


def json_type(value: Column) -> Column:
    """Return a variant's type name, used as ``kind`` below. A JSON null has type "VOID"."""
    return schema_of_variant(value)


def as_double(value: Column, kind: Column) -> Column:
    """Cast a finite JSON number to a double; return null for anything else, including "3"."""
    is_number = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    number = value.try_cast("double")
    return when(is_number & is_finite(number), number)


def as_long(value: Column, kind: Column) -> Column:
    """Cast an integral JSON number, including 7.0, to an exact bigint; return null otherwise."""
    number = value.try_cast("double")
    # Variants strip trailing zeros from decimals and store numbers with an exponent as doubles.
    is_integral = (kind == "BIGINT") | kind.like("DECIMAL(%,0)")
    is_integral |= (kind == "DOUBLE") & (rint(number) == number) & (number < 2.0**63)
    return when(is_integral, value.try_cast("bigint"))


def as_string(value: Column, kind: Column) -> Column:
    """Extract a JSON string; return null for any other type."""
    return when(kind == "STRING", value.try_cast("string"))


def as_string_array(value: Column, kind: Column) -> Column:
    """Extract a JSON array containing only strings and nulls; return null for anything else."""
    return when(
        kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), value.try_cast("array<string>")
    )
