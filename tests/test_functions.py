"""Test column expressions against known values and Python reference implementations."""

import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    inline,
    length,
    lit,
    regexp_count,
    repeat,
    struct,
)

from leasecast.functions import libsvm
from leasecast.functions.geo import assign_neighborhood
from leasecast.functions.json_objects import (
    as_long,
    is_json_object,
    json_type,
    parse_object_entries,
)
from leasecast.functions.labels import encode_label, label_mix_code, argmax_class
from leasecast.functions.listing import extract_created_parts, price_per_room
from leasecast.functions.tags import multi_hot_encode, tag_bits
from leasecast.functions.text import description_length, terms
from leasecast.runtime import create_local_df
from tests.awkward_tables import INVALID_LINES, MALFORMED_BODIES


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates a column expression for each input row."""

    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in create_local_df(spark, rows, schema).select(expression).collect()
        ]

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, schema, cases):
        assert dict(zip(cases, evaluate(expression, schema, cases))) == cases

    return assert_cases


def test_encode_label_defaults_to_medium(check):
    cases = {"low": 0, "high": 2, "medium": 1, "HIGH": 1, "": 1, None: 1}
    check(encode_label(col("level")), "level string", cases)


def test_label_mix_codes(check):
    cases = {
        (0, 0, 0): -1,
        (2, 0, 0): 0,
        (2, 1, 0): 1,
        (3, 1, 1): 2,
        (2, 0, 1): 3,
        (1, 1, 0): 4,
        (1, 3, 1): 5,
        (0, 2, 0): 6,
        (0, 2, 1): 7,
        (1, 0, 1): 8,
        (0, 1, 1): 9,
        (1, 1, 3): 10,
        (5, 5, 1): 10,
        (0, 0, 2): 11,
    }
    check(label_mix_code(), "n_low int, n_medium int, n_high int", cases)


def test_argmax_breaks_ties_by_lowest_class(check):
    cases = {(1, 1, 1): 0, (0, 2, 2): 1, (2, 0, 2): 0, (0, 1, 2): 2}
    check(argmax_class(array("a", "b", "c")), "a int, b int, c int", cases)


def test_price_per_room_clamps_rooms_and_propagates_nulls(check):
    cases = {
        (3000, 0, 1): 1200,
        (3800, 3, 1.5): 800,
        (6000, 6, 3): 1000,
        (2000, 1, 0): 1000,
        (2000, 1, -4): None,
        (2000, None, 1): None,
        (2000, 1, None): None,
    }
    check(price_per_room(), "price double, bedrooms double, bathrooms double", cases)


def test_created_parts_are_extracted_without_calendar_validation(check):
    cases = {
        "2016-03-13 02:30:00": [3, 13, 2],
        "2024-02-30 25:00:00": [2, 30, 25],
        "2024-02-03 04:00:00\n": [None] * 3,
        "2024-02-03": [None] * 3,
        None: [None] * 3,
    }
    check(
        array(*extract_created_parts(col("created")).values()), "created string", cases
    )


def test_description_length(check):
    cases = {
        "": 1,
        "   ": 0,
        "...": 0,
        "a b.": 2,
        " a b": 3,
        "it's 2-bed": 4,
        "<br />Hi": 3,
        "café—bar": 1,
        "a_b$c": 3,
        None: None,
    }
    check(description_length(col("text")), "text string", cases)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(string.printable + "é\x85\xa0—😀", max_size=12), min_size=30))
def test_terms_and_length_match_python_tokenization(evaluate, texts):
    def tokenize(text):
        return re.split(f"[{re.escape(string.punctuation + string.whitespace)}]+", text)

    def count_tokens(text):
        return 1 + max(
            (i for i, token in enumerate(tokenize(text)) if token or not text),
            default=-1,
        )

    expression = struct(terms(col("text")), description_length(col("text")))
    expected = [
        ([token for token in tokenize(text) if token], count_tokens(text))
        for text in texts
    ]
    assert evaluate(expression, "text string", texts) == expected


def test_multi_hot_encoding_matches_whole_normalised_tags(evaluate):
    flags = multi_hot_encode(tag_bits(col("tags"), ["elevator", "doorman", "prewar"]))
    tag_lists = [
        ["Pre-War", None, "Elevator"],
        [" elevator", "pre war", "doormans"],
        [],
        None,
    ]
    assert evaluate(array(*flags.values()), "tags array<string>", tag_lists) == [
        [1, 0, 1] + [0] * 17,
        [0] * 20,
        [0] * 20,
        [None] * 20,
    ]


@pytest.mark.parametrize("vocabulary, bits", [([], 0), (["gym", "lift", "gym"], 0b101)])
def test_tag_bits_handles_empty_vocabulary_and_duplicate_tags(
    evaluate, vocabulary, bits
):
    actual = evaluate(
        tag_bits(col("tags"), vocabulary), "tags array<string>", [["Gym"], None]
    )
    assert actual == [bits, None]


def test_bounding_box_is_exclusive_and_ties_use_first_center(check):
    centers = [(-74.0, 40.6), (-73.8, 40.9), (-73.8, 40.9)]
    cases = {
        (-73.99, 40.7): 0,
        (-73.81, 40.9): 1,
        (-74.05, 40.7): 20,
        (-73.9, 40.95): 20,
        (0, 0): 20,
        (0, None): None,
    }
    check(assign_neighborhood(centers), "longitude double, latitude double", cases)


def test_is_json_object_requires_single_well_formed_object(check):
    # Intentionally malformed JSON.
    lenient = [
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "raw\ttab"}',
        '{"a": "\\q"}',
        "{a: 1}",
        "{},{}] x",
    ]
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\r\n', '{"end of text": {"a": 1}}']
    cases = dict.fromkeys(MALFORMED_BODIES + lenient, False) | dict.fromkeys(
        valid, True
    )
    check(is_json_object(col("body")), "body string", cases)


def test_as_long_accepts_only_integral_numbers_in_range(check):
    cases = {
        "7": 7,
        "7.0": 7,
        "700.00": 700,
        "-0.0": 0,
        "70e-1": 7,
        "1.0292037E7": 10292037,
    }
    cases |= {f"{n}{suffix}": n for n in (-(2**63), 2**63 - 1) for suffix in ("", ".0")}
    cases |= dict.fromkeys(
        ["7.5", "1e-30", "7.000000000000000000000001", '"7"', "true", "[7]"]
    )
    cases |= dict.fromkeys(
        [str(2**63), "9.223372036854775808e18", "-1e19", "1e999", "9" * 1200]
    )
    value = parse_object_entries(format_string('{"id": %s}', "number"))[0]["value"]
    check(as_long(value, json_type(value)), "number string", cases)


def test_long_json_string_is_not_truncated(spark):
    body = format_string('{"long": "%s", "short": "y"}', repeat(lit("x"), col("id")))
    entries_df = spark.range(21_000_000, 21_000_001).select(
        inline(parse_object_entries(body))
    )
    lengths = entries_df.select("key", length(col("value").cast("string")))
    assert dict(lengths.collect()) == {"long": 21_000_000, "short": 1}


def test_rejects_invalid_libsvm_lines(check):
    is_valid = libsvm.is_valid_example(libsvm.parse_line(col("line")))
    check(is_valid, "line string", dict.fromkeys(INVALID_LINES, False) | {"2": True})


_SLOT_VALUES = st.just(0.0) | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(_SLOT_VALUES, min_size=35, max_size=35), min_size=3, max_size=5)
)
def test_libsvm_lines_round_trip_and_omit_zeros(evaluate, examples):
    line = libsvm.format_line()
    expression = struct(libsvm.parse_line(line), regexp_count(line, lit(":")))
    assert evaluate(
        expression, "label int, slots array<double>", [(2, s) for s in examples]
    ) == [([2.0, *slots], sum(value != 0 for value in slots)) for slots in examples]
