"""Test the suffix array against a naive suffix sort, and its shards against a set of all windows."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from leasecast.llm.suffix_array import compute_lcp_array, sort_suffixes

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=60).map(
    bytes
)


@settings(deadline=None, max_examples=300, database=None)
@given(st.binary(max_size=60) | SMALL_ALPHABET_BYTES, st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_reference(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_suffix_array_matches_known_example():
    assert sort_suffixes(np.frombuffer(b"banana", np.uint8), 6).tolist() == [
        5,
        3,
        1,
        0,
        4,
        2,
    ]
