"""Test that chunked encoding matches the tokenizer's output for the full text."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from leasecast.llm.bpe import ArrowTokenizer, bisect_text, merge_leaf_tokens
from leasecast.llm.jobs import default_tokenizer_path

# Fragments sensitive to chunk boundaries: contractions, special tokens, combining marks and Hangul jamo.
TEXT_FRAGMENTS = [
    *"ab!'s1 \né😀Σ\u0301\u0323\u1112\u1161\u11ab",
    "'ll",
    "tion",
    "<|endoftext|>",
    "<|end",
]
FRAGMENT_RUNS = st.tuples(
    st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 151])
)
EDGE_CASE_TEXTS = st.lists(FRAGMENT_RUNS, max_size=40).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


def byte_level_tokenizer_path() -> str:
    return str(Path(default_tokenizer_path()).with_name("byte_bpe_50k.json"))


@pytest.fixture(
    scope="module", params=[default_tokenizer_path, byte_level_tokenizer_path]
)
def codec(request):
    return ArrowTokenizer(Path(request.param()).read_text())


def encode_in_chunks(encode, text, leaf_chars, encode_window=None):
    bounds = [*bisect_text(text, 0, len(text), leaf_chars), len(text)]
    leaf_tokens = [encode(text[start:end]) for start, end in zip(bounds, bounds[1:])]
    return merge_leaf_tokens(
        encode_window or encode, text, bounds, leaf_tokens
    ).tolist()


@settings(deadline=None, max_examples=150, database=None)
@given(text=EDGE_CASE_TEXTS, leaf_chars=st.sampled_from([17, 100, 300]))
@example(text="a" * 2001, leaf_chars=300)
@example(text="x" * 300 + "a" + "\u0316" * 600 + "\u0301" + "x" * 300, leaf_chars=300)
def test_chunked_and_cached_encoding_match_full_text_encoding(codec, text, leaf_chars):
    expected_ids = codec.tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_in_chunks(codec.encode_one, text, leaf_chars) == expected_ids
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [expected_ids]
    assert codec.decode(ids)[0].as_py() == codec.tokenizer.decode(
        expected_ids, skip_special_tokens=False
    )
