"""Test the edit distance expression and segment join against a dynamic programming reference."""

import random

import pytest
from pyspark.sql.functions import col
from leasecast.llm.edit_distance import banded_edit_distance
from leasecast.runtime import create_local_df
from tests.llm import plain

RESULT_COLUMNS = ("n_lines", "n_exact_lines", "n_near_lines", "kept_text")


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    """Generate synthetic typos by randomly inserting, deleting or substituting characters."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_edit_distance_matches_reference(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab😀.", k=rng.randrange(n))) for n in (3, 12, 90) * 120
    ]
    pairs = [
        (text, add_typos(text, rng.randrange(2 * max_edits + 3), rng)) for text in texts
    ]
    distance = banded_edit_distance(col("a"), col("b"), max_edits)
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    for a, b, actual in pairs_df.select("*", distance).collect():
        expected = plain.edit_distance(a, b)
        assert actual == (expected if expected <= max_edits else None), (a, b)
