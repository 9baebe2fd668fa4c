"""Test near-duplicate grouping and its building blocks against brute-force comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leasecast.llm import tables
from leasecast.llm.components import connected_components
from leasecast.llm.shingles import hamming_lower_bound
from leasecast.runtime import create_local_df
from tests.support import rows_of

RESULT_COLUMNS = ("n_shingles", "component_id", "is_representative")


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200)), (7, 7)]
    with tables.scratch_workspace(spark) as workspace:
        roots = rows_of(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), workspace
            )
        )
    assert roots == [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 200)]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)))
def test_hamming_lower_bound_converges_monotonically_to_exact_distance(left, right):
    bounds = [
        hamming_lower_bound(np.sort([*left]), np.sort([*right]), depth)
        for depth in range(7)
    ]
    assert bounds == sorted(bounds) and bounds[-1] == len(left ^ right)
