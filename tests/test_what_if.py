"""Test permutation importance against a pure-Python reference implementation."""

from collections import Counter
from statistics import correlation, fmean

import pytest
from pyspark.sql.functions import array

from leasecast.operators.what_if import with_random_partner
from leasecast.plans.evaluation import permutation_importance
from leasecast.schema import SLOTS
from leasecast.sources.examples import read_labelled_examples
from tests.awkward_tables import SAVED_MODEL
from tests.support import assert_same_rows, rows_of, tree_votes


def test_partners_are_a_random_permutation_independent_of_partitioning(spark):
    examples = spark.range(5000).withColumn("slots", array("id"))
    pairs = rows_of(with_random_partner(examples, "id"))
    ids = [row[0] for row in pairs]
    partner_ids = [row[2][0] for row in pairs]
    assert sorted(partner_ids) == ids and all(map(int.__ne__, ids, partner_ids))
    assert correlation(ids, partner_ids) == pytest.approx(0, abs=0.06)
    assert rows_of(with_random_partner(examples.repartition(3), "id")) == pairs


def test_permutation_importance(spark, awkward_dir):
    rows = with_random_partner(
        read_labelled_examples(spark, awkward_dir), "line_id"
    ).collect()

    def predict(features) -> int:
        votes = Counter(tree_votes(SAVED_MODEL["saved_forest"], features))
        return max(range(3), key=votes.__getitem__)

    def accuracy(permuted_index: int | None) -> float:
        return fmean(
            predict(
                [
                    (r.partner_slots if n == permuted_index else r.slots)[n]
                    for n in range(35)
                ]
            )
            == r.label
            for r in rows
        )

    baseline = accuracy(None)
    permuted = list(map(accuracy, range(35)))
    assert len(set(permuted)) > 1
    assert_same_rows(
        permutation_importance(spark, awkward_dir),
        [
            (n, name, permuted[n], baseline - permuted[n])
            for n, name in enumerate(SLOTS)
        ],
    )


def test_importances_are_null_on_empty_input(spark, empty_dir):
    expected = [(n, name, None, None) for n, name in enumerate(SLOTS)]
    assert rows_of(permutation_importance(spark, empty_dir)) == expected
