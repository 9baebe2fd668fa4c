"""Check the logistic regression solver for large description datasets against Spark ML."""

import random

import numpy as np
import pytest

from leasecast.operators import classifiers, regression
from leasecast.runtime import create_local_df
from leasecast.sources.models import write_model

LISTINGS_SCHEMA = "id int, label int, description string"


def probabilities(model, listings) -> np.ndarray:
    rows = sorted(classifiers.with_probabilities(model, listings).collect())
    return np.array([row.probabilities for row in rows])


def test_large_data_solver_matches_spark_ml_in_few_passes(spark, out_dir, monkeypatch):
    # Synthetic descriptions: frequent terms correlated with the label, plus rare terms.
    rng, rows = random.Random(1), [(0, 0, "")]
    for n, label in enumerate(rng.choices(range(3), [6, 3, 1], k=1500), 1):
        terms = (
            f"term{int(rng.paretovariate(0.6)) + label}"
            for _ in range(rng.randrange(30))
        )
        rows.append((n, label, " ".join(terms)))
    listings = create_local_df(spark, rows, LISTINGS_SCHEMA)
    monkeypatch.setitem(classifiers.UNTIL_CONVERGED, "tol", 1e-10)
    expected = probabilities(
        classifiers.train_on_descriptions(listings, "id"), listings
    )

    loss_calls = []
    original_loss = regression.mean_log_loss
    monkeypatch.setattr(
        regression,
        "mean_log_loss",
        lambda *a: loss_calls.append(a) or original_loss(*a),
    )
    monkeypatch.setattr(classifiers, "FEW_DESCRIPTIONS", 0)
    monkeypatch.setattr(classifiers, "ROWS_PER_TASK", 1000)
    model = write_model(
        spark, classifiers.train_on_descriptions(listings, "id"), out_dir
    )
    assert probabilities(model, listings) == pytest.approx(expected, abs=1e-4)
    assert 0 < len(loss_calls) < 20


def test_large_data_solver_handles_single_class(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "FEW_DESCRIPTIONS", 0)
    listings = create_local_df(spark, [(1, 1, ""), (2, 1, "")], LISTINGS_SCHEMA)
    model = classifiers.train_on_descriptions(listings, "id")
    assert probabilities(model, listings)[:, 1].min() > 0.99
