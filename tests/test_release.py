"""Tests for prediction explanations and for promoting a model only when it performs better."""

from collections import defaultdict
from pathlib import Path
from statistics import fmean

import pytest

from leasecast.plans import release, scoring
from leasecast.plans.examples_sql import LABELLED_EXAMPLES
from leasecast.plans.features_sql import NEW_LISTING_SLOTS
from leasecast.sources.folders import require_latest_run
from tests.awkward_tables import START_TIME, TABLES, make_listing
from tests.support import rows_of, run_sql, write_tables

NODES = {(node["tree_no"], node["node_no"]): node for node in TABLES["saved_forest"]}
TREE_NUMBERS = sorted({tree_no for tree_no, _ in NODES})


def path(tree_no: int, features: list[float]) -> list[tuple[int, int]]:
    """Return the ``(tree_no, node_no)`` keys on an example's decision path, from root to leaf."""
    node_keys = [(tree_no, 1)]
    while not (node := NODES[node_keys[-1]])["is_leaf"]:
        value = features[node["slot"]]
        goes_left = (
            value in node["categories"]
            if node["categories"]
            else value <= node["threshold"]
        )
        node_keys.append((tree_no, 2 * node["node_no"] + (not goes_left)))
    return node_keys


def test_contributions_match_reference_tree_traversal(spark, awkward_dir):
    votes = defaultdict(list)
    for features in run_sql(LABELLED_EXAMPLES, awkward_dir)["slots"].to_pylist():
        for node_keys in (path(tree_no, features) for tree_no in TREE_NUMBERS):
            for key in node_keys:
                votes[key].append(NODES[node_keys[-1]]["prediction"])

    def node_value(key) -> float:
        if NODES[key]["is_leaf"]:
            return NODES[key]["prediction"]
        return fmean(votes[key]) if votes[key] else node_value((key[0], key[1] // 2))

    explanations = {
        r.row_id: r for r in scoring.explain_predictions(spark, awkward_dir).collect()
    }
    for listing in run_sql(NEW_LISTING_SLOTS, awkward_dir).to_pylist():
        row = explanations.pop(listing["row_id"])
        expected = [0.0] * 35
        for node_keys in (path(tree_no, listing["slots"]) for tree_no in TREE_NUMBERS):
            for parent, child in zip(node_keys, node_keys[1:]):
                expected[NODES[parent]["slot"]] += (
                    node_value(child) - node_value(parent)
                ) / len(TREE_NUMBERS)
        assert row.contributions == pytest.approx(expected)
        assert row.base_interest == pytest.approx(
            fmean(node_value((n, 1)) for n in TREE_NUMBERS)
        )
        assert row.expected_interest == pytest.approx(row.base_interest + sum(expected))
    assert not explanations


def test_explanations_are_empty_without_examples(spark, tmp_path):
    data_dir = write_tables(tmp_path, **TABLES | {"example_lines": []})
    assert scoring.explain_predictions(spark, data_dir).collect() == []


def write_release_tables(data_dir, recent_level: str | None) -> str:
    """Write cheap listings with high interest and a single-leaf forest that always predicts "low"."""
    levels = ["low", "high"] * 60
    prices = {"low": 9000.0, "high": 900.0}
    rows = [
        make_listing(row_id=str(n), price=prices[v], interest_level=v)
        for n, v in enumerate(levels)
    ]
    timestamps = {"labelled_at": START_TIME, "arrived_at": START_TIME}
    events = [
        {
            "event_id": n,
            "row_id": str(n),
            "interest_level": recent_level or level,
            **timestamps,
        }
        for n, level in enumerate(levels[:40])
    ]
    leaf = {
        **NODES[0, 1],
        "is_leaf": True,
        "slot": -1,
        "categories": [],
        "prediction": 0.0,
    }
    overrides = {"train_listings": rows, "test_listings": rows, "label_events": events}
    return write_tables(data_dir, **TABLES | overrides | {"saved_forest": [leaf]})


def predictions(spark, data_dir, model_dir) -> dict:
    scored_df = scoring.score_listings(spark, data_dir, model_dir=str(model_dir))
    return dict(rows_of(scored_df.select("row_id", "prediction")))


@pytest.mark.parametrize(
    "recent_level, winner, loser, folder",
    [
        (None, "candidate", "saved", "previous-*"),
        ("low", "saved", "candidate", "candidate-*"),
    ],
)
def test_publishes_better_model_and_archives_the_other(
    spark, tmp_path, out_dir, recent_level, winner, loser, folder
):
    data_dir = write_release_tables(tmp_path / "data", recent_level)
    rows = release.promote_better_model(spark, data_dir, out_dir, trees=20).collect()
    assert len(rows) == 40
    for row in rows:
        assert (
            row.promoted
            == (winner == "candidate")
            == (row.candidate_recall > row.saved_recall)
        )
        assert row.saved_recall == (1 if recent_level else 0.5)

    (archived_dir,) = Path(require_latest_run(spark, out_dir)).glob(folder)
    for name, model_dir in ((winner, out_dir), (loser, archived_dir)):
        predictions_by_id = predictions(spark, data_dir, model_dir)
        assert all(
            row[f"{name}_prediction"] == predictions_by_id[row.row_id] for row in rows
        )


def test_interrupted_release_publishes_nothing(spark, empty_dir, out_dir, monkeypatch):
    def interrupt(report, _):
        assert report.collect() == []
        raise InterruptedError

    monkeypatch.setattr(release, "write_table", interrupt)
    with pytest.raises(InterruptedError):
        release.promote_better_model(spark, empty_dir, out_dir)
    with pytest.raises(FileNotFoundError):
        require_latest_run(spark, out_dir)
