"""Test reports on a small set of listings against hand-computed expected values."""

import json
from statistics import fmean

import pytest

from leasecast.cli import JOBS
from tests.awkward_tables import SAVED_MODEL, START_TIME, make_listing
from tests.support import assert_same_rows, rows_of, write_tables

PRICE_SLOT = 28


def make_price_stump(
    tree_no: int, threshold: float, left_class: int, right_class: int
) -> list[dict]:
    node = {
        "tree_no": tree_no,
        "is_leaf": True,
        "slot": -1,
        "threshold": threshold,
        "categories": [],
    }
    return [
        {**node, "node_no": 1, "is_leaf": False, "slot": PRICE_SLOT, "prediction": 0.0},
        {**node, "node_no": 2, "prediction": float(left_class)},
        {**node, "node_no": 3, "prediction": float(right_class)},
    ]


# The votes for (low, medium, high) are (0, 1, 2) up to 1000, (1, 1, 1) up to 2000, (2, 1, 0) up to
# 3000 and (3, 0, 0) above that. The forest predicts high for rents up to 1000 and low otherwise.
FOREST = (
    make_price_stump(0, 1000, 2, 0)
    + make_price_stump(1, 2000, 2, 0)
    + make_price_stump(2, 3000, 1, 0)
)

FIELDS = (
    "row_id",
    "listing_id",
    "manager_id",
    "created",
    "price",
    "features",
    "interest_level",
)
LISTINGS = [
    make_listing(
        **dict(zip(FIELDS, values)), building_id="b", latitude=0.0, longitude=0.0
    )
    for values in [
        ("1", 1, "old", "2024-01-05 10:00:00", 950.0, ["Gym", "G-YM"], "high"),
        ("2", 1, "old", "2024-01-06 10:00:00", 1000.0, ["gym", "Lift"], "low"),
        ("3", 3, "new", "2024-01-07 10:00:00", 5000.0, [], "low"),
        ("4", 4, "new", "2024-02-01 10:00:00", 5000.0, ["lift", None], "HIGH"),
        ("5", 5, None, "yesterday", 500.0, None, "high"),
    ]
]
LIBSVM_LINES = ["2 29:500", "0 3:12 29:900", "0 6:-1.5 29:2500", "1 3:11 29:4000"]
LOOKUPS = [
    ("manager_score", "(old,0.5)"),
    ("manager_score", "(gone,1.0)"),
    ("building_score", "(b,2.0)"),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        **SAVED_MODEL | {"saved_forest": FOREST},
        train_listings=LISTINGS,
        test_listings=LISTINGS,
        example_lines=[
            {"line_id": n, "dataset": "train", "line_text": text}
            for n, text in enumerate(LIBSVM_LINES)
        ],
        saved_lookups=[
            {"line_id": n, "lookup_name": name, "line_text": text}
            for n, (name, text) in enumerate(LOOKUPS)
        ],
    )
    return lambda name: JOBS[name](spark, data_dir)


def test_monthly_class_metrics(report):
    assert_same_rows(
        report("monthly_class_metrics"),
        [
            ("2024-01", 0, 2, 1, 1, 1.0, 0.5, 2 / 3),
            ("2024-01", 1, 0, 0, 0, None, None, None),
            ("2024-01", 2, 1, 2, 1, 0.5, 1.0, 2 / 3),
            ("2024-02", 0, 0, 1, 0, 0.0, None, 0.0),
            ("2024-02", 1, 1, 0, 0, None, 0.0, 0.0),
            ("2024-02", 2, 0, 0, 0, None, None, None),
        ],
    )


def test_cold_start_metrics(report):
    assert_same_rows(
        report("cold_start_metrics"),
        [
            (True, True, 0, 1, 0, 0, None, 0.0, 0.0),
            (True, True, 1, 0, 0, 0, None, None, None),
            (True, True, 2, 1, 2, 1, 0.5, 1.0, 2 / 3),
            (False, True, 0, 1, 2, 1, 0.5, 1.0, 2 / 3),
            (False, True, 1, 1, 0, 0, None, 0.0, 0.0),
            (False, True, 2, 0, 0, 0, None, None, None),
        ],
    )


def test_rent_sensitivity(report):
    # Two of the four complete listings cost 5000 and always get three votes for low.
    assert_same_rows(
        report("rent_sensitivity"),
        [
            (20, -10, 2, 0, 2, (5 + 5) / 12),
            (20, -5, 2, 0, 2, (5 + 5) / 12),
            (20, 0, 2, 0, 2, (5 + 5) / 12),
            (20, 5, 3, 0, 1, (5 + 3) / 12),
            (20, 10, 4, 0, 0, (3 + 3) / 12),
        ],
    )


def test_vote_calibration(report):
    assert_same_rows(
        report("vote_calibration"),
        [
            (0, 0, 2, 0.0, 0.5),
            (0, 6, 1, 2 / 3, 1.0),
            (0, 9, 1, 1.0, 0.0),
            (1, 0, 1, 0.0, 1.0),
            (1, 3, 3, 1 / 3, 0.0),
            (2, 0, 2, 0.0, 0.0),
            (2, 6, 2, 2 / 3, 0.5),
        ],
    )


def test_lookup_coverage(report):
    assert rows_of(report("lookup_coverage")) == [
        ("building_score", 1, 5, 0, 0, 0, 2.0),
        ("manager_code", 0, 4, 4, 2, 0, -1.0),
        ("manager_score", 2, 4, 2, 1, 1, 0.75),
    ]


def test_tag_interest(report):
    # The four listings with a tag list have the labels 2, 0, 0 and 1, whose mean is 0.75.
    expected = [("gym", 1, 0, 1, 1.0, 1 / 0.75), ("lift", 1, 1, 0, 0.5, 0.5 / 0.75)]
    assert_same_rows(report("tag_interest"), expected)


def test_validate_listings(report):
    rows = report("validate_listings").collect()
    assert len(rows) == 19 + 17 and {row.checked for row in rows} == {5}
    violations = {
        "null_manager_id": 1,
        "null_features": 1,
        "bad_created": 1,
        "outside_box": 5,
    }
    violations["shared_listing_id"] = 2
    for dataset, expected in (
        ("train", violations | {"odd_label": 1}),
        ("test", violations),
    ):
        failed = {
            r.rule_name: r.failed for r in rows if r.dataset == dataset and r.failed
        }
        assert failed == expected


def test_category_range_check(report):
    rows = rows_of(report("category_range_check"))
    assert len(rows) == 25
    assert [row for row in rows if not row[-1]] == [
        ("train", 2, 12, 0, 1, 0, 12.0, False),
        ("train", 5, 15, 1, 0, 1, 0.0, False),
    ]


def test_incomplete_listings(spark, tmp_path):
    rows = {key: make_listing() for key in ("fine", "gaps", "wrong")}
    del (
        rows["fine"]["street_address"],
        rows["gaps"]["photos"],
        rows["gaps"]["interest_level"],
    )
    rows["wrong"] |= {
        "price": "3",
        "created": "today",
        "bathrooms": -4,
        "interest_level": None,
    }
    files = [
        {
            "file_id": n,
            "dataset": "train",
            "column_name": name,
            "arrived_at": START_TIME,
            "body": json.dumps(
                {key: row[name] for key, row in rows.items() if name in row}
            ),
        }
        for n, name in enumerate(make_listing())
    ]
    errors_df = JOBS["incomplete_listings"](
        spark, write_tables(tmp_path, column_files=files)
    )
    assert rows_of(errors_df.drop("dataset")) == [
        ("gaps", "interest_level", "absent"),
        ("gaps", "photos", "absent"),
        ("wrong", "bathrooms", "unusable"),
        ("wrong", "created", "unusable"),
        ("wrong", "price", "unusable"),
    ]


def test_out_of_fold_scores_use_only_other_folds(spark, tmp_path):
    def compute_scores(name: str, rows: list[dict]) -> list:
        data_dir = write_tables(tmp_path / name, train_listings=rows)
        return sorted(JOBS["out_of_fold_scores"](spark, data_dir).collect())

    rows = [
        make_listing(row_id=f"{n:02d}", manager_id=f"m{n % 3 if n else 9}")
        for n in range(40)
    ]
    before = compute_scores("before", rows)
    for row, scored in zip(rows, before):
        labels_by_manager = {}
        for other_row, other_scored in zip(rows, before):
            if other_scored.fold != scored.fold:
                labels_by_manager.setdefault(other_row["manager_id"], []).append(
                    other_scored.label
                )
        means = {
            manager: fmean(labels) for manager, labels in labels_by_manager.items()
        }
        expected = means.get(row["manager_id"], fmean(means.values()))
        assert scored.manager_score == pytest.approx(expected)

    high_label = {"interest_level": "high"}
    relabelled = [
        row | high_label if scored.fold == 0 else row
        for row, scored in zip(rows, before)
    ]
    changed_folds = {
        a.fold
        for a, b in zip(before, compute_scores("after", relabelled))
        if a[3:] != b[3:]
    }
    assert changed_folds == {1, 2, 3, 4}
