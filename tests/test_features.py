"""Test feature artifact fitting and the example files written by the feature jobs."""

import pytest

from leasecast.functions.libsvm import format_line
from leasecast.operators.features import apply_features, assemble_vector, fit_features
from leasecast.plans import exchange, features, features_sql, tags, tags_sql
from leasecast.runtime import create_local_df
from leasecast.schema import SLOTS
from leasecast.sources.examples import read_libsvm
from leasecast.sources.folders import require_latest_run
from leasecast.sources.models import read_artifacts, load_saved_artifacts
from leasecast.sources.tables import read_labelled_listings, read_table
from tests.awkward_tables import make_listing
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    nearest_center_index,
    physical_plan,
    rows_of,
    run_sql,
    read_text_lines,
    write_tables,
)


def test_features_match_hand_computed_values(spark, tmp_path):
    first = make_listing(
        row_id="1",
        listing_id=7000001,
        manager_id="m1",
        building_id="bA",
        created="2016-06-24 07:54:24",
        bathrooms=1.5,
        bedrooms=3.0,
        price=3800.0,
        latitude=0.0,
        longitude=0.0,
        features=["Pre-War", "Elevator"],
        photos=[],
        description="Sunny 3-bed, near park.",
        interest_level="high",
    )
    others = [
        make_listing(
            row_id="2",
            manager_id="m1",
            building_id="bA",
            interest_level="low",
            price=None,
        ),
        make_listing(
            row_id="3", manager_id="m1", building_id="bB", interest_level="low"
        ),
        make_listing(
            row_id="4", manager_id="m2", building_id="bB", interest_level="medium"
        ),
    ]
    unseen_listing = make_listing(
        row_id="1", manager_id="new", building_id="new", street_address=None
    )
    data_dir = write_tables(
        tmp_path, train_listings=[first, *others], test_listings=[unseen_listing]
    )
    train_df = read_labelled_listings(spark, data_dir)
    vocabulary = enumerate(["elevator", "doorman", "prewar"])
    artifacts = fit_features(train_df)._replace(
        vocabulary=create_local_df(spark, vocabulary, "tag_no int, tag string")
    )

    examples = assemble_vector(apply_features(artifacts, train_df, "label"))
    lines = dict(examples.select("row_id", format_line()).collect())
    assert set(lines) == {"1", "3", "4"}
    assert lines["1"] == (
        "2.0 1:20.0 2:3.0 3:6.0 4:24.0 5:7.0 6:1.5 7:3.0 8:1.0 10:1.0 28:2.0 29:3800.0 30:800.0 "
        "31:5.0 33:7000001.0 34:0.6666666666666666 35:1.0"
    )
    test_df = apply_features(artifacts, read_table(spark, data_dir, "test_listings"))
    unseen_df = test_df.select("manager_code", "manager_score", "building_score")
    assert_same_rows(unseen_df, [(-1, 5 / 6, 0.75)])


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_training_set(spark, request, out_dir, data):
    data_dir = request.getfixturevalue(data)
    train_df = features.build_training_set(spark, data_dir, out_dir)
    sql = features_sql.TRAINING_SET_WITHOUT_NEIGHBORHOOD
    assert_matches_sql(train_df.drop("neighborhood"), sql, data_dir)

    run_dir = require_latest_run(spark, out_dir)
    rows = train_df.orderBy("label", "row_id").collect()
    centers = [center[1:] for center in rows_of(read_artifacts(spark, run_dir).centers)]
    listings = run_sql(features_sql.INGESTED_TRAIN_LISTINGS, data_dir).to_pylist()
    points = {row["row_id"]: (row["longitude"], row["latitude"]) for row in listings}
    assert [row.neighborhood for row in rows] == [
        nearest_center_index(points[r.row_id], centers) for r in rows
    ]

    def parse_numbers(line):
        return [float(number) for number in line.replace(":", " ").split()]

    assert list(
        map(parse_numbers, read_text_lines(f"{run_dir}/training_examples"))
    ) == [
        [
            row.label,
            *(x for i, n in enumerate(SLOTS, 1) if row[n] for x in (i, float(row[n]))),
        ]
        for row in rows
    ]


def test_scoring_set_is_readable_by_spark_libsvm_source(spark, small_dir, out_dir):
    scoring_df = features.build_scoring_set(spark, small_dir, out_dir)
    folder = f"{require_latest_run(spark, out_dir)}/scoring_examples"
    rows = (
        spark.read.format("libsvm")
        .option("numFeatures", len(SLOTS))
        .load(folder)
        .collect()
    )
    assert sorted((row.label, *row.features.toArray()) for row in rows) == sorted(
        (0, *row) for row in scoring_df.select(*SLOTS).collect()
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_exported_lines_contain_expected_features(spark, request, out_dir, data):
    data_dir = request.getfixturevalue(data)
    exported = features.export_scoring_examples(spark, data_dir, out_dir)
    parsed_df = read_libsvm(exported)
    slots = parsed_df.select("row_id", "listing_id", "slots")
    assert_matches_sql(slots, features_sql.NEW_LISTING_SLOTS, data_dir)
    for row in parsed_df.collect():
        assert (row.label, row.num_pairs) == (0, sum(value != 0 for value in row.slots))
    written_lines = read_text_lines(
        f"{require_latest_run(spark, out_dir)}/scoring_examples"
    )
    assert sorted(written_lines) == sorted(row.line_text for row in exported.collect())


def test_export_filters_by_class(spark, awkward_dir):
    all_df = exchange.export_training_examples(spark, awkward_dir).drop("line_id")
    high_df = exchange.export_training_examples(
        spark, awkward_dir, only_class="high"
    ).drop("line_id")
    assert_same_rows(high_df, all_df.filter("label = 2"))


def test_empty_score_lookup_drops_all_listings(spark, awkward_dir):
    saved = load_saved_artifacts(spark, awkward_dir)
    artifacts = saved._replace(
        lookups=saved.lookups.filter("lookup_name <> 'building_score'")
    )
    assert apply_features(
        artifacts, read_table(spark, awkward_dir, "test_listings")
    ).isEmpty()


@pytest.mark.parametrize("name", ["vocabulary", "centers"])
def test_rejects_oversized_artifacts(spark, awkward_dir, name):
    saved = load_saved_artifacts(spark, awkward_dir)
    table = getattr(saved, name)
    oversized = saved._replace(**{name: table.union(table.limit(1))})
    with pytest.raises(ValueError, match="at most 20"):
        apply_features(oversized, read_table(spark, awkward_dir, "test_listings"))


def test_small_lookups_avoid_shuffle_and_address_column_is_pruned(spark, small_dir):
    listings = read_table(spark, small_dir, "test_listings")
    plan = physical_plan(
        apply_features(load_saved_artifacts(spark, small_dir), listings)
    )
    assert "hashpartitioning" not in plan and "street_address" not in plan


def test_stored_tag_lists_preserve_order(spark, medium_dir, out_dir):
    tags.tag_vocabulary(spark, medium_dir, out_dir)
    stored = spark.read.parquet(f"{require_latest_run(spark, out_dir)}/vocabulary")
    assert_matches_sql(stored, tags_sql.TAG_VOCABULARY, medium_dir)

    files = sorted(tags.tag_frequencies(spark, medium_dir).inputFiles())
    counts = [row.n for file in files for row in spark.read.parquet(file).collect()]
    assert counts == sorted(counts, reverse=True)
