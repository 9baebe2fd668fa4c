"""Check neighborhood fitting and refinement against a pure-Python k-means reference."""

import math
from statistics import fmean

import pytest

from leasecast.operators.neighborhoods import _cache_distinct_points
from leasecast.plans import neighborhoods
from leasecast.sources.folders import require_latest_run
from tests.awkward_tables import make_listing
from tests.support import (
    assert_same_rows,
    is_in_city,
    nearest_center_index,
    rows_of,
    read_table_rows,
    write_tables,
)


def read_city_points(data_dir) -> list:
    points = [
        (row["longitude"], row["latitude"])
        for row in read_table_rows(data_dir, "train_listings")
    ]
    return list(filter(is_in_city, points))


def members(points, centers) -> list[list]:
    clusters = [[] for _ in centers]
    for point in points:
        clusters[nearest_center_index(point, centers)].append(point)
    return clusters


def mean(points):
    return tuple(map(fmean, zip(*points)))


def cost(points, center) -> float:
    return math.fsum(math.dist(point, center) ** 2 for point in points)


def expected_cluster_report(points, centers) -> list[tuple]:
    clusters = members(points, centers)
    return [
        (i, *c, len(clusters[i]), cost(clusters[i], c)) for i, c in enumerate(centers)
    ]


def assert_converged(rows, points, k):
    centers = [row[1:3] for row in rows]
    assert len(set(centers)) == len(centers) == min(k, len(set(points)))
    assert_same_rows(rows, expected_cluster_report(points, centers))
    for center, cluster in zip(centers, members(points, centers)):
        assert is_in_city(center)
        assert not cluster or math.dist(center, mean(cluster)) <= 1.0001e-4


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_fit_converges_and_saves_centers(spark, request, out_dir, data):
    data_dir = request.getfixturevalue(data)
    rows = rows_of(neighborhoods.fit_neighborhoods(spark, data_dir, out_dir))
    points = read_city_points(data_dir)
    assert_converged(rows, points, 20)
    assert sum(row[-1] for row in rows) <= cost(points, mean(points)) / 10
    assert (
        rows_of(spark.read.parquet(f"{require_latest_run(spark, out_dir)}/centers"))
        == rows
    )


@pytest.mark.parametrize("spots", [0, 1, 20, 22])
def test_center_count_is_capped_by_distinct_points(spark, tmp_path, spots):
    points = [(-73.9, 40.6 + 0.3 / 2**i) for i in range(spots)] * 3 + [(0.0, 0.0)]
    listings = [
        make_listing(row_id=str(n), longitude=x, latitude=y)
        for n, (x, y) in enumerate(points)
    ]
    data_dir = write_tables(tmp_path, train_listings=listings)
    assert_converged(
        rows_of(neighborhoods.fit_neighborhoods(spark, data_dir)), points[:-1], 20
    )


def test_fit_is_independent_of_row_order_and_file_layout(spark, small_dir, tmp_path):
    listings = read_table_rows(small_dir, "train_listings")
    for part in (listings[::-2], listings[-2::-2]):
        write_tables(tmp_path, train_listings=part)
    refitted = neighborhoods.fit_neighborhoods(spark, str(tmp_path))
    assert rows_of(refitted) == rows_of(
        neighborhoods.fit_neighborhoods(spark, small_dir)
    )


def test_sweep_converges_and_cost_decreases_with_k(spark, medium_dir):
    rows = rows_of(neighborhoods.neighborhood_count_sweep(spark, medium_dir))
    total_costs = []
    for k in (5, 10, 20, 40):
        fit_rows = [row for row in rows if row[0] == k]
        assert_converged(
            [row[1:-1] for row in fit_rows], read_city_points(medium_dir), k
        )
        assert fit_rows[0][-1] == pytest.approx(sum(row[-2] for row in fit_rows))
        total_costs.append(fit_rows[0][-1])
    assert total_costs == sorted(total_costs, reverse=True)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_refinement_matches_reference_kmeans(spark, request, out_dir, data):
    data_dir = request.getfixturevalue(data)
    saved_centers = sorted(
        tuple(center.values()) for center in read_table_rows(data_dir, "saved_centers")
    )
    points, centers = read_city_points(data_dir), [
        center[1:] for center in saved_centers
    ]
    iterations, shift = 0, math.inf
    while shift > 1e-4:
        new_centers = [
            mean(cluster) or center
            for cluster, center in zip(members(points, centers), centers)
        ]
        iterations, shift, centers = (
            iterations + 1,
            max(map(math.dist, centers, new_centers)),
            new_centers,
        )

    refined = neighborhoods.refine_neighborhoods(spark, data_dir, out_dir)
    assert_same_rows(
        refined,
        [(*row, iterations) for row in expected_cluster_report(points, centers)],
    )
    assert (
        rows_of(
            spark.read.parquet(f"{require_latest_run(spark, out_dir)}/previous_centers")
        )
        == saved_centers
    )


def test_model_dir_resolves_to_latest_or_specific_run(
    spark, small_dir, awkward_dir, out_dir
):
    fitted = neighborhoods.fit_neighborhoods(spark, small_dir, out_dir)
    first_run = require_latest_run(spark, out_dir)
    refined = neighborhoods.refine_neighborhoods(
        spark, awkward_dir, out_dir, model_dir=out_dir
    )
    listings = read_table_rows(small_dir, "test_listings")
    geocoded = [
        row for row in listings if None not in (row["longitude"], row["latitude"])
    ]
    for model_dir, model in ((first_run, fitted), (out_dir, refined)):
        centers = [row[1:3] for row in rows_of(model)]
        assert_same_rows(
            neighborhoods.assign_neighborhoods(spark, small_dir, model_dir).dropna(),
            [
                (
                    r["row_id"],
                    nearest_center_index((r["longitude"], r["latitude"]), centers),
                )
                for r in geocoded
            ],
        )


@pytest.mark.parametrize("rows, tasks", [(50, 5), (160, 16), (2560, 64)])
def test_clustering_partition_count_grows_sublinearly(spark, monkeypatch, rows, tasks):
    monkeypatch.setattr("leasecast.operators.neighborhoods.ROWS_PER_TASK", 10)
    listings = spark.range(rows).selectExpr(
        "-74d + id / 1e5 AS longitude", "40.7d AS latitude"
    )
    with _cache_distinct_points(listings) as points:
        assert (points.rdd.getNumPartitions(), points.count()) == (tasks, rows)
