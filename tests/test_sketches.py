"""Check that approximate and hashed results stay within their error bounds of the exact counts."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from leasecast.plans import descriptions, neighborhoods, profiling, tags
from leasecast.plans.descriptions_sql import DESCRIPTION_TERM_COUNTS
from leasecast.plans.examples_sql import LABELLED_EXAMPLES
from leasecast.plans.neighborhoods_sql import with_neighborhood
from leasecast.plans.tags_sql import TAG_FREQUENCIES
from tests.awkward_tables import SAVED_MODEL, make_listing
from tests.support import (
    LARGE_DATA_CONF,
    capture_record_counts,
    rows_of,
    run_sql,
    override_conf,
    read_table_rows,
    write_tables,
)


@pytest.fixture(
    autouse=True,
    params=[{}, LARGE_DATA_CONF],
    ids=["coalesced", "with_empty_partitions"],
)
def partitioning(spark, request):
    with override_conf(spark, request.param):
        yield


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a multi-file dataset whose tag, ID and value cardinalities far exceed sketch capacity."""
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(1)
    for part in range(3):
        ids = range(part * 12_000, (part + 1) * 12_000)
        write_tables(
            data_dir,
            train_listings=[
                make_listing(
                    row_id=str(n),
                    building_id=str(n),
                    features=[
                        f"free {n}",
                        f"text {n}",
                        f"tag {int(rng.expovariate(0.1))}",
                    ],
                )
                for n in ids
            ],
            example_lines=[
                {
                    "line_id": n,
                    "dataset": "train",
                    "line_text": f"0 29:{rng.random()} 33:{n}",
                }
                for n in ids
            ],
        )
    return write_tables(data_dir, **SAVED_MODEL)


@pytest.fixture(scope="module")
def all_unique_dir(tmp_path_factory):
    """Write listings in which every tag is unique, so there are no heavy hitters."""
    rows = [
        make_listing(row_id=str(n), features=[f"{n} {i}" for i in range(300)])
        for n in range(100)
    ]
    return write_tables(tmp_path_factory.mktemp("unique"), train_listings=rows)


DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir", "crowded_dir"]


@pytest.mark.parametrize("data", [*DATA_DIR_FIXTURES, "all_unique_dir"])
def test_approximate_vocabulary(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = {
        row["tag"]: row["n"] for row in run_sql(TAG_FREQUENCIES, data_dir).to_pylist()
    }
    total = sum(counts.values())
    rows = rows_of(tags.approx_tag_vocabulary(spark, data_dir))
    assert [tag_no for tag_no, _, _ in rows] == list(range(min(20, len(counts))))
    assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
    vocab_counts = {tag: counts.pop(tag) for _, tag, _ in rows}
    assert all(
        abs(estimate - vocab_counts[tag]) <= 0.001 * total for _, tag, estimate in rows
    )
    assert (
        not counts or max(counts.values()) <= min(vocab_counts.values()) + 0.002 * total
    )


def test_tags_are_not_shuffled_even_without_heavy_hitters(spark, all_unique_dir):
    with capture_record_counts(spark) as record_counts:
        assert tags.approx_tag_vocabulary(spark, all_unique_dir).count() == 20
    assert record_counts["shuffled"] < 1000


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_approximate_bins(spark, request, data):
    data_dir = request.getfixturevalue(data)
    examples = run_sql(LABELLED_EXAMPLES, data_dir)["slots"].to_pylist()
    columns = list(map(sorted, zip(*examples)))
    rows = rows_of(profiling.approx_feature_bins(spark, data_dir))
    slots = [1, *range(27, 35)] if examples else []
    assert [row[:3] for row in rows] == [
        (s, b, len(examples)) for s in slots for b in range(1, 32)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for slot, boundary_no, n, boundary in rows:
        low_rank = bisect_left(columns[slot], boundary)
        high_rank = bisect_right(columns[slot], boundary)
        assert low_rank < high_rank
        assert (
            low_rank - 1 - 0.001 * n
            <= boundary_no / 32 * n
            <= high_rank + 1 + 0.001 * n
        )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_approximate_entity_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""
    SELECT if(grouping(neighborhood) = 1, -1, neighborhood) AS area,
        count(*), count(DISTINCT manager_id), count(DISTINCT building_id)
    FROM ({with_neighborhood("FROM train_listings")})
    GROUP BY ROLLUP (neighborhood) HAVING area IS NOT NULL ORDER BY area
    """
    exact_rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    rows = rows_of(neighborhoods.approx_entity_counts(spark, data_dir))
    for row, expected in zip(rows, exact_rows, strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.03)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_hashed_vectors(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_term_counts = defaultdict(list)
    for row in run_sql(DESCRIPTION_TERM_COUNTS, data_dir).to_pylist():
        exact_term_counts[row["row_id"]].append(row["tf"])
    texts = {
        row["row_id"]: row["description"]
        for row in read_table_rows(data_dir, "train_listings")
    }

    rows = descriptions.hashed_tfidf_vectors(spark, data_dir).collect()
    assert sorted(r.row_id for r in rows) == sorted(
        k for k, v in texts.items() if v is not None
    )
    doc_freqs = Counter(bucket for row in rows for bucket in row.buckets)
    assert doc_freqs.total() >= 0.99 * sum(map(len, exact_term_counts.values()))
    vectors = {}
    for row in rows:
        assert vectors.setdefault(texts[row.row_id], row[1:]) == row[1:]
        assert row.buckets == sorted(
            {bucket for bucket in row.buckets if 0 <= bucket < 2**20}
        )
        assert row.num_terms == sum(row.counts) == sum(exact_term_counts[row.row_id])
        assert len(row.counts) <= len(exact_term_counts[row.row_id])
        idfs = [
            math.log((len(rows) + 1) / (doc_freqs[bucket] + 1))
            for bucket in row.buckets
        ]
        assert row.weights == pytest.approx(
            [tf * idf for tf, idf in zip(row.counts, idfs)]
        )
