"""Test that cells are shuffled as narrow rows and exported columns are written once."""

from pathlib import Path

from leasecast.operators import cells
from leasecast.sources import column_files
from tests.support import physical_plan, rows_of


def is_pivoted_after_shuffle(listings) -> bool:
    plan = physical_plan(listings)
    return plan.index("partial_max_by") < plan.index("Exchange hashpartitioning")


def read_prices(spark, root: Path, **file_contents: str):
    (folder := root / "train" / "train_price").mkdir(parents=True)
    for name, body in file_contents.items():
        (folder / name).write_text(body)
    return column_files.read_listings(spark, str(root), "train", ["price"])


def test_cells_are_pivoted_after_shuffle_and_last_file_takes_precedence(
    spark, tmp_path
):
    listings = read_prices(
        spark, tmp_path, b='{"1": 5, "2": null}', a='{"1": 1, "2": 2, "3": 3}', c="{"
    )
    assert is_pivoted_after_shuffle(listings)
    assert rows_of(listings.drop("dataset")) == [
        ("1", 5, True),
        ("2", None, True),
        ("3", 3, True),
    ]


def test_hot_key_cells_are_aggregated_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cells, "CELLS_PER_TASK", 10)
    listings = read_prices(
        spark, tmp_path, a="{" + ",".join(f'"1": {n}' for n in range(50)) + "}"
    )
    assert not is_pivoted_after_shuffle(listings)
    assert rows_of(listings.select("row_id", "price")) == [("1", 49)]


def test_exported_column_is_written_once(spark, out_dir, monkeypatch):
    listings = spark.range(3).selectExpr("string(id) AS row_id", "1d AS price")
    writer_cls, paths = type(listings.write), []
    write_text = writer_cls.text
    monkeypatch.setattr(
        writer_cls,
        "text",
        lambda self, path: paths.append(path) or write_text(self, path),
    )
    column_files.write_column_folders(listings, out_dir, "train")
    assert paths == [f"{out_dir}/train/train_price"]
