"""Check that LIBSVM training stores valid examples and quarantines invalid lines in one pass."""

from leasecast.plans import steps
from leasecast.runtime import create_local_df

LINES_SCHEMA = "line_id bigint, line_text string"


def test_training_reads_each_line_once(spark, out_dir):
    # The malformed lines are synthetic test data.
    texts = [
        "0 1:2",
        "2.0 35:0.5",
        "# note",
        " ",
        None,
        "3 1:1",
        "1 2:1 1:1",
        "1 1:1e999",
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = create_local_df(spark, enumerate(texts), LINES_SCHEMA).mapInArrow(
        count_rows, LINES_SCHEMA
    )
    steps.train_and_evaluate(lines, out_dir, trees=2, depth=1)
    examples = spark.read.parquet(f"{out_dir}/examples").collect()
    assert sorted(examples) == [(0, 0, [2.0] + [0.0] * 34), (1, 2, [0.0] * 34 + [0.5])]
    invalid_rows = spark.read.parquet(f"{out_dir}/quarantine/example_lines").collect()
    assert sorted(invalid_rows) == list(enumerate(texts))[5:]
    assert rows_read.value == len(texts)
