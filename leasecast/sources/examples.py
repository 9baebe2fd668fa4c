"""Read and write LIBSVM examples. Parsed examples have an ID, a ``label`` and 35 ``slots``."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from leasecast.functions import libsvm
from leasecast.functions.common import with_pushdown_barrier
from leasecast.runtime import cached
from leasecast.schema import DATASETS, LOW, SLOTS, TRAIN
from leasecast.sources.folders import exists
from leasecast.sources.tables import read_table, get_table_path, write_table
from leasecast.sources.text_lines import read_lines, write_lines

KEYED_LINES_SCHEMA = "row_id string, listing_id bigint, line_text string"

# Per-dataset line ID offset, which keeps IDs unique across the datasets' text directories.
LINE_IDS_PER_DATASET = 10**15


def example_lines(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Read the LIBSVM lines in ``data_dir``, optionally filtered to one dataset.

    Use the ``example_lines`` table if it exists. Otherwise read the ``<dataset>_data`` text
    directories, numbering lines in order with a separate ID range for each dataset.
    """
    if exists(spark, get_table_path(data_dir, "example_lines")):
        lines = read_table(spark, data_dir, "example_lines", spread=True)
        return lines.filter(col("dataset") == dataset) if dataset else lines

    def read_dataset(name: str) -> DataFrame:
        line_id = col("line_id") + LINE_IDS_PER_DATASET * DATASETS.index(name)
        lines = read_lines(spark, f"{data_dir}/{name}_data")
        return lines.withColumns({"line_id": line_id, "dataset": lit(name)})

    return reduce(
        DataFrame.unionByName, map(read_dataset, [dataset] if dataset else DATASETS)
    )


def _with_parsed_numbers(lines: DataFrame) -> DataFrame:
    numbers = with_pushdown_barrier(libsvm.parse_line(col("line_text")))
    return lines.select("*", numbers.alias("numbers"))


def _extract_valid_examples(parsed: DataFrame) -> DataFrame:
    numbers = col("numbers")
    return (
        parsed.filter(libsvm.is_valid_example(numbers))
        .withColumns(
            {"label": numbers[0].cast("int"), "slots": F.slice(numbers, 2, len(SLOTS))}
        )
        .drop("line_text", "numbers")
    )


def _is_invalid() -> Column:
    return ~(
        libsvm.is_valid_example(col("numbers"))
        | libsvm.is_blank_or_comment(col("line_text"))
    )


def _write_quarantine(invalid_lines: DataFrame, run: str) -> None:
    invalid_lines.drop("numbers").write.parquet(f"{run}/quarantine/example_lines")


def read_libsvm(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``label`` and ``slots``, keeping only valid examples."""
    return _extract_valid_examples(_with_parsed_numbers(lines))


def quarantine_lines(lines: DataFrame, run: str) -> None:
    """Write invalid lines to the run's quarantine directory, ignoring blanks and comments."""
    _write_quarantine(_with_parsed_numbers(lines).filter(_is_invalid()), run)


def store_examples(lines: DataFrame, run: str) -> DataFrame:
    """Write valid examples under ``run`` and quarantine invalid lines, parsing each line once."""
    invalid_text = when(_is_invalid(), col("line_text"))
    with cached(
        _with_parsed_numbers(lines).withColumn("line_text", invalid_text)
    ) as parsed:
        examples = write_table(_extract_valid_examples(parsed), f"{run}/examples")
        _write_quarantine(parsed.dropna(subset="line_text"), run)
    return examples


def read_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(line_id, label, slots)`` for the valid training lines in ``example_lines``."""
    return read_libsvm(example_lines(spark, data_dir, TRAIN)).drop("dataset")


def write_libsvm(examples: DataFrame, path: str, *order: str) -> None:
    """Write examples as sparse LIBSVM text files, optionally sorted by the ``order`` columns."""
    write_lines(examples, libsvm.format_line(), path, *order)


def write_training_examples(examples: DataFrame, run: str) -> None:
    """Write labelled examples as LIBSVM text under ``run``, sorted by label and row ID."""
    write_libsvm(examples, f"{run}/training_examples", "label", "row_id")


def read_training_lines(spark: SparkSession, run: str) -> DataFrame:
    """Read the lines that ``write_training_examples`` wrote under ``run``, with line IDs."""
    return read_lines(spark, f"{run}/training_examples")


def with_placeholder_label(examples: DataFrame) -> DataFrame:
    """Add a placeholder label of 0 to unlabelled examples, since LIBSVM requires a label."""
    return examples.withColumn("label", lit(LOW))


def write_scoring_examples(examples: DataFrame, run: str) -> DataFrame:
    """Write unlabelled examples as LIBSVM text, and return the same lines with their keys.

    LIBSVM has no key field, so the keyed lines are stored in a separate table alongside the text.
    """
    lines = with_placeholder_label(examples).select(
        "row_id", "listing_id", libsvm.format_line().alias("line_text")
    )
    keyed_lines = write_table(lines, f"{run}/keyed_scoring_examples")
    write_lines(keyed_lines, col("line_text"), f"{run}/scoring_examples")
    return keyed_lines


def read_scoring_lines(spark: SparkSession, run: str) -> DataFrame:
    """Read the keyed lines that ``write_scoring_examples`` wrote under ``run``."""
    return spark.read.schema(KEYED_LINES_SCHEMA).parquet(
        f"{run}/keyed_scoring_examples"
    )
