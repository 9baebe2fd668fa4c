"""End-to-end pipeline from column files to predictions, in four stages that share only files."""

from collections.abc import Callable
from functools import partial
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leasecast.operators.voting import Forest
from leasecast.plans import steps
from leasecast.runtime import run_concurrently, new_scratch_path
from leasecast.schema import TEST, TRAIN
from leasecast.sources.column_files import compute_dataset_fingerprint
from leasecast.sources.examples import read_scoring_lines, read_training_lines
from leasecast.sources.folders import (
    read_completion_note,
    find_latest_run,
    require_latest_run,
    create_run,
)
from leasecast.sources.models import read_artifacts, read_forest, write_artifacts

__all__ = ["run_all_stages", "run_stage"]

_TRACK_RECORD = {
    "manager_code": "int",
    "manager_score": "double",
    "building_score": "double",
}


def _run_scoring_set_stage(
    spark: SparkSession, data_dir: str, run: str, training_set: str
) -> None:
    steps.write_scoring_set(spark, data_dir, read_artifacts(spark, training_set), run)


def _run_forest_stage(
    spark: SparkSession, _data_dir: str, run: str, training_set: str
) -> None:
    """Train the forest and copy the feature artifacts into the run, making it a complete model."""
    run_concurrently(
        spark,
        lambda: steps.train_and_evaluate(read_training_lines(spark, training_set), run),
        lambda: write_artifacts(read_artifacts(spark, training_set), run),
    )


def _run_predictions_stage(
    spark: SparkSession, _data_dir: str, run: str, scoring_set: str, forest: str
) -> None:
    lines = read_scoring_lines(spark, scoring_set)
    steps.score_batch(
        Forest(read_forest(spark, forest)), lines, run, show=_TRACK_RECORD
    )


class _Stage(NamedTuple):
    """A pipeline stage's callable, output table, upstream dependencies and input dataset."""

    work: Callable[..., None]
    result: str
    needs: tuple[str, ...] = ()
    dataset: str | None = None


STAGES = {
    "training_set": _Stage(steps.write_training_set, "features", dataset=TRAIN),
    "scoring_set": _Stage(
        _run_scoring_set_stage, "features", ("training_set",), dataset=TEST
    ),
    "forest": _Stage(_run_forest_stage, "validation", ("training_set",)),
    "predictions": _Stage(
        _run_predictions_stage, "predictions", ("scoring_set", "forest")
    ),
}


def _run_stage(
    spark: SparkSession, data_dir: str, out_dir: str, name: str, reuse: bool
) -> str:
    """Run a stage and return its output table's path.

    If ``reuse`` is set and the latest run had the same inputs, return that run's output instead.
    """
    stage = STAGES[name]
    stage_dir = f"{out_dir}/{name}"
    upstream_runs = [
        require_latest_run(spark, f"{out_dir}/{upstream}") for upstream in stage.needs
    ]
    fingerprints = (
        [compute_dataset_fingerprint(spark, data_dir, stage.dataset)]
        if stage.dataset
        else []
    )
    cache_key = " ".join([*map(basename, upstream_runs), *fingerprints])
    run = find_latest_run(spark, stage_dir) if reuse else None
    if run is None or read_completion_note(spark, run) != cache_key:
        with create_run(spark, stage_dir, note=cache_key) as run:
            stage.work(spark, data_dir, run, *upstream_runs)
    return f"{run}/{stage.result}"


def run_stage(
    spark: SparkSession, data_dir: str, out_dir: str, stage: str
) -> DataFrame:
    """Force a new run of a single stage (training_set, scoring_set, forest or predictions).

    Its upstream stages must have completed under the same ``out_dir``.
    """
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; the stages are {', '.join(STAGES)}")
    return spark.read.parquet(_run_stage(spark, data_dir, out_dir, stage, reuse=False))


def run_all_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the training and scoring sets, train the forest and score the new listings.

    Returns each complete new listing's prediction and its manager and building target encodings.
    Rerunning with the same ``out_dir`` skips completed stages, unless their column files have
    changed or an upstream stage has been rerun. Other jobs can use ``<out_dir>/forest`` as a
    ``model_dir``.
    """
    run_if_stale = partial(
        _run_stage, spark, data_dir, out_dir or new_scratch_path(spark), reuse=True
    )
    run_if_stale("training_set")
    run_concurrently(
        spark, partial(run_if_stale, "scoring_set"), partial(run_if_stale, "forest")
    )
    return spark.read.parquet(run_if_stale("predictions"))
