"""Tests for the end-to-end pipeline, resuming interrupted runs, and the CLI."""

import json
from pathlib import Path
from statistics import fmean

import pytest

from leasecast import cli
from leasecast.plans import exchange, scoring, stages, steps
from leasecast.plans.features_sql import INGESTED_TRACK_RECORDS
from leasecast.plans.tags_sql import TAG_VOCABULARY
from leasecast.sources.folders import require_latest_run
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    rows_of,
    override_conf,
    read_text_lines,
)


def count_stage_attempts(out_dir) -> list[int]:
    return [len(list(Path(out_dir, stage).glob("run-*"))) for stage in stages.STAGES]


def test_interrupted_run_resumes_at_incomplete_stage(
    spark, medium_dir, out_dir, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(steps, "train_forest", interrupt)
        stages.run_all_stages(spark, medium_dir, out_dir)
    assert count_stage_attempts(out_dir) == [1, 1, 1, 0]

    predictions = stages.run_all_stages(spark, medium_dir, out_dir)
    assert count_stage_attempts(out_dir) == [1, 1, 2, 1]
    assert_matches_sql(
        predictions.drop("prediction"), INGESTED_TRACK_RECORDS, medium_dir
    )
    rows = predictions.collect()
    assert fmean(r.manager_score for r in rows if r.prediction > 0) > fmean(
        r.manager_score for r in rows if r.prediction == 0
    )

    stages.run_stage(spark, medium_dir, out_dir, "scoring_set")
    rerun_predictions = stages.run_all_stages(spark, medium_dir, out_dir)
    assert count_stage_attempts(out_dir) == [1, 2, 2, 2]
    assert rows_of(rerun_predictions) == rows_of(predictions)


def test_new_input_reruns_only_downstream_stages(spark, awkward_dir, tmp_path, out_dir):
    exchange.export_column_files(spark, awkward_dir, str(tmp_path / "files"))
    data_dir = require_latest_run(spark, str(tmp_path / "files"))
    before = rows_of(stages.run_all_stages(spark, data_dir, out_dir))

    Path(data_dir, "test/test_price/withdrawn.json").write_text(
        json.dumps({before[0][0]: None})
    )
    after = stages.run_all_stages(spark, data_dir, out_dir)
    assert count_stage_attempts(out_dir) == [1, 2, 1, 2]
    assert rows_of(after) == before[1:]

    scored_df = scoring.score_column_files(
        spark, data_dir, model_dir=f"{out_dir}/forest"
    )
    assert rows_of(scored_df) == rows_of(after.select(scored_df.columns))


def test_stage_requires_upstream_outputs(spark, small_dir, out_dir):
    with pytest.raises(FileNotFoundError, match="training_set"):
        stages.run_stage(spark, small_dir, out_dir, "forest")


def test_prediction_lines_are_written_in_input_order(spark, medium_dir, out_dir):
    with override_conf(spark, LARGE_DATA_CONF):
        keyed_predictions = rows_of(
            scoring.predict_interest(spark, medium_dir, out_dir)
        )
    lines = read_text_lines(f"{require_latest_run(spark, out_dir)}/prediction_lines")
    assert lines == [f"{prediction}.0" for _, prediction in keyed_predictions]


def test_cli_runs_job_and_saves_result(spark, small_dir, out_dir, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "tag_vocabulary",
            "--data-dir",
            small_dir,
            "--out-dir",
            out_dir,
            "--save-as",
            result_path,
        ]
    )
    assert_matches_sql(spark.read.parquet(result_path), TAG_VOCABULARY, small_dir)
    assert Path(require_latest_run(spark, out_dir), "vocabulary").is_dir()


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)
