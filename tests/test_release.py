from pathlib import Path

import pytest

from leadtime.model.registry import ModelRegistry
from leadtime.plans.preparation_sql import FEATURE_TABLE
from leadtime.plans.release import release, summarize_release_outputs, release_run
from tests.support import list_data_files, connect_duckdb


def test_release_skips_completed_stages_and_reruns_incomplete_ones(spark, config):
    def collect_outputs():
        return {
            row.output_name: row[1:]
            for row in summarize_release_outputs(spark, config).collect()
        }

    release(spark, config, stop_after="register")
    first_run_files = list_data_files(config.work_dir)
    assert not list_data_files(config.path("predictions"))

    release(spark, config)
    row_count = len(connect_duckdb(config.data_dir).sql(FEATURE_TABLE).fetchall())
    outputs = collect_outputs()
    assert first_run_files < list_data_files(config.work_dir)
    assert (outputs["merged"], outputs["model_versions"]) == ((row_count, 1), (1, 1))
    assert (outputs["predictions"], outputs["model_metrics"]) == (
        (row_count, 2),
        (9, 2),
    )

    Path(config.path("predictions", "_SUCCESS")).unlink()
    release(spark, config)
    assert collect_outputs() == outputs | {
        "predictions": (row_count, 3),
        "model_metrics": (9, 3),
    }


def test_retry_after_registration_does_not_duplicate_model_version(spark, config):
    release(spark, config, stop_after="register")
    Path(config.path("release_journal", "1.register.finished")).unlink()
    release(spark, config, stop_after="register")
    assert ModelRegistry(spark, config.work_dir).versions().count() == 1


def test_one_off_release_completes_in_two_runs(spark, config):
    run_by_output = {
        row.output_name: row.written_by
        for row in release_run(spark, config).filter("row_count > 0").collect()
    }
    assert run_by_output == {
        "merged": 1,
        "train": 1,
        "valid": 1,
        "model_versions": 1,
        "predictions": 2,
        "model_metrics": 2,
    }


def test_rejects_unknown_stage(spark, config):
    with pytest.raises(ValueError, match="deploy"):
        release(spark, config, stop_after="deploy")
