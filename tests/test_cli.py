import pytest

from leadtime.cli import main
from leadtime.streaming.locations import stored_zip_locations
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, config, tmp_path, capsys):
    """Return a function that runs a CLI command on the edge-case dataset and returns its stdout."""
    config_path = tmp_path / "config.toml"
    config_path.write_text(
        f"data_dir = '{config.data_dir}'\nwork_dir = '{config.work_dir}'\ntrees.iterations = 2\n"
    )

    def run_command(*args):
        main([*map(str, args), "--config", str(config_path)])
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end(run):
    run("prepare")
    assert "baseline_rmse" in run("train")
    run("backfill")
    series = run("series", "2017-06-11", "2017-06-18")
    assert series.count("2017-06-11 00:00:00") == 5 and "2017-06-25" not in series


def test_streaming_output_matches_batch_report(spark, config, run, tmp_path):
    assert "point_count" in run(
        "report", "zip_centroids", "--output", tmp_path / "centroids"
    )
    run("stream", "zip-locations")
    streamed_df = stored_zip_locations(
        spark, config.path("streams", "zip-locations")
    ).drop("first_row")
    assert_rows_equal(streamed_df, spark.read.parquet(str(tmp_path / "centroids")))


def test_rejects_unknown_report(run):
    with pytest.raises(SystemExit):
        run("report", "weather")
