from datetime import date
from pathlib import Path

import pytest

from leadtime.config import BACKFILL_PERIOD, Config, DateRange


def test_example_config_matches_defaults():
    assert Config.load(Path(__file__).parents[1] / "config.example.toml") == Config(
        "data", "work"
    )


@pytest.mark.parametrize(
    "line",
    [
        "colour = 'red'",
        "table_format = 'xml'",
        "kept_share = 95",
        "train = { start = 2017-05-01, end = 2017-04-01 }",
        "features = { numerical = ['delivery_time'] }",
    ],
)
def test_rejects_invalid_settings(tmp_path, line):
    path = tmp_path / "config.toml"
    path.write_text(f"data_dir = 'data'\nwork_dir = 'work'\n{line}\n")
    with pytest.raises(ValueError):
        Config.load(path)


def test_output_path_requires_work_dir():
    with pytest.raises(ValueError, match="work_dir"):
        Config.of("data").path("merged")


def test_one_off_config_inherits_settings_but_not_output_locations(spark):
    # Dummy JDBC URL; no connection is opened.
    scheduled = Config(
        "data", "work", kept_share=0.9, metrics_jdbc={"url": "jdbc:none:dashboard"}
    )
    one_off = Config.one_off(spark, scheduled)
    assert one_off.work_dir != scheduled.work_dir and one_off == Config(
        "data", one_off.work_dir, kept_share=0.9
    )


def test_date_range_lists_mondays_within_bounds():
    mondays = BACKFILL_PERIOD.mondays()
    assert (len(mondays), mondays[0], mondays[-1]) == (
        9,
        date(2017, 6, 5),
        date(2017, 7, 31),
    )
    assert DateRange(date(2017, 6, 1), date(2017, 6, 2)).mondays() == []
