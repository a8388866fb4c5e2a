"""Command-line interface for running jobs: ``python -m leadtime <job> --config <file>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadtime import plans
from leadtime.config import Config
from leadtime.operators.weeks import filter_to_period
from leadtime.plans import (
    arrivals,
    ingestion,
    monitoring,
    order_features,
    preparation,
    promotion,
    release,
    report,
    reviews,
    scoring,
    training,
    tuning,
)
from leadtime.plans.weekly_loads import WeeklySummaryTable
from leadtime.session import build_session
from leadtime.sources.schemas import SCORED_SCHEMA
from leadtime.sources.stored import read_table, write_table
from leadtime.streaming.closed_weeks import ALLOWED_LATENESS_DAYS, start_closed_weeks
from leadtime.streaming.features import start_feature_refresh
from leadtime.streaming.locations import start_zip_centroids
from leadtime.streaming.monitoring import start_weekly_drift, start_weekly_health
from leadtime.streaming.requests import start_request_counts, start_scoring

STREAMS = (
    "features",
    "zip-locations",
    "scoring",
    "request-counts",
    "weekly-health",
    "weekly-drift",
    "closed-weeks",
)
MAX_DISPLAY_ROWS = 60


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadtime").setLevel(logging.INFO)
    job = options.pop("job")
    show = options.pop("shown")
    config = Config.load(options.pop("config"))
    spark = build_session(options.pop("local"), dict(options.pop("conf")))
    result = job(spark, config, **options)
    if show:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in ``leadtime.plans`` that take ``(spark, source)`` and return a DataFrame."""
    reports = {}
    for module in pkgutil.iter_modules(plans.__path__, "leadtime.plans."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            takes_source = list(signature.parameters)[:2] == ["spark", "source"]
            if (
                takes_source
                and signature.return_annotation in (DataFrame, "DataFrame")
                and not name.startswith("_")
            ):
                reports[name] = function
    return dict(sorted(reports.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadtime", description="Delivery-time analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, job: Callable, summary: str, show: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument("--config", required=True, help="TOML file of settings")
        command.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine instead of a cluster",
        )
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting: name=value",
        )
        command.set_defaults(job=job, shown=show)
        return command

    command = add_job(
        "convert",
        ingestion.convert_export,
        "copy the export tables into a data folder of Parquet",
    )
    command.add_argument("output_dir")

    command = add_job(
        "ingest",
        ingestion.ingest,
        "write the typed orders, and quarantine unreadable ones",
    )
    command.add_argument(
        "--strict", action="store_true", help="fail if a time is unreadable"
    )

    command = add_job(
        "prepare",
        preparation.prepare,
        "write the feature table and its training and validation split",
    )
    command.add_argument(
        "--reuse", action="store_true", help="keep outputs that are complete"
    )
    command.add_argument(
        "--open-ended",
        action="store_true",
        help="train on all rows; validate without an end date",
    )

    add_job(
        "attrition",
        preparation.account_for_orders,
        "account for the orders that preparation loses",
        show=True,
    )

    command = add_job(
        "explore", _run_exploration, "write the exploration report", show=True
    )
    command.add_argument(
        "--report-dir", help="where to write it, instead of in the work folder"
    )

    command = add_job(
        "train",
        training.train,
        "fit, save and evaluate the configured model",
        show=True,
    )
    command.add_argument(
        "--reuse", action="store_true", help="keep a complete saved model"
    )

    command = add_job(
        "tune",
        tuning.search,
        "search for tree settings, and log every trial",
        show=True,
    )
    command.add_argument("--trials", type=int, default=15)
    command.add_argument(
        "--search-id", help="name of the search; repeat it to resume after a stop"
    )
    command.add_argument(
        "--at-once", type=int, default=8, help="how many trials run side by side"
    )

    add_job(
        "register",
        tuning.register_best,
        "refit the best trial as the next model version",
        show=True,
    )
    add_job(
        "challenge",
        promotion.challenge,
        "retrain, and switch production if the new model is better",
        show=True,
    )

    command = add_job(
        "score",
        scoring.score_file,
        "score a CSV file of features with the production model",
    )
    command.add_argument("input_path")
    command.add_argument("output_path")
    command.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted values",
    )

    add_job(
        "open-orders",
        arrivals.estimate_open_orders,
        "estimate the arrival of every order that is under way",
    )
    add_job(
        "promises",
        arrivals.compare_with_promises,
        "compare the model's dates with the promised ones",
        show=True,
    )
    add_job(
        "baskets",
        order_features.write_order_baskets,
        "write each order's totals and farthest distance",
    )
    add_job(
        "reviews", reviews.score_reviews, "score how unhappy each review's text sounds"
    )

    add_job(
        "validate-requests",
        scoring.validate_requests,
        "sort logged requests into accepted and rejected ones",
    )
    add_job(
        "answer-requests",
        scoring.answer_requests,
        "answer logged requests with the production model",
    )

    monitor = add_job(
        "monitor",
        monitoring.monitor,
        "rebuild the metrics table from served predictions",
        show=True,
    )
    monitor.add_argument(
        "--append",
        action="store_true",
        help="add ended weeks, and correct those with late rows",
    )
    for command in (
        monitor,
        add_job(
            "backfill",
            monitoring.backfill,
            "rebuild the metrics table by scoring history",
        ),
    ):
        command.add_argument(
            "--baseline-range-share",
            action="store_true",
            help="store the baseline's in-range share",
        )

    command = add_job(
        "series",
        _read_metric_series,
        "read the dashboard's series from the metrics table",
        show=True,
    )
    command.add_argument("start", type=datetime.fromisoformat)
    command.add_argument("end", type=datetime.fromisoformat)

    command = add_job(
        "load-weeks",
        _load_weekly_metrics,
        "add a load of scored rows to the weekly table",
        show=True,
    )
    command.add_argument(
        "number", type=int, help="the load's number; a repeated number counts once"
    )
    command.add_argument("input_path", help="Parquet table of scored rows")

    command = add_job(
        "release",
        release.release,
        "prepare, register, score and backfill, resuming after a stop",
    )
    command.add_argument("--stop-after", choices=release.STAGE_OUTPUTS)

    command = add_job(
        "stream", _run_stream, "run a streaming job from where it last stopped"
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes', instead of catching up once",
    )
    command.add_argument(
        "--allowed-days",
        type=int,
        default=ALLOWED_LATENESS_DAYS,
        help="lateness that closed-weeks waits for",
    )

    command = add_job(
        "report", _run_report, "answer one question about the data folder", show=True
    )
    command.add_argument(
        "name", choices=discover_reports(), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument(
        "--output", help="also store the whole result here, as Parquet"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _run_exploration(
    spark: SparkSession, config: Config, report_dir: str | None
) -> DataFrame:
    return report.exploration_report(spark, config, report_dir or config.path("report"))


def _read_metric_series(
    spark: SparkSession, config: Config, start: datetime, end: datetime
) -> DataFrame:
    metrics = monitoring.get_metrics_table(spark, config).read()
    return monitoring.to_metric_series(metrics, start, end).orderBy(
        "metric", "position"
    )


def _load_weekly_metrics(
    spark: SparkSession, config: Config, number: int, input_path: str
) -> DataFrame:
    table = WeeklySummaryTable(spark, config.path("weekly"))
    table.create()
    table.load(read_table(spark, input_path, SCORED_SCHEMA), number)
    return table.read().orderBy("week_start")


def _run_report(
    spark: SparkSession, config: Config, name: str, output: str | None
) -> DataFrame:
    result = discover_reports()[name](spark, config)
    return write_table(result, output) if output else result


def _run_stream(
    spark: SparkSession, config: Config, name: str, every: str | None, allowed_days: int
) -> None:
    _start_stream(spark, config, name, every, allowed_days).awaitTermination()


def _start_stream(
    spark: SparkSession, config: Config, name: str, every: str | None, allowed_days: int
) -> StreamingQuery:
    data = config.data(spark)
    stream_dir = config.path("streams", name)
    match name:
        case "features":
            return start_feature_refresh(
                data.stream("shop_orders"), config, stream_dir, every
            )
        case "zip-locations":
            return start_zip_centroids(data.stream("geolocation"), stream_dir, every)
        case "scoring":
            model = tuning.production_model(spark, config)
            return start_scoring(
                data.stream("delivery_requests"), model, stream_dir, every
            )
        case "request-counts":
            return start_request_counts(
                data.stream("delivery_requests"), stream_dir, every
            )
        case "weekly-health":
            return start_weekly_health(data.stream("prediction_log"), stream_dir, every)
        case "weekly-drift":
            scored = data.stream("prediction_log")
            baseline = filter_to_period(data.table("prediction_log"), config.valid)
            return start_weekly_drift(
                scored, baseline, stream_dir, config.backfill, config.features, every
            )
        case "closed-weeks":
            return start_closed_weeks(data, stream_dir, allowed_days, every)
    raise ValueError(f"unknown stream {name!r}")
