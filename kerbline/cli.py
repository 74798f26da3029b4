"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbline.forecasting.model import DEFAULT_FOREST, ForestSettings
from kerbline.forecasting.registry import ModelRegistry
from kerbline.jobs import forecast, live, maintenance, series
from kerbline.jobs.camera import backfill_camera_job, run_camera_job
from kerbline.jobs.congestion import start_congestion
from kerbline.jobs.history import CAMERAS, SEGMENTS, merge_history
from kerbline.jobs.hourly_etl import StationWeather, run_hourly_etl
from kerbline.jobs.messages import run_message_ingest, start_message_ingest
from kerbline.jobs.safety import refresh_safety_marts
from kerbline.jobs.vault import refresh_vault
from kerbline.jobs.warehouse import Warehouse, load_silver, refresh_warehouse
from kerbline.plans.lookup import all_queries
from kerbline.session import build_session
from kerbline.sources import feeds, layouts, streams
from kerbline.sources.catalog import create_layers
from kerbline.sources.series_csv import read_lines
from kerbline.streaming.runtime import accept_data_loss, finish

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], object]

_STREAMING_FEEDS = {
    feed.name: feed
    for feed in (
        feeds.DETECTIONS,
        feeds.WEATHER,
        feeds.CHECK_RESULTS,
        feeds.FRAMES,
        feeds.FACTS,
    )
}

# Streaming queries that read from a single feed.
_STREAMING_QUERIES = {
    "congestion": (start_congestion, feeds.DETECTIONS),
    "quality-log": (live.start_quality_log, feeds.DETECTIONS),
    "duplicate-flags": (live.start_duplicate_flags, feeds.DETECTIONS),
    "routing": (live.start_routing, feeds.DETECTIONS),
    "segment-status": (live.start_segment_status, feeds.DETECTIONS),
    "passages": (live.start_passages, feeds.DETECTIONS),
    "proximity-alerts": (live.start_proximity_alerts, feeds.DETECTIONS),
    "fail-rates": (live.start_fail_rates, feeds.CHECK_RESULTS),
}

_TABLES = {layout.name: layout for layout in layouts.WAREHOUSE_LAYOUTS}


def wall_clock(text: str) -> datetime:
    """Parse an ISO 8601 timestamp such as 2026-03-04T18:00.

    All stored timestamps are timezone-naive, so timezone-aware input is rejected.
    """
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise ValueError(text)
    return timestamp


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


_ARGUMENTS = {
    "source": {"help": "the input: a file, folder or glob"},
    "root": {"help": "the folder of the warehouse"},
    "cameras": {"help": "the camera registry"},
    "segments": {"help": "the road segment registry"},
    "readings": {"help": "the weather readings"},
    "version": {"help": "the name of the model's version"},
    "requests": {"help": "the what-if requests: a file, or a folder where they land"},
    "location": {"help": "the folder of the export"},
    "table": {
        "choices": sorted(_TABLES),
        "metavar": "table",
        "help": "one of %(choices)s",
    },
    "feed": {"choices": sorted(_STREAMING_FEEDS)},
    "output": {"choices": sorted(_STREAMING_QUERIES)},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "a folder that holds each feed as NAME.parquet"},
    "train_before": {"type": wall_clock, "help": "later slots are used for testing"},
    "since": {"type": wall_clock, "help": "the first minute to repair"},
    "--as-of": {"type": wall_clock, "help": "the time of the run (default: now)"},
    "--before": {
        "type": wall_clock,
        "help": "leave rows that arrived from this time on",
    },
    "--every": {
        "type": seconds,
        "help": "keep running, with a micro-batch every so many seconds",
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files that a micro-batch takes",
    },
    "--recorded": {
        "action": "store_true",
        "help": "the source is a finished table in any order",
    },
    "--log-passes": {
        "action": "store_true",
        "help": "log passes too, as a failure rate needs",
    },
    "--line-table": {
        "action": "store_true",
        "help": "the source is a Parquet table of CSV lines",
    },
    "--weather": {
        "nargs": 2,
        "metavar": ("CAMERAS", "READINGS"),
        "help": "use measured weather",
    },
    "--days": {
        "type": int,
        "default": maintenance.RETENTION.days,
        "help": "days to keep rows",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--version": {"help": "the model version to use (default: the one in service)"},
    "--trees": {
        "type": int,
        "default": DEFAULT_FOREST.trees,
        "help": "trees in the forest",
    },
    "--max-depth": {
        "type": int,
        "default": DEFAULT_FOREST.max_depth,
        "help": "levels of a tree",
    },
    "--max-bins": {
        "type": int,
        "default": DEFAULT_FOREST.max_bins,
        "help": "bins of a feature",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_FOREST.seed,
        "help": "seed of the trees' samples",
    },
    "--memory-mb": {
        "type": int,
        "default": DEFAULT_FOREST.memory_mb,
        "help": "per training task",
    },
}

_FOREST_OPTIONS = ("--trees", "--max-depth", "--max-bins", "--seed", "--memory-mb")

_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arg_names
        return handler

    return register


@_register_command(
    "source", "root", "--every", "--recorded", "--files-per-batch", "--log-passes"
)
def camera_stream(spark: SparkSession, args: Arguments) -> None:
    """Process tracker frames into raw detections, a quality log and per-minute congestion."""
    stream_options = (args.every, args.recorded, args.files_per_batch)
    run_camera_job(
        spark, args.source, args.root, *stream_options, log_passes=args.log_passes
    )


@_register_command("root", "since")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the congestion mart with late-arriving frames that camera-stream missed."""
    backfill_camera_job(spark, args.root, args.since)


@_register_command("source", "root", "--every", "--files-per-batch")
def message_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest JSON detection events into bronze from files or kafka://SERVERS/TOPIC."""
    if args.source.startswith("kafka://"):
        servers, _, topic = args.source.removeprefix("kafka://").partition("/")
        messages_df = streams.read_kafka_stream(spark, servers, topic)
        finish(start_message_ingest(messages_df, args.root, args.every))
    else:
        run_message_ingest(
            spark, args.source, args.root, args.every, args.files_per_batch
        )


@_register_command("output", "source", "root", "--every", "--files-per-batch")
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run one streaming query over a landing directory of detections or check results."""
    start_query, feed = _STREAMING_QUERIES[args.output]
    stream_df = streams.read_file_stream(spark, feed, args.source, args.files_per_batch)
    finish(start_query(stream_df, args.root, args.every))


@_register_command(
    "source", "readings", "cameras", "root", "--every", "--files-per-batch"
)
def weather_join(spark: SparkSession, args: Arguments) -> None:
    """Enrich detections with live weather station readings for cameras without a sensor."""
    cameras_df = feeds.CAMERA_VERSIONS.read(spark, args.cameras)
    live.run_weather_join(
        args.source,
        args.readings,
        cameras_df,
        args.root,
        args.every,
        args.files_per_batch,
    )


@_register_command("feed", "source")
def close_feed(spark: SparkSession, args: Arguments) -> None:
    """Permanently close a landing directory so that its streams flush their open windows."""
    streams.close_feed(spark, _STREAMING_FEEDS[args.feed], args.source)


@_register_command("table", "root")
def accept_lost_rows(spark: SparkSession, args: Arguments) -> None:
    """Acknowledge that late rows were dropped so that a table's stream can restart."""
    accept_data_loss(_TABLES[args.table].at(spark, args.root))


@_register_command("source", "root", "--as-of", "--before", "--weather")
def hourly_etl(spark: SparkSession, args: Arguments) -> None:
    """Clean, audit and enrich the new staged loads, and update the hourly mart."""
    weather = args.weather and StationWeather(
        feeds.CAMERA_VERSIONS.read(spark, args.weather[0]),
        feeds.WEATHER.read(spark, args.weather[1]),
    )
    run_hourly_etl(spark, args.source, args.root, args.as_of, args.before, weather)


@_register_command("source", "cameras", "root", "--as-of")
def silver(spark: SparkSession, args: Arguments) -> None:
    """Merge raw detections into the silver table."""
    load_silver(spark, args.source, args.cameras, args.root, args.as_of)


@_register_command("source", "cameras", "root", "--as-of", "--before")
def warehouse(spark: SparkSession, args: Arguments) -> None:
    """Load new raw detections into silver and refresh the affected marts."""
    refresh_warehouse(
        spark, args.source, args.cameras, args.root, args.as_of, args.before
    )


@_register_command("cameras", "root", "--as-of")
def restate(spark: SparkSession, args: Arguments) -> None:
    """Apply late-arriving and backdated camera registry changes to silver and the marts."""
    cameras_df = feeds.CAMERA_VERSIONS.read(spark, args.cameras)
    Warehouse(spark, args.root).restate(cameras_df, args.as_of)


@_register_command("source", "root", "--before")
def safety_marts(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh the tailgating and recommended measures marts from new detections."""
    refresh_safety_marts(spark, args.source, args.root, args.before)


@_register_command("source", "cameras", "segments", "root", "--as-of")
def vault(spark: SparkSession, args: Arguments) -> None:
    """Load new detections and both registries into the Data Vault hubs, links and satellites."""
    refresh_vault(
        spark, args.source, args.cameras, args.segments, args.root, args.as_of
    )


@_register_command("cameras", "segments", "root")
def history(spark: SparkSession, args: Arguments) -> None:
    """Merge registry rows into the camera and segment history tables."""
    merge_history(feeds.CAMERA_VERSIONS.read(spark, args.cameras), CAMERAS, args.root)
    merge_history(
        feeds.SEGMENT_VERSIONS.read(spark, args.segments), SEGMENTS, args.root
    )


@_register_command("source", "root")
def weather_ingest(spark: SparkSession, args: Arguments) -> None:
    """Load raw station readings into the clean weather table."""
    series.load_weather(spark, args.source, args.root)


@_register_command("source", "root", "--line-table")
def csv_load(spark: SparkSession, args: Arguments) -> None:
    """Load the half-hourly time series from CSV files, quarantining invalid lines."""
    series.load_csv_series(_read_csv_lines(spark, args), args.root)


@_register_command("source", "root")
def series_upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert new and corrected half-hour slots into the stored series."""
    series.upsert_facts(feeds.FACTS.read(spark, args.source), args.root)


@_register_command("source", "location")
def series_export(spark: SparkSession, args: Arguments) -> None:
    """Export a half-hourly time series as one CSV file per segment, readable by csv-load."""
    print(series.export_series(feeds.FACTS.read(spark, args.source), args.location))


@_register_command("source", "root", "version", "--line-table", *_FOREST_OPTIONS)
def speed_forecast(spark: SparkSession, args: Arguments) -> None:
    """Train and evaluate a speed model on the CSV series, and forecast up to two hours ahead."""
    forecast.run_speed_forecast(
        _read_csv_lines(spark, args),
        args.root,
        args.version,
        _build_forest_settings(args),
    )


@_register_command("source", "root", "version", *_FOREST_OPTIONS)
def train(spark: SparkSession, args: Arguments) -> None:
    """Train a speed model on the full series and make it the active version."""
    facts_df = feeds.FACTS.read(spark, args.source)
    forecast.train_for_service(
        facts_df, args.root, args.version, _build_forest_settings(args)
    )


@_register_command("source", "root", "version", "train_before", *_FOREST_OPTIONS)
def retrain(spark: SparkSession, args: Arguments) -> None:
    """Train a new model version and promote it if it outperforms the active version."""
    facts_df = feeds.FACTS.read(spark, args.source)
    forecast.retrain_and_promote(
        facts_df,
        args.root,
        {args.version: args.train_before},
        _build_forest_settings(args),
    )


@_register_command("root", "version")
def promote(spark: SparkSession, args: Arguments) -> None:
    """Promote a saved model to the active version."""
    ModelRegistry(spark, args.root).promote(args.version)


@_register_command("source", "root", "--as-of", "--version")
def forecast_mart(spark: SparkSession, args: Arguments) -> None:
    """Refresh the forecast mart with a saved model."""
    facts_df = feeds.FACTS.read(spark, args.source)
    forecast.refresh_forecast_mart(facts_df, args.root, args.as_of, args.version)


@_register_command(
    "requests", "source", "root", "--version", "--every", "--files-per-batch"
)
def what_if(spark: SparkSession, args: Arguments) -> None:
    """Serve what-if requests using a saved model and the latest slots of the series."""
    requests_df = streams.read_file_stream(
        spark, feeds.FORECAST_REQUESTS, args.requests, args.files_per_batch
    )
    facts_df = feeds.FACTS.read(spark, args.source)
    finish(
        forecast.start_answering(
            requests_df, facts_df, args.root, args.version, args.every
        )
    )


@_register_command("source", "root", "--version", "--every", "--files-per-batch")
def score_stream(spark: SparkSession, args: Arguments) -> None:
    """Record a saved model's prediction errors on incoming half-hour slots."""
    registry = ModelRegistry(spark, args.root)
    model = registry.load(args.version or registry.serving())
    slots_df = streams.read_file_stream(
        spark, feeds.FACTS, args.source, args.files_per_batch
    )
    finish(forecast.start_scoring(slots_df, model, args.root, args.every))


@_register_command("source", "root", "--as-of")
def quality_metrics(spark: SparkSession, args: Arguments) -> None:
    """Write the last hour's check count and failure rate as a JSON document."""
    print(
        maintenance.publish_quality_metrics(spark, args.source, args.root, args.as_of)
    )


@_register_command("root", "--as-of", "--days")
def retention(spark: SparkSession, args: Arguments) -> None:
    """Expire old detections and congestion rows."""
    maintenance.apply_retention(spark, args.root, args.as_of, timedelta(days=args.days))


@_register_command("root")
def create_tables(spark: SparkSession, args: Arguments) -> None:
    """Create all tables and register them, with their current partitions, in Spark's catalog."""
    print("\n".join(create_layers(spark, args.root)))


@_register_command("query", "data_dir", "--save")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query."""
    result_df = all_queries()[args.query](spark, args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(100, truncate=60)


def _read_csv_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    read = feeds.CSV_LINES.read if args.line_table else read_lines
    return read(spark, args.source)


def _build_forest_settings(args: Arguments) -> ForestSettings:
    return ForestSettings(
        args.trees, args.max_depth, args.max_bins, args.seed, args.memory_mb
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, using each handler's name and docstring as its subcommand name and help."""
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Road-traffic analytics jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.set_defaults(run=handler, as_of=datetime.now())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    args.run(build_session(f"kerbline {args.run.__name__}"), args)
