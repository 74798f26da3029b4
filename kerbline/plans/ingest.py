"""Queries that ingest raw input into typed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.time import timestamp_literal
from kerbline.functions.values import null_to_false, nan_to_null
from kerbline.jobs.messages import run_message_ingest, read_stored_messages
from kerbline.jobs.series import (
    export_series,
    load_csv_series,
    load_weather,
    upsert_facts,
)
from kerbline.operators import detections
from kerbline.operators.series import SLOT_KEY
from kerbline.sources.feeds import (
    CSV_LINES,
    DETECTIONS,
    FACTS,
    FRAMES,
    MESSAGES,
    STAGED,
    WEATHER,
)
from kerbline.sources.jdbc import Database, embedded_database
from kerbline.sources.scratch import materialize, new_scratch_path
from kerbline.sources.series_csv import read_lines

JDBC_URL_SETTING = "spark.kerbline.jdbc.url"


def flatten_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten tracker frames into one raw detection per bounding box."""
    return detections.flatten_frames(FRAMES.load(spark, data_dir))


def message_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each broker message once, as either a typed bronze event or a quarantined record."""
    root = new_scratch_path(spark, "message-ingest")
    run_message_ingest(spark, MESSAGES.path(data_dir), root)
    return read_stored_messages(spark, root)


def traffic_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the half-hour series from CSV lines, with one row per segment and timestamp."""
    root = new_scratch_path(spark, "csv-load")
    return load_csv_series(CSV_LINES.load(spark, data_dir), root).read()


def weather_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned weather table, with one reading per station and timestamp."""
    return load_weather(
        spark, WEATHER.path(data_dir), new_scratch_path(spark, "weather")
    ).read()


def series_upsert(
    spark: SparkSession,
    data_dir: str,
    second_batch_from: datetime = datetime(2026, 3, 1),
) -> DataFrame:
    """Upsert two batches and return the series with the second upsert's action for each slot."""
    facts = FACTS.load(spark, data_dir)
    root = new_scratch_path(spark, "series-upsert")
    in_first_batch = null_to_false(
        F.col("created_at") < timestamp_literal(second_batch_from)
    )
    initial_series = upsert_facts(facts.filter(in_first_batch), root).read()
    previous_ids = materialize(
        initial_series.select(*SLOT_KEY, F.col("fact_id").alias("was")), "slots"
    )
    action = (
        F.when(F.col("was").isNull(), "inserted")
        .when(F.col("was") == F.col("fact_id"), "kept")
        .otherwise("updated")
    )
    final_series = upsert_facts(facts.filter(~in_first_batch), root).read()
    return final_series.join(previous_ids, list(SLOT_KEY), "left").select(
        *SLOT_KEY,
        "fact_id",
        nan_to_null("avg_speed").alias("avg_speed"),
        "intensity_30min",
        "weather_type",
        action.alias("action"),
    )


def series_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the half-hour series to one CSV file per segment, then load it back."""
    export_path = new_scratch_path(spark, "series-export")
    export_series(FACTS.load(spark, data_dir), export_path)
    return load_csv_series(
        read_lines(spark, export_path), new_scratch_path(spark, "csv-load")
    ).read()


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the confidence and bounding box from each staged detection's JSON payload."""
    return detections.unpack_payloads(STAGED.load(spark, data_dir))


def canonical_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the live and batch feeds under a common schema."""
    return detections.unify_feeds(
        DETECTIONS.load(spark, data_dir), STAGED.load(spark, data_dir)
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vehicle counts between the live and batch feeds, per camera and hour."""
    live = DETECTIONS.load(spark, data_dir)
    staged = STAGED.load(spark, data_dir)
    return detections.reconcile_feeds(live, staged)


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the staged detections to a database table and read them back.

    If `database` is omitted, connect using the session's `spark.kerbline.jdbc.url`. A local session
    without that setting falls back to an embedded database.
    """
    if database is None:
        url = spark.conf.get(JDBC_URL_SETTING, None)
        database = (
            Database(spark, url)
            if url
            else embedded_database(spark, new_scratch_path(spark, "derby"))
        )
    database.insert_missing(
        STAGED.load(spark, data_dir), "raw_detections", "detection_id"
    )
    return database.read("raw_detections", "detection_id")
