"""Queries over the batch feed of staged detections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.time import timestamp_literal
from kerbline.jobs.hourly_etl import HourlyEtl, run_hourly_etl
from kerbline.operators import loads
from kerbline.plans import REPORT_TIME
from kerbline.sources import layouts
from kerbline.sources.feeds import CAMERA_VERSIONS, STAGED, WEATHER
from kerbline.sources.scratch import materialize, new_scratch_path

_DETECTION_COLUMNS = (
    "detection_id",
    "camera_id",
    "vehicle_type",
    "speed_kmh",
    "detected_at",
)
_ENRICHMENT_COLUMNS = ("weather_condition", "is_weekend", "hour_of_day")


def hourly_etl_job(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Run the batch job once over all loads and return the hourly traffic mart."""
    mart = run_hourly_etl(
        spark, STAGED.path(data_dir), new_scratch_path(spark, "hourly-etl"), as_of
    )
    return mart.read().drop("first_run", "last_run")


def hourly_etl_resume(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 2, 9),
    second_run: datetime = datetime(2026, 2, 23),
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the hourly mart after three runs, the second of which is interrupted and resumed."""
    staged_path = STAGED.path(data_dir)
    root = new_scratch_path(spark, "hourly-etl")
    etl = HourlyEtl(spark, root)
    etl.run(staged_path, first_run, before=first_run)
    etl.transform(etl.extract(staged_path, second_run, before=second_run))
    restarted_etl = HourlyEtl(spark, root)
    restarted_etl.run(staged_path, as_of)
    return restarted_etl.mart.read().drop("updated_at")


def staging_drain_job(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 2, 16),
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return per-load row counts for two runs of the batch job, with later loads split across both.

    The first batch contains the loads before `first_run` and the even ids of the remaining loads.
    """
    staged = STAGED.load(spark, data_dir)
    in_first_batch = (F.col("ingested_at") < timestamp_literal(first_run)) | (
        F.col("detection_id") % 2 == 0
    )
    etl = HourlyEtl(spark, new_scratch_path(spark, "hourly-etl"))

    def process_batch(batch: DataFrame, run_time: datetime) -> DataFrame:
        etl.deliver(batch)
        return materialize(etl.load_counts(etl.drain(run_time)), "load-counts")

    first_counts = process_batch(staged.filter(in_first_batch), first_run)
    return first_counts.union(process_batch(staged.filter(~in_first_batch), as_of))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate, invalid and valid row counts for each load."""
    return loads.summarize_loads(STAGED.load(spark, data_dir))


def clean_and_validate(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Build the cleaned table by deduplicating within each load and flagging invalid speeds."""
    table = layouts.CLEANED_DETECTIONS.create(
        spark, new_scratch_path(spark, "cleaning")
    )
    cleaned = loads.clean_staged_loads(STAGED.load(spark, data_dir))
    table.replace(
        cleaned.withColumns(
            {"run_id": F.lit(1), "processed_at": timestamp_literal(as_of)}
        )
    )
    return table.read().select(*_DETECTION_COLUMNS, "is_valid", "quality_issues")


def quality_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit trail of cumulative duplicate-group and invalid-speed counts per load."""
    table = layouts.LOAD_AUDIT.create(spark, new_scratch_path(spark, "audit"))
    table.overwrite(
        loads.build_audit_history(
            loads.clean_staged_loads(STAGED.load(spark, data_dir))
        )
    )
    return table.read()


def enrich_detections(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Build the enriched table of valid detections with hour, weekend flag and assumed weather."""
    table = layouts.ENRICHED_DETECTIONS.create(
        spark, new_scratch_path(spark, "enrichment")
    )
    enriched = loads.enrich_valid_detections(
        loads.clean_staged_loads(STAGED.load(spark, data_dir))
    )
    table.replace(
        enriched.withColumns(
            {"run_id": F.lit(1), "enriched_at": timestamp_literal(as_of)}
        )
    )
    return table.read().select(*_DETECTION_COLUMNS, *_ENRICHMENT_COLUMNS)


def enrich_with_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid detections with weather readings from the camera's station, where available."""
    enriched = loads.enrich_valid_detections(
        loads.clean_staged_loads(STAGED.load(spark, data_dir))
    )
    return loads.with_measured_weather(
        enriched.select(*_DETECTION_COLUMNS, "temperature_c", *_ENRICHMENT_COLUMNS),
        CAMERA_VERSIONS.load(spark, data_dir),
        WEATHER.load(spark, data_dir),
    )


def duplicate_groups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate groups left after cleaning, to trace the audit count to its rows."""
    return loads.find_duplicate_groups(
        loads.clean_staged_loads(STAGED.load(spark, data_dir))
    )
