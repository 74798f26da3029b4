"""Data quality queries for the live feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs.maintenance import publish_quality_metrics
from kerbline.operators import quality
from kerbline.operators.detections import get_latest_detections
from kerbline.operators.repeats import flag_duplicates
from kerbline.plans import REPORT_TIME
from kerbline.sources.feeds import CHECK_RESULTS, DETECTIONS
from kerbline.sources.scratch import new_scratch_path


def quality_metrics_job(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Publish and return the monitoring metrics: the last hour's check count and failure rate."""
    root = new_scratch_path(spark, "quality-metrics")
    metrics_path = publish_quality_metrics(
        spark, CHECK_RESULTS.path(data_dir), root, as_of
    )
    return spark.read.json(
        metrics_path, "total_checks_last_hour bigint, quality_fail_rate double"
    )


def event_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall check result and failure reasons for each stored detection."""
    check_results = quality.with_check_results(
        flag_duplicates(DETECTIONS.load(spark, data_dir))
    )
    return check_results.select("detection_id", "passed", "issues", "details")


def camera_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures of each quality check per camera and day."""
    return quality.build_camera_scorecard(
        flag_duplicates(DETECTIONS.load(spark, data_dir))
    )


def quality_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged failures by day and reason."""
    return quality.summarize_failure_reasons(CHECK_RESULTS.load(spark, data_dir))


def ingest_lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag percentiles per camera to help evaluate the lag threshold."""
    return quality.compute_lag_percentiles(DETECTIONS.load(spark, data_dir))


def latest_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest raw detections."""
    return get_latest_detections(DETECTIONS.load(spark, data_dir))


def latest_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest quality log entries."""
    return quality.get_latest_log_entries(CHECK_RESULTS.load(spark, data_dir))
