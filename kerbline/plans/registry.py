"""Queries over the camera and road registries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.time import timestamp_literal
from kerbline.jobs.history import CAMERAS, SEGMENTS, merge_history
from kerbline.operators import registry
from kerbline.operators.weather import with_camera_weather
from kerbline.plans import REPORT_TIME
from kerbline.sources.feeds import (
    CAMERA_VERSIONS,
    DETECTIONS,
    SEGMENT_VERSIONS,
    WEATHER,
)
from kerbline.sources.scratch import materialize, new_scratch_path


def camera_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current registry version of each camera."""
    current = registry.get_current_versions(
        CAMERA_VERSIONS.load(spark, data_dir), CAMERAS.key
    )
    return current.select(
        CAMERAS.key, "version_id", *CAMERAS.attributes, "valid_from", "valid_to"
    )


def segment_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current registry version of each road segment."""
    current = registry.get_current_versions(
        SEGMENT_VERSIONS.load(spark, data_dir), SEGMENTS.key
    )
    return current.select(
        SEGMENTS.key, "version_id", *SEGMENTS.attributes, "valid_from", "valid_to"
    )


def camera_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each camera's SCD Type 2 history with contiguous validity intervals."""
    root = new_scratch_path(spark, "camera-history")
    return merge_history(CAMERA_VERSIONS.load(spark, data_dir), CAMERAS, root).read()


def segment_history_merge(
    spark: SparkSession, data_dir: str, changes_from: datetime = datetime(2026, 2, 16)
) -> DataFrame:
    """Merge new versions into the stored segment history and label each row's merge action."""
    versions = SEGMENT_VERSIONS.load(spark, data_dir)
    root = new_scratch_path(spark, "segment-history")
    is_new = F.col("inserted_at") >= timestamp_literal(changes_from)
    before = materialize(
        merge_history(versions.filter(~is_new), SEGMENTS, root).read(), "history"
    )
    after = merge_history(versions.filter(is_new), SEGMENTS, root).read()
    return registry.compare_histories(before, after, SEGMENTS.key, SEGMENTS.attributes)


def detections_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each detection with camera and road segment attributes as of its event time."""
    return registry.with_camera_and_segment(
        DETECTIONS.load(spark, data_dir).select("detection_id", "camera_id", "ts"),
        CAMERA_VERSIONS.load(spark, data_dir),
        SEGMENT_VERSIONS.load(spark, data_dir),
    )


def detections_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each detection to its station's latest reading within the preceding three hours."""
    joined = with_camera_weather(
        DETECTIONS.load(spark, data_dir).select("detection_id", "camera_id", "ts"),
        CAMERA_VERSIONS.load(spark, data_dir),
        WEATHER.load(spark, data_dir),
    )
    return joined.drop("camera_id").withColumnRenamed("temp_c", "temperature_c")


def registry_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detections with an unknown or inactive camera, no valid version or a stale segment."""
    detections = DETECTIONS.load(spark, data_dir)
    return registry.find_registry_mismatches(
        detections, CAMERA_VERSIONS.load(spark, data_dir)
    )


def silent_cameras(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Find active cameras that sent no detections in the last hour."""
    cameras = CAMERA_VERSIONS.load(spark, data_dir)
    detections = DETECTIONS.load(spark, data_dir)
    return registry.find_silent_cameras(cameras, detections, as_of)
