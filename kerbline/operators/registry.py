"""Camera and road registries: current versions, SCD Type 2 history and audits against detections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.time import (
    HOUR,
    MINUTE,
    OPEN_END,
    WEEK,
    floor_time,
    timestamp_literal,
    count_whole_intervals,
)
from kerbline.functions.values import null_to_false
from kerbline.operators.keys import first_per_key, with_join_strategy_hint
from kerbline.operators.ordered import (
    HOT_KEY_ROWS,
    has_hot_key,
    with_lag_and_lead,
    with_running_totals,
)
from kerbline.operators.timeline import get_versions_as_of, join_version_as_of

CAMERA_ATTRIBUTES = (
    "location_name",
    "road_segment_id",
    "station_id",
    "calibration_date",
    "camera_status",
)
SEGMENT_ATTRIBUTES = ("length_km", "lanes", "speed_limit")


def get_current_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the row with the latest `valid_to` per key, breaking ties by highest `version_id`."""
    return first_per_key(versions, [key], [F.desc("valid_to"), F.desc("version_id")])


def build_scd2_history(
    versions: DataFrame,
    key: str,
    attributes: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Build a Type 2 slowly changing dimension with contiguous validity intervals per key.

    Rows with the same `valid_from` are deduplicated to the latest insert, and rows with unchanged
    attributes are dropped. Each version ends when the next begins, because the registry's own
    `valid_to` is not trusted.
    """
    week = (
        floor_time("valid_from", WEEK)
        if has_hot_key(versions, [key], hot_key_rows)
        else None
    )
    blocks = [] if week is None else [week]
    attribute_values = F.struct(*attributes)
    deduplicated = first_per_key(versions, [key, "valid_from"], [F.desc("version_id")])
    changes = (
        with_lag_and_lead(deduplicated, [key], ["valid_from"], attribute_values, blocks)
        .filter(~attribute_values.eqNullSafe(F.col("previous")))
        .select(key, "valid_from", *attributes)
    )
    intervals = with_lag_and_lead(changes, [key], ["valid_from"], "valid_from", blocks)
    return with_running_totals(
        intervals, [key], ["valid_from"], {"number": F.lit(1)}, week
    ).select(
        key,
        "valid_from",
        F.coalesce("next", timestamp_literal(OPEN_END)).alias("valid_to"),
        F.col("number").cast("int").alias("version_no"),
        F.col("next").isNull().alias("is_current"),
        *attributes,
    )


def compare_histories(
    before: DataFrame, after: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return `after` with an `action` column marking each version as inserted, updated or kept."""
    version_values = F.struct("valid_to", *attributes)
    previous_versions = before.select(
        key, "valid_from", version_values.alias("earlier")
    )
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == version_values, "kept")
        .otherwise("updated")
    )
    return after.join(previous_versions, [key, "valid_from"], "left").select(
        key, "valid_from", "valid_to", *attributes, action.alias("action")
    )


def with_registered_segment(
    detections: DataFrame, camera_versions: DataFrame
) -> DataFrame:
    """Set `segment_id` to the camera's registered segment as of the detection time."""
    return join_version_as_of(
        detections, camera_versions, "camera_id", {"segment_id": "road_segment_id"}
    )


def with_camera_and_segment(
    detections: DataFrame, camera_versions: DataFrame, segment_versions: DataFrame
) -> DataFrame:
    """Join each detection to its camera and road segment versions as of the detection time."""
    camera_columns = {
        "camera_version_id": "version_id",
        "camera_status": "camera_status",
        "segment_id": "road_segment_id",
    }
    segment_columns = {
        "segment_version_id": "version_id",
        **{name: name for name in SEGMENT_ATTRIBUTES},
    }
    with_camera = join_version_as_of(
        detections, camera_versions, "camera_id", camera_columns
    )
    return join_version_as_of(
        with_camera, segment_versions, "segment_id", segment_columns
    )


def find_registry_mismatches(
    detections: DataFrame, camera_versions: DataFrame
) -> DataFrame:
    """Summarize detections that are inconsistent with the registry, per camera and mismatch type."""
    camera_columns = {
        name: name for name in ("version_id", "camera_status", "road_segment_id")
    }
    mismatch_type = (
        F.when(F.col("version_id").isNull(), "no_version")
        .when(~null_to_false(F.col("camera_status") == "active"), "not_active")
        .when(F.col("segment_id") != F.col("road_segment_id"), "segment_mismatch")
    )
    timestamped = detections.filter(F.col("ts").isNotNull())
    mismatches = (
        join_version_as_of(timestamped, camera_versions, "camera_id", camera_columns)
        .filter(mismatch_type.isNotNull())
        .groupBy("camera_id", mismatch_type.alias("problem"))
        .agg(
            F.count("*").alias("detections"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    registered = camera_versions.select(
        "camera_id", F.lit(True).alias("registered")
    ).distinct()
    final_mismatch_type = F.when(F.col("registered"), F.col("problem")).otherwise(
        "unknown_camera"
    )
    return (
        mismatches.join(
            with_join_strategy_hint(registered, made_from=camera_versions),
            "camera_id",
            "left",
        )
        .withColumn("problem", final_mismatch_type)
        .drop("registered")
    )


def find_silent_cameras(
    camera_versions: DataFrame,
    detections: DataFrame,
    as_of: datetime,
    timeout: timedelta = HOUR,
) -> DataFrame:
    """Return cameras that are active at `as_of` but have sent no data for at least `timeout`."""
    active = get_versions_as_of(camera_versions, "camera_id", as_of).filter(
        "camera_status = 'active'"
    )
    last_seen = (
        detections.filter(F.col("ingested_at") <= timestamp_literal(as_of))
        .groupBy("camera_id")
        .agg(F.max("ingested_at").alias("last_seen"))
    )
    return (
        active.join(last_seen, "camera_id", "left")
        .filter(~null_to_false(F.col("last_seen") > timestamp_literal(as_of - timeout)))
        .select("camera_id", "road_segment_id", "location_name", "last_seen")
        .withColumn(
            "silent_minutes",
            count_whole_intervals(
                timestamp_literal(as_of) - F.col("last_seen"), MINUTE
            ),
        )
    )
