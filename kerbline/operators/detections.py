"""Parse frames, messages and staged rows into typed detections, and reconcile the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import json
from kerbline.functions.time import HOUR, floor_time
from kerbline.functions.traffic import (
    CLASS_NAMES,
    camera_name,
    camera_number,
    class_name,
    is_tracked,
)
from kerbline.functions.values import all_of, any_of, finite, nan_to_null
from kerbline.operators.keys import top_rows

# Columns populated by cameras that have a weather sensor.
WEATHER_COLUMNS = ("weather_temp", "weather_condition")

_MAX_PIXEL = 2**31 - 1

_BOX_IDS_PER_FRAME = 2**16


def has_sensor_weather() -> Column:
    """Return whether a detection has any weather data from its camera's sensor."""
    return any_of(F.col(name).isNotNull() for name in WEATHER_COLUMNS)


def flatten_frames(
    frames: DataFrame, class_names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Explode frames into one detection per box. Untracked boxes use `frame_no` as `object_id`.

    Columns outside the tracker frame schema are passed through.
    """
    frame_columns = (
        "frame_id camera_id segment_id frame_no ts ingested_at boxes".split()
    )
    track_id = F.col("box.track_id")
    track_id_str = F.coalesce(track_id.cast("string"), F.lit("None"))
    image_name = F.concat_ws(
        "_", F.lit("frame"), F.col("frame_no").cast("string"), track_id_str
    )
    return frames.select("*", F.posexplode("boxes").alias("box_index", "box")).select(
        "frame_id",
        "box_index",
        "camera_id",
        "segment_id",
        F.when(is_tracked(track_id), track_id)
        .otherwise(F.col("frame_no"))
        .alias("object_id"),
        "ts",
        "ingested_at",
        class_name("box.class_id", class_names).alias("vehicle_type"),
        nan_to_null("box.speed").alias("speed"),
        nan_to_null("box.confidence").alias("confidence"),
        F.concat(image_name, F.lit(".jpg")).alias("frame_path"),
        *(name for name in frames.columns if name not in frame_columns),
    )


def box_id() -> Column:
    """Return a detection id for a flattened box that increases with frame id and box index.

    Beyond 2^47 frames or 65,536 boxes per frame, the id is null to avoid collisions. The live job
    does not rely on it, and the silver layer rejects detections without an id.
    """
    base_id = F.try_multiply("frame_id", F.lit(_BOX_IDS_PER_FRAME))
    return F.when(F.col("box_index") < _BOX_IDS_PER_FRAME, base_id + F.col("box_index"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each JSON payload into event columns and add a `readable` flag.

    A message is readable if it is a JSON object with an integer camera id. Other missing or
    mistyped fields become null; values are validated downstream by the quality checks.
    """
    keys = [
        "camera_id",
        "object_id",
        "timestamp",
        "vehicle_type",
        "speed",
        "confidence",
    ]
    event = F.col("event")
    return (
        messages.withColumn("event", json.parse_object("payload", keys))
        .withColumns(
            {
                "camera_id": json.as_integer(event["camera_id"]),
                "object_id": json.as_integer(event["object_id"]),
                "ts": json.as_timestamp(event["timestamp"]),
                "vehicle_type": json.as_text(event["vehicle_type"]),
                "speed": json.as_number(event["speed"]),
                "confidence": json.as_number(event["confidence"]),
            }
        )
        .withColumn("readable", F.col("camera_id").isNotNull())
        .drop("event")
    )


def unpack_payloads(staged: DataFrame) -> DataFrame:
    """Extract the confidence and bounding box from each staged detection's payload."""
    bbox = F.col("bbox")
    coords_in_range = all_of(
        F.get(bbox, index).between(0, _MAX_PIXEL) for index in range(4)
    )
    is_valid_bbox = (F.size(bbox) == 4) & coords_in_range
    corners = [
        F.when(is_valid_bbox, bbox[index].cast("int")).alias(name)
        for index, name in enumerate(("x1", "y1", "x2", "y2"))
    ]
    width = F.col("x2") - F.col("x1")
    height = F.col("y2") - F.col("y1")
    return (
        staged.withColumn(
            "payload", json.parse_object("raw_payload", ["confidence", "bbox"])
        )
        .select(
            "detection_id",
            json.as_number(F.col("payload.confidence")).alias("confidence"),
            json.as_integers(F.col("payload.bbox")).alias("bbox"),
        )
        .select("detection_id", "confidence", *corners)
        .withColumn(
            "box_area",
            F.when((width >= 0) & (height >= 0), width.cast("bigint") * height),
        )
        .withColumn(
            "payload_ok",
            F.col("confidence").isNotNull() & F.col("box_area").isNotNull(),
        )
    )


def unify_feeds(live: DataFrame, staged: DataFrame) -> DataFrame:
    """Union the live and batch feeds on a common schema, filling missing columns with null."""
    payload = json.parse_object("raw_payload", ["confidence"])
    stream_rows = live.select(
        F.lit("stream").alias("feed"),
        "detection_id",
        camera_name("camera_id").alias("camera_id"),
        "segment_id",
        "object_id",
        "ts",
        "ingested_at",
        "vehicle_type",
        nan_to_null("speed").alias("speed_kmh"),
        nan_to_null("confidence").alias("confidence"),
        "direction",
    )
    batch_rows = staged.withColumn("payload", payload).select(
        F.lit("batch").alias("feed"),
        "detection_id",
        "camera_id",
        F.col("detected_at").alias("ts"),
        "ingested_at",
        "vehicle_type",
        F.col("speed_kmh").cast("double"),
        json.as_number(F.col("payload.confidence")).alias("confidence"),
    )
    return stream_rows.unionByName(batch_rows, allowMissingColumns=True)


def reconcile_feeds(live: DataFrame, staged: DataFrame) -> DataFrame:
    """Compare the two feeds' vehicle counts per camera and hour.

    Live vehicles are identified by track id, and staged vehicles by timestamp and vehicle type.
    """
    stream_counts = (
        live.filter(is_tracked() & F.col("ts").isNotNull())
        .groupBy("camera_id", floor_time("ts", HOUR).alias("hour"))
        .agg(F.count_distinct("object_id").alias("stream_vehicles"))
    )
    batch_counts = (
        staged.withColumn("camera_id", camera_number("camera_id"))
        .dropna(subset=["camera_id", "detected_at"])
        .groupBy("camera_id", floor_time("detected_at", HOUR).alias("hour"))
        .agg(
            F.count_distinct(F.struct("detected_at", "vehicle_type")).alias(
                "batch_vehicles"
            )
        )
    )
    stream_vehicles = F.col("stream_vehicles")
    batch_vehicles = F.col("batch_vehicles")
    seen_in = (
        F.when(batch_vehicles == 0, "stream")
        .when(stream_vehicles == 0, "batch")
        .otherwise("both")
    )
    return (
        stream_counts.join(batch_counts, ["camera_id", "hour"], "full")
        .fillna(0, ["stream_vehicles", "batch_vehicles"])
        .withColumns(
            {"difference": stream_vehicles - batch_vehicles, "seen_in": seen_in}
        )
    )


def get_latest_detections(detections: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest raw detections by camera timestamp, as a preview of the feed."""
    selected = detections.filter(F.col("ts").isNotNull()).select(
        "detection_id",
        "camera_id",
        "ts",
        "vehicle_type",
        nan_to_null("speed").alias("speed"),
        nan_to_null("confidence").alias("confidence"),
    )
    return top_rows(selected, [F.desc("ts"), F.desc("detection_id")], limit)


def compute_sensor_coverage(detections: DataFrame) -> DataFrame:
    """Count each camera's detections with sensor weather, and report time and temperature ranges."""
    return detections.groupBy("camera_id").agg(
        F.count("*").alias("detections"),
        F.count_if(has_sensor_weather()).alias("with_weather"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(finite("weather_temp")).alias("min_temp"),
        F.max(finite("weather_temp")).alias("max_temp"),
    )
