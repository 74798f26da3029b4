"""Stream-stream join of detections with weather readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import (
    MICROSECOND,
    to_wall_clock,
    floor_time,
    format_interval,
)
from kerbline.operators.detections import has_sensor_weather
from kerbline.operators.keys import look_up
from kerbline.operators.registry import get_current_versions
from kerbline.operators.weather import MAX_READING_AGE, deduplicate_readings
from kerbline.sources.scratch import materialize
from kerbline.sources.streams import is_end_marker
from kerbline.streaming.runtime import MAX_OUT_OF_ORDER_DELAY, with_event_time_watermark
from kerbline.streaming.windows import camera_time_delay

_BUCKET_DURATION = timedelta(minutes=15)

# Number of salts that spread a station's bucket across state partitions. Checkpoints depend on it.
STATION_SALTS = 8


def station_salt(num_salts: int) -> Column:
    """Return a detection's join salt. Rows without a station never match and use the full hash."""
    id_hash = F.hash("detection_id")
    return F.when(F.col("station_id").isNull(), id_hash).otherwise(
        F.pmod(id_hash, F.lit(num_salts))
    )


def fill_missing_weather(
    detections: DataFrame,
    readings: DataFrame,
    camera_versions: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    max_age: timedelta = MAX_READING_AGE,
    num_salts: int = STATION_SALTS,
) -> DataFrame:
    """Enrich each on-time detection that lacks sensor weather with its station's latest reading.

    A range join would pair a detection with every recent reading and keep a station's state in one
    task. Instead, readings are aggregated per station and time bucket, and each detection joins its
    bucket's single summary once both streams have passed that bucket. Salting spreads a hot station
    over up to `num_salts` tasks, and a summary is replicated only to salts that have detections.
    """
    current_cameras = get_current_versions(camera_versions, "camera_id")
    stations = current_cameras.select(
        F.col("camera_id").alias("registered_id"), "station_id"
    )
    missing_weather = detections.filter(
        (rules.timely() & ~has_sensor_weather()) | is_end_marker()
    )
    salted_detections = look_up(
        missing_weather.select("detection_id", "ts", "camera_id"),
        materialize(stations, "stations"),
        F.col("camera_id") == F.col("registered_id"),
    ).select("detection_id", "ts", "station_id", station_salt(num_salts).alias("salt"))
    bucket_end = floor_time("ts", _BUCKET_DURATION) + F.lit(
        _BUCKET_DURATION - MICROSECOND
    )
    pending_detections = with_event_time_watermark(
        salted_detections, bucket_end, camera_time_delay(rules) + _BUCKET_DURATION
    )

    def is_within_max_age(reading: Column) -> Column:
        return reading["ts"].between(F.col("ts") - F.lit(max_age), F.col("ts"))

    summaries = _summarize_readings_by_bucket(readings, pending_detections, max_age)
    return (
        pending_detections.join(summaries, ["station_id", "salt", "event_time"], "left")
        .withColumn("reading", F.array_max(F.filter("candidates", is_within_max_age)))
        .select(
            "detection_id",
            "ts",
            "station_id",
            F.col("reading.ts").alias("reading_ts"),
            F.col("reading.temp_c").alias("weather_temp"),
            "reading.weather_condition",
        )
    )


def _summarize_readings_by_bucket(
    readings: DataFrame, pending_detections: DataFrame, max_age: timedelta
) -> DataFrame:
    """Collect each bucket's readings and the latest earlier one, per station and salt in use.

    The salts of pending detections are collected in the same aggregation as the readings. Partial
    aggregation runs before the shuffle, so a hot station adds one row per bucket from each task.
    """
    watermarked_readings = with_event_time_watermark(
        readings, F.col("ts"), MAX_OUT_OF_ORDER_DELAY
    )
    reading = F.struct(
        to_wall_clock("event_time").alias("ts"), "temp_c", "weather_condition"
    )
    lookback_window = F.window(
        "event_time",
        format_interval(max_age + _BUCKET_DURATION),
        format_interval(_BUCKET_DURATION),
    )
    in_bucket = F.col("event_time") >= F.col("reach.end") - F.lit(_BUCKET_DURATION)
    bucketed_readings = (
        deduplicate_readings(watermarked_readings, "event_time")
        .withColumn("reach", lookback_window)
        .select(
            "station_id",
            F.window_time("reach").alias("event_time"),
            F.when(in_bucket, reading).alias("within"),
            F.when(~in_bucket, reading).alias("before"),
        )
    )
    join_keys = pending_detections.select("station_id", "event_time", "salt").filter(
        "station_id IS NOT NULL"
    )
    candidates = F.array_append(F.collect_list("within"), F.max("before"))
    return (
        bucketed_readings.unionByName(join_keys, allowMissingColumns=True)
        .groupBy("station_id", "event_time")
        .agg(candidates.alias("candidates"), F.collect_set("salt").alias("salts"))
        .select(
            "station_id", "event_time", "candidates", F.explode("salts").alias("salt")
        )
    )
