"""Cleaning of weather station readings and as-of joins to detections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.time import HOUR, MICROSECOND, WEEK, epoch_micros, floor_time
from kerbline.functions.traffic import measured_temperature
from kerbline.operators.keys import with_join_strategy_hint
from kerbline.operators.ordered import with_lag_and_lead
from kerbline.operators.timeline import join_version_as_of

MAX_READING_AGE = timedelta(hours=3)


def deduplicate_readings(readings: DataFrame, time_col: str = "ts") -> DataFrame:
    """Deduplicate by station and time, keeping the maximum temperature and minimum condition."""
    return readings.groupBy("station_id", time_col).agg(
        F.max(measured_temperature("temp_c")).alias("temp_c"),
        F.min("weather_condition").alias("weather_condition"),
        F.count("*").alias("readings"),
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Trim and lowercase the weather condition, then deduplicate by station and timestamp."""
    condition = F.nullif(F.lower(F.trim("weather_condition")), F.lit(""))
    return deduplicate_readings(readings.withColumn("weather_condition", condition))


def with_latest_reading(
    df: DataFrame, readings: DataFrame, max_age: timedelta = MAX_READING_AGE
) -> DataFrame:
    """Add reading_ts, temp_c and weather_condition from the station's latest reading as of `ts`.

    A reading is valid until the next one, for at most `max_age`, so no row matches twice. Joining
    on station and hour reduces skew from busy stations and leaves few candidate readings per row.
    """
    valid_from = epoch_micros("ts")
    readings_with_next = with_lag_and_lead(
        deduplicate_readings(readings).drop("readings"),
        keys=["station_id"],
        order=["ts"],
        value=valid_from,
        blocks=[floor_time("ts", WEEK)],
    )
    valid_through = F.least(F.col("next") - 1, valid_from + max_age // MICROSECOND)
    intervals = readings_with_next.select(
        F.struct("station_id", "ts", "temp_c", "weather_condition").alias("reading"),
        valid_from.alias("holds_from"),
        valid_through.alias("holds_through"),
    ).withColumn(
        "holds_in",
        F.explode(F.sequence(_epoch_hour("holds_from"), _epoch_hour("holds_through"))),
    )
    join_condition = (
        (F.col("station_id") == F.col("reading.station_id"))
        & (_epoch_hour("row_time") == F.col("holds_in"))
        & F.col("row_time").between(F.col("holds_from"), F.col("holds_through"))
    )
    return (
        df.withColumn("row_time", epoch_micros("ts"))
        .join(
            with_join_strategy_hint(intervals, made_from=readings),
            join_condition,
            "left",
        )
        .select(
            *df.columns,
            F.col("reading.ts").alias("reading_ts"),
            "reading.temp_c",
            "reading.weather_condition",
        )
    )


def with_camera_weather(
    detections: DataFrame,
    camera_versions: DataFrame,
    readings: DataFrame,
    max_age: timedelta = MAX_READING_AGE,
) -> DataFrame:
    """Add the camera's weather station and its latest reading, as of each detection's timestamp."""
    with_station = join_version_as_of(
        detections, camera_versions, "camera_id", {"station_id": "station_id"}
    )
    return with_latest_reading(with_station, readings, max_age)


def _epoch_hour(micros_col: str) -> Column:
    return F.call_function("div", F.col(micros_col), F.lit(HOUR // MICROSECOND))
