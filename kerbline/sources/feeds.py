"""The input feeds and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Feed:
    """A Parquet input dataset with a declared schema.

    `arrival` lists the columns that define a live feed's arrival order; the first is a timestamp.
    """

    name: str
    columns: str
    arrival: tuple[str, ...] = ()

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file, directory or glob. Columns missing from a file are read as null."""
        return spark.read.schema(self.columns).parquet(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read like `scan`, dropping partition columns that are not in the declared schema."""
        return self.scan(spark, path).select(*StructType.fromDDL(self.columns).names)

    def path(self, data_dir: str) -> str:
        """Return the feed's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed from its path under `data_dir`."""
        return self.read(spark, self.path(data_dir))


DETECTIONS = Feed(
    "camera_detections",
    """detection_id bigint, camera_id bigint, segment_id bigint, object_id bigint,
    ts timestamp_ntz, ingested_at timestamp_ntz, vehicle_type string, speed double,
    confidence double, direction string, frame_path string, weather_temp double,
    weather_condition string""",
    arrival=("ingested_at", "detection_id"),
)

FRAMES = Feed(
    "tracker_frames",
    """frame_id bigint, camera_id bigint, segment_id bigint, frame_no bigint, ts timestamp_ntz,
    ingested_at timestamp_ntz,
    boxes array<struct<class_id int, confidence double, track_id bigint, speed double>>""",
    arrival=("ingested_at", "frame_id"),
)

MESSAGES = Feed(
    "detection_messages", "message_id bigint, ingested_at timestamp_ntz, payload string"
)

STAGED = Feed(
    "staged_detections",
    """detection_id bigint, camera_id string, vehicle_type string, speed_kmh decimal(10,2),
    detected_at timestamp_ntz, raw_payload string, ingested_at timestamp_ntz""",
)

WEATHER = Feed(
    "weather_readings",
    "station_id bigint, ts timestamp_ntz, temp_c double, weather_condition string",
    arrival=("ts", "station_id"),
)

CAMERA_VERSIONS = Feed(
    "camera_versions",
    """version_id bigint, camera_id bigint, location_name string, road_segment_id bigint,
    station_id bigint, calibration_date date, camera_status string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, inserted_at timestamp_ntz""",
)

SEGMENT_VERSIONS = Feed(
    "segment_versions",
    """version_id bigint, segment_id bigint, length_km double, lanes int, speed_limit int,
    valid_from timestamp_ntz, valid_to timestamp_ntz, inserted_at timestamp_ntz""",
)

FACTS = Feed(
    "traffic_facts",
    """fact_id bigint, segment_id bigint, ts timestamp_ntz, slot_date date, slot_time string,
    avg_speed double, weather_type string, weather_code int, temperature double,
    precipitation double, intensity_30min int, cars int, trucks int, busses int,
    load_factor double, created_at timestamp_ntz""",
    arrival=("ts", "fact_id"),
)

CSV_LINES = Feed(
    "traffic_csv_lines", "line_id bigint, segment_id bigint, line_text string"
)

CHECK_RESULTS = Feed(
    "quality_log",
    """log_id bigint, job_name string, check_name string, logged_at timestamp_ntz, passed boolean,
    details string, camera_id bigint, object_id string, severity int""",
    arrival=("logged_at", "log_id"),
)

FORECAST_REQUESTS = Feed(
    "forecast_requests",
    """request_id bigint, segment_id bigint, horizon_min int, temperature double,
    precipitation double, intensity_30min int, cars int, trucks int, busses int,
    weather_type string""",
)
