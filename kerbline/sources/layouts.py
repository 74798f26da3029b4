"""Warehouse table definitions, grouped by layer."""

from __future__ import annotations

from kerbline.sources.feeds import (
    CSV_LINES,
    DETECTIONS,
    FACTS,
    FORECAST_REQUESTS,
    MESSAGES,
    STAGED,
)
from kerbline.sources.tables import DAY, MONTH, TableDefinition

# Tables updated in place are partitioned by day, so an update rewrites only the affected days.
_DAILY_PARTITIONS = (MONTH, DAY)

# Separate provisional rows, which a stream may still revise, from append-only final rows.
_LIVE_DAILY_PARTITIONS = (MONTH, DAY, "is_final")

# Bronze: raw, unvalidated input.

# A bounding box is partitioned by the later of its event and ingestion times. This keeps late data
# from creating small files in old partitions, and all boxes with a given event time can still be
# found by scanning from that day onwards.
RAW_DETECTIONS = TableDefinition(
    "bronze.raw_detections",
    """frame_id bigint, box_index int, camera_id bigint, segment_id bigint, object_id bigint,
    ts timestamp_ntz, ingested_at timestamp_ntz, vehicle_type string, speed double,
    confidence double, frame_path string, source_file string, source_row bigint,
    detection_id bigint, filed_at timestamp_ntz""",
    key=("source_file", "source_row", "box_index"),
    time_column="filed_at",
    partition_by=_DAILY_PARTITIONS,
)

DETECTION_EVENTS = TableDefinition(
    "bronze.detection_events",
    """message_id bigint, ingested_at timestamp_ntz, camera_id bigint, object_id bigint,
    ts timestamp_ntz, vehicle_type string, speed double, confidence double""",
    key=("message_id",),
    time_column="ingested_at",
    partition_by=_DAILY_PARTITIONS,
)

DETECTION_ARCHIVE = TableDefinition(
    "bronze.detection_archive",
    DETECTIONS.columns,
    time_column="ts",
    partition_by=(MONTH,),
    sort_by=("segment_id", "ts"),
)

DETECTIONS_BY_ARRIVAL = TableDefinition(
    "bronze.detections_by_arrival",
    DETECTIONS.columns,
    time_column="ingested_at",
    partition_by=(MONTH,),
)

ROUTED_DETECTIONS = TableDefinition(
    "bronze.routed_detections",
    f"{DETECTIONS.columns}, lag_s double, route string",
    time_column="ingested_at",
    partition_by=("route", MONTH),
)

FLAGGED_DETECTIONS = TableDefinition(
    "bronze.flagged_detections",
    """detection_id bigint, camera_id bigint, object_id bigint, ts timestamp_ntz,
    ingested_at timestamp_ntz, is_duplicate boolean, previous_id bigint, is_final boolean""",
    key=("detection_id",),
    time_column="ingested_at",
    partition_by=_LIVE_DAILY_PARTITIONS,
)

# Quarantine: input that could not be parsed.

MALFORMED_MESSAGES = TableDefinition(
    "quarantine.detection_messages",
    MESSAGES.columns,
    key=("message_id",),
    time_column="ingested_at",
    partition_by=(MONTH,),
)

REJECTED_LINES = TableDefinition(
    "quarantine.series_lines",
    f"{CSV_LINES.columns}, rejection string",
    key=("segment_id", "line_id", "line_text"),
)

REJECTED_REQUESTS = TableDefinition(
    "quarantine.forecast_requests",
    f"{FORECAST_REQUESTS.columns}, reason string",
    key=("request_id",),
)

# Staging, core and mart: incremental loads of the batch feed.

# `via` distinguishes rows ingested from files, which can be reloaded, from rows passed to the job.
STAGING = TableDefinition(
    "staging.raw_detections", f"{STAGED.columns}, via string", partition_by=("via",)
)


def _build_ledger_layout(name: str) -> TableDefinition:
    columns = (
        "file string, modified bigint, taken_through timestamp_ntz, is_complete boolean"
    )
    return TableDefinition(
        f"staging.{name}", f"{columns}, slot int", partition_by=("slot",)
    )


STAGED_FILES = _build_ledger_layout("staged_files")
BRONZE_FILES = _build_ledger_layout("bronze_files")
SAFETY_FILES = _build_ledger_layout("safety_files")
VAULT_FILES = _build_ledger_layout("vault_files")

CONSUMED_LOADS = TableDefinition(
    "staging.consumed_loads",
    "ingested_at timestamp_ntz, delivered_rows bigint, replaced_rows bigint, run_id int",
    key=("run_id", "ingested_at"),
    time_column="ingested_at",
    partition_by=(MONTH,),
)

CLEANED_DETECTIONS = TableDefinition(
    "core.cleaned_detections",
    """detection_id bigint, camera_id string, vehicle_type string, speed_kmh decimal(10,2),
    detected_at timestamp_ntz, is_valid boolean, quality_issues array<string>,
    ingested_at timestamp_ntz, processed_at timestamp_ntz, run_id int""",
    key=("detection_id",),
    time_column="detected_at",
    partition_by=_DAILY_PARTITIONS,
)

CLEANING_CHANGES = TableDefinition(
    "staging.cleaning_changes", f"{CLEANED_DETECTIONS.columns}, change int"
)

ENRICHED_DETECTIONS = TableDefinition(
    "core.enriched_detections",
    """detection_id bigint, camera_id string, vehicle_type string, speed_kmh decimal(10,2),
    detected_at timestamp_ntz, temperature_c double, weather_condition string,
    is_weekend boolean, hour_of_day int, ingested_at timestamp_ntz, enriched_at timestamp_ntz,
    run_id int""",
    key=("detection_id",),
    time_column="detected_at",
    partition_by=_DAILY_PARTITIONS,
)

LOAD_AUDIT = TableDefinition(
    "core.load_audit",
    """checked_at timestamp_ntz, check_name string, table_name string, issue_count bigint,
    details string""",
)

RUN_AUDIT = TableDefinition(
    "core.data_quality_audit",
    f"{LOAD_AUDIT.columns}, run_id int",
    partition_by=("run_id",),
)

HOURLY_TRAFFIC = TableDefinition(
    "mart.hourly_traffic",
    """hour timestamp_ntz, camera_id string, total_vehicles bigint, avg_speed_kmh decimal(10,2),
    primary_vehicle_type string, first_run int, last_run int, updated_at timestamp_ntz""",
    key=("hour", "camera_id"),
    time_column="hour",
    partition_by=_DAILY_PARTITIONS,
    sort_by=("camera_id", "hour"),
)

# Silver: cleaned facts and slowly changing dimensions.

SILVER_DETECTIONS = TableDefinition(
    "silver.detections",
    """detection_id bigint, camera_id bigint, segment_id bigint, object_id bigint,
    ts timestamp_ntz, vehicle_type string, speed double, confidence double, direction string,
    valid_from timestamp_ntz, valid_to timestamp_ntz""",
    key=("detection_id",),
    time_column="ts",
    partition_by=_DAILY_PARTITIONS,
    sort_by=("segment_id", "ts"),
)

SILVER_CHANGES = TableDefinition(
    "staging.silver_changes", f"{SILVER_DETECTIONS.columns}, superseded boolean"
)

RESTATED_VERSIONS = TableDefinition(
    "staging.restated_versions", "version_id bigint", ("version_id",)
)

# Input to the safety marts: every detection with a location and timestamp, valid or not.
SIGHTINGS = TableDefinition(
    "silver.sightings",
    """detection_id bigint, segment_id bigint, camera_id bigint, direction string,
    object_id bigint, ts timestamp_ntz, vehicle_type string, speed double""",
    key=("detection_id",),
    time_column="ts",
    partition_by=_DAILY_PARTITIONS,
)

NEW_SIGHTINGS = TableDefinition("staging.new_sightings", SIGHTINGS.columns)

SILVER_WEATHER = TableDefinition(
    "silver.weather",
    "station_id bigint, ts timestamp_ntz, temp_c double, weather_condition string, readings bigint",
    key=("station_id", "ts"),
    time_column="ts",
    partition_by=_DAILY_PARTITIONS,
    sort_by=("station_id", "ts"),
)

DETECTION_WEATHER = TableDefinition(
    "silver.detection_weather",
    """detection_id bigint, ts timestamp_ntz, station_id bigint, reading_ts timestamp_ntz,
    weather_temp double, weather_condition string""",
    time_column="ts",
    partition_by=(MONTH,),
)

VEHICLE_PASSAGES = TableDefinition(
    "silver.vehicle_passages",
    """camera_id bigint, object_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz,
    sightings bigint, top_speed double, vehicle_type string""",
    time_column="first_ts",
    partition_by=(MONTH,),
)

_CAMERA_ATTRIBUTES = """location_name string, road_segment_id bigint, station_id bigint,
    calibration_date date, camera_status string"""
_SEGMENT_ATTRIBUTES = "length_km double, lanes int, speed_limit int"
_CHANGE_COLUMNS = "valid_from timestamp_ntz, version_id bigint"
_VALIDITY_COLUMNS = "valid_from timestamp_ntz, valid_to timestamp_ntz, version_no int, is_current boolean"

CAMERA_CHANGES = TableDefinition(
    "silver.camera_changes",
    f"camera_id bigint, {_CHANGE_COLUMNS}, {_CAMERA_ATTRIBUTES}",
    ("version_id",),
)

CAMERA_HISTORY = TableDefinition(
    "silver.cameras",
    f"camera_id bigint, {_VALIDITY_COLUMNS}, {_CAMERA_ATTRIBUTES}",
    key=("camera_id", "valid_from"),
)

SEGMENT_CHANGES = TableDefinition(
    "silver.road_segment_changes",
    f"segment_id bigint, {_CHANGE_COLUMNS}, {_SEGMENT_ATTRIBUTES}",
    key=("version_id",),
)

SEGMENT_HISTORY = TableDefinition(
    "silver.road_segments",
    f"segment_id bigint, {_VALIDITY_COLUMNS}, {_SEGMENT_ATTRIBUTES}",
    key=("segment_id", "valid_from"),
)

CSV_SERIES = TableDefinition(
    "silver.traffic_data",
    """segment_id bigint, ts timestamp_ntz, slot_date date, slot_time string, avg_speed double,
    weather_type string, weather_code int, temperature double, precipitation double,
    intensity_30min int, cars int, trucks int, busses int""",
    key=("segment_id", "ts"),
    time_column="ts",
    partition_by=_DAILY_PARTITIONS,
    sort_by=("segment_id", "ts"),
)

FACT_SERIES = TableDefinition(
    "silver.traffic_facts",
    FACTS.columns,
    key=("segment_id", "ts"),
    time_column="ts",
    partition_by=_DAILY_PARTITIONS,
    sort_by=("segment_id", "ts"),
)


# Gold: data marts.


def _build_mart_layout(
    name: str,
    columns: str,
    key: tuple[str, ...],
    partition_by: tuple[str, ...] = _DAILY_PARTITIONS,
) -> TableDefinition:
    return TableDefinition(
        f"gold.{name}", columns, key, "ts", partition_by=partition_by, sort_by=key
    )


_CONGESTION_COLUMNS = """segment_id bigint, ts timestamp_ntz, avg_speed double, intensity bigint,
    speed_sum double, speed_count bigint, congestion_level int"""

CONGESTION = _build_mart_layout(
    "mart_current_congestion",
    f"{_CONGESTION_COLUMNS}, update_time timestamp_ntz",
    ("segment_id", "ts"),
)

LIVE_CONGESTION = _build_mart_layout(
    "mart_live_congestion",
    f"{CONGESTION.columns}, is_final boolean",
    CONGESTION.key,
    _LIVE_DAILY_PARTITIONS,
)

CONGESTION_PARTIALS = _build_mart_layout(
    "congestion_partials",
    f"{_CONGESTION_COLUMNS}, flushed_at timestamp_ntz",
    ("segment_id", "ts", "flushed_at"),
    (MONTH,),
)

MERGED_CONGESTION = _build_mart_layout(
    "mart_merged_congestion",
    f"{CONGESTION.columns}, partial_rows bigint",
    CONGESTION.key,
    (MONTH,),
)

SEGMENT_STATUS = TableDefinition(
    "gold.segment_status", CONGESTION.columns, ("segment_id",)
)

HISTORICAL_TRENDS = _build_mart_layout(
    "mart_historical_trends",
    """segment_id bigint, ts timestamp_ntz, avg_speed double, intensity bigint,
    speed_pct_diff_vs_last_week double, load_date date""",
    ("segment_id", "ts"),
)

FLOW_STRUCTURE = _build_mart_layout(
    "mart_flow_structure",
    "segment_id bigint, ts timestamp_ntz, vehicle_type string, count bigint, share_percent double",
    ("segment_id", "ts", "vehicle_type"),
)

TRUCK_HOURS = _build_mart_layout(
    "mart_heavy_truck_hours",
    """segment_id bigint, date date, hour int, heavy_truck_count bigint,
    threshold_exceeded boolean, ts timestamp_ntz, detections bigint""",
    ("segment_id", "ts"),
)

DANGEROUS_PROXIMITY = _build_mart_layout(
    "mart_dangerous_proximity",
    "segment_id bigint, ts timestamp_ntz, direction string, proximity_events_5min bigint",
    ("segment_id", "ts", "direction"),
)

PROXIMITY_ALERTS = _build_mart_layout(
    "proximity_alerts",
    """camera_id bigint, direction string, object_id bigint, ts timestamp_ntz,
    leader_object_id bigint, gap_s double""",
    ("camera_id", "direction", "object_id", "ts"),
    (MONTH,),
)

PRESCRIPTIVE_ACTIONS = _build_mart_layout(
    "mart_prescriptive_actions",
    """segment_id bigint, ts timestamp_ntz, direction string, action_type string,
    expected_effect string, valid_until timestamp_ntz, priority int""",
    ("segment_id", "ts", "direction", "action_type"),
)

FORECAST_MART = TableDefinition(
    "gold.mart_forecast",
    """segment_id bigint, horizon_min int, forecast_ts timestamp_ntz, avg_speed_forecast double,
    congestion_forecast int, model_version string, update_time timestamp_ntz""",
    key=("segment_id", "horizon_min"),
)

SPEED_FORECASTS = TableDefinition(
    "gold.speed_forecasts",
    """segment_id bigint, horizon_min int, forecast_ts timestamp_ntz, current_speed double,
    predicted_speed double, speed_change double, status string, holdout_r2 double""",
    key=("segment_id", "horizon_min"),
)

FORECAST_ANSWERS = TableDefinition(
    "gold.forecast_answers",
    f"""{FORECAST_REQUESTS.columns}, model_version string, forecast_ts timestamp_ntz,
    current_speed double, predicted_speed double, speed_change double, trend string,
    status string""",
    key=("request_id",),
)

# Monitoring.

QUALITY_LOG = TableDefinition(
    "monitoring.data_quality_log",
    """log_id bigint, detection_id bigint, job_name string, check_name string,
    logged_at timestamp_ntz, passed boolean, issues array<string>, details string,
    camera_id bigint, object_id string, severity int, is_final boolean""",
    key=("log_id",),
    time_column="logged_at",
    partition_by=_LIVE_DAILY_PARTITIONS,
)

FAIL_RATES = TableDefinition(
    "monitoring.fail_rates",
    "as_of timestamp_ntz, total_checks bigint, failed_checks bigint, quality_fail_rate double",
    time_column="as_of",
    partition_by=(MONTH,),
)

FORECAST_SCORES = TableDefinition(
    "monitoring.forecast_scores",
    """fact_id bigint, segment_id bigint, ts timestamp_ntz, scored boolean, avg_speed double,
    predicted_speed double, residual double""",
    time_column="ts",
    partition_by=(MONTH,),
)

WAREHOUSE_LAYOUTS = tuple(
    value for value in list(globals().values()) if isinstance(value, TableDefinition)
)
