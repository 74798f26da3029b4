"""DuckDB SQL for the expected final results of the streaming queries."""

from kerbline.plans.ingest_sql import FLATTENED_FRAMES
from kerbline.plans.quality_sql import check_results_sql
from kerbline.plans.shared_sql import (
    IS_FIRST_ARRIVAL,
    PASSES_CHECKS,
    LAG,
    PASSING_DETECTIONS,
    IS_TRACKED,
    camera_as_of_sql,
    is_first_occurrence,
    latest_reading_sql,
    congestion_by_minute_sql,
)

_IS_ON_TIME = f"{LAG} BETWEEN -5 AND 60"


def _congestion_from_frames_sql(arrival_predicate: str) -> str:
    return congestion_by_minute_sql(
        f"""(
        SELECT * FROM ({FLATTENED_FRAMES}) WHERE {arrival_predicate}
        QUALIFY {is_first_occurrence("ingested_at, frame_id, box_index")} AND {PASSES_CHECKS})"""
    )


CONGESTION_FROM_FRAMES = _congestion_from_frames_sql("true")

CONGESTION_RECOVERY_STAGES = f"""
    SELECT 'failed' AS stage, segment_id, ts, intensity, avg_speed
    FROM ({_congestion_from_frames_sql("ingested_at < '2026-03-04 17:59:30'")})
    UNION ALL
    SELECT 'final', segment_id, ts, intensity, avg_speed FROM ({CONGESTION_FROM_FRAMES})"""

CONGESTION_ON_REGISTERED_SEGMENTS = congestion_by_minute_sql(f"""(
    SELECT c.road_segment_id AS segment_id, d.ts, d.speed
    FROM {PASSING_DETECTIONS} d JOIN {camera_as_of_sql("d.ts")} c ON true)""")

FAILURE_LOG = f"""
    SELECT detection_id, 'streaming_processor' AS job_name, 'comprehensive_quality' AS check_name,
        ingested_at AS logged_at, false AS passed, issues, details, camera_id,
        coalesce(object_id::VARCHAR, 'None') AS object_id, 2 AS severity
    FROM {check_results_sql(f"{LAG} <= 60 AND NOT {IS_FIRST_ARRIVAL}")} WHERE issues <> []"""

DUPLICATE_FLAGS = f"""
    SELECT detection_id, camera_id, previous_id IS NOT NULL AS is_duplicate, previous_id
    FROM (
        SELECT *, CASE WHEN {IS_TRACKED} AND ingested_at <= lag(ingested_at) OVER box + INTERVAL 1 HOUR
            THEN lag(detection_id) OVER box END AS previous_id
        FROM camera_detections
        WINDOW box AS (PARTITION BY camera_id, ts, object_id ORDER BY ingested_at, detection_id))"""

ROUTE_REPORT = f"""
    SELECT camera_id,
        CASE WHEN ts IS NULL THEN 'untimed' WHEN {LAG} > 60 THEN 'late'
            WHEN {LAG} < -5 THEN 'future' ELSE 'on_time' END AS route,
        count(*) AS events, min({LAG}) AS min_lag_s, max({LAG}) AS max_lag_s
    FROM camera_detections GROUP BY ALL"""

FAIL_RATES = """
    SELECT as_of, count(*) AS total_checks, count(*) FILTER (passed IS NOT TRUE) AS failed_checks,
        failed_checks / total_checks AS quality_fail_rate
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, logged_at) + to_minutes(5 * unnest(range(13)))
            AS as_of
        FROM quality_log)
    WHERE logged_at > as_of - INTERVAL 1 HOUR AND logged_at <= as_of GROUP BY as_of"""

VEHICLE_PASSAGES = f"""
    WITH marked AS (
        SELECT *, coalesce(ts > lag(ts) OVER track + INTERVAL 60 SECOND, true) AS starts
        FROM camera_detections WHERE {IS_TRACKED} AND {_IS_ON_TIME}
        WINDOW track AS (PARTITION BY camera_id, object_id ORDER BY ts)),
    numbered AS (
        SELECT *, sum(starts::INT) OVER (PARTITION BY camera_id, object_id ORDER BY ts) AS passage
        FROM marked),
    counted AS (
        SELECT *, count(DISTINCT ts) OVER (PARTITION BY camera_id, object_id, passage, vehicle_type)
            AS of_type
        FROM numbered)
    SELECT camera_id, object_id, min(ts) AS first_ts, max(ts) AS last_ts,
        count(DISTINCT ts) AS sightings, max(speed) FILTER (speed BETWEEN 0 AND 180) AS top_speed,
        first(vehicle_type ORDER BY of_type DESC, vehicle_type) FILTER (vehicle_type IS NOT NULL)
            AS vehicle_type
    FROM counted GROUP BY camera_id, object_id, passage"""


def close_followers_sql(site_columns: str, predicate: str) -> str:
    """Build SQL for passages less than two seconds after the previous one at the same site."""
    return f"""
        WITH sightings AS (
            SELECT DISTINCT {site_columns}, object_id, ts FROM camera_detections
            WHERE {IS_TRACKED} AND direction IS NOT NULL AND {predicate}),
        passages AS (
            SELECT * FROM sightings QUALIFY count(*) OVER (
                PARTITION BY {site_columns}, object_id ORDER BY ts
                RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW) = 1)
        SELECT *, lag(object_id) OVER queue AS leader_object_id,
            (epoch_us(ts) - epoch_us(lag(ts) OVER queue)) / 1e6 AS gap_s
        FROM passages WINDOW queue AS (PARTITION BY {site_columns} ORDER BY ts, object_id)
        QUALIFY gap_s < 2"""


PROXIMITY_ALERTS = close_followers_sql("camera_id, direction", _IS_ON_TIME)

_DEDUPLICATED_ON_TIME_SPEEDS = f"""(
    SELECT * FROM camera_detections
    WHERE segment_id IS NOT NULL AND speed BETWEEN 0 AND 180 AND {_IS_ON_TIME}
    QUALIFY {IS_FIRST_ARRIVAL})"""

SEGMENT_STATUS = f"""
    SELECT * FROM ({congestion_by_minute_sql(_DEDUPLICATED_ON_TIME_SPEEDS)})
    QUALIFY ts = max(ts) OVER (PARTITION BY segment_id)"""

IMPUTED_WEATHER = f"""
    SELECT d.detection_id, d.ts, c.station_id, w.ts AS reading_ts, w.temp_c AS weather_temp,
        w.condition AS weather_condition
    FROM (
        SELECT * FROM camera_detections
        WHERE weather_temp IS NULL AND weather_condition IS NULL AND {_IS_ON_TIME}) d
    LEFT JOIN (
        SELECT DISTINCT ON (camera_id) * FROM camera_versions
        ORDER BY camera_id, valid_to DESC, version_id DESC) c ON c.camera_id = d.camera_id
    LEFT JOIN {latest_reading_sql("c.station_id", "d.ts")} w ON true"""
