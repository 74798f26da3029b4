"""DuckDB SQL for the expected results of the registry queries."""

from kerbline.plans.shared_sql import (
    NOW,
    OPEN_END,
    camera_as_of_sql,
    version_as_of_sql,
    latest_reading_sql,
)

_CAMERA_COLUMNS = (
    "location_name, road_segment_id, station_id, calibration_date, camera_status"
)
_SEGMENT_COLUMNS = "length_km, lanes, speed_limit"


def _current_versions_sql(versions_table: str, key: str, attributes: str) -> str:
    return f"""
        SELECT {key}, version_id, {attributes}, valid_from, valid_to FROM {versions_table}
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY valid_to DESC, version_id DESC) = 1"""


def _scd2_history_sql(versions_table: str, key: str, attributes: str) -> str:
    window_spec = f"(PARTITION BY {key} ORDER BY valid_from)"
    return f"""
        WITH corrected AS (
            SELECT {key}, valid_from, {attributes}, struct_pack({attributes}) AS state
            FROM {versions_table}
            QUALIFY version_id = max(version_id) OVER (PARTITION BY {key}, valid_from)),
        changes AS (
            SELECT * FROM corrected QUALIFY state IS DISTINCT FROM lag(state) OVER {window_spec})
        SELECT {key}, valid_from, lead(valid_from, 1, {OPEN_END}) OVER {window_spec} AS valid_to,
            (row_number() OVER {window_spec})::INT AS version_no,
            lead(valid_from) OVER {window_spec} IS NULL AS is_current, {attributes}
        FROM changes"""


CURRENT_CAMERAS = _current_versions_sql("camera_versions", "camera_id", _CAMERA_COLUMNS)

CURRENT_SEGMENTS = _current_versions_sql(
    "segment_versions", "segment_id", _SEGMENT_COLUMNS
)

CAMERA_HISTORY = _scd2_history_sql("camera_versions", "camera_id", _CAMERA_COLUMNS)

_EARLY_SEGMENTS = "(SELECT * FROM segment_versions WHERE inserted_at < '2026-02-16')"

MERGED_SEGMENT_HISTORY = f"""
    SELECT a.* EXCLUDE (version_no, is_current),
        CASE WHEN b.segment_id IS NULL THEN 'inserted'
            WHEN (a.valid_to, a.length_km, a.lanes, a.speed_limit)
                IS DISTINCT FROM (b.valid_to, b.length_km, b.lanes, b.speed_limit) THEN 'updated'
            ELSE 'kept' END AS action
    FROM ({_scd2_history_sql("segment_versions", "segment_id", _SEGMENT_COLUMNS)}) a
    LEFT JOIN ({_scd2_history_sql(_EARLY_SEGMENTS, "segment_id", _SEGMENT_COLUMNS)}) b
        ON a.segment_id = b.segment_id AND a.valid_from = b.valid_from"""

DETECTIONS_WITH_SEGMENT = f"""
    SELECT d.detection_id, d.camera_id, d.ts, c.version_id AS camera_version_id, c.camera_status,
        c.road_segment_id AS segment_id, s.version_id AS segment_version_id, s.length_km, s.lanes,
        s.speed_limit
    FROM camera_detections d
    LEFT JOIN {camera_as_of_sql("d.ts")} c ON true
    LEFT JOIN {version_as_of_sql("segment_versions", "segment_id", "c.road_segment_id", "d.ts")} s ON true"""

DETECTIONS_WITH_WEATHER = f"""
    SELECT d.detection_id, d.ts, c.station_id, w.ts AS reading_ts, w.temp_c AS temperature_c,
        w.condition AS weather_condition
    FROM camera_detections d
    LEFT JOIN {camera_as_of_sql("d.ts")} c ON true
    LEFT JOIN {latest_reading_sql("c.station_id", "d.ts")} w ON true"""

REGISTRY_MISMATCHES = f"""
    SELECT camera_id, problem, count(*) AS detections, min(ts) AS first_ts, max(ts) AS last_ts
    FROM (
        SELECT d.camera_id, d.ts,
            CASE WHEN d.camera_id NOT IN (SELECT camera_id FROM camera_versions)
                    THEN 'unknown_camera'
                WHEN c.version_id IS NULL THEN 'no_version'
                WHEN c.camera_status IS DISTINCT FROM 'active' THEN 'not_active'
                WHEN d.segment_id <> c.road_segment_id THEN 'segment_mismatch' END AS problem
        FROM camera_detections d LEFT JOIN {camera_as_of_sql("d.ts")} c ON true)
    WHERE ts IS NOT NULL AND problem IS NOT NULL GROUP BY ALL"""

SILENT_CAMERAS = f"""
    SELECT d.camera_id, c.road_segment_id, c.location_name, last_seen,
        (epoch_us({NOW}) - epoch_us(last_seen)) // 60000000 AS silent_minutes
    FROM (SELECT DISTINCT camera_id FROM camera_versions) d
    JOIN {camera_as_of_sql(NOW)} c ON true
    LEFT JOIN (
        SELECT camera_id, max(ingested_at) AS last_seen
        FROM camera_detections WHERE ingested_at <= {NOW} GROUP BY ALL) heard
        ON heard.camera_id = d.camera_id
    WHERE c.camera_status = 'active' AND coalesce(last_seen <= {NOW} - INTERVAL 1 HOUR, true)"""
