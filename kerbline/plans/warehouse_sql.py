"""DuckDB reference SQL for the warehouse queries."""

from kerbline.plans.shared_sql import (
    KNOWN_TYPES,
    NOW,
    OPEN_END,
    IS_LATEST_RECORD,
    NORMALIZED_VEHICLE_TYPE,
    camera_as_of_sql,
    finite_or_null,
    version_as_of_sql,
    nan_to_null,
)

SILVER_DETECTIONS = f"""
    SELECT d.detection_id, d.camera_id, c.road_segment_id AS segment_id, d.ts,
        {NORMALIZED_VEHICLE_TYPE} AS vehicle_type, d.speed, {nan_to_null("d.confidence")} AS confidence,
        {NOW} AS valid_from, {OPEN_END} AS valid_to
    FROM (
        SELECT * FROM camera_detections
        WHERE ts IS NOT NULL AND speed BETWEEN 0 AND 180 AND {NORMALIZED_VEHICLE_TYPE} IN {KNOWN_TYPES}
            AND coalesce({nan_to_null("confidence")} >= 0.3, true)
        QUALIFY {IS_LATEST_RECORD}) d
    LEFT JOIN {camera_as_of_sql("d.ts")} c ON true"""

MART_CONTENTS = f"""
    WITH silver AS (SELECT * FROM ({SILVER_DETECTIONS}) WHERE segment_id IS NOT NULL),
    entries AS (
        SELECT 'congestion' AS mart, segment_id, date_trunc('minute', ts) AS period, '' AS kind
        FROM silver
        UNION ALL
        SELECT 'trends', segment_id, time_bucket(INTERVAL 15 MINUTE, ts), '' FROM silver
        UNION ALL
        SELECT 'flow_structure', segment_id, time_bucket(INTERVAL 5 MINUTE, ts), vehicle_type
        FROM silver
        UNION ALL
        SELECT 'truck_hours', segment_id, date_trunc('hour', ts), ''
        FROM silver WHERE vehicle_type = 'truck' AND hour(ts) IN (7, 8, 9, 17, 18, 19))
    SELECT mart, period::DATE AS day, count(DISTINCT (segment_id, period, kind)) AS mart_rows,
        count(*) AS detections
    FROM entries GROUP BY 1, 2"""

_INITIAL_REGISTRY = "(SELECT * FROM camera_versions WHERE inserted_at < '2026-02-09')"

RESTATED_MINUTES = f"""
    WITH placed AS (
        SELECT date_trunc('minute', d.ts) AS ts, d.speed, d.segment_id,
            c.road_segment_id AS was_on, d.segment_id IS DISTINCT FROM c.road_segment_id AS moved
        FROM ({SILVER_DETECTIONS}) d
        LEFT JOIN {version_as_of_sql(_INITIAL_REGISTRY, "camera_id", "d.camera_id", "d.ts")} c ON true)
    SELECT segment_id, ts, count(*) FILTER (moved AND is_there) AS moved_in,
        count(*) FILTER (NOT is_there) AS moved_out, count(*) FILTER (is_there) AS intensity,
        avg(speed) AS avg_speed
    FROM (
        SELECT segment_id, ts, speed, moved, true AS is_there FROM placed
        UNION ALL SELECT was_on, ts, NULL, true, false FROM placed WHERE moved)
    WHERE segment_id IS NOT NULL GROUP BY segment_id, ts HAVING bool_or(moved)"""

VAULT_CONTENTS = f"""
    WITH entries(table_name, record_source, row_count) AS (
        SELECT unnest(['hub_detection', 'link_detection', 'sat_detection']), 'camera_detections',
            count(*) FROM camera_detections
        UNION ALL SELECT 'sat_camera', 'camera_versions', count(*) FROM camera_versions
        UNION ALL SELECT 'sat_segment', 'segment_versions', count(*) FROM segment_versions
        UNION ALL SELECT 'link_camera_segment', 'camera_versions',
            count(DISTINCT (camera_id, road_segment_id))
            FROM camera_versions WHERE road_segment_id IS NOT NULL
        UNION ALL SELECT 'hub_camera', 'camera_versions', count(DISTINCT camera_id)
            FROM camera_versions
        UNION ALL SELECT 'hub_camera', 'camera_detections', count(*) FROM (
            SELECT camera_id FROM camera_detections EXCEPT SELECT camera_id FROM camera_versions)
        UNION ALL SELECT 'hub_segment', 'segment_versions', count(DISTINCT segment_id)
            FROM segment_versions
        UNION ALL SELECT 'hub_segment', 'camera_versions', count(road_segment_id) FROM (
            SELECT road_segment_id FROM camera_versions
            EXCEPT SELECT segment_id FROM segment_versions)
        UNION ALL SELECT 'hub_segment', 'camera_detections', count(segment_id) FROM (
            SELECT segment_id FROM camera_detections
            EXCEPT SELECT road_segment_id FROM camera_versions
            EXCEPT SELECT segment_id FROM segment_versions))
    SELECT *, {NOW} AS last_loaded_at FROM entries WHERE row_count > 0"""

SENSOR_COVERAGE = f"""
    SELECT camera_id, count(*) AS detections,
        count(*) FILTER (weather_temp IS NOT NULL OR weather_condition IS NOT NULL) AS with_weather,
        min(ts) AS first_ts, max(ts) AS last_ts, min({finite_or_null("weather_temp")}) AS min_temp,
        max({finite_or_null("weather_temp")}) AS max_temp
    FROM camera_detections GROUP BY ALL"""

MONTH_CONTENTS = """
    SELECT coalesce(strftime(ts, '%Y%m')::INT, 0) AS yyyymm, count(*) AS detections,
        count(DISTINCT camera_id) AS cameras, min(ts) AS first_ts, max(ts) AS last_ts
    FROM camera_detections GROUP BY ALL"""

RETENTION_REPORT = """
    WITH stored AS (
        SELECT 'detections' AS table_name, ingested_at AS age FROM camera_detections
        UNION ALL
        SELECT 'congestion', date_trunc('minute', ts) FROM camera_detections
        WHERE segment_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY segment_id, date_trunc('minute', ts))
    SELECT table_name, strftime(age, '%Y%m')::INT AS yyyymm, count(*) AS rows_before,
        count(*) FILTER (NOT kept) AS rows_expired, count(*) FILTER (kept) AS rows_kept,
        min(age) FILTER (kept) AS oldest_kept
    FROM (SELECT *, age > TIMESTAMP '2026-02-11 12:00:00' AS kept FROM stored) GROUP BY ALL"""
