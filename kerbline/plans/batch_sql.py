"""DuckDB reference SQL for the batch queries."""

from kerbline.plans.shared_sql import NOW, version_as_of_sql, latest_reading_sql

_VALIDATED = """(
    SELECT *, coalesce(speed_kmh BETWEEN 0 AND 180, false) AS is_valid,
        EXISTS (
            SELECT 1 FROM staged_detections later
            WHERE later.ingested_at = s.ingested_at AND later.detection_id > s.detection_id
                AND later.camera_id = s.camera_id AND later.detected_at = s.detected_at
                AND later.vehicle_type = s.vehicle_type) AS removed
    FROM staged_detections s)"""

_CLEANED = f"(SELECT * FROM {_VALIDATED} WHERE NOT removed)"

_HOURLY = f"""(
    WITH counted AS (
        SELECT *, date_trunc('hour', detected_at) AS hour,
            CASE WHEN ingested_at < '2026-02-09' THEN 1 WHEN ingested_at < '2026-02-23' THEN 2
                ELSE 3 END AS run,
            count(*) OVER (PARTITION BY date_trunc('hour', detected_at), camera_id, vehicle_type)
                AS of_type
        FROM {_CLEANED} WHERE is_valid AND camera_id IS NOT NULL AND detected_at IS NOT NULL)
    SELECT hour, camera_id, count(*) AS total_vehicles,
        (((sum(speed_kmh) * 100)::BIGINT + 5 * count(*)) // (10 * count(*)) * 0.1)::DECIMAL(10, 2)
            AS avg_speed_kmh,
        first(vehicle_type ORDER BY of_type DESC, vehicle_type) FILTER (vehicle_type IS NOT NULL)
            AS primary_vehicle_type,
        min(run) AS first_run, max(run) AS last_run
    FROM counted GROUP BY ALL)"""

HOURLY_TRAFFIC = (
    f"SELECT * EXCLUDE (first_run, last_run), {NOW} AS updated_at FROM {_HOURLY}"
)

HOURLY_TRAFFIC_BY_RUN = f"SELECT * FROM {_HOURLY}"

LOAD_REPORT = f"""
    SELECT ingested_at, count(*) AS records_extracted,
        count(*) FILTER (removed) AS duplicates_removed,
        count(*) FILTER (NOT removed AND NOT is_valid) AS invalid_rows,
        count(*) FILTER (NOT removed AND is_valid) AS valid_rows,
        count(DISTINCT date_trunc('hour', detected_at)) FILTER (NOT removed AND is_valid)
            AS hours_touched
    FROM {_VALIDATED} GROUP BY ALL"""

CLEANED_DETECTIONS = f"""
    SELECT detection_id, camera_id, vehicle_type, speed_kmh, detected_at, is_valid,
        CASE WHEN speed_kmh < 0 THEN ['negative_speed']
            WHEN speed_kmh > 180 THEN ['excessive_speed'] ELSE [] END AS quality_issues
    FROM {_CLEANED}"""

AUDIT_HISTORY = f"""
    WITH numbered AS (
        SELECT ingested_at, is_valid, row_number() OVER (
            PARTITION BY camera_id, detected_at, vehicle_type ORDER BY ingested_at) AS copy
        FROM {_CLEANED}),
    totals AS (
        SELECT ingested_at,
            (sum(count(*) FILTER (copy = 2)) OVER (ORDER BY ingested_at))::BIGINT AS duplicates,
            (sum(count(*) FILTER (NOT is_valid)) OVER (ORDER BY ingested_at))::BIGINT AS invalid
        FROM numbered GROUP BY ingested_at)
    SELECT ingested_at AS checked_at, 'duplicate_check' AS check_name,
        'core.cleaned_detections' AS table_name, duplicates AS issue_count,
        '{{"duplicate_groups":' || duplicates || '}}' AS details
    FROM totals
    UNION ALL
    SELECT ingested_at, 'speed_validation', 'core.cleaned_detections', invalid,
        '{{"invalid_speed_count":' || invalid || '}}'
    FROM totals"""

ENRICHED_DETECTIONS = f"""
    SELECT detection_id, camera_id, vehicle_type, speed_kmh, detected_at,
        CASE WHEN hour(detected_at) BETWEEN 6 AND 18 THEN 'clear' ELSE 'cloudy' END
            AS weather_condition,
        isodow(detected_at) >= 6 AS is_weekend, hour(detected_at)::INT AS hour_of_day
    FROM {_CLEANED} WHERE is_valid"""

ENRICHED_WITH_STATION_WEATHER = f"""
    SELECT d.detection_id, d.camera_id, d.vehicle_type, d.speed_kmh, d.detected_at,
        w.temp_c AS temperature_c, coalesce(w.condition, d.weather_condition) AS weather_condition,
        d.is_weekend, d.hour_of_day
    FROM (
        SELECT *,
            try_cast(regexp_extract(camera_id, '^CAM_([0-9]{{1,18}})$', 1) AS BIGINT) AS number
        FROM ({ENRICHED_DETECTIONS})) d
    LEFT JOIN {version_as_of_sql("camera_versions", "camera_id", "d.number", "d.detected_at")} c ON true
    LEFT JOIN {latest_reading_sql("c.station_id", "d.detected_at")} w ON true"""

DUPLICATE_GROUPS = f"""
    SELECT min(detection_id) AS first_detection_id, camera_id, detected_at, vehicle_type,
        count(*) AS copies, count(DISTINCT ingested_at) AS loads,
        min(ingested_at) AS first_load, max(ingested_at) AS last_load
    FROM {_CLEANED} GROUP BY ALL HAVING count(*) > 1"""

LOAD_COUNTS_BY_RUN = """
    WITH delivered AS (
        SELECT *, if(ingested_at < '2026-02-16' OR detection_id % 2 = 0, 1, 2) AS delivery
        FROM staged_detections),
    judged AS (
        SELECT *, coalesce((
            SELECT min(later.delivery) FROM delivered later
            WHERE later.ingested_at = s.ingested_at AND later.detection_id > s.detection_id
                AND later.camera_id = s.camera_id AND later.detected_at = s.detected_at
                AND later.vehicle_type = s.vehicle_type), 3) AS superseded_in
        FROM delivered s)
    SELECT run, ingested_at, count(*) FILTER (delivery = run) AS delivered_rows,
        count(*) FILTER (superseded_in > run) AS cleaned_rows,
        count(*) FILTER (superseded_in > run AND speed_kmh BETWEEN 0 AND 180) AS enriched_rows,
        0::BIGINT AS staged_rows,
        count(*) FILTER (delivery < run AND superseded_in = run) AS replaced_rows
    FROM judged JOIN (VALUES (1), (2)) runs(run) ON delivery <= run
    GROUP BY run, ingested_at HAVING delivered_rows > 0"""
