"""DuckDB SQL for the expected results of the ingest queries."""

from kerbline.plans.shared_sql import (
    MAX_VALID_TEMPERATURE,
    IS_TRACKED,
    finite_or_null,
    nan_to_null,
)


def _json_or_null(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN {column} ELSE 'null' END"


def _json_field(path: str, json_types: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ({json_types})
        THEN try_cast(json_extract_string(doc, '$.{path}') AS {sql_type}) END"""


def _json_integer(path: str) -> str:
    return _json_field(path, "'BIGINT', 'UBIGINT'", "BIGINT")


def _json_number(path: str) -> str:
    return _json_field(path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def _json_string(path: str) -> str:
    return _json_field(path, "'VARCHAR'", "VARCHAR")


FLATTENED_FRAMES = f"""
    SELECT frame_id, (position - 1)::INT AS box_index, camera_id, segment_id,
        coalesce(nullif(box.track_id, 0), frame_no) AS object_id, ts, ingested_at,
        CASE WHEN box.class_id BETWEEN 0 AND 9 THEN ['car', 'truck', 'bus', 'motorcycle', 'bicycle',
            'person', 'road cone', 'tram', 'dog', 'signpost'][box.class_id + 1] END AS vehicle_type,
        {nan_to_null("box.speed")} AS speed, {nan_to_null("box.confidence")} AS confidence,
        'frame_' || frame_no || '_' || coalesce(box.track_id::VARCHAR, 'None') || '.jpg'
            AS frame_path
    FROM (
        SELECT *, unnest(boxes) AS box, generate_subscripts(boxes, 1) AS position
        FROM tracker_frames)"""

STORED_MESSAGES = rf"""
    WITH delivered AS (
        SELECT DISTINCT message_id, ingested_at, {_json_or_null("payload")} AS doc FROM detection_messages),
    events AS (
        SELECT message_id, {_json_integer("camera_id")} AS camera_id,
            {_json_integer("object_id")} AS object_id,
            try_cast(regexp_extract({_json_string("timestamp")},
                '^\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?$') AS TIMESTAMP)
                AS ts,
            {_json_string("vehicle_type")} AS vehicle_type, {_json_number("speed")} AS speed,
            {_json_number("confidence")} AS confidence
        FROM delivered)
    SELECT d.message_id, if(e.camera_id IS NULL, 'quarantine', 'bronze') AS destination,
        d.ingested_at, e.* EXCLUDE (message_id)
    FROM delivered d
    LEFT JOIN events e ON e.message_id = d.message_id AND e.camera_id IS NOT NULL"""

_CSV_TYPES = {
    "ts": "TIMESTAMP",
    "slot_date": "DATE",
    "slot_time": "VARCHAR",
    "avg_speed": "DOUBLE",
    "weather_type": "VARCHAR",
    "weather_code": "INT",
    "temperature": "DOUBLE",
    "precipitation": "DOUBLE",
    "intensity_30min": "INT",
    "cars": "INT",
    "trucks": "INT",
    "busses": "INT",
}


def _csv_value(position: int, sql_type: str) -> str:
    cast_expr = f"try_cast(f[{position}] AS {sql_type})"
    return nan_to_null(cast_expr) if sql_type == "DOUBLE" else cast_expr


def _csv_check(position: int, sql_type: str) -> str:
    raw_expr = f"f[{position}]"
    cast_expr = f"try_cast(f[{position}] AS {sql_type})"
    format_check = {
        "DOUBLE": "true",
        "INT": f"regexp_full_match({raw_expr}, '[-+]?[0-9]+')",
    }.get(sql_type, f"{cast_expr}::VARCHAR = {raw_expr}")
    return f"({raw_expr} IS NULL OR ({cast_expr} IS NOT NULL AND {format_check}))"


_CSV_COLUMNS = ", ".join(
    f"{_csv_value(position, sql_type)} AS {name}"
    for position, (name, sql_type) in enumerate(_CSV_TYPES.items(), start=1)
)
_CSV_CHECKS = " AND ".join(
    _csv_check(*field) for field in enumerate(_CSV_TYPES.values(), start=1)
)

CSV_SERIES = rf"""
    WITH records AS (
        SELECT line_id, segment_id, list_transform(
            regexp_extract_all(
                regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g') || ',',
                '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')) AS f
        FROM traffic_csv_lines)
    SELECT segment_id, {_CSV_COLUMNS}
    FROM records WHERE len(f) = 12 AND f[1] IS NOT NULL AND {_CSV_CHECKS}
    QUALIFY row_number() OVER (PARTITION BY segment_id, f[1] ORDER BY line_id DESC) = 1"""

CLEAN_WEATHER = f"""
    SELECT station_id, ts, {MAX_VALID_TEMPERATURE} AS temp_c,
        min(nullif(lower(trim(weather_condition, ' ')), '')) AS weather_condition,
        count(*) AS readings
    FROM weather_readings GROUP BY station_id, ts"""

UPSERTED_SERIES = f"""
    SELECT segment_id, ts, fact_id, {nan_to_null("avg_speed")} AS avg_speed, intensity_30min,
        weather_type,
        CASE WHEN batch = 1 THEN 'kept'
            WHEN min(batch) OVER (PARTITION BY segment_id, ts) = 1 THEN 'updated'
            ELSE 'inserted' END AS action
    FROM (SELECT *, if(created_at < '2026-03-01', 1, 2) AS batch FROM traffic_facts)
    QUALIFY row_number() OVER (PARTITION BY segment_id, ts ORDER BY batch DESC, fact_id DESC) = 1"""

PAYLOAD_FIELDS = f"""
    WITH fields AS (
        SELECT detection_id, {_json_number("confidence")} AS confidence,
            CASE WHEN json_array_length(doc, '$.bbox') = 4 THEN [{_json_integer("bbox[0]")},
                {_json_integer("bbox[1]")}, {_json_integer("bbox[2]")}, {_json_integer("bbox[3]")}] END AS edges
        FROM (SELECT detection_id, {_json_or_null("raw_payload")} AS doc FROM staged_detections)),
    boxes AS (
        SELECT *, CASE WHEN len(list_filter(edges, lambda e: e BETWEEN 0 AND 2147483647)) = 4
            THEN edges END AS b
        FROM fields)
    SELECT detection_id, confidence, b[1]::INT AS x1, b[2]::INT AS y1, b[3]::INT AS x2,
        b[4]::INT AS y2,
        CASE WHEN b[3] >= b[1] AND b[4] >= b[2] THEN (b[3] - b[1]) * (b[4] - b[2]) END AS box_area,
        confidence IS NOT NULL AND box_area IS NOT NULL AS payload_ok
    FROM boxes"""

CANONICAL_DETECTIONS = f"""
    SELECT 'stream' AS feed, detection_id, printf('CAM_%02d', camera_id) AS camera_id, segment_id,
        object_id, ts, ingested_at, vehicle_type, {nan_to_null("speed")} AS speed_kmh,
        {nan_to_null("confidence")} AS confidence, direction
    FROM camera_detections
    UNION ALL
    SELECT 'batch', detection_id, camera_id, NULL, NULL, detected_at, ingested_at, vehicle_type,
        speed_kmh::DOUBLE, {_json_number("confidence")}, NULL
    FROM (SELECT *, {_json_or_null("raw_payload")} AS doc FROM staged_detections)"""

FEED_RECONCILIATION = f"""
    WITH vehicles AS (
        SELECT DISTINCT 'stream' AS feed, camera_id, date_trunc('hour', ts) AS hour, object_id
        FROM camera_detections WHERE ts IS NOT NULL AND {IS_TRACKED}
        UNION ALL BY NAME
        SELECT DISTINCT 'batch' AS feed, try_cast(s.camera_id[5:] AS BIGINT) AS camera_id,
            date_trunc('hour', detected_at) AS hour, detected_at, vehicle_type
        FROM staged_detections s
        WHERE detected_at IS NOT NULL AND regexp_full_match(s.camera_id, 'CAM_[0-9]{{1,18}}'))
    SELECT camera_id, hour, count(*) FILTER (feed = 'stream') AS stream_vehicles,
        count(*) FILTER (feed = 'batch') AS batch_vehicles,
        stream_vehicles - batch_vehicles AS difference,
        if(count(DISTINCT feed) = 2, 'both', min(feed)) AS seen_in
    FROM vehicles GROUP BY camera_id, hour"""

STAGED_DETECTIONS = "SELECT * FROM staged_detections"


def _replace_newlines(column: str) -> str:
    return f"nullif(translate({column}, chr(13) || chr(10), '  '), '') AS {column}"


EXPORTED_SERIES = f"""
    SELECT segment_id, date_trunc('second', ts) AS ts, slot_date, {_replace_newlines("slot_time")},
        {finite_or_null("avg_speed")} AS avg_speed, {_replace_newlines("weather_type")}, weather_code,
        {finite_or_null("temperature")} AS temperature, {finite_or_null("precipitation")} AS precipitation,
        intensity_30min, cars, trucks, busses
    FROM traffic_facts f
    QUALIFY row_number() OVER (
        PARTITION BY segment_id, date_trunc('second', f.ts) ORDER BY fact_id DESC) = 1"""
