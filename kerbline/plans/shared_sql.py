"""DuckDB SQL fragments shared by the reference queries."""

NOW = "TIMESTAMP '2026-03-04 18:00:00'"
OPEN_END = "TIMESTAMP '2100-01-01 00:00:00'"
KNOWN_TYPES = "('car', 'truck', 'bus', 'motorcycle', 'bicycle', 'person')"
LAG = "((epoch_us(ingested_at) - epoch_us(ts)) / 1e6)"
IS_TRACKED = "coalesce(object_id <> 0, false)"
NORMALIZED_VEHICLE_TYPE = "lower(trim(vehicle_type, ' '))"
MAX_VALID_TEMPERATURE = "max(temp_c) FILTER (isfinite(temp_c) AND temp_c <> -999)"


def nan_to_null(column: str) -> str:
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def finite_or_null(column: str) -> str:
    return f"(CASE WHEN isfinite({column}) THEN {column} END)"


def congestion_level_sql(speed: str) -> str:
    return f"""CASE WHEN {speed} >= 60 THEN 0 WHEN {speed} >= 40 THEN 1 WHEN {speed} >= 20 THEN 2
        WHEN {speed} >= 10 THEN 3 WHEN {speed} < 10 THEN 4 END"""


def is_first_occurrence(order_by: str) -> str:
    return f"""(NOT {IS_TRACKED}
        OR row_number() OVER (PARTITION BY camera_id, ts, object_id ORDER BY {order_by}) = 1)"""


def version_as_of_sql(registry: str, key_column: str, key_expr: str, as_of: str) -> str:
    """Build a lateral subquery that selects the registry version valid at `as_of`."""
    return f"""LATERAL (
        SELECT * FROM {registry} r
        WHERE r.{key_column} = {key_expr} AND r.valid_from <= {as_of} AND {as_of} < r.valid_to
        ORDER BY r.valid_from DESC, r.version_id DESC LIMIT 1)"""


def camera_as_of_sql(as_of: str) -> str:
    return version_as_of_sql("camera_versions", "camera_id", "d.camera_id", as_of)


def latest_reading_sql(station: str, as_of: str) -> str:
    """Build a lateral subquery for the station's latest reading in a three-hour lookback window."""
    return f"""LATERAL (
        SELECT * FROM (
            SELECT station_id, ts, {MAX_VALID_TEMPERATURE} AS temp_c, min(weather_condition) AS condition
            FROM weather_readings GROUP BY ALL) r
        WHERE r.station_id = {station} AND r.ts BETWEEN {as_of} - INTERVAL 3 HOUR AND {as_of}
        ORDER BY r.ts DESC LIMIT 1)"""


def congestion_by_minute_sql(relation: str) -> str:
    """Build a query that aggregates congestion by segment and minute."""
    avg_speed = f"avg({nan_to_null('speed')})"
    return f"""
        SELECT segment_id, date_trunc('minute', ts) AS ts, {avg_speed} AS avg_speed,
            count(*) AS intensity, {congestion_level_sql(avg_speed)} AS congestion_level
        FROM {relation} WHERE segment_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""


IS_FIRST_ARRIVAL = is_first_occurrence("ingested_at, detection_id")
IS_LATEST_RECORD = is_first_occurrence("detection_id DESC")

PASSES_CHECKS = f"""({LAG} BETWEEN -5 AND 60 AND coalesce({nan_to_null("speed")} BETWEEN 0 AND 180, true)
    AND coalesce({nan_to_null("confidence")} >= 0.3, true) AND vehicle_type IN {KNOWN_TYPES})"""

PASSING_DETECTIONS = (
    f"(SELECT * FROM camera_detections QUALIFY {IS_FIRST_ARRIVAL} AND {PASSES_CHECKS})"
)

VALID_TRAFFIC = f"""(
    SELECT * FROM camera_detections
    WHERE segment_id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 180
    QUALIFY {IS_LATEST_RECORD})"""

LATEST_SLOTS = """(
    SELECT * FROM traffic_facts
    QUALIFY row_number() OVER (PARTITION BY segment_id, ts ORDER BY fact_id DESC) = 1)"""
