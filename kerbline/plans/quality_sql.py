"""DuckDB SQL for the expected results of the quality queries."""

from kerbline.plans.shared_sql import (
    IS_FIRST_ARRIVAL,
    KNOWN_TYPES,
    LAG,
    NOW,
    nan_to_null,
)


def check_results_sql(duplicate_predicate: str) -> str:
    """Build SQL that adds issues and details to each detection, given a duplicate predicate."""
    lag_text = "round((epoch_us(ingested_at) - epoch_us(ts)) * 0.000001, 1) || 's'"
    return f"""(
        SELECT *, list_transform(entries, lambda e: split_part(e, ':', 1)) AS issues,
            if(entries = [], 'all_checks_passed', array_to_string(entries, '; ')) AS details
        FROM (
            SELECT *, list_filter([
                CASE WHEN {LAG} > 60 THEN 'timestamp_lag: ' || {lag_text} END,
                CASE WHEN {LAG} < -5 THEN 'timestamp_future: ' || {lag_text} END,
                CASE WHEN speed < 0 THEN 'negative_speed: ' || speed END,
                CASE WHEN {nan_to_null("speed")} > 180 THEN 'excessive_speed: ' || speed END,
                CASE WHEN {duplicate_predicate} THEN 'duplicate_detection: ' || object_id END,
                CASE WHEN coalesce(vehicle_type, '') NOT IN {KNOWN_TYPES}
                    THEN 'invalid_vehicle_type: ' || coalesce(vehicle_type, '') END,
                CASE WHEN confidence < 0.3
                    THEN 'low_confidence: ' || round(confidence::VARCHAR::DECIMAL(30, 20), 2) END
            ], lambda e: e IS NOT NULL) AS entries
            FROM camera_detections))"""


_CHECK_RESULTS = check_results_sql(f"NOT {IS_FIRST_ARRIVAL}")

EVENT_CHECK_RESULTS = (
    f"SELECT detection_id, issues = [] AS passed, issues, details FROM {_CHECK_RESULTS}"
)

CAMERA_SCORECARD = f"""
    SELECT camera_id, ingested_at::DATE AS day, count(*) AS events,
        count(*) FILTER ('timestamp_lag' IN issues) AS stale,
        count(*) FILTER ('timestamp_future' IN issues) AS future,
        count(*) FILTER (issues && ['negative_speed', 'excessive_speed']) AS bad_speed,
        count(*) FILTER ('duplicate_detection' IN issues) AS duplicates,
        count(*) FILTER ('invalid_vehicle_type' IN issues) AS bad_type,
        count(*) FILTER ('low_confidence' IN issues) AS low_confidence,
        count(*) FILTER (issues <> []) AS failed, failed / events AS fail_rate
    FROM {_CHECK_RESULTS} GROUP BY 1, 2"""

LAST_HOUR_METRICS = f"""
    SELECT count(*) AS total_checks_last_hour,
        coalesce(avg((passed IS NOT TRUE)::INT), 0) AS quality_fail_rate
    FROM quality_log WHERE logged_at > {NOW} - INTERVAL 1 HOUR"""

FAILURE_REASONS = """
    WITH failed AS (
        SELECT log_id, logged_at::DATE AS day,
            count(*) OVER (PARTITION BY logged_at::DATE) AS of_day,
            list_filter(
                list_transform(string_split(details, '; '), lambda e: split_part(e, ':', 1)),
                lambda reason: reason <> '') AS reasons
        FROM quality_log WHERE logged_at IS NOT NULL AND passed IS NOT TRUE)
    SELECT day, reason, count(DISTINCT log_id) AS failures,
        100 * count(DISTINCT log_id) / min(of_day) AS share_percent
    FROM (SELECT *, unnest(if(len(reasons) > 0, reasons, ['unspecified'])) AS reason FROM failed)
    GROUP BY day, reason"""

LATEST_DETECTIONS = f"""
    SELECT row_number() OVER (ORDER BY ts DESC, detection_id DESC)::INT AS row_rank, detection_id,
        camera_id, ts, vehicle_type, {nan_to_null("speed")} AS speed, {nan_to_null("confidence")} AS confidence
    FROM camera_detections WHERE ts IS NOT NULL QUALIFY row_rank <= 10"""

LATEST_LOG_ENTRIES = """
    SELECT row_number() OVER (ORDER BY logged_at DESC, log_id)::INT AS row_rank, *
    FROM quality_log WHERE logged_at IS NOT NULL QUALIFY row_rank <= 50"""
