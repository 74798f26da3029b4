"""DuckDB SQL for the expected results of the mart queries."""

from kerbline.plans.live_sql import close_followers_sql
from kerbline.plans.shared_sql import (
    IS_FIRST_ARRIVAL,
    KNOWN_TYPES,
    LAG,
    VALID_TRAFFIC,
    NOW,
    PASSING_DETECTIONS,
    NORMALIZED_VEHICLE_TYPE,
    IS_TRACKED,
    version_as_of_sql,
    nan_to_null,
    congestion_level_sql,
    congestion_by_minute_sql,
)

CURRENT_CONGESTION = congestion_by_minute_sql(VALID_TRAFFIC)

MERGED_PARTIALS = f"""
    SELECT segment_id, date_trunc('minute', ts) AS ts,
        count(DISTINCT date_trunc('minute', ingested_at)) AS partial_rows, count(*) AS intensity,
        count(known_speed) AS speed_count, avg(known_speed) AS avg_speed,
        {congestion_level_sql("avg(known_speed)")} AS congestion_level
    FROM (SELECT *, {nan_to_null("speed")} AS known_speed FROM camera_detections)
    WHERE segment_id IS NOT NULL AND ts IS NOT NULL
        AND coalesce(known_speed BETWEEN 0 AND 180, true)
    GROUP BY 1, 2"""

BACKFILLED_MINUTES = f"""
    SELECT segment_id, date_trunc('minute', ts) AS ts, count(*) FILTER (NOT late) AS old_intensity,
        {congestion_level_sql("avg(speed) FILTER (NOT late)")} AS old_level, count(*) AS intensity,
        avg(speed) AS avg_speed, {congestion_level_sql("avg(speed)")} AS congestion_level
    FROM (
        SELECT *, {LAG} > 60 AS late FROM camera_detections
        WHERE segment_id IS NOT NULL AND speed BETWEEN 0 AND 180 AND {LAG} >= -5
        QUALIFY {IS_FIRST_ARRIVAL})
    GROUP BY 1, 2 HAVING bool_or(late)"""

LATEST_CONGESTION = f"""
    SELECT row_number() OVER (ORDER BY ts DESC, segment_id)::INT AS row_rank, ts, segment_id,
        avg_speed, intensity, congestion_level
    FROM ({congestion_by_minute_sql(PASSING_DETECTIONS)}) QUALIFY row_rank <= 10"""

CONGESTION_EPISODES = f"""
    SELECT segment_id, min(ts) AS start_ts, max(ts) + INTERVAL 1 MINUTE AS end_ts,
        count(*) AS minutes, sum(intensity)::BIGINT AS detections,
        sum(speed_sum) / sum(intensity) AS avg_speed,
        if(min(speed_sum / intensity) < 10, 4, 3) AS worst_level
    FROM (
        SELECT *, ts - to_minutes(row_number() OVER (PARTITION BY segment_id ORDER BY ts)) AS run
        FROM (
            SELECT segment_id, date_trunc('minute', ts) AS ts, count(*) AS intensity,
                sum(speed) AS speed_sum
            FROM {VALID_TRAFFIC} GROUP BY 1, 2 HAVING avg(speed) < 20))
    GROUP BY segment_id, run"""

HISTORICAL_TRENDS = f"""
    WITH quarters AS (
        SELECT segment_id, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(speed) AS avg_speed,
            count(*) AS intensity
        FROM {VALID_TRAFFIC} GROUP BY 1, 2)
    SELECT q.*, 100 * (q.avg_speed - old.avg_speed) / nullif(old.avg_speed, 0)
            AS speed_pct_diff_vs_last_week,
        q.ts::DATE AS load_date
    FROM quarters q
    LEFT JOIN quarters old ON old.segment_id = q.segment_id AND old.ts = q.ts - INTERVAL 7 DAY"""

FLOW_STRUCTURE = f"""
    SELECT *, 100 * "count" / sum("count") OVER (PARTITION BY segment_id, ts) AS share_percent
    FROM (
        SELECT segment_id, time_bucket(INTERVAL 5 MINUTE, ts) AS ts, {NORMALIZED_VEHICLE_TYPE} AS vehicle_type,
            count(*) AS "count"
        FROM {VALID_TRAFFIC} WHERE {NORMALIZED_VEHICLE_TYPE} IN {KNOWN_TYPES} GROUP BY 1, 2, 3)"""

TRUCK_HOURS = f"""
    SELECT segment_id, ts::DATE AS date, hour(ts)::INT AS hour,
        count(DISTINCT (camera_id, object_id)) AS heavy_truck_count,
        heavy_truck_count > 5 AS threshold_exceeded
    FROM camera_detections
    WHERE segment_id IS NOT NULL AND {IS_TRACKED} AND {NORMALIZED_VEHICLE_TYPE} = 'truck'
        AND hour(ts) IN (7, 8, 9, 17, 18, 19)
    GROUP BY 1, 2, 3"""

_FOLLOWERS = close_followers_sql(
    "segment_id, camera_id, direction", "segment_id IS NOT NULL AND ts IS NOT NULL"
)

DANGEROUS_PROXIMITY = f"""
    SELECT segment_id, mark AS ts, direction, count(*) AS proximity_events_5min
    FROM (
        SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(1, 6))) AS mark
        FROM ({_FOLLOWERS}))
    GROUP BY ALL"""

PRESCRIPTIVE_ACTIONS = f"""
    WITH last_hour AS (
        SELECT *, ts >= {NOW} - INTERVAL 10 MINUTE AS recent FROM camera_detections
        WHERE segment_id IS NOT NULL AND ts >= {NOW} - INTERVAL 1 HOUR AND ts < {NOW}),
    objects AS (
        SELECT segment_id, direction, camera_id, object_id, epoch_us(min(ts)) AS first_seen
        FROM last_hour WHERE recent AND {IS_TRACKED} GROUP BY ALL),
    actions(segment_id, direction, action_type, expected_effect, priority) AS (
        SELECT DISTINCT segment_id, direction, 'lower_speed_limit',
            'Longer gaps between vehicles and fewer rear-end collisions', 1
        FROM objects a JOIN objects b USING (segment_id, direction, camera_id)
        WHERE a.object_id < b.object_id AND abs(a.first_seen - b.first_seen) < 2000000
        UNION ALL
        SELECT segment_id, 'both', 'reroute', 'Less traffic enters the jam, so it clears sooner', 2
        FROM last_hour WHERE recent AND speed BETWEEN 0 AND 180
        GROUP BY segment_id HAVING avg(speed) < 20
        UNION ALL
        SELECT segment_id, 'both', 'restrict_trucks',
            'More capacity for other traffic while the truck load is high', 3
        FROM last_hour WHERE {IS_TRACKED} AND {NORMALIZED_VEHICLE_TYPE} = 'truck'
        GROUP BY segment_id HAVING count(DISTINCT (camera_id, object_id)) > 5)
    SELECT * EXCLUDE (priority), {NOW} + INTERVAL 10 MINUTE AS valid_until, priority FROM actions"""

SAFETY_FINDINGS = f"""
    WITH marked AS (
        SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS mark
        FROM camera_detections WHERE segment_id IS NOT NULL AND ts IS NOT NULL),
    objects AS (
        SELECT segment_id, mark, direction, camera_id, object_id, epoch_us(min(ts)) AS first_seen
        FROM marked WHERE {IS_TRACKED} GROUP BY ALL),
    trucks AS (
        SELECT *, mark + to_minutes(unnest(range(0, 60, 10))) AS reached
        FROM marked WHERE {IS_TRACKED} AND {NORMALIZED_VEHICLE_TYPE} = 'truck')
    SELECT segment_id, ts AS as_of, direction, 'proximity' AS kind, proximity_events_5min AS events
    FROM ({DANGEROUS_PROXIMITY})
    UNION ALL
    SELECT DISTINCT segment_id, mark, direction, 'lower_speed_limit', NULL
    FROM objects a JOIN objects b USING (segment_id, mark, direction, camera_id)
    WHERE a.object_id < b.object_id AND abs(a.first_seen - b.first_seen) < 2000000
    UNION ALL
    SELECT segment_id, mark, 'both', 'reroute', NULL FROM marked WHERE speed BETWEEN 0 AND 180
    GROUP BY segment_id, mark HAVING avg(speed) < 20
    UNION ALL
    SELECT segment_id, reached, 'both', 'restrict_trucks', NULL FROM trucks
    GROUP BY segment_id, reached HAVING count(DISTINCT (camera_id, object_id)) > 5"""

SPEED_LIMIT_COMPLIANCE = f"""
    SELECT d.segment_id, d.ts::DATE AS day, s.speed_limit, count(*) AS detections,
        count(*) FILTER (speed > speed_limit) AS over_limit,
        100 * over_limit / detections AS over_percent, quantile_cont(speed, 0.85) AS speed_p85
    FROM {VALID_TRAFFIC} d
    JOIN {version_as_of_sql("segment_versions", "segment_id", "d.segment_id", "d.ts")} s ON true
    WHERE s.speed_limit > 0 GROUP BY 1, 2, 3"""

TRAFFIC_ROLLUP = f"""
    SELECT CASE grouping(day, segment_id, hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'segment'
            WHEN 3 THEN 'day' ELSE 'all' END AS grain,
        day, segment_id, hour, count(*) AS detections, count(DISTINCT vehicle) AS vehicles,
        avg(speed) AS avg_speed
    FROM (
        SELECT *, ts::DATE AS day, hour(ts)::INT AS hour,
            CASE WHEN {IS_TRACKED} THEN [camera_id, object_id, epoch_us(date_trunc('hour', ts))] END
                AS vehicle
        FROM {VALID_TRAFFIC})
    GROUP BY ROLLUP (day, segment_id, hour)"""
