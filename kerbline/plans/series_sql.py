"""DuckDB reference SQL for the time series queries."""

from kerbline.plans.shared_sql import (
    LATEST_SLOTS,
    VALID_TRAFFIC,
    NORMALIZED_VEHICLE_TYPE,
    IS_TRACKED,
    finite_or_null,
)

_SPEED = finite_or_null("avg_speed")

SERIES_FROM_DETECTIONS = f"""
    SELECT segment_id, slot AS ts, avg(speed) AS avg_speed,
        count(*) FILTER (stands_for_vehicle) AS intensity_30min,
        count(*) FILTER (stands_for_vehicle AND {NORMALIZED_VEHICLE_TYPE} = 'car') AS cars,
        count(*) FILTER (stands_for_vehicle AND {NORMALIZED_VEHICLE_TYPE} = 'truck') AS trucks,
        count(*) FILTER (stands_for_vehicle AND {NORMALIZED_VEHICLE_TYPE} = 'bus') AS busses,
        last(weather_temp ORDER BY d.ts, detection_id) FILTER (isfinite(weather_temp))
            AS temperature,
        last(weather_condition ORDER BY d.ts, detection_id) FILTER (weather_condition IS NOT NULL)
            AS weather_type
    FROM (
        SELECT *, time_bucket(INTERVAL 30 MINUTE, ts) AS slot,
            {IS_TRACKED} AND row_number() OVER (
                PARTITION BY segment_id, slot, camera_id, object_id
                ORDER BY ts DESC, detection_id DESC) = 1 AS stands_for_vehicle
        FROM {VALID_TRAFFIC}) d
    GROUP BY segment_id, slot"""

CURRENT_CONDITIONS = f"""
    SELECT segment_id, ts, {_SPEED} AS avg_speed, {finite_or_null("temperature")} AS temperature,
        {finite_or_null("precipitation")} AS precipitation, weather_type, intensity_30min, cars, trucks,
        busses, ['free', 'moderate', 'dense', 'jam'][step] AS status,
        ['green', 'orange', 'orange', 'red'][step] AS color,
        ['go', 'small delays', 'leave early', 'postpone'][step] AS recommendation
    FROM (
        SELECT *, CASE WHEN {_SPEED} >= 60 THEN 1 WHEN {_SPEED} >= 40 THEN 2
            WHEN {_SPEED} >= 20 THEN 3 WHEN {_SPEED} < 20 THEN 4 END AS step
        FROM traffic_facts)
    QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY ts DESC, fact_id DESC) = 1"""

RECENT_SPEEDS = f"""
    SELECT segment_id,
        row_number() OVER (PARTITION BY segment_id ORDER BY ts, fact_id)::INT AS point_no, fact_id,
        ts, {_SPEED} AS avg_speed
    FROM (
        SELECT * FROM traffic_facts
        QUALIFY row_number() OVER (
            PARTITION BY segment_id ORDER BY ts DESC, fact_id DESC) <= 500)"""

SERIES_GAPS = """
    SELECT segment_id, slot + INTERVAL 30 MINUTE AS gap_start,
        lead(slot) OVER (PARTITION BY segment_id ORDER BY slot) AS gap_end,
        date_diff('minute', gap_start, gap_end) // 30 AS missing_slots
    FROM (
        SELECT DISTINCT segment_id, time_bucket(INTERVAL 30 MINUTE, ts) AS slot
        FROM traffic_facts WHERE isfinite(avg_speed))
    QUALIFY missing_slots > 0"""

MOST_CONGESTED_SEGMENTS = f"""
    SELECT day, row_number() OVER (
            PARTITION BY day ORDER BY jam_slots DESC, min_speed, segment_id)::INT AS row_rank,
        * EXCLUDE (day)
    FROM (
        SELECT ts::DATE AS day, segment_id, count(*) AS slots,
            count(*) FILTER (s.avg_speed < 20) AS jam_slots, min(s.avg_speed) AS min_speed,
            avg(s.avg_speed) AS avg_speed
        FROM {LATEST_SLOTS} s WHERE isfinite(s.avg_speed) GROUP BY 1, 2)
    WHERE jam_slots > 0 QUALIFY row_rank <= 10"""

SPEED_BY_HOUR = f"""
    SELECT hour(ts)::INT AS hour, avg({_SPEED}) AS avg_speed, count({_SPEED}) AS slots
    FROM traffic_facts GROUP BY 1"""

SPEED_BY_WEEKDAY = f"""
    SELECT (isodow(ts) - 1)::INT AS day_of_week, avg({_SPEED}) AS avg_speed,
        count({_SPEED}) AS slots
    FROM traffic_facts GROUP BY 1"""

SPEED_HISTOGRAM = """
    WITH speeds AS (SELECT avg_speed AS v FROM traffic_facts WHERE isfinite(avg_speed)),
    bins AS (
        SELECT unnest(range(50))::INT AS bin, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
            max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM speeds HAVING count(*) > 0)
    SELECT bin, lo + bin * (hi - lo) / 50 AS lower_edge,
        lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
        (SELECT count(*) FROM speeds WHERE least(floor(50 * (v - lo) / (hi - lo)), 49) = bin)
            AS slots
    FROM bins"""

SPEED_BOXES = """
    WITH speeds AS (
        SELECT weather_type, avg_speed AS v FROM traffic_facts
        WHERE weather_type IS NOT NULL AND isfinite(avg_speed)),
    boxes AS (
        SELECT weather_type, count(*) AS slots, quantile_cont(v, 0.25) AS q1,
            quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
        FROM speeds GROUP BY ALL)
    SELECT weather_type, slots, q1, median, q3,
        least(min(v) FILTER (NOT outlier), q1) AS whisker_low,
        greatest(max(v) FILTER (NOT outlier), q3) AS whisker_high,
        count(*) FILTER (outlier) AS outliers
    FROM (
        SELECT *, greatest(q1 - v, v - q3) > 1.5 * (q3 - q1) + 1e-9 AS outlier
        FROM speeds JOIN boxes USING (weather_type))
    GROUP BY weather_type, slots, q1, median, q3"""

CORRELATION_MATRIX = """
    WITH observed AS (
        SELECT fact_id,
            unnest(['avg_speed', 'temperature', 'precipitation', 'intensity_30min', 'cars',
                'trucks', 'busses', 'hour', 'day_of_week']) AS variable,
            unnest([avg_speed, temperature, precipitation, intensity_30min, cars, trucks, busses,
                hour(ts), isodow(ts) - 1]) AS v
        FROM traffic_facts)
    SELECT variable_a, variable_b, count(*) FILTER (present) AS pair_rows,
        CASE WHEN count(DISTINCT x) FILTER (present) > 1 AND count(DISTINCT y) FILTER (present) > 1
            THEN corr(x, y) FILTER (present) END AS correlation
    FROM (
        SELECT a.variable AS variable_a, b.variable AS variable_b, a.v AS x, b.v AS y,
            isfinite(a.v) AND isfinite(b.v) AS present
        FROM observed a JOIN observed b USING (fact_id))
    GROUP BY ALL"""

SERIES_SUMMARY = f"""
    SELECT count(*) AS total_rows, min(ts)::DATE AS first_date, max(ts)::DATE AS last_date,
        avg({_SPEED}) AS mean_speed, stddev_samp({_SPEED}) AS std_speed, min({_SPEED}) AS min_speed,
        max({_SPEED}) AS max_speed, avg({finite_or_null("temperature")}) AS mean_temperature,
        avg({finite_or_null("precipitation")}) AS mean_precipitation
    FROM traffic_facts"""

WEATHER_SHARES = """
    SELECT weather_type, count(*) AS slots,
        100 * count(*) / (SELECT count(*) FROM traffic_facts) AS share_percent,
        row_number() OVER (ORDER BY count(*) DESC, weather_type)::INT AS row_rank
    FROM traffic_facts WHERE weather_type IS NOT NULL GROUP BY weather_type"""
