"""DuckDB reference SQL for the model's training data. Model output has no SQL equivalent."""

TRAINING_FRAME = """
    SELECT fact_id, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week,
        month(ts)::INT AS month, temperature, precipitation, intensity_30min, cars, trucks, busses,
        CASE weather_type WHEN 'clear' THEN 0 WHEN 'cloudy' THEN 1 WHEN 'rain' THEN 2
            WHEN 'fog' THEN 3 END AS weather_encoded,
        avg_speed
    FROM traffic_facts
    WHERE weather_type IN ('clear', 'cloudy', 'rain', 'fog') AND isfinite(avg_speed)
        AND isfinite(temperature) AND isfinite(precipitation) AND intensity_30min IS NOT NULL
        AND cars IS NOT NULL AND trucks IS NOT NULL AND busses IS NOT NULL"""
