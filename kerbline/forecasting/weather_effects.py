"""Estimate the effect of each weather type on speed, controlling for segment and hour of day.

Speed is fitted by least squares as segment effect + hour effect + weather effect. Demeaning within
each segment removes its fixed effect exactly (the Frisch-Waugh-Lovell theorem), which leaves 28
coefficients regardless of the number of segments. The normal equations are aggregated in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.forecasting.features import with_features
from kerbline.functions.traffic import WEATHER_TYPES
from kerbline.functions.values import is_finite
from kerbline.sources.scratch import materialize

_HOURS_PER_DAY = 24
_NUM_COEFFICIENTS = _HOURS_PER_DAY + len(WEATHER_TYPES)


def estimate_weather_effects(series_df: DataFrame) -> DataFrame:
    """Return each known weather type's slot count, mean speed and effect relative to clear weather."""
    grouped_df = materialize(
        with_features(series_df)
        .filter(is_finite("avg_speed") & F.col("weather_encoded").isNotNull())
        .groupBy("segment_id", "hour", "weather_encoded", "weather_type")
        .agg(F.count("*").alias("slots"), F.sum("avg_speed").alias("speed_sum")),
        "weather-cells",
    )
    normal_equations = _compute_cross_products(
        grouped_df
    ) - _compute_segment_mean_cross_products(grouped_df)
    # The effects are identified only up to additive constants, which cancel in the differences below.
    coefficients = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-11
    )[0]
    effects = (coefficients[_HOURS_PER_DAY:] - coefficients[_HOURS_PER_DAY]).tolist()
    return grouped_df.groupBy("weather_type").agg(
        F.sum("slots").alias("slots"),
        (F.sum("speed_sum") / F.sum("slots")).alias("mean_speed"),
        F.get(F.lit(effects), F.min("weather_encoded")).alias("effect_kmh"),
    )


def _compute_cross_products(grouped_df: DataFrame) -> np.ndarray:
    """Compute X'[X y], where X holds the one-hot encoded hour and weather type."""
    totals_df = grouped_df.groupBy("hour", "weather_encoded").agg(
        F.sum("slots"), F.sum("speed_sum")
    )
    cross_products = np.zeros((_NUM_COEFFICIENTS, _NUM_COEFFICIENTS + 1))
    for hour, weather_code, slot_count, speed_sum in totals_df.collect():
        coef_indices = [hour, _HOURS_PER_DAY + weather_code]
        cross_products[np.ix_(coef_indices, coef_indices)] += slot_count
        cross_products[coef_indices, -1] += speed_sum
    return cross_products


def _compute_segment_mean_cross_products(grouped_df: DataFrame) -> np.ndarray:
    """Compute X'[X y] with every row replaced by its segment mean."""
    indicators = [
        *(F.col("hour") == hour for hour in range(_HOURS_PER_DAY)),
        *(F.col("weather_encoded") == code for code in range(len(WEATHER_TYPES))),
    ]
    counts = (
        F.sum(F.col("slots") * indicator.cast("double")) for indicator in indicators
    )
    segment_totals_df = grouped_df.groupBy("segment_id").agg(
        F.sum("slots").alias("slots"),
        F.array(*counts, F.sum("speed_sum")).alias("totals"),
    )
    indicator_mean = F.col("count") / F.col("slots")
    cross_products_df = (
        segment_totals_df.withColumn("counts", F.slice("totals", 1, _NUM_COEFFICIENTS))
        .select("*", F.posexplode("counts").alias("unknown", "count"))
        .groupBy("unknown")
        .agg(
            F.array(
                *(
                    F.sum(indicator_mean * F.col("totals")[col_idx])
                    for col_idx in range(_NUM_COEFFICIENTS + 1)
                )
            )
        )
    )
    cross_products = np.zeros((_NUM_COEFFICIENTS, _NUM_COEFFICIENTS + 1))
    for row_idx, row in cross_products_df.collect():
        cross_products[row_idx] = row
    return cross_products
