"""Analytical queries over the half-hourly traffic time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import series, statistics
from kerbline.operators.repeats import get_valid_traffic
from kerbline.sources.feeds import DETECTIONS, FACTS
from kerbline.sources.scratch import materialize, new_scratch_path
from kerbline.sources.series_csv import write_series


def series_from_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw detections into a half-hourly series, export it as CSV and return it."""
    series_df = series.half_hour_series(
        get_valid_traffic(DETECTIONS.load(spark, data_dir))
    )
    materialized_df = materialize(series_df, "series")
    write_series(materialized_df, new_scratch_path(spark, "series-csv"))
    return materialized_df


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's latest speed, weather, volumes, traffic status and recommendation."""
    return series.current_conditions(FACTS.load(spark, data_dir))


def recent_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 speed data points for each segment, oldest first."""
    return series.recent_points(FACTS.load(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each segment's speed series."""
    return series.missing_stretches(FACTS.load(spark, data_dir))


def most_congested_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten segments per day by number of jammed half-hour slots."""
    return series.most_jammed_segments(FACTS.load(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed by hour of day."""
    return statistics.compute_mean_speed_by(FACTS.load(spark, data_dir), "hour")


def speed_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed by day of the week."""
    return statistics.compute_mean_speed_by(FACTS.load(spark, data_dir), "day_of_week")


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a speed histogram with 50 equal-width bins."""
    return statistics.compute_speed_histogram(FACTS.load(spark, data_dir))


def speed_box_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of speed for each weather type."""
    return statistics.compute_speed_boxplot_stats(FACTS.load(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between speed, weather, volumes and time."""
    return statistics.compute_correlations(FACTS.load(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, date range, speed and weather of the series."""
    return statistics.summarize_series(FACTS.load(spark, data_dir))


def weather_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each weather type, most frequent first."""
    return statistics.compute_weather_shares(FACTS.load(spark, data_dir))
