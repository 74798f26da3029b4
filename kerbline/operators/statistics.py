"""Descriptive statistics of the half-hour series. NaN and infinite values count as missing."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.values import finite, is_finite
from kerbline.operators.quantiles import compute_exact_quantiles, value_counts
from kerbline.session import create_literal_df
from kerbline.sources.scratch import materialize

CORRELATION_COLUMNS = (
    "avg_speed",
    "temperature",
    "precipitation",
    "intensity_30min",
    "cars",
    "trucks",
    "busses",
    "hour",
    "day_of_week",
)

# Keeps rounding error in the quartiles from turning a speed on a box-plot fence into an outlier.
_FENCE_TOLERANCE = 1e-9


def with_calendar_columns(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add `hour`, `day_of_week` (Monday is 0) and `month`."""
    return df.withColumns(
        {
            "hour": F.hour(time_col),
            "day_of_week": F.weekday(time_col),
            "month": F.month(time_col),
        }
    )


def compute_mean_speed_by(series: DataFrame, calendar_col: str) -> DataFrame:
    """Compute the mean speed per `hour`, `day_of_week` or `month`, not weighted by volume."""
    speed = finite("avg_speed")
    return (
        with_calendar_columns(series)
        .groupBy(calendar_col)
        .agg(F.avg(speed).alias("avg_speed"), F.count(speed).alias("slots"))
    )


def compute_speed_histogram(series: DataFrame, num_bins: int = 50) -> DataFrame:
    """Count speeds in equal-width bins. Empty bins are kept and the last bin is right-inclusive."""
    speeds = series.filter(is_finite("avg_speed"))
    low, high = speeds.agg(F.min("avg_speed"), F.max("avg_speed")).first()
    bin_ids = series.sparkSession.range(0 if low is None else num_bins, numPartitions=1)
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_index = F.floor(num_bins * (F.col("avg_speed") - low) / (high - low))
    counts = speeds.groupBy(F.least(bin_index, F.lit(num_bins - 1)).alias("id")).count()
    return bin_ids.join(counts, "id", "left").select(
        F.col("id").cast("int").alias("bin"),
        (low + F.col("id") * (high - low) / num_bins).alias("lower_edge"),
        (low + (F.col("id") + 1) * (high - low) / num_bins).alias("upper_edge"),
        F.coalesce("count", F.lit(0)).alias("slots"),
    )


def compute_speed_boxplot_stats(
    series: DataFrame, group_col: str = "weather_type"
) -> DataFrame:
    """Compute exact speed box-plot stats per group, with fences 1.5 IQR beyond the quartiles."""
    valid = series.filter(F.col(group_col).isNotNull() & is_finite("avg_speed"))
    speed_counts = value_counts(valid, [group_col], "avg_speed")
    quartiles = compute_exact_quantiles(
        speed_counts, [group_col], {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = 1.5 * (q3 - q1)
    is_inlier = value.between(
        q1 - fence_offset - _FENCE_TOLERANCE, q3 + fence_offset + _FENCE_TOLERANCE
    )
    return (
        speed_counts.join(quartiles, group_col)
        .groupBy(group_col, F.col("n").alias("slots"), "q1", "median", "q3")
        .agg(
            F.least(F.min(F.when(is_inlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("outliers"),
        )
    )


def compute_correlations(
    series: DataFrame, variables: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each ordered variable pair over pairwise-complete rows.

    Moments are aggregated per null pattern, then pooled across the patterns in which both
    variables are present. The coefficient is null if either variable is constant.
    """
    a = F.col("a")
    b = F.col("b")
    row_count = F.col("rows")
    pair_window = Window.partitionBy("a", "b")

    def compute_mean_offset(variable: Column) -> Column:
        mean = F.col("means")[variable]
        return mean - F.sum(row_count * mean).over(pair_window) / F.sum(row_count).over(
            pair_window
        )

    def pool_comoments(x: str, y: str) -> Column:
        group_comoment = F.col("products")[F.greatest(x, y)][F.least(x, y)]
        return F.sum(
            group_comoment + row_count * F.col(f"offset_{x}") * F.col(f"offset_{y}")
        )

    def has_variance(variable: Column) -> Column:
        return F.min(F.col("lows")[variable]) < F.max(F.col("highs")[variable])

    variable_index = F.explode(F.sequence(F.lit(0), F.lit(len(variables) - 1)))
    pearson = F.try_divide(
        pool_comoments("a", "b"),
        F.sqrt(pool_comoments("a", "a")) * F.sqrt(pool_comoments("b", "b")),
    )
    correlations = (
        _compute_moments_by_null_pattern(with_calendar_columns(series), variables)
        .withColumn("a", variable_index)
        .withColumn("b", F.explode(F.sequence(F.lit(0), a)))
        .filter(F.col("means")[a].isNotNull() & F.col("means")[b].isNotNull())
        .withColumns(
            {"offset_a": compute_mean_offset(a), "offset_b": compute_mean_offset(b)}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(row_count).alias("rows"),
            F.when(has_variance(a) & has_variance(b), pearson).alias("pearson"),
        )
    )
    variable_pairs = [
        (name_a, name_b, max(i, j), min(i, j))
        for (i, name_a), (j, name_b) in product(enumerate(variables), repeat=2)
    ]
    schema = "variable_a string, variable_b string, a int, b int"
    matrix = create_literal_df(series.sparkSession, variable_pairs, schema)
    return matrix.join(correlations, ["a", "b"], "left").select(
        "variable_a",
        "variable_b",
        F.coalesce(row_count, F.lit(0)).alias("pair_rows"),
        _clamp_correlation(F.col("pearson"), diagonal=a == b).alias("correlation"),
    )


def _compute_moments_by_null_pattern(
    series: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Compute the row count, means, minima, maxima and co-moments for each null pattern.

    The co-moments need a second scan, because sums of uncentred products would lose precision.
    """
    values = series.select(
        [finite(F.col(name).cast("double")).alias(name) for name in variables]
    )
    null_bits = (
        F.col(name).isNull().cast("bigint") * 2**bit
        for bit, name in enumerate(variables)
    )
    values = values.withColumn("missing", sum(null_bits))
    pattern_stats = values.groupBy("missing").agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, variables)).alias("means"),
        F.array(*map(F.min, variables)).alias("lows"),
        F.array(*map(F.max, variables)).alias("highs"),
    )
    pattern_stats = materialize(pattern_stats, "centres")
    deviations = [
        F.col(name) - F.col("means")[index] for index, name in enumerate(variables)
    ]
    lower_triangle = (
        F.array(*(F.sum(x * y) for y in deviations[: index + 1]))
        for index, x in enumerate(deviations)
    )
    return (
        values.join(pattern_stats, "missing")
        .groupBy("missing")
        .agg(F.array(*lower_triangle).alias("products"))
        .join(pattern_stats, "missing")
    )


def _clamp_correlation(pearson: Column, diagonal: Column) -> Column:
    """Set diagonal and out-of-range coefficients to exactly 1 or -1 to correct rounding error."""
    return F.when(diagonal | (F.abs(pearson) > 1), F.signum(pearson)).otherwise(pearson)


def summarize_series(series: DataFrame) -> DataFrame:
    """Return one row with the series' row count, date range, and speed and weather statistics."""
    speed = finite("avg_speed")
    return series.agg(
        F.count("*").alias("total_rows"),
        F.to_date(F.min("ts")).alias("first_date"),
        F.to_date(F.max("ts")).alias("last_date"),
        F.avg(speed).alias("mean_speed"),
        F.stddev_samp(speed).alias("std_speed"),
        F.min(speed).alias("min_speed"),
        F.max(speed).alias("max_speed"),
        F.avg(finite("temperature")).alias("mean_temperature"),
        F.avg(finite("precipitation")).alias("mean_precipitation"),
    )


def compute_weather_shares(series: DataFrame) -> DataFrame:
    """Rank weather types by their share of all slots. The total includes slots with a null type.

    The windows are unpartitioned, but they only process one row per type.
    """
    rank_window = Window.orderBy(F.desc("slots"), "weather_type")
    return (
        series.groupBy("weather_type")
        .agg(F.count("*").alias("slots"))
        .withColumn(
            "share_percent",
            100 * F.col("slots") / F.sum("slots").over(Window.orderBy()),
        )
        .filter(F.col("weather_type").isNotNull())
        .withColumn("row_rank", F.row_number().over(rank_window))
    )
