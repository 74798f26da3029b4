"""Traffic marts for dashboards: trends, vehicle mix, truck volume, speed compliance and rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import HOUR, WEEK, floor_time
from kerbline.functions.traffic import is_tracked, normalised_type
from kerbline.operators.keys import with_join_strategy_hint
from kerbline.operators.quantiles import compute_exact_quantiles, value_counts
from kerbline.operators.timeline import join_version_as_of

TREND_PERIOD = timedelta(minutes=15)
FLOW_PERIOD = timedelta(minutes=5)
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
TRUCK_THRESHOLD = 5


def is_truck() -> Column:
    """Return whether the vehicle type is a truck, ignoring case and surrounding whitespace."""
    return normalised_type("vehicle_type") == "truck"


def count_vehicles() -> Column:
    """Return an aggregate that counts distinct tracked vehicles rather than detections."""
    return F.count_distinct("camera_id", F.when(is_tracked(), F.col("object_id")))


def compute_historical_trends(congestion: DataFrame) -> DataFrame:
    """Compare each congestion row with the same segment's row exactly a week earlier.

    The window is partitioned by segment and time of week, so a partition grows by one row per week.
    """
    time_of_week = F.col("ts") - floor_time("ts", WEEK)
    weekly_window = Window.partitionBy("segment_id", time_of_week).orderBy("ts")
    has_prev_week = F.col("ts") - F.lag("ts").over(weekly_window) == F.lit(WEEK)
    prev_speed = F.when(has_prev_week, F.lag("avg_speed").over(weekly_window))
    return congestion.select(
        "segment_id",
        "ts",
        "avg_speed",
        "intensity",
        F.try_divide(100 * (F.col("avg_speed") - prev_speed), prev_speed).alias(
            "speed_pct_diff_vs_last_week"
        ),
        F.to_date("ts").alias("load_date"),
    )


def flow_structure(detections: DataFrame, period: timedelta = FLOW_PERIOD) -> DataFrame:
    """Compute each vehicle type's detection count and percentage share per segment and period."""
    total = F.sum("count").over(Window.partitionBy("segment_id", "ts"))
    return (
        detections.withColumn("vehicle_type", normalised_type("vehicle_type"))
        .filter(F.col("vehicle_type").isNotNull())
        .groupBy("segment_id", floor_time("ts", period).alias("ts"), "vehicle_type")
        .count()
        .withColumn("share_percent", 100 * F.col("count") / total)
    )


def truck_hours(
    detections: DataFrame,
    threshold: int = TRUCK_THRESHOLD,
    hours: Sequence[int] = PEAK_HOURS,
) -> DataFrame:
    """Count tracked trucks per segment and peak hour, and flag counts above `threshold`."""
    return (
        detections.filter(
            F.col("segment_id").isNotNull() & F.hour("ts").isin(*hours) & is_truck()
        )
        .groupBy("segment_id", floor_time("ts", HOUR).alias("ts"))
        .agg(
            count_vehicles().alias("heavy_truck_count"),
            F.count("*").alias("detections"),
        )
        .withColumns(
            {
                "date": F.to_date("ts"),
                "hour": F.hour("ts"),
                "threshold_exceeded": F.col("heavy_truck_count") > threshold,
            }
        )
    )


def compute_speed_compliance(
    detections: DataFrame, segment_versions: DataFrame
) -> DataFrame:
    """Compute the speeding rate and exact p85 speed per segment, day and effective speed limit."""
    keys = ["segment_id", "day", "speed_limit"]
    with_speed_limit = join_version_as_of(
        detections, segment_versions, "segment_id", {"speed_limit": "speed_limit"}
    ).filter(F.col("speed_limit") > 0)
    speed_counts = value_counts(
        with_speed_limit.withColumn("day", F.to_date("ts")), keys, "speed"
    )
    over_limit_count = F.when(
        F.col("value") > F.col("speed_limit"), F.col("count")
    ).otherwise(0)
    percentiles = compute_exact_quantiles(speed_counts, keys, {"speed_p85": 0.85}).drop(
        "n"
    )
    return (
        speed_counts.groupBy(*keys)
        .agg(
            F.sum("count").alias("detections"),
            F.sum(over_limit_count).alias("over_limit"),
        )
        .withColumn("over_percent", 100 * F.col("over_limit") / F.col("detections"))
        .join(with_join_strategy_hint(percentiles, made_from=speed_counts), keys)
    )


def compute_traffic_rollup(detections: DataFrame) -> DataFrame:
    """Roll up traffic by day, segment and hour, including a network-wide grand total.

    A vehicle is counted once for each hour in which it is detected. If its camera changes segment
    within that hour, it is counted on both segments but only once in the daily total.
    """
    vehicle_hour_keys = ["day", "hour", "camera_id", "object_id"]
    first_segment = F.min("segment_id").over(Window.partitionBy(*vehicle_hour_keys))
    tracks = (
        detections.withColumns({"day": F.to_date("ts"), "hour": F.hour("ts")})
        .groupBy(*vehicle_hour_keys, "segment_id")
        .agg(F.count("*").alias("detections"), F.sum("speed").alias("speed_sum"))
        .withColumn("on_first_segment", F.col("segment_id") == first_segment)
    )
    # A rollup of empty input has no grand total, so add a row with a null day and zero detections.
    placeholder = detections.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("detections")
    )
    is_all_segments = F.grouping("segment_id") == 1
    grain = (
        F.when(F.grouping("day") == 1, "all")
        .when(is_all_segments, "day")
        .when(F.grouping("hour") == 1, "segment")
        .otherwise("hour")
    )
    vehicle_count = F.when(
        is_all_segments, F.count_if(is_tracked() & F.col("on_first_segment"))
    )
    return (
        tracks.unionByName(placeholder, allowMissingColumns=True)
        .rollup("day", "segment_id", "hour")
        .agg(
            grain.alias("grain"),
            F.sum("detections").alias("detections"),
            vehicle_count.otherwise(F.count_if(is_tracked())).alias("vehicles"),
            F.try_divide(F.sum("speed_sum"), F.sum("detections")).alias("avg_speed"),
        )
        .filter(F.col("day").isNotNull() | (F.col("grain") == "all"))
        .select(
            "grain", "day", "segment_id", "hour", "detections", "vehicles", "avg_speed"
        )
    )


def estimate_distinct_vehicles(detections: DataFrame, precision: int = 14) -> DataFrame:
    """Count detections and estimate distinct vehicles per segment, by day and by week.

    Each daily theta sketch retains the k = 2 ** precision lowest hashes, and weekly estimates union
    the daily sketches. Counts up to k are exact; above that, the standard error is 1 / sqrt(k).
    Unlike with `hll_sketch_agg`, the estimate does not depend on row order.
    """
    daily_sketches = (
        detections.filter(
            is_tracked() & F.col("segment_id").isNotNull() & F.col("ts").isNotNull()
        )
        .groupBy("segment_id", F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("boxes"),
            F.theta_sketch_agg(F.xxhash64("camera_id", "object_id"), precision).alias(
                "sketch"
            ),
        )
    )
    period_starts = F.create_map(
        F.lit("day"), "day", F.lit("week"), F.trunc("day", "week")
    )
    return (
        daily_sketches.select(
            "*", F.explode(period_starts).alias("period", "period_start")
        )
        .groupBy("segment_id", "period", "period_start")
        .agg(
            F.sum("boxes").alias("boxes"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", precision)).alias(
                "vehicles"
            ),
        )
    )


def compute_speed_percentiles(
    detections: DataFrame, rules: QualityRules = DEFAULT_RULES, accuracy: int = 1_000
) -> DataFrame:
    """Estimate speed percentiles per segment and hour of day. Rank error is up to n / accuracy."""
    percentiles = F.percentile_approx("speed", [0.15, 0.5, 0.85], accuracy)
    has_segment_and_ts = F.col("segment_id").isNotNull() & F.col("ts").isNotNull()
    return (
        detections.filter(has_segment_and_ts & rules.speed_in_range())
        .groupBy("segment_id", F.hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("detections"),
            percentiles[0].alias("speed_p15"),
            percentiles[1].alias("speed_p50"),
            percentiles[2].alias("speed_p85"),
        )
    )
