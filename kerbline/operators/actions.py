"""Recommend traffic control actions based on current conditions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import floor_time, timestamp_literal
from kerbline.functions.traffic import congestion_level, is_tracked
from kerbline.operators.congestion import JAM_LEVEL
from kerbline.operators.marts import TRUCK_THRESHOLD, count_vehicles, is_truck
from kerbline.operators.proximity import SAFE_HEADWAY, SITE_KEY, find_close_followers
from kerbline.sources.scratch import materialize

# Lookback window for current conditions, and how long a recommendation stays valid.
ACTION_PERIOD = timedelta(minutes=10)

# Lookback window for truck counts.
TRUCK_PERIOD = timedelta(hours=1)

# Maps each action type to its priority and expected effect.
ACTIONS = {
    "lower_speed_limit": (
        1,
        "Longer gaps between vehicles and fewer rear-end collisions",
    ),
    "reroute": (2, "Less traffic enters the jam, so it clears sooner"),
    "restrict_trucks": (
        3,
        "More capacity for other traffic while the truck load is high",
    ),
}


def recommend_actions(
    detections: DataFrame, as_of: datetime, **thresholds
) -> DataFrame:
    """Return `recommend_actions_over_time` rows at `as_of`, which need not be clock-aligned."""
    required_columns = [*SITE_KEY, "object_id", "ts", "vehicle_type", "speed"]
    is_recent = (F.col("ts") >= timestamp_literal(as_of - TRUCK_PERIOD)) & (
        F.col("ts") < timestamp_literal(as_of)
    )
    # Materialize once so the three rules do not each scan the full history.
    last_hour = materialize(
        detections.filter(is_recent).select(required_columns), "last-hour"
    )
    offset = (as_of - datetime.min) % ACTION_PERIOD
    return recommend_actions_over_time(last_hour, offset, **thresholds).filter(
        F.col("ts") == timestamp_literal(as_of)
    )


def recommend_actions_over_time(
    detections: DataFrame,
    offset: timedelta = timedelta(0),
    rules: QualityRules = DEFAULT_RULES,
    headway: timedelta = SAFE_HEADWAY,
    truck_threshold: int = TRUCK_THRESHOLD,
) -> DataFrame:
    """Return one row per segment, direction and applicable action for each ten-minute window.

    Tailgating triggers a lower speed limit in that direction. A jam, or too many trucks in the last
    hour, affects both directions. Windows are shifted from clock boundaries by `offset`, and `ts`
    is the window end.
    """
    window_start = floor_time(F.col("ts") - F.lit(offset), ACTION_PERIOD) + F.lit(
        offset
    )
    window_end = window_start + F.lit(ACTION_PERIOD)
    windowed = detections.dropna(subset=["segment_id", "ts"]).withColumn(
        "mark", window_end
    )

    def build_action_rows(
        action_type: str, segments: DataFrame, direction: Column
    ) -> DataFrame:
        priority, effect = ACTIONS[action_type]
        return segments.select(
            "segment_id",
            F.col("mark").alias("ts"),
            direction.alias("direction"),
            F.lit(action_type).alias("action_type"),
            F.lit(effect).alias("expected_effect"),
            (F.col("mark") + F.lit(ACTION_PERIOD)).alias("valid_until"),
            F.lit(priority).alias("priority"),
        )

    arrivals = (
        windowed.filter(is_tracked() & F.col("direction").isNotNull())
        .groupBy(*SITE_KEY, "mark", "object_id")
        .agg(F.min("ts").alias("ts"))
    )
    followers = find_close_followers(arrivals, [*SITE_KEY, "mark"], headway)
    tailgating_segments = followers.select("segment_id", "mark", "direction").distinct()
    jammed_segments = (
        windowed.filter(rules.speed_in_range())
        .groupBy("segment_id", "mark")
        .agg(congestion_level(F.avg("speed")).alias("level"))
        .filter(F.col("level") >= JAM_LEVEL)
    )
    num_windows = TRUCK_PERIOD // ACTION_PERIOD
    truck_window_ends = (
        F.col("mark") + F.lit(i * ACTION_PERIOD) for i in range(num_windows)
    )
    truck_heavy_segments = (
        windowed.filter(is_truck())
        .select(
            "segment_id",
            "camera_id",
            "object_id",
            F.explode(F.array(*truck_window_ends)).alias("mark"),
        )
        .groupBy("segment_id", "mark")
        .agg(count_vehicles().alias("trucks"))
        .filter(F.col("trucks") > truck_threshold)
    )
    return (
        build_action_rows("lower_speed_limit", tailgating_segments, F.col("direction"))
        .unionByName(build_action_rows("reroute", jammed_segments, F.lit("both")))
        .unionByName(
            build_action_rows("restrict_trucks", truck_heavy_segments, F.lit("both"))
        )
    )
