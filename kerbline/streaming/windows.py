"""Streaming event-time aggregations. Each result row is emitted once, after its window closes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules, arrival_lag
from kerbline.functions.time import (
    HOUR,
    MICROSECOND,
    MINUTE,
    to_wall_clock,
    to_seconds,
    format_interval,
)
from kerbline.functions.traffic import is_tracked
from kerbline.functions.values import null_to_false
from kerbline.operators.congestion import congestion_measures
from kerbline.operators.proximity import SAFE_HEADWAY, TRACK_GAP
from kerbline.operators.quality import is_failed_check
from kerbline.operators.repeats import ARRIVAL_ORDER, box_dedup_keys
from kerbline.sources.streams import is_end_marker
from kerbline.streaming.runtime import MAX_OUT_OF_ORDER_DELAY, with_event_time_watermark


def camera_time_delay(rules: QualityRules) -> timedelta:
    """Return how far an on-time row's camera timestamp can lag behind those of earlier rows."""
    return rules.max_lag + rules.max_lead + MAX_OUT_OF_ORDER_DELAY


def _with_camera_time_watermark(
    detections: DataFrame, condition: Column, rules: QualityRules
) -> DataFrame:
    """Filter to on-time rows that match `condition` and watermark them by camera timestamp."""
    on_time_detections = detections.filter(
        (rules.timely() & condition) | is_end_marker()
    )
    return with_event_time_watermark(
        on_time_detections, F.col("ts"), camera_time_delay(rules)
    )


def congestion_minutes(
    detections: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Aggregate congestion per segment and minute from detections that pass every quality check.

    The watermark uses ingestion time, so camera clock skew cannot close a window early. Duplicates
    of a box share a session window that ends when the box becomes stale. Only the first record is
    counted, and only if it is valid; later records are duplicates even if the first is invalid.
    """
    is_fresh = F.col("ts").isNotNull() & ~rules.stale()
    time_until_stale = F.lit(rules.max_lag + MICROSECOND) - arrival_lag()
    dedup_window = F.session_window(
        "event_time", F.make_interval(secs=time_until_stale.cast("decimal(18,6)"))
    )
    segment_if_valid = F.when(rules.faultless(), F.col("segment_id")).alias(
        "segment_id"
    )
    deduplicated = (
        with_event_time_watermark(
            detections.filter(is_fresh | is_end_marker()),
            F.col("ingested_at"),
            MAX_OUT_OF_ORDER_DELAY,
        )
        .groupBy(*box_dedup_keys(arrival_order), dedup_window)
        .agg(F.min(F.struct(*arrival_order, segment_if_valid, "speed")).alias("first"))
        .select("session_window", "first.segment_id", "first.speed")
        .filter(F.col("segment_id").isNotNull())
    )
    # A session's event time is the box timestamp plus `max_lag`, so offset the windows to match.
    window_offset = format_interval(rules.max_lag % MINUTE)
    minute_start = to_wall_clock("window.start") - F.lit(rules.max_lag)
    return (
        deduplicated.groupBy(
            "segment_id",
            F.window("session_window", "1 minute", startTime=window_offset),
        )
        .agg(*congestion_measures())
        .withColumn("ts", minute_start)
        .drop("window")
    )


def fail_rates(
    check_log: DataFrame,
    window_duration: timedelta = HOUR,
    slide_duration: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Compute check failure rates over sliding windows that end at `as_of`, inclusive."""
    # Spark windows are [start, end), so shift back one microsecond to get (start, end].
    shifted_time = F.col("logged_at") - F.lit(MICROSECOND)
    step_counts = (
        with_event_time_watermark(
            check_log.filter(F.col("logged_at").isNotNull()),
            shifted_time,
            MAX_OUT_OF_ORDER_DELAY,
        )
        .groupBy(F.window("event_time", format_interval(slide_duration)).alias("step"))
        .agg(
            F.count("*").alias("checks"), F.count_if(is_failed_check()).alias("failed")
        )
    )
    return (
        step_counts.groupBy(
            F.window(
                "step",
                format_interval(window_duration),
                format_interval(slide_duration),
            )
        )
        .agg(
            F.sum("checks").alias("total_checks"),
            F.sum("failed").alias("failed_checks"),
        )
        .select(
            to_wall_clock("window.end").alias("as_of"),
            "total_checks",
            "failed_checks",
            (F.col("failed_checks") / F.col("total_checks")).alias("quality_fail_rate"),
        )
    )


def passages(
    detections: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    track_gap: timedelta = TRACK_GAP,
) -> DataFrame:
    """Sessionize each track's on-time sightings into one row per vehicle passage.

    A gap longer than `track_gap` ends a passage. Duplicate detections are merged into sightings
    first, so session state holds only aggregates and never individual rows.
    """
    track_keys = ["camera_id", "object_id"]
    sightings = (
        _with_camera_time_watermark(detections, is_tracked(), rules)
        .groupBy(*track_keys, "event_time")
        .agg(
            F.max(F.when(rules.speed_in_range(), F.col("speed"))).alias("speed"),
            F.collect_set("vehicle_type").alias("types"),
        )
        .select("*", F.posexplode_outer("types").alias("type_index", "vehicle_type"))
    )
    return (
        sightings.groupBy(
            *track_keys, F.session_window("event_time", format_interval(track_gap))
        )
        .agg(
            to_wall_clock(F.min("event_time")).alias("first_ts"),
            to_wall_clock(F.max("event_time")).alias("last_ts"),
            F.count_if(~null_to_false(F.col("type_index") > 0)).alias("sightings"),
            F.max("speed").alias("top_speed"),
            F.mode("vehicle_type", deterministic=True).alias("vehicle_type"),
        )
        .drop("session_window")
    )


def proximity_alerts(
    detections: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    headway: timedelta = SAFE_HEADWAY,
    track_gap: timedelta = TRACK_GAP,
) -> DataFrame:
    """Emit an alert when a vehicle reaches a camera less than `headway` after the previous one.

    Sightings are reduced to each track's first and last timestamp per `track_gap` period. A
    period's alerts then depend on three periods: itself, the previous one, which may contain the
    leader, and the one before that, which shows whether the leader started a new passage. Group
    size is bounded by one camera's tracks over those periods.
    """
    if headway > track_gap:
        raise ValueError("the headway cannot be longer than the gap that ends a track")
    lane_keys = ["camera_id", "direction"]
    is_eligible = is_tracked() & F.col("direction").isNotNull()
    period = format_interval(track_gap)
    spans = (
        _with_camera_time_watermark(detections, is_eligible, rules)
        .groupBy(
            *lane_keys, "object_id", F.window("event_time", period).alias("period")
        )
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .groupBy(*lane_keys, F.window("period", format_interval(3 * track_gap), period))
        .agg(
            F.collect_list(F.struct("object_id", "first_ts", "last_ts")).alias("spans")
        )
        .withColumn("spans", F.sort_array("spans"))
    )

    def starts_passage(span: Column, index: Column) -> Column:
        prev_span = F.get("spans", index - 1)
        same_track = prev_span["object_id"] == span["object_id"]
        return ~null_to_false(
            same_track & (span["first_ts"] - prev_span["last_ts"] <= F.lit(track_gap))
        )

    def to_arrival(span: Column) -> Column:
        return F.struct(
            span["first_ts"].alias("ts"), span["object_id"].alias("object_id")
        )

    sorted_arrivals = F.sort_array(
        F.transform(F.filter("spans", starts_passage), to_arrival)
    )
    adjacent_pairs = F.arrays_zip(
        F.col("queue").alias("leader"),
        F.slice("queue", 2, F.size("queue")).alias("follower"),
    )
    gap = F.col("follower.ts") - F.col("leader.ts")
    in_last_period = F.col("follower.ts") >= to_wall_clock("window.end") - F.lit(
        track_gap
    )
    return (
        spans.withColumn("queue", sorted_arrivals)
        .select(*lane_keys, "window", F.inline(adjacent_pairs))
        .filter(in_last_period & (gap < F.lit(headway)))
        .select(
            *lane_keys,
            "follower.object_id",
            "follower.ts",
            F.col("leader.object_id").alias("leader_object_id"),
            to_seconds(gap).alias("gap_s"),
        )
    )
