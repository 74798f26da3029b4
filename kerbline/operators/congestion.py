"""Aggregate speed, intensity and congestion level per segment and period.

Intensity counts detections, not distinct vehicles. A detection without a speed counts towards the
intensity but not the mean. Rows include `speed_sum` and `speed_count` so they merge losslessly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import MINUTE, floor_time, timestamp_literal
from kerbline.functions.traffic import congestion_level
from kerbline.functions.values import nan_to_null
from kerbline.operators.keys import top_rows
from kerbline.operators.repeats import ARRIVAL_ORDER, deduplicate_keep_first
from kerbline.sources.scratch import materialize

CONGESTION_COLUMNS = ("segment_id", "ts", "avg_speed", "intensity", "congestion_level")

# Minimum congestion level that counts as a traffic jam.
JAM_LEVEL = 3


def congestion_measures() -> list[Column]:
    """Return the congestion aggregate expressions for a group of detections."""
    speed = nan_to_null("speed")
    return [
        F.avg(speed).alias("avg_speed"),
        F.count("*").alias("intensity"),
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("speed_count"),
        congestion_level(F.avg(speed)).alias("congestion_level"),
    ]


def _drop_missing_segment_or_time(detections: DataFrame) -> DataFrame:
    return detections.filter(F.col("segment_id").isNotNull() & F.col("ts").isNotNull())


def _segment_period_keys(period: timedelta = MINUTE) -> list[Column]:
    return [F.col("segment_id"), floor_time("ts", period).alias("ts")]


def congestion(
    detections: DataFrame, period: timedelta = MINUTE, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate detections by segment, period and the `by` columns; `ts` is the period start."""
    return (
        _drop_missing_segment_or_time(detections)
        .groupBy(*_segment_period_keys(period), *by)
        .agg(*congestion_measures())
    )


def compute_validated_congestion(
    detections: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Compute per-minute congestion from the detections that pass every live quality check."""
    # Later duplicates of a stale detection are also stale, so filter stale rows before the shuffle.
    candidates = detections.filter(F.col("ts").isNotNull() & ~rules.stale())
    return congestion(
        deduplicate_keep_first(candidates, arrival_order).filter(rules.faultless())
    )


def compute_partial_aggregates(
    detections: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the partial aggregates produced by flushing once per minute of ingestion time."""
    plausible = detections.filter(~rules.negative_speed() & ~rules.excessive_speed())
    flushed_at = floor_time("ingested_at", MINUTE).alias("flushed_at")
    return (
        _drop_missing_segment_or_time(plausible)
        .groupBy(*_segment_period_keys(), flushed_at)
        .agg(*congestion_measures())
    )


def merge_partials(
    partials: DataFrame, period: timedelta = MINUTE, by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates per segment and period, summing counts and weighting means."""
    avg_speed = F.try_divide(F.sum("speed_sum"), F.sum("speed_count"))
    return partials.groupBy(*_segment_period_keys(period), *by).agg(
        F.count("*").alias("partial_rows"),
        F.sum("intensity").alias("intensity"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_count").alias("speed_count"),
        avg_speed.alias("avg_speed"),
        congestion_level(avg_speed).alias("congestion_level"),
    )


def deduplicate_valid_speeds(
    detections: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Keep each detection's first record with a segment, valid speed and non-future timestamp."""
    return deduplicate_keep_first(
        _drop_missing_segment_or_time(detections).filter(
            rules.speed_in_range() & ~rules.future()
        )
    )


def recompute_late_minutes(
    valid_detections: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Fully recompute each segment-minute with a row that arrived too late for the stream."""
    return (
        _drop_missing_segment_or_time(valid_detections)
        .groupBy(*_segment_period_keys())
        .agg(*congestion_measures(), F.bool_or(rules.stale()).alias("has_late_rows"))
        .filter("has_late_rows")
        .drop("has_late_rows")
    )


def get_latest_minutes(minute_stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` rows of a congestion mart."""
    selected = minute_stats.select(
        "ts", "segment_id", "avg_speed", "intensity", "congestion_level"
    )
    return top_rows(selected, [F.desc("ts"), "segment_id"], limit)


def get_latest_validated_minutes(
    detections: DataFrame, limit: int = 10, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest `compute_validated_congestion` rows without deduplicating all history.

    Duplicates share a timestamp, so the latest minutes with a valid row can be computed in
    isolation. If deduplication leaves too few groups, the lookback is extended.
    """
    valid_detections = _drop_missing_segment_or_time(detections).filter(
        rules.faultless()
    )
    candidate_minutes = valid_detections.select(
        floor_time("ts", MINUTE).alias("ts")
    ).distinct()
    num_minutes = limit
    while True:
        latest_minutes = candidate_minutes.orderBy(F.desc("ts")).limit(num_minutes)
        num_found, start_ts = latest_minutes.agg(F.count("*"), F.min("ts")).first()
        recent = detections.filter(
            F.col("ts") >= timestamp_literal(start_ts or datetime.max)
        )
        result = materialize(
            get_latest_minutes(compute_validated_congestion(recent, rules), limit),
            "newest",
        )
        if num_found < num_minutes or result.count() == limit:
            return result
        num_minutes *= 8


def find_jam_episodes(minute_stats: DataFrame, min_level: int = JAM_LEVEL) -> DataFrame:
    """Sessionize consecutive jammed minutes per segment. A minute without detections ends a run."""
    return (
        minute_stats.filter(F.col("congestion_level") >= min_level)
        .groupBy("segment_id", F.session_window("ts", "1 minute").alias("run"))
        .agg(
            F.count("*").alias("minutes"),
            F.sum("intensity").alias("detections"),
            (F.sum("speed_sum") / F.sum("speed_count")).alias("avg_speed"),
            F.max("congestion_level").alias("worst_level"),
        )
        .select(
            "segment_id",
            F.col("run.start").alias("start_ts"),
            F.col("run.end").alias("end_ts"),
            "minutes",
            "detections",
            "avg_speed",
            "worst_level",
        )
    )
