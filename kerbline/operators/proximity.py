"""Tailgating detection: find vehicles that pass a camera with an unsafe time headway."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.time import floor_time, to_seconds, format_interval
from kerbline.functions.traffic import is_tracked
from kerbline.functions.values import null_to_false

# Minimum safe time gap between consecutive vehicles.
SAFE_HEADWAY = timedelta(seconds=2)

# Track IDs are reused, so an ID that reappears after a longer gap is treated as a new vehicle.
TRACK_GAP = timedelta(seconds=60)

# Length of the sliding window for the per-minute count of close followers.
PROXIMITY_WINDOW = timedelta(minutes=5)

# Columns that identify a site. Headway is only measured between vehicles at the same site.
SITE_KEY = ("segment_id", "camera_id", "direction")

_BLOCK_DURATION = timedelta(minutes=10)


def find_passage_starts(
    detections: DataFrame,
    site_keys: Sequence[str] = SITE_KEY,
    track_gap: timedelta = TRACK_GAP,
) -> DataFrame:
    """Return one row per vehicle passage at a site, with its `object_id` and first detection `ts`.

    Within a time bucket of length `track_gap`, only a track's first detection can start a passage.
    Detections are therefore pre-aggregated to one row per track and bucket before sorting.
    """
    track_spans = detections.groupBy(
        *site_keys, "object_id", floor_time("ts", track_gap)
    ).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    track_window = Window.partitionBy(*site_keys, "object_id").orderBy("first_ts")
    inactivity_gap = F.col("first_ts") - F.lag("last_ts").over(track_window)
    return (
        track_spans.withColumn(
            "continues", null_to_false(inactivity_gap <= F.lit(track_gap))
        )
        .filter(~F.col("continues"))
        .select(*site_keys, "object_id", F.col("first_ts").alias("ts"))
    )


def find_close_followers(
    passages: DataFrame,
    site_keys: Sequence[str] = SITE_KEY,
    headway: timedelta = SAFE_HEADWAY,
) -> DataFrame:
    """Return passages less than `headway` after the previous one.

    Adds `leader_object_id` and `gap_s`. Each site is partitioned into time blocks to spread busy
    sites across tasks. A passage within `headway` of the end of a block is replicated into the
    next block, where it is used only as a leader.
    """
    block_duration = max(_BLOCK_DURATION, headway)
    current_block = floor_time("ts", block_duration)
    overlap_block = floor_time(F.col("ts") + F.lit(headway), block_duration)
    block_window = Window.partitionBy(*site_keys, "block").orderBy("ts", "object_id")
    gap = F.col("ts") - F.lag("ts").over(block_window)
    return (
        passages.withColumn(
            "block", F.explode(F.array_distinct(F.array(current_block, overlap_block)))
        )
        .withColumns(
            {"leader_object_id": F.lag("object_id").over(block_window), "gap": gap}
        )
        .filter((F.col("gap") < F.lit(headway)) & (F.col("block") == current_block))
        .withColumn("gap_s", to_seconds(F.col("gap")))
        .select(*site_keys, "object_id", "ts", "leader_object_id", "gap_s")
    )


def count_proximity_events(
    detections: DataFrame,
    headway: timedelta = SAFE_HEADWAY,
    lookback: timedelta = PROXIMITY_WINDOW,
) -> DataFrame:
    """Count close followers per segment and direction in the `lookback` before each minute `ts`."""
    tracked_detections = detections.filter(is_tracked()).dropna(
        subset=[*SITE_KEY, "ts"]
    )
    return (
        find_close_followers(find_passage_starts(tracked_detections), headway=headway)
        .groupBy(
            "segment_id",
            "direction",
            F.window("ts", format_interval(lookback), "1 minute"),
        )
        .agg(F.count("*").alias("proximity_events_5min"))
        .select(
            "segment_id",
            F.col("window.end").alias("ts"),
            "direction",
            "proximity_events_5min",
        )
    )
