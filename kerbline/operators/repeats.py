"""Deduplication of detections that were sent more than once.

Rows are duplicates if they share camera, timestamp and track id; null timestamps compare as equal.
Untracked detections are never treated as duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import SECOND, floor_time
from kerbline.functions.traffic import is_tracked
from kerbline.functions.values import null_to_false
from kerbline.operators.keys import first_per_key, null_safe_join
from kerbline.operators.ordered import HOT_KEY_ROWS, has_hot_key, with_lag_and_lead

BOX_KEY = ("camera_id", "ts", "object_id")

# Sort key for arrival order. It is unique, and its first column is the arrival timestamp.
ARRIVAL_ORDER = ("ingested_at", "detection_id")


def box_dedup_keys(arrival_cols: Sequence[str] = ARRIVAL_ORDER) -> list[Column]:
    """Return the deduplication key columns, giving each untracked row a unique key."""
    untracked_keys = (
        F.when(~is_tracked(), F.col(name)).alias(f"untracked_{name}")
        for name in arrival_cols[1:]
    )
    return [*map(F.col, BOX_KEY), *untracked_keys]


def deduplicate_keep_first(
    detections: DataFrame, arrival_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the earliest arrival per box, which is the row that live processing counts."""
    return first_per_key(detections, box_dedup_keys(arrival_cols), arrival_cols)


def deduplicate_keep_latest(detections: DataFrame) -> DataFrame:
    """Keep the row with the highest id per box; historical data treats resends as corrections."""
    return first_per_key(detections, box_dedup_keys(), [F.desc("detection_id")])


def get_valid_traffic(
    detections: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated rows with a segment, timestamp and valid speed for historical metrics."""
    has_segment_and_ts = F.col("segment_id").isNotNull() & F.col("ts").isNotNull()
    return deduplicate_keep_latest(
        detections.filter(has_segment_and_ts & rules.speed_in_range())
    )


def flag_duplicates(
    detections: DataFrame, arrival_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep every row and add `is_duplicate`, true if a row with the same key arrived earlier.

    A window would send all duplicates of a box to one task. Instead, the first arrival is computed
    with a groupBy, which partially aggregates before the shuffle, and attached with a join, which
    Spark can split across tasks.
    """
    arrival_key = F.struct(*arrival_cols)
    duplicate_groups = (
        detections.filter(is_tracked())
        .groupBy(*BOX_KEY)
        .agg(F.min(arrival_key).alias("first_arrival"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        null_safe_join(detections, duplicate_groups, BOX_KEY, "left")
        .withColumn("is_duplicate", null_to_false(arrival_key > F.col("first_arrival")))
        .drop("first_arrival", "copies")
    )


def link_duplicates(
    detections: DataFrame, max_gap: timedelta, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add `is_duplicate` and `previous_id`, set if the prior duplicate arrived within `max_gap`."""
    blocks = []
    if has_hot_key(detections, box_dedup_keys(), hot_key_rows):
        id_bucket = F.struct("ingested_at", F.shiftright("detection_id", 16))
        blocks = [id_bucket, floor_time("ingested_at", SECOND)]
    lagged = with_lag_and_lead(
        detections, box_dedup_keys(), ARRIVAL_ORDER, F.struct(*ARRIVAL_ORDER), blocks
    )
    is_duplicate = null_to_false(
        F.col("ingested_at") - F.col("previous.ingested_at") <= F.lit(max_gap)
    )
    return lagged.withColumns(
        {
            "is_duplicate": is_duplicate,
            "previous_id": F.when(is_duplicate, F.col("previous.detection_id")),
        }
    ).drop("previous", "next")
