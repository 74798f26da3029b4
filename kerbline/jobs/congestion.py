"""Streaming load and late-data backfill for the live congestion mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.operators.congestion import recompute_late_minutes
from kerbline.operators.repeats import ARRIVAL_ORDER
from kerbline.sources import layouts
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import Table
from kerbline.streaming.batches import append_once
from kerbline.streaming.runtime import start_foreach_batch_query
from kerbline.streaming.windows import congestion_minutes


def start_congestion(
    detections: DataFrame,
    root: str,
    every: timedelta | None = None,
    rules: QualityRules = DEFAULT_RULES,
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> StreamingQuery:
    """Append each one-minute window to the mart when it closes."""
    mart = layouts.LIVE_CONGESTION.create(detections.sparkSession, root)
    minutes_df = congestion_minutes(detections, rules, arrival).withColumn(
        "is_final", F.lit(True)
    )
    return start_foreach_batch_query(
        minutes_df, partial(append_once, mart), mart, every
    )


def backfill_congestion(
    valid_df: DataFrame, mart: Table, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Recompute and upsert minutes with late detections, and return them with their previous values.

    `valid_df` must contain every valid detection, on time or late, for the closed minutes being
    backfilled. Stop the stream first, because a table supports only one writer at a time.
    """
    existing_df = mart.read().select(
        "segment_id",
        "ts",
        F.col("intensity").alias("old_intensity"),
        F.col("congestion_level").alias("old_level"),
    )
    recomputed_df = recompute_late_minutes(valid_df, rules).join(
        existing_df, ["segment_id", "ts"], "left"
    )
    changes_df = materialize(recomputed_df.fillna(0, ["old_intensity"]), "backfill")
    mart.upsert(changes_df.withColumn("is_final", F.lit(True)))
    return changes_df
