"""Flag duplicate detections across micro-batches without dropping any rows.

`dropDuplicates` discards rows that must be reported and keeps an arbitrary one, and a stateful
Python function would receive all duplicates of a bounding box in one task. Instead, each micro-batch
is unioned with a small state table of earlier boxes and passed through the batch operators.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import timestamp_literal
from kerbline.functions.traffic import is_tracked
from kerbline.functions.values import null_to_false
from kerbline.operators.keys import first_per_key
from kerbline.operators.repeats import (
    ARRIVAL_ORDER,
    BOX_KEY,
    flag_duplicates,
    link_duplicates,
)
from kerbline.streaming.batches import BatchState


class BoxDedupState:
    """Deduplication state holding the latest record of each unexpired box, stored in `folder`.

    A feed is ordered only by arrival time, so the next batch may contain a duplicate with the same
    time and a lower ID. Rows with the latest arrival time are therefore returned with `is_final`
    false and re-emitted in every batch until a later arrival is seen. After each batch, `newest`
    holds the latest arrival time, if any.
    """

    def __init__(self, folder: str, arrival: Sequence[str] = ARRIVAL_ORDER):
        self._carried = BatchState(f"{folder}/recent_boxes")
        self._arrival = tuple(arrival)
        self.newest: datetime | None = None

    def flag(
        self, batch_df: DataFrame, batch_id: int, rules: QualityRules = DEFAULT_RULES
    ) -> DataFrame:
        """Add `is_duplicate`. Stale or null-timestamp rows are never flagged, so state expires quickly."""
        expires_at = F.col("ts") + F.lit(rules.max_lag)
        combined_df = self._with_remembered(batch_df, batch_id, expires_at)
        is_on_time = null_to_false(F.col("ingested_at") <= expires_at)
        return (
            flag_duplicates(combined_df, ("in_batch", *self._arrival))
            .filter("in_batch")
            .withColumn("is_duplicate", F.col("is_duplicate") & is_on_time)
            .drop("in_batch")
        )

    def link(self, batch_df: DataFrame, batch_id: int, ttl: timedelta) -> DataFrame:
        """Add `is_duplicate` and `previous_id`, keeping a box in state for `ttl` after each arrival."""
        combined_df = self._with_remembered(
            batch_df, batch_id, F.col("ingested_at") + F.lit(ttl)
        )
        return link_duplicates(combined_df, ttl).filter("in_batch").drop("in_batch")

    def _with_remembered(
        self, batch_df: DataFrame, batch_id: int, expires_at: Column
    ) -> DataFrame:
        combined_df = self._carried.added_to(
            batch_df.withColumn("in_batch", F.lit(True)), batch_id
        )
        (self.newest,) = combined_df.agg(F.max("ingested_at")).first()
        latest_arrival = timestamp_literal(self.newest or datetime.min)
        is_final = F.col("ingested_at") < latest_arrival
        matchable_df = combined_df.filter(
            is_final & is_tracked() & (expires_at >= latest_arrival)
        )
        latest_df = first_per_key(
            matchable_df, BOX_KEY, [F.desc(name) for name in self._arrival]
        )
        state_df = latest_df.withColumn("in_batch", F.lit(False))
        self._carried.leave(state_df.union(combined_df.filter(~is_final)), batch_id)
        return combined_df.withColumn("is_final", is_final)
