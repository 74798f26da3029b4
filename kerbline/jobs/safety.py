"""Scheduled safety job: proximity events per minute and recommended actions per ten minutes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.time import HOUR
from kerbline.jobs.periods import SegmentHours
from kerbline.jobs.runs import Run, RunLog
from kerbline.operators.actions import recommend_actions_over_time
from kerbline.operators.proximity import count_proximity_events
from kerbline.session import run_concurrently
from kerbline.sources import layouts
from kerbline.sources.feeds import DETECTIONS
from kerbline.sources.inbox import claim_rows
from kerbline.sources.scratch import materialized


class SafetyMarts:
    """Manages the proximity and action marts under `root`, and their source table of sightings.

    Both marts need every detection regardless of type, speed or lateness, so they keep their own
    narrow copy instead of reading the validated silver table. An interrupted run is simply retried.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.runs = RunLog(spark, root, "safety")
        self.files = layouts.SAFETY_FILES.create(spark, root)
        self.arrived = layouts.NEW_SIGHTINGS.create(spark, root)
        self.sightings = layouts.SIGHTINGS.create(spark, root)
        self.proximity = layouts.DANGEROUS_PROXIMITY.create(spark, root)
        self.actions = layouts.PRESCRIPTIVE_ACTIONS.create(spark, root)

    def refresh(self, source: str, before: datetime | None = None) -> Run:
        """Complete the last run if it was interrupted, then process the new rows in a new run."""
        if interrupted_run := self.runs.unfinished():
            self._complete(interrupted_run)
        detections_df = claim_rows(
            DETECTIONS, source, self.files, self.runs.next_id(), before
        )
        self.arrived.overwrite(detections_df.dropna(subset=["segment_id", "ts"]))
        return self._complete(self.runs.start({"source": source}))

    def findings(self) -> DataFrame:
        """Return the union of both marts, labelled by `kind`. Only proximity rows have `events` set."""
        key_cols = "segment_id", F.col("ts").alias("as_of"), "direction"
        proximity_df = self.proximity.read().select(
            *key_cols,
            F.lit("proximity").alias("kind"),
            F.col("proximity_events_5min").alias("events"),
        )
        actions_df = self.actions.read().select(
            *key_cols, F.col("action_type").alias("kind")
        )
        return proximity_df.unionByName(actions_df, allowMissingColumns=True)

    def _complete(self, run: Run) -> Run:
        incoming_df = self.arrived.read()
        _, affected_hours = run_concurrently(
            self._spark,
            lambda: self.sightings.insert_missing(incoming_df),
            lambda: SegmentHours.touched_by(incoming_df),
        )
        if affected_hours.starts:
            self._refresh_marts(affected_hours)
        return self.runs.finish(run)

    def _refresh_marts(self, affected_hours: SegmentHours) -> None:
        """Recompute each affected hour and the next, since no lookback window exceeds one hour."""
        output_hours = affected_hours.with_shifts(HOUR)
        input_hours = affected_hours.with_shifts(-HOUR, HOUR)
        with materialized(
            input_hours.read(self.sightings), "sightings"
        ) as sightings_df:
            proximity_df = output_hours.select(count_proximity_events(sightings_df))
            actions_df = output_hours.select(recommend_actions_over_time(sightings_df))
            run_concurrently(
                self._spark,
                lambda: output_hours.replace(self.proximity, proximity_df),
                lambda: output_hours.replace(self.actions, actions_df),
            )


def refresh_safety_marts(
    spark: SparkSession, source: str, root: str, before: datetime | None = None
) -> SafetyMarts:
    """Refresh the safety marts under `root` with the new detections in `source`."""
    marts = SafetyMarts(spark, root)
    marts.refresh(source, before)
    return marts
