"""Streaming job that turns tracker frames into raw detections, a quality log and per-minute congestion.

Runs as a single query. Each micro-batch is appended to bronze, then validated once for both the
log and the mart. Open minute windows are written with every batch, so the mart contains all
processed data even if the job stops because of a feed error or an application crash.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import MINUTE, timestamp_literal
from kerbline.jobs.congestion import backfill_congestion
from kerbline.operators.congestion import compute_validated_congestion
from kerbline.operators.detections import box_id, flatten_frames
from kerbline.operators.keys import matching
from kerbline.operators.quality import build_log_entries, with_check_results
from kerbline.operators.repeats import deduplicate_keep_first
from kerbline.session import cached, run_concurrently
from kerbline.sources import layouts
from kerbline.sources.feeds import FRAMES
from kerbline.sources.files import Folder
from kerbline.sources.streams import read_file_stream, replay_table, with_lineage
from kerbline.sources.tables import Table
from kerbline.streaming.batches import append_once, write_batch
from kerbline.streaming.minutes import running_minutes
from kerbline.streaming.repeats import BoxDedupState
from kerbline.streaming.runtime import (
    MAX_OUT_OF_ORDER_DELAY,
    get_checkpoint_path,
    finish,
    start_foreach_batch_query,
    stop_request,
)

# Sort order for deduplicating boxes. The source file and row break ties between exact duplicates.
BOX_ARRIVAL_ORDER = (
    "ingested_at",
    "frame_id",
    "box_index",
    "source_file",
    "source_row",
)

# Tracks the earliest open minute before and after the latest batch.
_PROGRESS_FILE = "first_open_minute.json"
_INITIAL_PROGRESS = {
    "batch_id": None,
    "before": str(datetime.min),
    "after": str(datetime.min),
}


class CameraJob:
    """Manages the camera job's tables under `root` and the streaming query that writes to them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: QualityRules = DEFAULT_RULES,
        log_passes: bool = False,
    ):
        self._spark = spark
        self._rules = rules
        self._log_passes = log_passes
        self.bronze = layouts.RAW_DETECTIONS.create(spark, root)
        self.log = layouts.QUALITY_LOG.create(spark, root)
        self.mart = layouts.LIVE_CONGESTION.create(spark, root)
        self._state = Folder(spark, get_checkpoint_path(self.bronze))
        self._recent = BoxDedupState(self._state.path, BOX_ARRIVAL_ORDER)

    def start(
        self, frames_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start processing a stream of frames, resuming from the last checkpoint."""
        boxes_df = flatten_frames(with_lineage(frames_df)).withColumn(
            "detection_id", box_id()
        )
        return start_foreach_batch_query(boxes_df, self._process, self.bronze, every)

    def backfill(self, since: datetime) -> DataFrame:
        """Backfill closed minutes from `since` with late frames in bronze. The query must be stopped."""
        start_minute = _truncate_to_minute(since)
        first_open_minute = datetime.fromisoformat(
            self._state.note(_PROGRESS_FILE, _INITIAL_PROGRESS)["after"]
        )
        allow_late_rules = replace(self._rules, max_lag=timedelta(days=36500))
        boxes_df = deduplicate_keep_first(
            self._stored_boxes(start_minute, first_open_minute), BOX_ARRIVAL_ORDER
        )
        return backfill_congestion(
            boxes_df.filter(allow_late_rules.faultless()), self.mart, self._rules
        )

    def _process(self, boxes_df: DataFrame, batch_id: int) -> None:
        bronze_df = boxes_df.withColumn("filed_at", F.greatest("ts", "ingested_at"))
        append_once(self.bronze, bronze_df, batch_id)
        with cached(
            self._recent.flag(boxes_df.drop("frame_path"), batch_id, self._rules)
        ) as flagged_df:
            checked_df = with_check_results(flagged_df, self._rules)
            log_df = build_log_entries(
                checked_df, not self._log_passes, BOX_ARRIVAL_ORDER, ["is_final"]
            )
            # Only the check results for the latest arrival time are provisional.
            latest_arrival = self._recent.newest
            open_days = [latest_arrival.date()] if latest_arrival else []
            run_concurrently(
                self._spark,
                lambda: write_batch(self.log, log_df, batch_id, open_days),
                lambda: self._store_minutes(
                    checked_df.filter("passed"), batch_id, latest_arrival
                ),
            )

    def _store_minutes(
        self, valid_df: DataFrame, batch_id: int, latest_arrival: datetime | None
    ) -> None:
        was_open, is_open = (
            F.col("ts") >= timestamp_literal(ts)
            for ts in self._advance(batch_id, latest_arrival)
        )
        minutes_context = running_minutes(
            valid_df, batch_id, self._state.path, lambda df: df.filter(is_open)
        )
        with minutes_context as minutes_df:
            open_day = F.when(is_open, F.to_date("ts"))
            closed_ts = F.when(~was_open, F.col("ts"))
            open_days, min_closed_ts, max_closed_ts = minutes_df.agg(
                F.collect_set(open_day), F.min(closed_ts), F.max(closed_ts)
            ).first()
            current_df = minutes_df.filter(was_open).withColumn("is_final", ~is_open)
            write_batch(self.mart, current_df, batch_id, open_days)
            if min_closed_ts:
                self._recount(
                    minutes_df.filter(~was_open), min_closed_ts, max_closed_ts
                )

    def _advance(
        self, batch_id: int, latest_arrival: datetime | None
    ) -> tuple[datetime, datetime]:
        """Advance the earliest open minute and return its value before and after the batch.

        Uses arrival time, so a skewed camera clock cannot close a minute.
        """
        saved_progress = self._state.note(_PROGRESS_FILE, _INITIAL_PROGRESS)
        is_retry = saved_progress["batch_id"] == batch_id
        before = after = datetime.fromisoformat(
            saved_progress["before" if is_retry else "after"]
        )
        if latest_arrival:
            after = max(
                before,
                _truncate_to_minute(
                    latest_arrival - self._rules.max_lag - MAX_OUT_OF_ORDER_DELAY
                ),
            )
        progress = {"batch_id": batch_id, "before": str(before), "after": str(after)}
        self._state.write_json(_PROGRESS_FILE, progress)
        return before, after

    def _recount(
        self, closed_df: DataFrame, first_minute: datetime, last_minute: datetime
    ) -> None:
        """Recompute closed minutes that received out-of-order frames, using the full data in bronze."""
        boxes_df = self._stored_boxes(first_minute, last_minute + MINUTE)
        minutes_df = compute_validated_congestion(
            boxes_df, self._rules, BOX_ARRIVAL_ORDER
        )
        recomputed_df = matching(minutes_df, closed_df, self.mart.layout.key)
        existing_df = matching(
            self.mart.read_between(first_minute, None), closed_df, self.mart.layout.key
        )
        self.mart.revise(existing_df, recomputed_df.withColumn("is_final", F.lit(True)))

    def _stored_boxes(self, start: datetime, end: datetime) -> DataFrame:
        in_range = (F.col("ts") >= timestamp_literal(start)) & (
            F.col("ts") < timestamp_literal(end)
        )
        return self.bronze.read_between(start, None).filter(in_range)


def _truncate_to_minute(ts: datetime) -> datetime:
    return ts.replace(second=0, microsecond=0)


def run_camera_job(
    spark: SparkSession,
    source: str,
    root: str,
    every: timedelta | None = None,
    recorded: bool = False,
    files_per_batch: int | None = None,
    rules: QualityRules = DEFAULT_RULES,
    log_passes: bool = False,
) -> Table:
    """Load the frames in `source` into the warehouse under `root` and return the congestion mart.

    `source` is a landing directory with files in arrival order or, if `recorded` is set, a static
    table in any order. The job processes the available data and stops, or runs until interrupted
    if the trigger interval `every` is set. In both modes it can be restarted to pick up new data.
    """
    job = CameraJob(spark, root, rules, log_passes)
    if recorded:
        replay_dir = f"{root}/_replay/{FRAMES.name}"
        frames_df = replay_table(
            spark,
            FRAMES,
            source,
            replay_dir,
            close=False,
            files_per_batch=files_per_batch,
        )
    else:
        frames_df = read_file_stream(spark, FRAMES, source, files_per_batch)
    if every:
        with stop_request() as stop_signal:
            finish(job.start(frames_df, every), unless=stop_signal)
    else:
        finish(job.start(frames_df))
    return job.mart


def backfill_camera_job(
    spark: SparkSession, root: str, since: datetime, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Backfill closed minutes from `since` with late frames in bronze. Call only between job runs."""
    return CameraJob(spark, root, rules).backfill(since)
