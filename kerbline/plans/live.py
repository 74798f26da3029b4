"""Queries that replay a stored feed through a streaming job and return its output table."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.time import timestamp_literal
from kerbline.jobs import live
from kerbline.jobs.camera import CameraJob, run_camera_job
from kerbline.jobs.congestion import start_congestion
from kerbline.operators.congestion import CONGESTION_COLUMNS
from kerbline.operators.quality import summarize_routes
from kerbline.operators.registry import with_registered_segment
from kerbline.sources import layouts
from kerbline.sources.feeds import (
    CAMERA_VERSIONS,
    CHECK_RESULTS,
    DETECTIONS,
    FRAMES,
    WEATHER,
    Feed,
)
from kerbline.sources.scratch import materialize, new_scratch_path
from kerbline.sources.streams import read_file_stream, replay_table
from kerbline.streaming.runtime import finish

_INJECTED_FAILURE_MESSAGE = "the feed was broken on purpose, for a recovery drill"


def camera_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job on tracker frames and return congestion per segment and minute."""
    root = new_scratch_path(spark, "camera-job")
    mart = run_camera_job(spark, FRAMES.path(data_dir), root, recorded=True)
    return mart.read().select(*CONGESTION_COLUMNS)


def camera_stream_recovery(
    spark: SparkSession,
    data_dir: str,
    fails_at: datetime = datetime(2026, 3, 4, 17, 59, 30),
) -> DataFrame:
    """Return snapshots of the camera job's mart after an injected failure and after a restart."""
    root = new_scratch_path(spark, "camera-job")
    replay_dir = new_scratch_path(spark, "replay")
    frames = replay_table(
        spark, FRAMES, FRAMES.path(data_dir), replay_dir, close=False, cut_at=fails_at
    )

    def run_and_read_mart(feed: DataFrame, stage: str) -> DataFrame:
        job = CameraJob(spark, root)
        try:
            finish(job.start(feed))
        except StreamingQueryException as exc:
            if _INJECTED_FAILURE_MESSAGE not in str(exc):
                raise
        output_columns = "segment_id", "ts", "intensity", "avg_speed"
        return job.mart.read().select(F.lit(stage).alias("stage"), *output_columns)

    assert_before_cutoff = F.assert_true(
        F.col("ingested_at") < timestamp_literal(fails_at), _INJECTED_FAILURE_MESSAGE
    ).isNull()
    failure_snapshot = materialize(
        run_and_read_mart(frames.filter(assert_before_cutoff), "failed"), "failed-mart"
    )
    return failure_snapshot.union(run_and_read_mart(frames, "final"))


def congestion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion per minute from valid detections, using segments from the registry."""
    root = new_scratch_path(spark, "congestion")
    detections = _replay_feed(spark, DETECTIONS, data_dir)
    enriched = with_registered_segment(
        detections, CAMERA_VERSIONS.load(spark, data_dir)
    )
    finish(start_congestion(enriched, root))
    return layouts.LIVE_CONGESTION.at(spark, root).read().select(*CONGESTION_COLUMNS)


def quality_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of streamed detections that failed a quality check."""
    root = new_scratch_path(spark, "quality-log")
    finish(live.start_quality_log(_replay_feed(spark, DETECTIONS, data_dir), root))
    return layouts.QUALITY_LOG.at(spark, root).read().drop("log_id", "is_final")


def duplicate_flag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streamed detections, flagging duplicates of one ingested in the preceding hour."""
    root = new_scratch_path(spark, "duplicate-flags")
    finish(live.start_duplicate_flags(_replay_feed(spark, DETECTIONS, data_dir), root))
    flagged = layouts.FLAGGED_DETECTIONS.at(spark, root).read()
    return flagged.select("detection_id", "camera_id", "is_duplicate", "previous_id")


def late_event_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the events routed as late, future, untimed or on time for each camera."""
    root = new_scratch_path(spark, "routing")
    # Routing is stateless, so the feed does not need to be sorted first.
    finish(
        live.start_routing(
            read_file_stream(spark, DETECTIONS, DETECTIONS.path(data_dir)), root
        )
    )
    return summarize_routes(layouts.ROUTED_DETECTIONS.at(spark, root).read())


def fail_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the check failure rate over a one-hour window that slides every five minutes."""
    root = new_scratch_path(spark, "fail-rates")
    finish(live.start_fail_rates(_replay_feed(spark, CHECK_RESULTS, data_dir), root))
    return layouts.FAIL_RATES.at(spark, root).read()


def vehicle_passages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed per-frame detections into one record per vehicle passage."""
    root = new_scratch_path(spark, "passages")
    finish(live.start_passages(_replay_feed(spark, DETECTIONS, data_dir), root))
    return layouts.VEHICLE_PASSAGES.at(spark, root).read()


def proximity_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each vehicle that passes a camera less than two seconds behind another."""
    root = new_scratch_path(spark, "proximity-alerts")
    finish(live.start_proximity_alerts(_replay_feed(spark, DETECTIONS, data_dir), root))
    return layouts.PROXIMITY_ALERTS.at(spark, root).read()


def segment_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live status table with the latest minute of traffic for each segment."""
    root = new_scratch_path(spark, "segment-status")
    finish(live.start_segment_status(_replay_feed(spark, DETECTIONS, data_dir), root))
    return layouts.SEGMENT_STATUS.at(spark, root).read().select(*CONGESTION_COLUMNS)


def weather_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed station readings to on-time detections from cameras without a weather sensor."""
    root = new_scratch_path(spark, "weather-join")
    detections = _replay_feed(spark, DETECTIONS, data_dir)
    readings = _replay_feed(spark, WEATHER, data_dir)
    cameras = CAMERA_VERSIONS.load(spark, data_dir)
    finish(live.start_weather_join(detections, readings, cameras, root))
    return layouts.DETECTION_WEATHER.at(spark, root).read()


def _replay_feed(spark: SparkSession, feed: Feed, data_dir: str) -> DataFrame:
    return replay_table(
        spark, feed, feed.path(data_dir), new_scratch_path(spark, "replay")
    )
