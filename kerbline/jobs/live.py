"""Streaming queries over the live feeds, each writing to one table under `root`.

The `start_` functions take streams from `kerbline.sources.streams` and return the running query.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import HOUR
from kerbline.operators.keys import first_per_key
from kerbline.operators.quality import build_log_entries, with_route, with_check_results
from kerbline.operators.repeats import ARRIVAL_ORDER, BOX_KEY
from kerbline.session import cached
from kerbline.sources import layouts
from kerbline.sources.feeds import DETECTIONS, WEATHER
from kerbline.sources.streams import (
    read_file_stream,
    resend_end_marker,
    drop_end_marker,
)
from kerbline.streaming import windows
from kerbline.streaming.batches import write_batch
from kerbline.streaming.minutes import running_minutes
from kerbline.streaming.repeats import BoxDedupState
from kerbline.streaming.runtime import (
    start_append_query,
    get_checkpoint_path,
    finish,
    start_foreach_batch_query,
)
from kerbline.streaming.weather import fill_missing_weather


def start_quality_log(
    detections: DataFrame,
    root: str,
    every: timedelta | None = None,
    rules: QualityRules = DEFAULT_RULES,
    arrival: Sequence[str] = ARRIVAL_ORDER,
    failures_only: bool = True,
) -> StreamingQuery:
    """Validate every detection and log the failures.

    Set `failures_only=False` to log all results, which is required to compute a failure rate.
    """
    log_table = layouts.QUALITY_LOG.create(detections.sparkSession, root)
    dedup_state = BoxDedupState(get_checkpoint_path(log_table), arrival)

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = with_check_results(
            dedup_state.flag(batch_df, batch_id, rules), rules
        )
        with cached(
            build_log_entries(checked_df, failures_only, arrival, ["is_final"])
        ) as log_df:
            write_batch(log_table, log_df, batch_id)

    required_cols = sorted(
        {*BOX_KEY, *arrival, "detection_id", "vehicle_type", "speed", "confidence"}
    )
    return start_foreach_batch_query(
        drop_end_marker(detections).select(required_cols),
        validate_batch,
        log_table,
        every,
    )


def start_duplicate_flags(
    detections: DataFrame,
    root: str,
    every: timedelta | None = None,
    memory: timedelta = HOUR,
) -> StreamingQuery:
    """Write every detection with the ID of its earlier duplicate within the `memory` lookback window."""
    table = layouts.FLAGGED_DETECTIONS.create(detections.sparkSession, root)
    dedup_state = BoxDedupState(get_checkpoint_path(table))

    def flag_duplicates(batch_df: DataFrame, batch_id: int) -> None:
        with cached(dedup_state.link(batch_df, batch_id, memory)) as flagged_df:
            write_batch(table, flagged_df, batch_id)

    boxes_df = drop_end_marker(detections).select(*BOX_KEY, *ARRIVAL_ORDER)
    return start_foreach_batch_query(boxes_df, flag_duplicates, table, every)


def start_routing(
    detections: DataFrame,
    root: str,
    every: timedelta | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Route detections as late, future-dated, missing a timestamp or on time. No rows are dropped."""
    table = layouts.ROUTED_DETECTIONS.create(detections.sparkSession, root)
    return start_append_query(
        with_route(drop_end_marker(detections), rules), table, every
    )


def start_segment_status(
    detections: DataFrame,
    root: str,
    every: timedelta | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain a status table with each segment's latest minute, updated while that minute is open."""
    table = layouts.SEGMENT_STATUS.create(detections.sparkSession, root)
    dedup_state = BoxDedupState(get_checkpoint_path(table))

    def get_latest_per_segment(minutes_df: DataFrame) -> DataFrame:
        return first_per_key(minutes_df, ["segment_id"], [F.desc("ts")])

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = dedup_state.flag(batch_df, batch_id, rules).filter(
            ~F.col("is_duplicate")
        )
        with running_minutes(
            deduped_df, batch_id, get_checkpoint_path(table), get_latest_per_segment
        ) as minutes_df:
            table.revise(table.read(), get_latest_per_segment(minutes_df))

    valid_df = drop_end_marker(detections).filter(
        F.col("segment_id").isNotNull() & rules.speed_in_range() & rules.timely()
    )
    boxes_df = valid_df.select(*BOX_KEY, *ARRIVAL_ORDER, "segment_id", "speed")
    return start_foreach_batch_query(boxes_df, update_status, table, every)


def start_passages(
    detections: DataFrame,
    root: str,
    every: timedelta | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append one row per vehicle once it has left the camera's view."""
    table = layouts.VEHICLE_PASSAGES.create(detections.sparkSession, root)
    return start_append_query(windows.passages(detections, rules), table, every)


def start_proximity_alerts(
    detections: DataFrame,
    root: str,
    every: timedelta | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append an alert for every vehicle that follows another too closely."""
    table = layouts.PROXIMITY_ALERTS.create(detections.sparkSession, root)
    return start_append_query(windows.proximity_alerts(detections, rules), table, every)


def start_fail_rates(
    log: DataFrame, root: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append the failure rate over a one-hour window that slides every five minutes."""
    table = layouts.FAIL_RATES.create(log.sparkSession, root)
    return start_append_query(windows.fail_rates(log), table, every)


def start_weather_join(
    detections: DataFrame,
    readings: DataFrame,
    camera_versions: DataFrame,
    root: str,
    every: timedelta | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append weather station readings for detections from cameras without a weather sensor."""
    table = layouts.DETECTION_WEATHER.create(detections.sparkSession, root)
    return start_append_query(
        fill_missing_weather(detections, readings, camera_versions, rules), table, every
    )


def run_weather_join(
    detections_dir: str,
    readings_dir: str,
    camera_versions: DataFrame,
    root: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run the weather join over two landing directories. Either may have an end-of-stream marker."""
    spark = camera_versions.sparkSession
    streams = []
    for feed, landing_dir in ((DETECTIONS, detections_dir), (WEATHER, readings_dir)):
        resend_end_marker(spark, feed, landing_dir)
        streams.append(read_file_stream(spark, feed, landing_dir, files_per_batch))
    finish(start_weather_join(*streams, camera_versions, root, every))
