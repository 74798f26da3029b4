"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import signal
from datetime import timedelta
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.errors import StreamingQueryException

from kerbline.functions.rules import QualityRules
from kerbline.functions.time import HOUR, OPEN_END
from kerbline.jobs import live
from kerbline.jobs.camera import CameraJob, backfill_camera_job, run_camera_job
from kerbline.jobs.congestion import start_congestion
from kerbline.jobs.messages import run_message_ingest, read_stored_messages
from kerbline.operators.congestion import (
    CONGESTION_COLUMNS,
    compute_validated_congestion,
)
from kerbline.operators.quality import summarize_routes
from kerbline.plans import ingest_sql, live_sql
from kerbline.plans.shared_sql import PASSING_DETECTIONS, congestion_by_minute_sql
from kerbline.sources import layouts
from kerbline.sources.feeds import (
    CAMERA_VERSIONS,
    CHECK_RESULTS,
    DETECTIONS,
    FRAMES,
    MESSAGES,
    WEATHER,
    Feed,
)
from kerbline.sources.streams import close_feed, read_file_stream, replay_table
from kerbline.sources.tables import Table
from kerbline.streaming.repeats import BoxDedupState
from kerbline.streaming.runtime import (
    LateRowsDroppedError,
    accept_data_loss,
    get_checkpoint_path,
    finish,
)
from kerbline.streaming.weather import STATION_SALTS, station_salt
from tests.awkward import make_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    detection,
    make_df,
    write_landing_file,
    collect_sorted_rows,
    run_sql,
)


def split_into_batches(feed: Feed, *split_fractions: float) -> list[list[dict]]:
    """Sort a feed's edge-case rows by arrival and split at the given fractions of the row count."""
    rows = sorted(
        make_edge_case_rows(feed),
        key=lambda row: [(row[key] is None, row[key]) for key in feed.arrival],
    )
    boundaries = [
        0,
        *(int(fraction * len(rows)) for fraction in split_fractions),
        len(rows),
    ]
    return [rows[start:end] for start, end in zip(boundaries, boundaries[1:])]


def delete_last_commit(table: Table) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(get_checkpoint_path(table), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    """Use two state partitions: enough to expose mispartitioned keys and much faster to restart."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


SINGLE_FEED_STREAMS = [
    (
        start_congestion,
        DETECTIONS,
        layouts.LIVE_CONGESTION,
        congestion_by_minute_sql(PASSING_DETECTIONS),
    ),
    (live.start_quality_log, DETECTIONS, layouts.QUALITY_LOG, live_sql.FAILURE_LOG),
    (
        live.start_duplicate_flags,
        DETECTIONS,
        layouts.FLAGGED_DETECTIONS,
        live_sql.DUPLICATE_FLAGS,
    ),
    (
        live.start_segment_status,
        DETECTIONS,
        layouts.SEGMENT_STATUS,
        live_sql.SEGMENT_STATUS,
    ),
    (
        live.start_passages,
        DETECTIONS,
        layouts.VEHICLE_PASSAGES,
        live_sql.VEHICLE_PASSAGES,
    ),
    (
        live.start_proximity_alerts,
        DETECTIONS,
        layouts.PROXIMITY_ALERTS,
        live_sql.PROXIMITY_ALERTS,
    ),
    (
        live.start_routing,
        DETECTIONS,
        layouts.ROUTED_DETECTIONS,
        "SELECT * FROM camera_detections",
    ),
    (live.start_fail_rates, CHECK_RESULTS, layouts.FAIL_RATES, live_sql.FAIL_RATES),
]


@pytest.mark.parametrize(
    ("start", "feed", "layout", "sql"),
    SINGLE_FEED_STREAMS,
    ids=[layout.name for _, _, layout, _ in SINGLE_FEED_STREAMS],
)
def test_output_is_unaffected_by_batching_restarts_and_batch_replay(
    spark, root, tmp_path, awkward, start, feed, layout, sql
):
    inbox = tmp_path / "inbox"
    table = layout.at(spark, root)
    first_batch, second_batch, third_batch = split_into_batches(feed, 0.39, 0.73)
    write_landing_file(inbox, feed, first_batch)
    write_landing_file(inbox, feed, second_batch)
    finish(start(read_file_stream(spark, feed, str(inbox), files_per_batch=1), root))
    delete_last_commit(table)
    write_landing_file(inbox, feed, third_batch)
    close_feed(spark, feed, str(inbox))
    finish(start(read_file_stream(spark, feed, str(inbox), files_per_batch=1), root))
    columns, expected = run_sql(sql, awkward)
    assert_same_rows(collect_sorted_rows(table.read(), *columns), expected)


def test_dedup_state_links_duplicates_across_batches_and_evicts_expired_rows(
    spark, tmp_path
):
    dedup_state = BoxDedupState(str(tmp_path))
    batches = [
        [detection(1, lag=0), detection(9, lag=0)],
        [detection(2, lag=3600, object_id=1)],
        [],
        [detection(3, lag=7200, object_id=1)],
        [detection(4, lag=10800.5, object_id=1)],
    ]
    previous_ids = {}
    for batch_id, rows in enumerate([*batches, [detection(5, lag=10801)]]):
        linked_df = dedup_state.link(make_df(spark, DETECTIONS, rows), batch_id, HOUR)
        previous_ids.update(
            collect_sorted_rows(linked_df, "detection_id", "previous_id")
        )
    assert previous_ids == {1: None, 9: None, 2: 1, 3: 2, 4: None, 5: None}
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/recent_boxes_1"), "detection_id"
    ) == [(4,), (5,)]


@pytest.mark.parametrize(
    ("start", "layout", "columns", "expected"),
    [
        (
            live.start_duplicate_flags,
            layouts.FLAGGED_DETECTIONS,
            ("detection_id", "previous_id"),
            [(3, None), (5, 3), (7, 5)],
        ),
        (live.start_quality_log, layouts.QUALITY_LOG, ("detection_id",), [(5,), (7,)]),
        (
            live.start_segment_status,
            layouts.SEGMENT_STATUS,
            ("avg_speed", "intensity"),
            [(30, 1)],
        ),
    ],
    ids=["flags", "log", "board"],
)
def test_duplicates_with_same_arrival_time_resolve_regardless_of_batch_order(
    spark, root, tmp_path, start, layout, columns, expected
):
    inbox = tmp_path / "inbox"
    for detection_ids in ([7, 5], [3]):
        for detection_id in detection_ids:
            write_landing_file(
                inbox,
                DETECTIONS,
                [detection(detection_id, object_id=1, speed=10.0 * detection_id)],
            )
        finish(
            start(
                read_file_stream(spark, DETECTIONS, str(inbox), files_per_batch=1), root
            )
        )
    assert collect_sorted_rows(layout.at(spark, root).read(), *columns) == expected


def shot_at(number: int, seconds: float, speed: float = 30.0) -> dict:
    """Build an on-time frame with one car, using `number` as both frame ID and track ID."""
    box = {"class_id": 0, "track_id": number, "speed": speed}
    frame_metadata = {
        "frame_id": number,
        "camera_id": 1,
        "segment_id": 2,
        "frame_no": 0,
    }
    return frame_metadata | {
        "ts": at(seconds),
        "ingested_at": at(seconds + 1),
        "boxes": [box],
    }


def run_routing(spark, inbox: str, root: str) -> None:
    finish(live.start_routing(read_file_stream(spark, DETECTIONS, inbox), root))


def message(number: int, seconds: float) -> dict:
    return {
        "message_id": number,
        "ingested_at": at(seconds),
        "payload": '{"camera_id":1}',
    }


@pytest.mark.parametrize(
    ("run", "feed", "row", "layout"),
    [
        (run_camera_job, FRAMES, shot_at, layouts.RAW_DETECTIONS),
        (run_routing, DETECTIONS, detection, layouts.ROUTED_DETECTIONS),
        (run_message_ingest, MESSAGES, message, layouts.DETECTION_EVENTS),
    ],
    ids=["bronze", "routing", "messages"],
)
def test_month_old_file_is_ingested(spark, root, tmp_path, run, feed, row, layout):
    for row_id, days_old in ((1, 0), (2, 30)):
        write_landing_file(tmp_path / "inbox", feed, [row(row_id, row_id)], days_old)
        run(spark, str(tmp_path / "inbox"), root)
    assert layout.at(spark, root).read().count() == 2


def test_future_dated_event_closes_no_window_but_still_suppresses_its_duplicate(
    spark, root, tmp_path
):
    inbox = tmp_path / "inbox"

    def ingest_and_read_mart(*rows):
        write_landing_file(inbox, DETECTIONS, rows)
        finish(start_congestion(read_file_stream(spark, DETECTIONS, str(inbox)), root))
        return collect_sorted_rows(
            layouts.LIVE_CONGESTION.at(spark, root).read(), "ts", "intensity"
        )

    assert ingest_and_read_mart(detection(1, 10), detection(2, 3600, lag=-3580)) == []
    on_time_duplicate = detection(4, 3600, object_id=2)
    later_detections = [detection(5, 3601), detection(6, 9000)]
    assert ingest_and_read_mart(
        detection(3, 5, lag=60), on_time_duplicate, *later_detections
    ) == [
        (at(0), 2),
        (at(3600), 1),
    ]


def test_streaming_congestion_matches_batch_with_custom_quality_rules(
    spark, root, tmp_path, awkward
):
    rules = QualityRules(max_lag=timedelta(seconds=45), max_speed=60)
    stream_df = replay_table(
        spark, DETECTIONS, DETECTIONS.path(awkward), str(tmp_path / "replay")
    )
    finish(start_congestion(stream_df, root, rules=rules))
    expected_df = compute_validated_congestion(DETECTIONS.load(spark, awkward), rules)
    actual_df = layouts.LIVE_CONGESTION.at(spark, root).read()
    assert_same_rows(
        collect_sorted_rows(actual_df, *expected_df.columns),
        collect_sorted_rows(expected_df),
    )


def test_dropped_late_rows_raise_until_data_loss_is_accepted(spark, root, tmp_path):
    inbox = tmp_path / "inbox"
    for log_id, seconds in enumerate([9000, 9001, 0]):
        write_landing_file(
            inbox, CHECK_RESULTS, [{"log_id": log_id, "logged_at": at(seconds)}]
        )
    for _ in range(2):
        with pytest.raises(LateRowsDroppedError):
            finish(
                live.start_fail_rates(
                    read_file_stream(spark, CHECK_RESULTS, str(inbox), 1), root
                )
            )
    accept_data_loss(layouts.FAIL_RATES.at(spark, root))
    finish(
        live.start_fail_rates(
            read_file_stream(spark, CHECK_RESULTS, str(inbox), 1), root
        )
    )


def test_query_with_trigger_interval_keeps_running(spark, root, tmp_path):
    inbox = tmp_path / "inbox"
    write_landing_file(inbox, DETECTIONS, [detection(1)])
    query = live.start_routing(
        read_file_stream(spark, DETECTIONS, str(inbox)), root, timedelta(seconds=0.2)
    )
    try:
        query.processAllAvailable()
        write_landing_file(inbox, DETECTIONS, [detection(2, lag=90.5)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        summarize_routes(layouts.ROUTED_DETECTIONS.at(spark, root).read())
    ) == [
        (1, "late", 1, 90.5, 90.5),
        (1, "on_time", 1, 1.0, 1.0),
    ]


@pytest.mark.parametrize("ahead", [DETECTIONS, WEATHER], ids=lambda feed: feed.name)
def test_weather_join_waits_for_lagging_feed(spark, root, tmp_path, awkward, ahead):
    behind = WEATHER if ahead is DETECTIONS else DETECTIONS

    def process_available_files():
        landing_dirs = [str(tmp_path / feed.name) for feed in (DETECTIONS, WEATHER)]
        live.run_weather_join(*landing_dirs, CAMERA_VERSIONS.load(spark, awkward), root)

    first_batch, second_batch = split_into_batches(behind, 0.6)
    write_landing_file(tmp_path / ahead.name, ahead, make_edge_case_rows(ahead))
    close_feed(spark, ahead, str(tmp_path / ahead.name))
    write_landing_file(tmp_path / behind.name, behind, first_batch)
    process_available_files()
    write_landing_file(tmp_path / behind.name, behind, second_batch)
    close_feed(spark, behind, str(tmp_path / behind.name))
    process_available_files()
    actual_df = layouts.DETECTION_WEATHER.at(spark, root).read()
    assert_matches_sql(actual_df, live_sql.IMPUTED_WEATHER, awkward)


def test_weather_join_salting_distributes_skewed_and_null_station_keys(spark):
    df = spark.range(4000).selectExpr(
        "id AS detection_id", "nullif(id % 2, 0) AS station_id"
    )
    salt_counts_df = df.groupBy("station_id", station_salt(STATION_SALTS)).count()
    assert max(collect_sorted_rows(salt_counts_df, "count")) < (
        1.3 * 2000 / STATION_SALTS,
    )


def run_weather_join(
    spark, root: str, landing_dir: Path, detections: list[dict], readings: list[dict]
):
    """Run the weather join to completion and return the query.

    Camera 1 maps to station 7, camera 2 to a station with no readings, and camera 3 to no station.
    """
    validity_range = {"valid_from": at(0), "valid_to": OPEN_END}
    station_by_camera = {1: 7, 2: 8, 3: None}
    versions = [
        {"version_id": n, "camera_id": n, "station_id": station_by_camera[n]}
        for n in station_by_camera
    ]
    streams = []
    for feed, rows in ((DETECTIONS, detections), (WEATHER, readings)):
        write_landing_file(landing_dir / feed.name, feed, rows)
        close_feed(spark, feed, str(landing_dir / feed.name))
        streams.append(read_file_stream(spark, feed, str(landing_dir / feed.name)))
    cameras_df = make_df(
        spark, CAMERA_VERSIONS, [version | validity_range for version in versions]
    )
    query = live.start_weather_join(*streams, cameras_df, root)
    finish(query)
    return query


def test_weather_join_shuffles_summaries_only_for_keys_with_detections(
    spark, root, tmp_path
):
    readings = [
        {"station_id": 7, "ts": at(3600 * hour), "temp_c": 1.0} for hour in range(48)
    ]
    hot_key_detections = [detection(detection_id, 4000) for detection_id in range(200)]
    query = run_weather_join(
        spark, root, tmp_path, [*hot_key_detections, detection(200, 9000)], readings
    )
    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    while node.nodeName() != "StreamingSymmetricHashJoin":
        node = node.children().head()
    assert (
        node.right().metrics().apply("shuffleRecordsWritten").value()
        == STATION_SALTS + 1
    )
    actual_df = layouts.DETECTION_WEATHER.at(spark, root).read()
    assert collect_sorted_rows(actual_df.groupBy("reading_ts").count()) == [
        (at(3600), 200),
        (at(7200), 1),
    ]


def test_weather_join_keeps_duplicate_and_unmatched_detections(spark, root, tmp_path):
    readings = [
        {"station_id": 7, "ts": at(0), "temp_c": -999.0, "weather_condition": "rain"},
        {"station_id": 7, "ts": at(0), "temp_c": 2.0},
        {"station_id": 7, "ts": None, "temp_c": 9.0},
        {"station_id": None, "ts": at(0), "temp_c": 9.0},
    ]
    other_camera_rows = [
        detection(n, camera_id=camera_id)
        for n, camera_id in enumerate([2, 3, 4, None], 4)
    ]
    in_range_rows = [detection(1), detection(1), detection(2, 10800)]
    null_ts_row = detection(8, None)
    run_weather_join(
        spark,
        root,
        tmp_path,
        [*in_range_rows, detection(3, 10801), *other_camera_rows, null_ts_row],
        readings,
    )
    actual_df = layouts.DETECTION_WEATHER.at(spark, root).read()
    assert collect_sorted_rows(
        actual_df, "detection_id", "station_id", "weather_temp", "weather_condition"
    ) == [
        (1, 7, 2.0, "rain"),
        (1, 7, 2.0, "rain"),
        (2, 7, 2.0, "rain"),
        (3, 7, None, None),
        (4, 8, None, None),
        *((detection_id, None, None, None) for detection_id in (5, 6, 7)),
    ]


def test_state_store_disk_preallocation_is_disabled(spark, root, tmp_path):
    write_landing_file(
        tmp_path / "inbox", CHECK_RESULTS, [{"log_id": 1, "logged_at": at(0)}]
    )
    query = live.start_fail_rates(
        read_file_stream(spark, CHECK_RESULTS, str(tmp_path / "inbox")), root
    )
    finish(query)
    query_conf = query._jsq.streamingQuery().lastExecution().sparkSession().conf()
    assert (
        query_conf.get("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "")
        == "false"
    )


def test_camera_job_validates_only_rows_written_to_bronze(
    spark, root, tmp_path, monkeypatch
):
    def run_and_count_rows(failing_table: str | None) -> list[int]:
        job = CameraJob(spark, root)
        frames_df = read_file_stream(spark, FRAMES, str(tmp_path / "inbox"))
        if failing_table:
            monkeypatch.setattr(getattr(job, failing_table), "append", lambda df: 1 / 0)
            with pytest.raises(StreamingQueryException):
                finish(job.start(frames_df))
        else:
            finish(job.start(frames_df))
        return [table.read().count() for table in (job.bronze, job.log, job.mart)]

    write_landing_file(
        tmp_path / "inbox",
        FRAMES,
        [shot_at(1, 0), shot_at(2, 1, speed=-1.0), shot_at(3, 900)],
    )
    assert run_and_count_rows(failing_table="bronze") == [0, 0, 0]
    assert run_and_count_rows(failing_table="log") == [3, 0, 2]
    assert run_and_count_rows(failing_table=None) == [3, 1, 2]


def test_camera_job_collects_box_and_window_stats_once_each(
    spark, root, tmp_path, monkeypatch
):
    df_class, collect_calls = type(spark.range(0)), []
    original_collect = df_class.collect

    def spy_on_collect(df):
        collect_calls.append(df.columns)
        return original_collect(df)

    write_landing_file(
        tmp_path / "inbox",
        FRAMES,
        [shot_at(1, 0), shot_at(2, 900), shot_at(3, 900, speed=-1.0)],
    )
    monkeypatch.setattr(df_class, "collect", spy_on_collect)
    mart = run_camera_job(spark, str(tmp_path / "inbox"), root)
    assert len(collect_calls) == 2
    assert collect_sorted_rows(mart.read(), "ts", "is_final") == [
        (at(0), True),
        (at(900), False),
    ]


def test_provisional_rows_around_midnight_survive_empty_and_invalid_batches_until_finalized(
    spark, root, tmp_path
):
    def ingest_and_read_outputs(*batches: list[dict]) -> tuple[list, list]:
        for frames in batches:
            write_landing_file(tmp_path / "inbox", FRAMES, frames)
        mart_df = run_camera_job(
            spark, str(tmp_path / "inbox"), root, files_per_batch=1
        ).read()
        log_df = layouts.QUALITY_LOG.at(spark, root).read()
        return collect_sorted_rows(
            mart_df, "ts", "intensity", "is_final"
        ), collect_sorted_rows(log_df, "logged_at", "is_final")

    midnight = 16 * 3600
    duplicate_frames = [shot_at(2, midnight)] * 2
    null_key_frames = [
        shot_at(3, 0) | {"segment_id": None},
        shot_at(4, 0) | {"ts": None},
    ]
    invalid_frames = [*null_key_frames, shot_at(5, 0) | {"boxes": None}]
    assert ingest_and_read_outputs(
        [shot_at(1, midnight - 30), *duplicate_frames], [], invalid_frames
    ) == (
        [(at(midnight - 60), 1, False), (at(midnight), 1, False)],
        [(at(midnight + 1), False)],
    )
    assert ingest_and_read_outputs([shot_at(6, 3 * midnight)]) == (
        [
            (at(midnight - 60), 1, True),
            (at(midnight), 1, True),
            (at(3 * midnight), 1, False),
        ],
        [(at(midnight + 1), True)],
    )


def test_out_of_order_frame_updates_its_closed_window(spark, root, tmp_path):
    write_landing_file(tmp_path / "inbox", FRAMES, [shot_at(1, 0), shot_at(2, 900)])
    write_landing_file(tmp_path / "inbox", FRAMES, [shot_at(3, 5, speed=10.0)])
    mart_df = run_camera_job(
        spark, str(tmp_path / "inbox"), root, files_per_batch=1
    ).read()
    assert collect_sorted_rows(mart_df, "ts", "avg_speed", "is_final") == [
        (at(0), 20, True),
        (at(900), 30, False),
    ]
    assert mart_df.filter("update_time IS NULL").isEmpty()


def test_camera_job_writes_open_windows_and_updates_them_later(
    spark, root, tmp_path, awkward
):
    inbox = tmp_path / "inbox"
    for frames in split_into_batches(FRAMES, 0.4):
        write_landing_file(inbox, FRAMES, frames)
        mart_df = run_camera_job(spark, str(inbox), root).read()
        assert mart_df.count() == mart_df.select("segment_id", "ts").distinct().count()
    assert_matches_sql(
        mart_df.select(*CONGESTION_COLUMNS), live_sql.CONGESTION_FROM_FRAMES, awkward
    )
    bronze_df = layouts.RAW_DETECTIONS.at(spark, root).read()
    boxes_df = bronze_df.drop("source_file", "source_row", "detection_id", "filed_at")
    assert_matches_sql(boxes_df, ingest_sql.FLATTENED_FRAMES, awkward)


def test_camera_job_counts_a_frame_once_and_logs_its_duplicates(spark, root, tmp_path):
    inbox = tmp_path / "inbox"
    boxes = [
        {"class_id": 0, "track_id": 5, "speed": 30.0},
        {"class_id": 8, "confidence": 0.1},
    ]
    frame = {
        "frame_id": 1,
        "camera_id": 1,
        "segment_id": 2,
        "frame_no": 0,
        "boxes": boxes,
    }
    frame |= {"ts": at(0), "ingested_at": at(1)}
    later_frame = frame | {
        "frame_id": 2,
        "ts": at(9),
        "ingested_at": at(10),
        "boxes": boxes[:1],
    }
    no_vehicle_frame = frame | {
        "frame_id": 3,
        "ts": at(900),
        "ingested_at": at(901),
        "boxes": boxes[1:],
    }

    write_landing_file(inbox, FRAMES, [frame, frame])
    mart = run_camera_job(spark, str(inbox), root)
    assert collect_sorted_rows(mart.read(), "ts", "intensity", "is_final") == [
        (at(0), 1, False)
    ]
    write_landing_file(inbox, FRAMES, [frame, later_frame, no_vehicle_frame])
    run_camera_job(spark, str(inbox), root)
    assert collect_sorted_rows(mart.read(), "ts", "intensity", "is_final") == [
        (at(0), 2, True)
    ]
    assert collect_sorted_rows(
        layouts.QUALITY_LOG.at(spark, root).read().groupBy("details").count()
    ) == [
        ("duplicate_detection: 5", 2),
        ("invalid_vehicle_type: dog; low_confidence: 0.10", 4),
    ]


def test_camera_job_flushes_open_windows_on_sigint(spark, root, tmp_path):
    box = {"class_id": 0, "track_id": 5, "speed": 30.0}
    frame = {
        "frame_id": 1,
        "camera_id": 1,
        "segment_id": 2,
        "frame_no": 0,
        "boxes": [box],
    }
    write_landing_file(
        tmp_path / "inbox", FRAMES, [frame | {"ts": at(0), "ingested_at": at(1)}]
    )
    job_ended = Event()

    def interrupt_when_caught_up():
        while not spark.streams.active:
            if job_ended.wait(0.2):
                return
        for query in spark.streams.active:
            query.processAllAvailable()
        os.kill(os.getpid(), signal.SIGINT)

    Thread(target=interrupt_when_caught_up).start()
    try:
        mart = run_camera_job(
            spark, str(tmp_path / "inbox"), root, every=timedelta(seconds=0.5)
        )
    finally:
        job_ended.set()
    assert collect_sorted_rows(mart.read(), "ts", "intensity", "is_final") == [
        (at(0), 1, False)
    ]
    assert not spark.streams.active


def test_late_frames_are_backfilled_into_closed_windows_only(spark, root, tmp_path):
    def make_frame(number, seconds, lag, speed, class_id=0):
        box = {"class_id": class_id, "track_id": number, "speed": speed}
        frame_metadata = {
            "frame_id": number,
            "camera_id": 1,
            "segment_id": 2,
            "frame_no": 0,
        }
        return frame_metadata | {
            "ts": at(seconds),
            "ingested_at": at(seconds + lag),
            "boxes": [box],
        }

    closed_window_frames = [
        make_frame(1, 0, 1, 30.0),
        make_frame(2, 5, 500, 10.0),
        make_frame(3, 6, 500, 1.0, class_id=8),
    ]
    write_landing_file(
        tmp_path / "inbox",
        FRAMES,
        [
            *closed_window_frames,
            make_frame(4, 900, 1, 50.0),
            make_frame(5, 901, 61, 70.0),
        ],
    )
    mart = run_camera_job(spark, str(tmp_path / "inbox"), root)
    assert collect_sorted_rows(
        backfill_camera_job(spark, root, at(30)), "ts", "old_intensity"
    ) == [(at(0), 1)]
    assert collect_sorted_rows(mart.read(), "ts", "avg_speed", "is_final") == [
        (at(0), 20.0, True),
        (at(900), 50.0, False),
    ]


def test_message_ingest_deduplicates_and_quarantines_malformed_payloads(
    spark, root, tmp_path, awkward
):
    inbox = tmp_path / "inbox"
    unordered_messages = make_edge_case_rows(MESSAGES)
    write_landing_file(inbox, MESSAGES, unordered_messages[:200])
    run_message_ingest(spark, str(inbox), root)
    delete_last_commit(layouts.DETECTION_EVENTS.at(spark, root))
    write_landing_file(inbox, MESSAGES, [])
    write_landing_file(inbox, MESSAGES, unordered_messages[150:])
    run_message_ingest(spark, str(inbox), root, files_per_batch=1)
    assert_matches_sql(
        read_stored_messages(spark, root), ingest_sql.STORED_MESSAGES, awkward
    )
    malformed_sql = f"""
        SELECT DISTINCT m.* FROM detection_messages m
        JOIN ({ingest_sql.STORED_MESSAGES}) USING (message_id) WHERE destination = 'quarantine'"""
    quarantine_df = layouts.MALFORMED_MESSAGES.at(spark, root).read()
    assert_matches_sql(quarantine_df, malformed_sql, awkward)
