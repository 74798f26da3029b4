from __future__ import annotations

import csv
import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from kerbline.operators.detections import WEATHER_COLUMNS
from kerbline.sources import layouts, scratch
from kerbline.sources.feeds import DETECTIONS, FACTS, STAGED
from kerbline.sources.files import Folder
from kerbline.sources.inbox import claim_rows
from kerbline.sources.streams import (
    END_OF_INPUT,
    SourceChangedError,
    parse_kafka_records,
    replay_table,
)
from tests.support import (
    make_arrow_table,
    at,
    detection,
    list_data_files,
    make_df,
    write_landing_file,
    collect_sorted_rows,
)

CSV_HEADER = (
    "timestamp,date,time,avg_speed,weather_type,weather_code,temperature,precipitation,"
    "intensity_30min,cars,trucks,busses"
)


def record(time_of_day: str, speed: object) -> str:
    return f"2026-02-02 {time_of_day},2026-02-02,{time_of_day},{speed},clear,10,1.5,0.0,90,70,15,5"


def test_parses_kafka_records_into_messages(spark):
    records_df = make_df(
        spark,
        "partition int, offset bigint, timestamp timestamp, value binary",
        [
            {
                "partition": 0,
                "offset": 5,
                "timestamp": at(0).replace(tzinfo=UTC),
                "value": b"{}",
            },
            {
                "partition": 1,
                "offset": 5,
                "timestamp": at(1).replace(tzinfo=UTC),
                "value": None,
            },
        ],
    )
    messages = collect_sorted_rows(parse_kafka_records(records_df))
    assert messages == [(5 * 2**16, at(0), "{}"), (5 * 2**16 + 1, at(1), None)]


@pytest.mark.parametrize("short_file", ["a.parquet", "z.parquet"])
def test_reads_files_with_and_without_weather_columns(spark, tmp_path, short_file):
    arrow_table = make_arrow_table(
        DETECTIONS.columns, [detection(1), detection(2, weather_temp=-2.5)]
    )
    pq.write_table(
        arrow_table.slice(0, 1).drop_columns(WEATHER_COLUMNS), tmp_path / short_file
    )
    pq.write_table(arrow_table.slice(1), tmp_path / "m.parquet")
    combined_df = DETECTIONS.read(spark, f"{tmp_path}/*.parquet")
    assert collect_sorted_rows(combined_df, "detection_id", "weather_temp") == [
        (1, None),
        (2, -2.5),
    ]


def test_runs_claim_each_row_once_and_skip_processed_files(spark, tmp_path, root):
    landing_dir = tmp_path / "inbox"
    ledger = layouts.BRONZE_FILES.create(spark, root)

    def claim_ids(run_id: int, before: datetime | None = None) -> list[int]:
        claimed_df = claim_rows(DETECTIONS, str(landing_dir), ledger, run_id, before)
        return [
            detection_id
            for (detection_id,) in collect_sorted_rows(claimed_df, "detection_id")
        ]

    for detection_ids in ([], [10, 20], [30, 90]):
        write_landing_file(
            landing_dir, DETECTIONS, [detection(n, seconds=n) for n in detection_ids]
        )
    assert claim_ids(1) == [10, 20, 30, 90]
    assert claim_ids(1, before=at(50)) == [10, 20, 30]

    for processed_file in sorted(landing_dir.iterdir())[:2]:
        mtime_ns = processed_file.stat().st_mtime_ns
        processed_file.write_text("spoilt on purpose: opening this file would fail")
        os.utime(processed_file, ns=(mtime_ns, mtime_ns))
    assert claim_ids(2, before=at(50)) == []
    write_landing_file(landing_dir, DETECTIONS, [detection(5, seconds=5)])
    assert claim_ids(3) == [5, 90]
    assert claim_ids(4) == []


@pytest.mark.parametrize("object_store", [False, True])
def test_replay_emits_all_rows_in_order_then_end_of_input_marker(
    spark, tmp_path, awkward, monkeypatch, object_store
):
    if object_store:
        monkeypatch.setattr(Folder, "set_modified", lambda *args: False)
    batches: list[list[tuple[datetime, int]]] = []
    stream_df = replay_table(
        spark,
        DETECTIONS,
        DETECTIONS.path(awkward),
        str(tmp_path),
        rows_per_file=100,
        files_per_batch=4,
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(
            collect_sorted_rows(batch_df, *DETECTIONS.arrival)
        )
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/_checkpoint"
    )
    query.awaitTermination()
    assert sum(batch[0][0] < END_OF_INPUT for batch in batches) == 4
    assert [row for batch in batches for row in batch] == [
        *collect_sorted_rows(DETECTIONS.load(spark, awkward), *DETECTIONS.arrival),
        (END_OF_INPUT, -1),
    ]


def test_replay_raises_when_source_table_has_grown(spark, tmp_path):
    table_dir = tmp_path / "table"
    work_dir = str(tmp_path / "work")
    write_landing_file(table_dir, DETECTIONS, [detection(1)])
    for _ in range(2):
        replay_table(spark, DETECTIONS, str(table_dir), work_dir)
    write_landing_file(table_dir, DETECTIONS, [detection(2)])
    with pytest.raises(SourceChangedError):
        replay_table(spark, DETECTIONS, str(table_dir), work_dir)


@pytest.mark.parametrize("mounted", [True, False])
def test_write_json_overwrites_existing_file(spark, tmp_path, monkeypatch, mounted):
    monkeypatch.setattr(Folder, "is_mounted", lambda folder: mounted)
    folder = Folder(spark, str(tmp_path / "new"))
    for document in ({"version": "one"}, {"version": "два"}):
        folder.write_json("state.json", document)
        assert folder.read_json("state.json") == document
    assert folder.names() == ["state.json"]


def test_materialized_uses_configured_checkpoint_dir_and_cleans_up(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    initial_files = list_data_files(checkpoint_dir)
    with scratch.materialized(spark.range(3), "numbers") as numbers_df:
        assert numbers_df.count() == 3
        assert list_data_files(checkpoint_dir) > initial_files
    assert list_data_files(checkpoint_dir) == initial_files


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.kerbline.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_checkpoint_dir(spark)
