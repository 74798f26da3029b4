"""Test that each CLI command runs from its arguments alone and populates its output table."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from kerbline import cli
from kerbline.sources import layouts
from kerbline.sources.feeds import CHECK_RESULTS, FORECAST_REQUESTS
from tests.support import (
    at,
    data_dir,
    list_data_files,
    write_landing_file,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, root, monkeypatch):
    """Return a CLI runner that expands ROOT to the warehouse and @name to a sample table path."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def expand_arg(arg: str) -> str:
        is_table = arg.startswith("@")
        table_path = f"{data_dir('sf0.001')}/{arg[1:]}.parquet"
        return table_path if is_table else arg.replace("ROOT", root)

    return lambda line: cli.main([expand_arg(arg) for arg in line.split()])


OUTPUT_TABLE_BY_COMMAND = {
    "message-ingest @detection_messages ROOT": "bronze/detection_events",
    "hourly-etl @staged_detections ROOT --weather @camera_versions @weather_readings": (
        "mart/hourly_traffic"
    ),
    "vault @camera_detections @camera_versions @segment_versions ROOT": "vault/hub_camera",
    "history @camera_versions @segment_versions ROOT": "silver/road_segments",
    "weather-ingest @weather_readings ROOT": "silver/weather",
    "weather-join @camera_detections @weather_readings @camera_versions ROOT": (
        "silver/detection_weather"
    ),
    "csv-load @traffic_csv_lines ROOT --line-table": "silver/traffic_data",
    "series-upsert @traffic_facts ROOT": "silver/traffic_facts",
    "safety-marts @camera_detections ROOT": "gold/mart_dangerous_proximity",
}


@pytest.mark.parametrize(
    "line", OUTPUT_TABLE_BY_COMMAND, ids=lambda line: line.split()[0]
)
def test_command_populates_output_table(spark, run, root, line):
    run(line)
    assert spark.read.parquet(f"{root}/{OUTPUT_TABLE_BY_COMMAND[line]}").count() > 0


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("hourly-etl @staged_detections ROOT", "mart"),
        ("warehouse @camera_detections @camera_versions ROOT", "gold"),
    ],
)
def test_rerun_without_new_input_does_not_rewrite_marts(run, root, line, table):
    run(line)
    initial_files = list_data_files(f"{root}/{table}")
    run(line)
    assert list_data_files(f"{root}/{table}") == initial_files != set()


def test_camera_stream_feeds_quality_metrics_backfill_and_warehouse(
    spark, run, root, capsys
):
    run("camera-stream @tracker_frames ROOT --recorded --log-passes")
    run(
        "quality-metrics ROOT/monitoring/data_quality_log ROOT --as-of 2026-03-04T18:00"
    )
    metrics = json.loads(Path(capsys.readouterr().out.strip()).read_text())
    raw_df = layouts.RAW_DETECTIONS.at(spark, root).read()
    recent_df = raw_df.filter("ingested_at > timestamp_ntz'2026-03-04 17:00'")
    assert metrics["total_checks_last_hour"] == recent_df.count()
    assert 0 < metrics["quality_fail_rate"] < 1

    def get_total_intensity() -> int:
        return (
            layouts.LIVE_CONGESTION.at(spark, root)
            .read()
            .groupBy()
            .sum("intensity")
            .first()[0]
        )

    intensity_before = get_total_intensity()
    run("backfill ROOT 2026-01-01")
    assert get_total_intensity() > intensity_before

    for _ in range(2):
        run("warehouse ROOT/bronze/raw_detections @camera_versions ROOT")
    silver_df = layouts.SILVER_DETECTIONS.at(spark, root).read()
    assert (
        silver_df.count()
        == silver_df.select("detection_id").distinct().count()
        > raw_df.count() / 2
    )


def test_silver_retention_uses_load_time_after_restatement(spark, run, root):
    silver_table = layouts.SILVER_DETECTIONS.at(spark, root)
    run("silver @camera_detections @camera_versions ROOT --as-of 2026-03-05")
    loaded_count = silver_table.read().count()
    run("restate @camera_versions ROOT")
    run("retention ROOT --as-of 2026-03-14T23:59 --days 10")
    assert silver_table.read().count() == loaded_count > 0
    run("retention ROOT --as-of 2026-03-15 --days 10")
    assert silver_table.read().count() == 0


def test_retrained_model_is_used_for_batch_and_stream_scoring(spark, run, root):
    run("retrain @traffic_facts ROOT spring 2026-03-02 --trees 5")
    run("forecast-mart @traffic_facts ROOT")
    mart_df = layouts.FORECAST_MART.at(spark, root).read()
    assert set(collect_sorted_rows(mart_df, "model_version")) == {("spring",)}
    run("score-stream @traffic_facts ROOT")
    assert layouts.FORECAST_SCORES.at(spark, root).read().filter("scored").count() > 0


def test_csv_export_and_load_round_trip(spark, run, root, capsys):
    run("series-export @traffic_facts ROOT/export")
    run("csv-load ROOT/export ROOT")
    loaded_count = layouts.CSV_SERIES.at(spark, root).read().count()
    assert (
        f"exported={loaded_count}, loaded={loaded_count}, rejected=0"
        in capsys.readouterr().out
    )


def test_close_feed_flushes_open_windows(spark, run, root, tmp_path):
    rates_table = layouts.FAIL_RATES.at(spark, root)
    write_landing_file(
        tmp_path / "inbox", CHECK_RESULTS, [{"log_id": 1, "logged_at": at(0)}]
    )
    run(f"stream fail-rates {tmp_path}/inbox ROOT")
    assert rates_table.read().count() == 0
    run(f"close-feed quality_log {tmp_path}/inbox")
    run(f"stream fail-rates {tmp_path}/inbox ROOT")
    assert collect_sorted_rows(rates_table.read(), "as_of") == [
        (at(300 * i),) for i in range(12)
    ]


def test_quality_metrics_command_matches_saved_query(spark, run, root, capsys):
    run("quality-metrics @quality_log ROOT --as-of 2026-03-04T18:00")
    metrics = json.loads(Path(capsys.readouterr().out.strip()).read_text())
    run(f"query quality_metrics_job {data_dir('sf0.001')} --save ROOT/saved")
    assert spark.read.parquet(f"{root}/saved").first().asDict() == metrics


def test_create_tables_registers_all_tables(spark, run):
    run("create-tables ROOT")
    assert all(
        spark.catalog.tableExists(layout.name) for layout in layouts.WAREHOUSE_LAYOUTS
    )


def test_rejects_timezone_aware_timestamp(run):
    with pytest.raises(SystemExit):
        run("retention ROOT --as-of 2026-03-04T18:00+02:00")
