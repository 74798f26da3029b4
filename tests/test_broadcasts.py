"""Tests that tables with many rows are not broadcast via the driver, regardless of file size."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.time import DAY, HOUR, OPEN_END, timestamp_literal
from kerbline.jobs import warehouse
from kerbline.operators import keys
from kerbline.operators.loads import with_measured_weather
from kerbline.operators.marts import compute_speed_compliance
from kerbline.operators.registry import find_registry_mismatches
from kerbline.operators.weather import with_latest_reading
from kerbline.sources import feeds
from kerbline.sources.scratch import materialize
from tests.support import START_TIME, make_df, collect_sorted_rows
from tests.test_scale import get_executed_plan

LARGE_ROW_COUNT = 210_000


def get_join_types(join_key: str, plan: str) -> list[str]:
    """Return the physical join operators in `plan` whose first join key is `join_key`."""
    split_lines = [line.partition(f" [{join_key}#") for line in plan.splitlines()]
    return [
        prefix.split()[-1]
        for prefix, match, _ in split_lines
        if match and "Join" in prefix
    ]


def version(**attributes) -> dict:
    return {
        "version_id": 1,
        "valid_from": START_TIME,
        "valid_to": OPEN_END,
        **attributes,
    }


@pytest.fixture(scope="module")
def readings(spark) -> DataFrame:
    """Return one weather reading for each of `LARGE_ROW_COUNT` stations."""
    weather_cols = [F.lit(4.0).alias("temp_c"), F.lit("fog").alias("weather_condition")]
    df = (
        spark.range(LARGE_ROW_COUNT)
        .toDF("station_id")
        .select("*", timestamp_literal(START_TIME).alias("ts"), *weather_cols)
    )
    return materialize(df, "readings")


def test_large_readings_table_is_not_broadcast(readings):
    detections = readings.select(
        "station_id", timestamp_literal(START_TIME + HOUR).alias("ts")
    )
    result = with_latest_reading(detections, readings)
    assert get_join_types("station_id", get_executed_plan(result)) == ["SortMergeJoin"]
    assert result.filter("temp_c = 4").count() == LARGE_ROW_COUNT


def test_enrichment_does_not_broadcast_large_readings_table(spark, readings):
    defaults = {
        "camera_id": "CAM_07",
        "temperature_c": 15.0,
        "weather_condition": "clear",
    }
    enriched = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in defaults.items()}
    )
    cameras = make_df(
        spark, feeds.CAMERA_VERSIONS, [version(camera_id=7, station_id=3)]
    )
    enriched = enriched.withColumn("detected_at", timestamp_literal(START_TIME))
    result = with_measured_weather(enriched, cameras, readings)
    assert get_join_types("station_id", get_executed_plan(result)) == ["SortMergeJoin"]
    assert collect_sorted_rows(result, "temperature_c", "weather_condition") == [
        (4.0, "fog")
    ]


def test_enrichment_plan_size_is_independent_of_camera_count(spark):
    defaults = {
        "camera_id": "CAM_07",
        "temperature_c": 15.0,
        "weather_condition": "clear",
    }
    enriched = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in defaults.items()}
    )
    enriched = enriched.withColumn(
        "detected_at", timestamp_literal(START_TIME + 9 * DAY)
    )
    reading = {
        "station_id": 79,
        "ts": START_TIME + 9 * DAY,
        "temp_c": 4.0,
        "weather_condition": "fog",
    }
    plan_sizes = []
    for num_cameras in (10, 1_900):
        camera_versions = spark.range(10 * num_cameras).select(
            F.col("id").alias("version_id"),
            F.floor(F.col("id") / 10).alias("camera_id"),
            F.col("id").alias("station_id"),
            (timestamp_literal(START_TIME) + F.lit(DAY) * (F.col("id") % 10)).alias(
                "valid_from"
            ),
            timestamp_literal(OPEN_END).alias("valid_to"),
        )
        result = with_measured_weather(
            enriched, camera_versions, make_df(spark, feeds.WEATHER, [reading])
        )
        assert collect_sorted_rows(result, "temperature_c", "weather_condition") == [
            (4.0, "fog")
        ]
        plan_sizes.append(
            result._jdf.queryExecution().analyzed().toString().count("\n")
        )
    assert plan_sizes[0] == plan_sizes[1]


def test_large_lookup_table_is_not_broadcast(spark):
    lookup_df = materialize(spark.range(2 * LARGE_ROW_COUNT).toDF("known"), "lookup")
    result = keys.look_up(spark.range(-1, 2), lookup_df, F.col("id") == F.col("known"))
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(result) == [(-1, None), (0, 0), (1, 1)]


def test_percentiles_for_many_segment_days_are_not_broadcast(spark, monkeypatch):
    monkeypatch.delattr("kerbline.operators.quantiles._narrowed")
    detections = spark.range(LARGE_ROW_COUNT).select(
        (F.col("id") % 100).alias("segment_id"),
        (timestamp_literal(START_TIME) + F.lit(DAY) * F.floor(F.col("id") / 100)).alias(
            "ts"
        ),
        F.lit(70.0).alias("speed"),
    )
    speed_limits = [
        version(version_id=n, segment_id=n, speed_limit=50) for n in range(100)
    ]
    compliance_df = compute_speed_compliance(
        detections, make_df(spark, feeds.SEGMENT_VERSIONS, speed_limits)
    )
    assert (
        "Broadcast" not in compliance_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        compliance_df.filter("speed_p85 = 70 AND over_limit = 1").count()
        == LARGE_ROW_COUNT
    )


def test_restatement_does_not_broadcast_large_versions_table(spark, root, monkeypatch):
    id_cols = [F.col("id").alias(name) for name in ("version_id", "camera_id")]
    validity_cols = [
        timestamp_literal(START_TIME).alias("valid_from"),
        timestamp_literal(OPEN_END).alias("valid_to"),
    ]
    versions = materialize(
        spark.range(LARGE_ROW_COUNT).select(*id_cols, *validity_cols), "versions"
    )
    dwh, plans = warehouse.Warehouse(spark, root), []
    dwh.restated.append(versions.filter("version_id % 2 = 0"))

    def stub_placement_changes(affected, _):
        plans.append(affected._jdf.queryExecution().sparkPlan().toString())
        return affected.limit(0).withColumn("superseded", F.lit(False))

    null_cols = {name: F.lit(None) for name in dwh.silver.read().columns}
    dwh.silver.append(
        spark.range(1).withColumns({**null_cols, "ts": timestamp_literal(START_TIME)})
    )
    monkeypatch.setattr(warehouse, "placement_changes", stub_placement_changes)
    dwh.restate(versions, START_TIME)
    assert (
        get_join_types("camera_id", *plans)
        == get_join_types("version_id", *plans)
        == ["SortMergeJoin"]
    )
    assert dwh.restated.read().count() == LARGE_ROW_COUNT


def test_streaming_join_does_not_broadcast_salted_lookup_table(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(keys, "BROADCAST_ROWS", 10)
    lookup_df = materialize(spark.range(11).toDF("known"), "lookup")
    stream = spark.readStream.format("rate").load()
    keys.look_up(stream, lookup_df, F.col("value") == F.col("known")).explain()
    assert get_join_types("value", capsys.readouterr().out) == ["SortMergeJoin"]


def test_registry_audit_does_not_broadcast_large_camera_table(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 1)
    cameras = feeds.CAMERA_VERSIONS.load(spark, awkward)
    audit = find_registry_mismatches(feeds.DETECTIONS.load(spark, awkward), cameras)
    last_join, *_ = get_join_types(
        "camera_id", audit._jdf.queryExecution().sparkPlan().toString()
    )
    assert last_join == "SortMergeJoin"
