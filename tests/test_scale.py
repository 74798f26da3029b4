"""Test that physical plans have the properties required for large, skewed inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.time import HOUR, SECOND, WEEK, timestamp_literal
from kerbline.jobs.periods import SegmentHours
from kerbline.operators import keys
from kerbline.operators.registry import with_registered_segment
from kerbline.operators.repeats import flag_duplicates
from kerbline.operators.silver import silver_changes
from kerbline.operators.weather import with_latest_reading
from kerbline.plans import live, live_sql, marts, quality, series
from kerbline.sources import tables
from kerbline.sources.feeds import CAMERA_VERSIONS, WEATHER
from kerbline.sources.scratch import materialize
from tests.support import START_TIME, assert_matches_sql, at, make_df

ROW_COUNT = 60_000


def get_executed_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled and a low AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.fixture(scope="module")
def skewed(large) -> DataFrame:
    """Return detections in which a third of the rows share one deduplication key."""
    box_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    ts = timestamp_literal(START_TIME) + F.lit(SECOND) * box_key
    return large.range(ROW_COUNT, numPartitions=8).select(
        F.xxhash64("id").alias("detection_id"),
        (box_key % 1000).alias("camera_id"),
        (box_key % 1000).alias("station_id"),
        (box_key + 1).alias("object_id"),
        ts.alias("ts"),
        ts.alias("ingested_at"),
    )


def assert_skew_split_preserves_rows(joined_df: DataFrame) -> None:
    plan = get_executed_plan(joined_df)
    assert plan.count("SortMergeJoin") == plan.count("SortMergeJoin(skew=true)") > 0
    assert "Broadcast" not in plan
    assert joined_df.count() == ROW_COUNT


def test_flag_duplicates_uses_skew_join_for_hot_key(skewed):
    flagged_df = flag_duplicates(skewed)
    assert_skew_split_preserves_rows(flagged_df)
    assert flagged_df.filter("is_duplicate").count() == ROW_COUNT // 3 - 1


def test_registry_lookup_uses_skew_join_for_hot_camera(large, skewed):
    versions = [
        {
            "version_id": n,
            "camera_id": n % 10,
            "valid_from": at(n),
            "valid_to": at(ROW_COUNT),
        }
        for n in range(400)
    ]
    assert_skew_split_preserves_rows(
        with_registered_segment(skewed, make_df(large, CAMERA_VERSIONS, versions))
    )


def test_weather_lookup_uses_skew_join_for_hot_station_hour(large, skewed):
    readings = [
        {"station_id": n % 10, "ts": at(100 * n), "temp_c": 1.0} for n in range(400)
    ]
    assert_skew_split_preserves_rows(
        with_latest_reading(skewed, make_df(large, WEATHER, readings))
    )


def test_congestion_stream_matches_reference_sql_without_registry_broadcast(
    spark, awkward, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(keys, "BROADCAST_ROWS", -1)
    congestion_df = live.congestion_stream(session, awkward)
    assert_matches_sql(
        congestion_df, live_sql.CONGESTION_ON_REGISTERED_SEGMENTS, awkward
    )


def test_deduplication_prunes_columns_and_drops_duplicates_before_shuffle(
    spark, awkward
):
    plan = get_executed_plan(marts.congestion_episodes(spark, awkward))
    assert "row_number(), 1, Partial" in plan
    assert "PushedFilters: [IsNotNull(" in plan
    assert "frame_path" not in plan
    assert "vehicle_type" not in plan


def test_top_n_limits_are_applied_per_task(spark, awkward):
    assert "row_number(), 500, Partial" in get_executed_plan(
        series.recent_speed(spark, awkward)
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        quality.latest_detections(spark, awkward)
    )


@pytest.fixture(scope="module")
def many_keys(spark) -> DataFrame:
    """Return rows with distinct keys, stored in files well below Spark's broadcast threshold."""
    id_columns = [
        F.col("id").alias(name) for name in ("detection_id", "camera_id", "segment_id")
    ]
    ts = timestamp_literal(START_TIME) + F.lit(HOUR) * (F.col("id") % 3)
    df = spark.range(2 * ROW_COUNT).select(
        *id_columns, F.lit(1).alias("object_id"), ts.alias("ts")
    )
    return materialize(df, "many-keys")


def test_only_small_segment_hour_sets_are_broadcast(many_keys):
    selected_df = SegmentHours.touched_by(many_keys).with_shifts(WEEK).select(many_keys)
    assert "Broadcast" not in get_executed_plan(selected_df)
    assert selected_df.count() == 2 * ROW_COUNT
    small_hour_set = SegmentHours.touched_by(many_keys.filter("segment_id < 10"))
    assert "Broadcast" in get_executed_plan(small_hour_set.select(many_keys))


def test_large_incoming_detection_batch_is_not_broadcast(many_keys):
    changes_df = silver_changes(many_keys.filter("detection_id >= 10"), many_keys)
    assert "Broadcast" not in get_executed_plan(changes_df)
    assert changes_df.count() == 10


def test_large_delete_key_set_is_not_broadcast(spark, root, many_keys, monkeypatch):
    table = tables.TableDefinition("silver.keys", "detection_id bigint").create(
        spark, root
    )
    table.append(many_keys)
    plans = []

    def match_and_record_plan(*args):
        matched_df = keys.matching(*args)
        plans.append(get_executed_plan(matched_df))
        return matched_df

    monkeypatch.setattr(tables, "matching", match_and_record_plan)
    table.exchange(many_keys, many_keys.filter("detection_id < 10"), ["detection_id"])
    assert ["Broadcast" in plan for plan in plans] == [False]
    assert table.read().count() == 10
