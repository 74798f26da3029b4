"""Test that approximate queries stay within error bounds and their exact columns match SQL."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from kerbline.functions.time import DAY, timestamp_literal
from kerbline.operators.marts import estimate_distinct_vehicles
from kerbline.plans import marts, quality
from kerbline.plans.shared_sql import LAG, IS_TRACKED
from tests.support import START_TIME, data_dir, collect_sorted_rows, run_sql


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else data_dir("sf0.1")


def assert_within_rank_error(
    estimates, quantiles, sorted_values, relative_error: float
) -> None:
    assert list(estimates) == sorted(estimates)
    tolerance = relative_error * len(sorted_values) + 1
    for estimate, p in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank, "the estimate is none of the values"
        assert min_rank - tolerance <= p * len(sorted_values) <= max_rank + tolerance


def test_speed_percentiles(spark, folder):
    _, groups = run_sql(
        """SELECT segment_id, hour(ts), list(speed ORDER BY speed) FROM camera_detections
        WHERE segment_id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 180
        GROUP BY ALL ORDER BY ALL""",
        folder,
    )
    result = collect_sorted_rows(marts.speed_percentiles_approx(spark, folder))
    for row, (segment, hour, speeds) in zip(result, groups, strict=True):
        assert row[:3] == (segment, hour, len(speeds))
        assert_within_rank_error(row[3:], [0.15, 0.5, 0.85], speeds, 0.01)


def test_lag_percentiles(spark, folder):
    _, groups = run_sql(
        f"""SELECT camera_id, list_sort(list({LAG})) FROM camera_detections WHERE ts IS NOT NULL
        GROUP BY ALL ORDER BY ALL""",
        folder,
    )
    result = collect_sorted_rows(quality.ingest_lag_percentiles_approx(spark, folder))
    for row, (camera, lags) in zip(result, groups, strict=True):
        assert row[:4] == (camera, len(lags), sum(lag > 60 for lag in lags), lags[-1])
        assert_within_rank_error(row[4:], [0.5, 0.95, 0.99], lags, 0.002)


def test_distinct_vehicles(spark, folder):
    _, groups = run_sql(
        f"""SELECT segment_id, period, date_trunc(period, ts)::DATE, count(*),
            count(DISTINCT (camera_id, object_id))
        FROM (SELECT *, unnest(['day', 'week']) AS period FROM camera_detections)
        WHERE segment_id IS NOT NULL AND ts IS NOT NULL AND {IS_TRACKED} GROUP BY ALL ORDER BY ALL""",
        folder,
    )
    result = collect_sorted_rows(marts.distinct_vehicles_approx(spark, folder))
    for row, (*exact_values, vehicle_count) in zip(result, groups, strict=True):
        assert list(row[:4]) == exact_values
        assert row[4] >= 1
        assert abs(row[4] - vehicle_count) <= max(0.05 * vehicle_count, 2)


@pytest.mark.parametrize("size", [4_600, 40_000, 200_000])
def test_duplicates_do_not_change_high_cardinality_estimate(spark, size):
    df = spark.range(1, size + 1).select(
        F.lit(1).alias("segment_id"),
        F.lit(1).alias("camera_id"),
        F.col("id").alias("object_id"),
        (timestamp_literal(START_TIME) + F.lit(DAY) * (F.col("id") % 2)).alias("ts"),
    )
    baseline = collect_sorted_rows(
        estimate_distinct_vehicles(df), "period", "period_start", "vehicles"
    )
    result_df = estimate_distinct_vehicles(df.union(df).repartition(5))
    assert (
        collect_sorted_rows(result_df, "period", "period_start", "vehicles") == baseline
    )
    assert [row[2] for row in baseline] == pytest.approx(
        [size / 2, size / 2, size], rel=0.05
    )
