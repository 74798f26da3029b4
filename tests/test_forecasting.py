"""Evaluate models on held-out rows and check supporting logic against plain Python."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from kerbline.forecasting.day_profiles import cluster_profiles, build_day_profiles
from kerbline.plans import forecast_sql
from kerbline.sources.feeds import FACTS, FORECAST_REQUESTS
from kerbline.sources.streams import read_file_stream
from kerbline.streaming.runtime import finish
from tests.support import NAN, at, data_dir, make_df, collect_sorted_rows, run_sql

WEATHER = ["clear", "cloudy", "rain", "fog"]

COMPLETE_ROWS_SQL = f"""
    SELECT segment_id, ts, t.* FROM ({forecast_sql.TRAINING_FRAME}) t
    JOIN traffic_facts USING (fact_id) ORDER BY ts, fact_id"""


def table(sql: str, dataset_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, dataset_dir)
    return pd.DataFrame(rows, columns=columns)


def slot(number: int, **other) -> dict:
    """Build a synthetic 30-minute fact row: 70 km/h, minus 25 in hour 8 and minus 10 in rain."""
    ts = at(1800 * number)
    weather = WEATHER[number // 5 % 4]
    return {
        "fact_id": number,
        "segment_id": 1,
        "ts": ts,
        "avg_speed": 70.0 - 25 * (ts.hour == 8) - 10 * (weather == "rain"),
        "weather_type": weather,
        "temperature": 5.0,
        "precipitation": 0.0,
        "intensity_30min": 100,
        "cars": 80,
        "trucks": 15,
        "busses": 5,
        **other,
    }


@pytest.fixture(scope="module")
def supplied() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def complete(supplied) -> pd.DataFrame:
    return table(COMPLETE_ROWS_SQL, supplied)


@pytest.fixture(scope="module")
def planted(spark):
    """Return 20 days of synthetic facts. The last complete row is at 07:00 in fog."""
    return make_df(spark, FACTS, [*map(slot, range(959)), slot(959, temperature=NAN)])


@pytest.mark.parametrize(
    ("speeds", "clusters"),
    [([], []), ([50.0, 50.0], [0, 0]), ([80.0, 20.0, 80.0, 50.0], [2, 0, 2, 1])],
)
def test_cluster_count_is_capped_at_distinct_profile_count(spark, speeds, clusters):
    midnight_slot = 32
    rows = [
        slot(midnight_slot + 48 * day + half_hour, avg_speed=speed)
        for day, speed in enumerate(speeds)
        for half_hour in range(48)
    ]
    result_df = cluster_profiles(
        build_day_profiles(make_df(spark, FACTS, [slot(0), *rows]))
    )
    assert [
        row[1:] for row in collect_sorted_rows(result_df, "day", "cluster", "distance")
    ] == [(cluster, 0.0) for cluster in clusters]
