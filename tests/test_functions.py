from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kerbline.functions import json, time, traffic
from kerbline.functions.values import finite, plain_decimal
from tests.support import INF, NAN, make_df


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, data_type: str, values: list) -> list:
        rows = [
            {"position": position, "value": value}
            for position, value in enumerate(values)
        ]
        result_df = make_df(spark, f"position int, value {data_type}", rows).select(
            "position", column_fn(F.col("value"))
        )
        return [result for _, result in sorted(result_df.collect())]

    return apply_to_values


def test_congestion_level_lower_bounds_are_inclusive(evaluate):
    speeds = [60, 59.99, 40, 20, 10, 9.99, NAN, None]
    assert evaluate(traffic.congestion_level, "double", speeds) == [
        0,
        1,
        1,
        2,
        3,
        4,
        None,
        None,
    ]


def test_traffic_status_includes_colour_and_advice(evaluate):
    assert evaluate(traffic.traffic_status, "double", [60, 40, 20, 19.99, NAN]) == [
        ("free", "green", "go"),
        ("moderate", "orange", "small delays"),
        ("dense", "orange", "leave early"),
        ("jam", "red", "postpone"),
        None,
    ]


def test_encode_weather_requires_exact_match(evaluate):
    names = ["clear", "cloudy", "rain", "fog", "Fog", "snow", None]
    assert evaluate(traffic.encode_weather, "string", names) == [
        0,
        1,
        2,
        3,
        None,
        None,
        None,
    ]


def test_default_weather_is_clear_during_daytime(evaluate):
    times = [
        datetime(2026, 2, 2, *hour_minute)
        for hour_minute in [(5, 59), (6, 0), (18, 59), (19, 0)]
    ]
    defaults = evaluate(traffic.default_weather, "timestamp_ntz", [*times, None])
    assert defaults == ["cloudy", "clear", "clear", "cloudy", "cloudy"]


def test_normalised_type_only_lowercases_and_trims_spaces(evaluate):
    types = [" TRUCK ", "truc\N{KELVIN SIGN}", "bus\t", "truck\xa0", "dog", None]
    assert (
        evaluate(traffic.normalised_type, "string", types) == ["truck"] * 2 + [None] * 4
    )


def test_camera_name_formatting_and_parsing(evaluate):
    names = evaluate(traffic.camera_name, "bigint", [0, 7, 10, 3000, -1])
    assert names == ["CAM_00", "CAM_07", "CAM_10", "CAM_3000", "CAM_-1"]
    malformed = ["cam_07", "CAM_7\n", "CAM_", "CAM_٧", "CAM_" + "9" * 19]
    assert (
        evaluate(traffic.camera_number, "string", ["CAM_007", *malformed])
        == [7] + [None] * 5
    )


def test_floor_time_uses_wall_clock_time(evaluate):
    in_daylight_saving_gap = datetime(2026, 3, 8, 2, 44, 59, 999999)
    times = [in_daylight_saving_gap, datetime(1969, 12, 31, 23, 59, 59), None]
    quarter_hours = evaluate(
        lambda ts: time.floor_time(ts, 15 * time.MINUTE), "timestamp_ntz", times
    )
    assert quarter_hours == [
        datetime(2026, 3, 8, 2, 30),
        datetime(1969, 12, 31, 23, 45),
        None,
    ]
    weeks = evaluate(lambda ts: time.floor_time(ts, time.WEEK), "timestamp_ntz", times)
    assert weeks == [datetime(2026, 3, 2), datetime(1969, 12, 29), None]
    round_tripped = evaluate(
        lambda ts: time.to_wall_clock(time.to_utc_instant(ts)), "timestamp_ntz", times
    )
    assert round_tripped == times


def test_finite_returns_null_for_nan_and_infinity(evaluate):
    assert (
        evaluate(finite, "double", [0.0, 1e308, NAN, INF, -INF])
        == [0.0, 1e308] + [None] * 3
    )


def test_plain_decimal_avoids_scientific_notation(evaluate):
    cases = {
        181.0: "181.0",
        -0.25: "-0.25",
        1e7: "10000000.0",
        12345678.5: "12345678.5",
        1.05e10: "10500000000.0",
        -1.25e-5: "-0.0000125",
        -INF: "-inf",
    }
    assert evaluate(plain_decimal, "double", list(cases)) == list(cases.values())


def test_json_parsing_requires_single_well_formed_object(evaluate):
    # The malformed payloads are synthetic.
    cases = {
        ' {"a": 1}\n': 1,
        '{"a": 1, "a": 2}': 2,
        '{"a": 1, "b": {"a": 5}}': 1,
        '{"a": 1.0}': None,
        '{"a": 1e2}': None,
        '{"a": 01}': None,
        '{"A": 1}': None,
        '{"a": 1, "b": NaN}': None,
        '{"a": 1, "b": "raw\ttab"}': None,
        '{"a": 1,}': None,
        '{"a": 1}, {"a": 2}': None,
        '{"a": 1}]} and more': None,
        '[{"a": 1}]': None,
    }

    def parse_field(payload):
        return json.as_integer(json.parse_object(payload, ["a"])["a"])

    assert evaluate(parse_field, "string", list(cases)) == list(cases.values())
