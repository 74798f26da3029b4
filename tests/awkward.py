"""Small synthetic test feeds sampled from pools of edge-case values.

The pools are tiny, which forces key collisions, timestamp ties and exact boundary values.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from kerbline.sources import feeds
from tests.support import INF, NAN, write_feed

# Timestamps near month ends and query cutoffs, one week apart, and in a daylight-saving gap.
_BASE_TIMES = [
    datetime(2026, 1, 31, 23, 59),
    datetime(2026, 2, 8, 23, 59),
    datetime(2026, 2, 11, 11, 59),
    datetime(2026, 2, 15, 23, 59),
    datetime(2026, 2, 25, 17, 49),
    datetime(2026, 3, 4, 16, 59),
    datetime(2026, 3, 4, 17, 49),
    datetime(2026, 3, 4, 17, 59),
    datetime(2026, 3, 8, 2, 29),
]
_OFFSET_SECONDS = [
    0,
    0.5,
    1.999999,
    2,
    4,
    58.5,
    59.999999,
    60,
    60.000001,
    61,
    120,
    120.5,
    181,
    300,
]
_ON_TIME_LAGS = [0, 1, 1, 1, 2.25, 30, 60, 60, -5, -5]
_LAGS = [*_ON_TIME_LAGS, 60.000001, 60.05, -5.000001, -30.25, -7200, 3601, 8e5]
_SPEEDS = [
    0.0,
    0.0,
    5.0,
    10.0,
    19.75,
    20.0,
    40.0,
    60.0,
    180.0,
    180.25,
    -0.25,
    NAN,
    INF,
    -INF,
    None,
]
_CONFIDENCES = [0.9, 0.9, 0.9, 0.9, 0.3, 0.3, 0.285, 0.125, 0.0, NAN, None]
_TYPES = (
    ["car"] * 4
    + ["truck"] * 8
    + ["bus", "person", " Truck ", "bus\t", "cаr", "dog", "", None]
)
_WEATHER = [
    "clear",
    "clear",
    "cloudy",
    "rain",
    "fog",
    "snow",
    " Rain ",
    "МОРОСЬ",
    "",
    None,
]
_TEMPERATURES = [-3.5, 0.0, 4.0, 11.5, -999.0, NAN, INF, None]


def write_edge_case_feeds(data_dir: Path, seed: int = 7) -> None:
    """Write every edge-case feed to `data_dir`."""
    for feed, generate_rows in _ROW_GENERATORS.items():
        write_feed(data_dir, feed, generate_rows(Random(seed)))


def make_edge_case_rows(feed: feeds.Feed, seed: int = 7) -> list[dict]:
    """Return the rows that `write_edge_case_feeds` writes for one feed."""
    return _ROW_GENERATORS[feed](Random(seed))


def _random_timestamp(draw: Random) -> datetime:
    return draw.choice(_BASE_TIMES) + timedelta(seconds=draw.choice(_OFFSET_SECONDS))


def _random_time_fields(draw: Random) -> dict:
    ts = _random_timestamp(draw)
    return {
        "ts": draw.choice(
            [ts] * 25 + [None, datetime(2000, 1, 1), datetime(9999, 12, 1)]
        ),
        "ingested_at": ts + timedelta(seconds=draw.choice(_LAGS)),
    }


def _shuffled_ids(draw: Random, count: int) -> list[int]:
    # Use IDs above 2 ** 53 to expose precision loss from any cast to float.
    return draw.sample(range(2**60, 2**60 + count), count)


def _make_detections(draw: Random) -> list[dict]:
    return [
        {
            "detection_id": detection_id,
            "camera_id": draw.choice([1, 1, 1, 2, 3, 12]),
            "segment_id": draw.choice([1, 1, 1, 2, 2, 3, None]),
            "object_id": draw.choice([1, 1, 2, 2, 3, 4, 5, 0, None]),
            **_random_time_fields(draw),
            "vehicle_type": draw.choice(_TYPES),
            "speed": draw.choice(_SPEEDS),
            "confidence": draw.choice(_CONFIDENCES),
            "direction": draw.choice(["north", "north", "north", "North", None]),
            "frame_path": draw.choice(["frame_1_1.jpg", None]),
            "weather_temp": draw.choice([None] * 12 + _TEMPERATURES),
            "weather_condition": draw.choice([None] * 20 + _WEATHER),
        }
        for detection_id in _shuffled_ids(draw, 1500)
    ]


def _make_frames(draw: Random) -> list[dict]:
    def make_box() -> dict | None:
        box = {
            "class_id": draw.choice([0, 0, 0, 1, 1, 5, 6, 9, 10, -1, None]),
            "confidence": draw.choice(_CONFIDENCES),
            "track_id": draw.choice([1, 2, 3, 0, None]),
            "speed": draw.choice(_SPEEDS),
        }
        return draw.choice([box] * 20 + [None])

    frames = [
        {
            "frame_id": frame_id,
            "camera_id": draw.choice([1, 1, 2]),
            "segment_id": draw.choice([1, 1, 2, None]),
            "frame_no": draw.choice([0, 1, 7]),
            **_random_time_fields(draw),
            "boxes": draw.choice(
                [[make_box() for _ in range(draw.randrange(6))]] * 9 + [None]
            ),
        }
        for frame_id in _shuffled_ids(draw, 400)
    ]
    return frames + frames[:60] + frames[:10]


_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    "[]",
    "{}",
    '[{"camera_id": 1, "confidence": 0.5}]',
]


def _make_payload(draw: Random, choices: dict[str, list]) -> str | None:
    fields = {
        key: draw.choice(values)
        for key, values in choices.items()
        if draw.random() < 0.9
    }
    text = json.dumps(
        fields, indent=draw.choice([None, 1]), ensure_ascii=draw.random() < 0.5
    )
    truncated = [text[:-1], text[: len(text) // 2]]
    malformed = truncated + [text + suffix for suffix in (" x", text, ",{}", "]")]
    return draw.choice(
        [text] * 40 + malformed + [text.replace('"', "'")] + _EDGE_CASE_PAYLOADS
    )


def _make_messages(draw: Random) -> list[dict]:
    choices = {
        "camera_id": [1, 2, 3, 4, -5, 2**63 - 1, 2**63, 1.0, "7", None, True],
        "Camera_id": [9],
        "object_id": [1, 0, -(2**63), 2.5, "3", None, [1]],
        "timestamp": [
            "2026-02-03T08:15:02.500",
            "2026-02-03T08:15:02",
            "2026-03-08T02:30:00.123456",
            "2026-02-03T08:15:02.1234567",
            "2026-02-30T08:15:02",
            "2026-02-03T24:00:00",
            "2026-02-03 08:15:02",
            "2026-02-03T08:15:02Z",
            "2026-02-03T08:15:02\n",
            1769440391534,
        ],
        "vehicle_type": ["car", " Truck\t", "фургон", 'a "b"\\', "", 5, {"a": 1}],
        "speed": [50, -3.25, 1e30, 10**30, "50", "NaN", True, None],
        "confidence": [0.9, 1, 1e-7, "high"],
        "unit": [{"speed": "km/h", "camera_id": 3}],
    }
    messages = [
        {
            "message_id": message_id,
            "ingested_at": _random_timestamp(draw),
            "payload": _make_payload(draw, choices),
        }
        for message_id in _shuffled_ids(draw, 400)
    ]
    return messages + messages[:50]


def _make_staged_detections(draw: Random) -> list[dict]:
    choices = {
        "confidence": [0.9, 1, "0.9", None],
        "Confidence": [0.1],
        "bbox": [
            [1, 2, 30, 40],
            [5, 5, 5, 5],
            [9, 2, 3, 4],
            [0, 0, 2**31 - 1, 2**31 - 1],
            [0, 0, 2**31, 1],
            [-1, 2, 3, 4],
            [1, 2, 3.0, 4],
            [1, 2, None, 4],
            [1, 2, "3", 4],
            [1, 2, 3],
            [1, 2, 3, 4, 5],
            "[1, 2, 3, 4]",
        ],
        "trace": ["", "", "", "сбой 🚧 " * 6000],
    }
    speeds = ["0", "50", "50.1", "50.05", "33.33", "180", "180.01", "-0.01", None]
    return [
        {
            "detection_id": detection_id,
            "camera_id": draw.choice(
                ["CAM_01"] * 5 + ["CAM_1", "CAM_02", "cam_02", "CAM_3\n", None]
            ),
            "vehicle_type": draw.choice(
                ["car", "car", "bus", "Car", " car ", "", None]
            ),
            "speed_kmh": (speed := draw.choice(speeds)) and Decimal(speed),
            "detected_at": draw.choice(
                [*_BASE_TIMES[:3], _BASE_TIMES[-1], _random_timestamp(draw), None]
            ),
            "raw_payload": _make_payload(draw, choices),
            "ingested_at": draw.choice(
                [*_BASE_TIMES[:2], datetime(2026, 2, 9), datetime(2026, 2, 23)]
            ),
        }
        for detection_id in _shuffled_ids(draw, 500)
    ]


def _make_readings(draw: Random) -> list[dict]:
    readings = [
        {
            "station_id": draw.choice([1, 1, 2]),
            "ts": _random_timestamp(draw)
            - timedelta(hours=draw.choice([0, 3, 3, 3, 4])),
            "temp_c": draw.choice(_TEMPERATURES),
            "weather_condition": draw.choice(_WEATHER),
        }
        for _ in range(70)
    ]
    conflicting = [
        {**row, "temp_c": 2.0, "weather_condition": "fog"} for row in readings[:25]
    ]
    return readings + readings[:5] + conflicting


def _make_versions(
    draw: Random, key_column: str, key_values: list[int], attributes: dict[str, list]
) -> list[dict]:
    def make_version(version_id: int) -> dict:
        valid_from = draw.choice([_random_timestamp(draw)] * 4 + [datetime(2025, 6, 1)])
        return {
            "version_id": version_id,
            key_column: draw.choice(key_values),
            **{name: draw.choice(values) for name, values in attributes.items()},
            "valid_from": valid_from,
            "valid_to": draw.choice(
                [
                    datetime(2100, 1, 1),
                    valid_from,
                    _random_timestamp(draw),
                    _random_timestamp(draw),
                ]
            ),
            "inserted_at": draw.choice([*_BASE_TIMES, datetime(2026, 2, 16)]),
        }

    return [make_version(version_id) for version_id in range(120)]


def _make_cameras(draw: Random) -> list[dict]:
    attributes = {
        "location_name": ["Bridge"] * 8 + ["bridge ", None],
        "road_segment_id": [1] * 6 + [2, 2, 900, None],
        "station_id": [1] * 6 + [2, 2, 3, None],
        "calibration_date": [date(2025, 1, 1)] * 9 + [None],
        "camera_status": ["active"] * 8 + ["Active", None],
    }
    return _make_versions(draw, "camera_id", [1] * 12 + [2, 2, 3, 4, 5], attributes)


def _make_segments(draw: Random) -> list[dict]:
    attributes = {
        "length_km": [1.5, 1.5, NAN, NAN, None],
        "lanes": [2] * 6 + [None],
        "speed_limit": [60] * 5 + [20, 0, None],
    }
    return _make_versions(draw, "segment_id", [1] * 8 + [2, 4], attributes)


def _make_facts(draw: Random) -> list[dict]:
    def make_fact(fact_id: int) -> dict:
        minutes = 30 * draw.randrange(400) + draw.choice([0] * 20 + [7])
        return {
            "fact_id": fact_id,
            "segment_id": draw.choice([1] * 12 + list(range(2, 16))),
            "ts": datetime(2026, 2, 28) + timedelta(minutes=minutes),
            "avg_speed": draw.choice(
                [*_SPEEDS, draw.uniform(0, 30), draw.uniform(19, 21)]
            ),
            "weather_type": draw.choice(_WEATHER),
            "temperature": draw.choice(_TEMPERATURES),
            "precipitation": draw.choice([0.1, 0.1, 0.1, NAN]),
            "intensity_30min": draw.choice([0, 100, 2**31 - 1, None]),
            "cars": draw.randrange(100),
            "trucks": draw.choice([0, 3, 9, None]),
            "busses": draw.randrange(3),
            "created_at": draw.choice(
                [datetime(2026, 2, 28), datetime(2026, 3, 1), None]
            ),
        }

    return [make_fact(fact_id) for fact_id in _shuffled_ids(draw, 1300)]


def _make_csv_lines(draw: Random) -> list[dict]:
    def make_line() -> str | None:
        ts = f"{draw.choice(_BASE_TIMES) + timedelta(minutes=draw.randrange(12)):%Y-%m-%d %H:%M:%S}"
        fields = [
            draw.choice(
                [ts] * 12 + [f'"{ts}"', "", ts[:10], "2026-02-30 08:00:00", "timestamp"]
            ),
            draw.choice(["2026-02-03"] * 20 + ["", "2026-2-3", "2026-02-30"]),
            draw.choice(["08:30:00", "", "noon"]),
            draw.choice(
                ["50.5", "7", "-1e1", '"3.5"', "NaN", "Infinity", "", '""'] * 3
                + ["5d", "5,5"]
            ),
            draw.choice(
                [
                    "clear",
                    '"rain, heavy"',
                    '"say ""ice"""',
                    " fog ",
                    '""',
                    "a\\",
                    "#",
                    "морось",
                ]
            ),
            draw.choice(["10"] * 20 + ["", "-3", "1.5", "NaN", "2147483648"]),
            *("4.5", "0.0", "100", "80", "15"),
            draw.choice(["5"] * 12 + ["", "5,", "fault"]),
        ]
        text = ",".join(fields[: draw.choice([12] * 15 + [11, 1])])
        non_record_lines = ["", "\r", "," * 30000, None]
        return draw.choice([text] * 12 + [text + "\r", "﻿" + text] + non_record_lines)

    return [
        {
            "line_id": line_id,
            "segment_id": draw.choice([1, 2]),
            "line_text": make_line(),
        }
        for line_id in range(500)
    ]


def _make_check_results(draw: Random) -> list[dict]:
    details = [
        "a: 1; b: 2",
        "a: 1; a: 2",
        "a;b",
        "; ; c",
        ": 5",
        "A",
        "b:\nx: y; ",
        "",
        None,
    ]
    return [
        {
            "log_id": log_id,
            "logged_at": draw.choice([_random_timestamp(draw)] * 15 + [None]),
            "passed": draw.choice([True, False, None]),
            "details": draw.choice(details),
        }
        for log_id in _shuffled_ids(draw, 300)
    ]


def _make_requests(draw: Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "segment_id": draw.choice([1, 1, 2, 900, None]),
            "horizon_min": draw.choice([1, 30, 30, 1440, 0, 1441, -(2**31), None]),
            "temperature": draw.choice([20.0, NAN, INF, None]),
            "intensity_30min": draw.choice([900, None]),
            "weather_type": draw.choice([None, None, None, "rain", " fog", ""]),
        }
        for request_id in range(200)
    ]


_ROW_GENERATORS = {
    feeds.DETECTIONS: _make_detections,
    feeds.FRAMES: _make_frames,
    feeds.MESSAGES: _make_messages,
    feeds.STAGED: _make_staged_detections,
    feeds.WEATHER: _make_readings,
    feeds.CAMERA_VERSIONS: _make_cameras,
    feeds.SEGMENT_VERSIONS: _make_segments,
    feeds.FACTS: _make_facts,
    feeds.CSV_LINES: _make_csv_lines,
    feeds.CHECK_RESULTS: _make_check_results,
    feeds.FORECAST_REQUESTS: _make_requests,
}
