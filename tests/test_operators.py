"""Test operators against worked examples and plain Python reference implementations."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.functions.rules import QualityRules
from kerbline.functions.time import HOUR
from kerbline.operators import (
    congestion,
    loads,
    marts,
    quality,
    quantiles,
    registry,
    repeats,
    statistics,
    timeline,
)
from kerbline.operators.detections import (
    box_id,
    parse_messages,
    unify_feeds,
    unpack_payloads,
)
from kerbline.operators.ordered import (
    has_hot_key,
    with_lag_and_lead,
    with_running_totals,
)
from kerbline.operators.quantiles import compute_exact_quantiles, value_counts
from kerbline.plans import live_sql, registry_sql
from kerbline.sources.feeds import (
    CAMERA_VERSIONS,
    CHECK_RESULTS,
    DETECTIONS,
    FACTS,
    MESSAGES,
    STAGED,
)
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    at,
    detection,
    make_df,
    collect_sorted_rows,
)


def make_speed_series(spark, speeds, **extra_columns):
    rows = [
        {"fact_id": i, "segment_id": 1, "ts": at(1800 * i), "avg_speed": speed}
        | {name: values[i] for name, values in extra_columns.items()}
        for i, speed in enumerate(speeds)
    ]
    return make_df(spark, FACTS, rows)


def test_check_details_list_every_failed_check(spark):
    rows_by_details = {
        "all_checks_passed": [
            detection(1, lag=60, speed=180.0, confidence=0.3, vehicle_type="person"),
            detection(2, lag=-5, speed=NAN, confidence=None),
            detection(3, seconds=None, object_id=0),
            detection(4, seconds=None, object_id=0),
        ],
        "timestamp_lag: 60.1s": [detection(5, lag=60.05)],
        "timestamp_future: -30.3s; negative_speed: -1.0": [
            detection(6, lag=-30.25, speed=-1.0)
        ],
        "invalid_vehicle_type: dog; low_confidence: 0.13": [
            detection(7, vehicle_type="dog", confidence=0.125)
        ],
        "duplicate_detection: 7; invalid_vehicle_type: ": [
            detection(0, lag=2, object_id=7, vehicle_type=None)
        ],
    }
    df = make_df(
        spark, DETECTIONS, [row for rows in rows_by_details.values() for row in rows]
    )
    checked_df = quality.with_check_results(repeats.flag_duplicates(df))
    assert collect_sorted_rows(checked_df, "detection_id", "details") == sorted(
        (row["detection_id"], details)
        for details, rows in rows_by_details.items()
        for row in rows
    )


def test_quality_rules_are_configurable(spark):
    rules = QualityRules(
        max_lead=timedelta(seconds=60), max_speed=40, vehicle_types=("tram",)
    )
    df = make_df(spark, DETECTIONS, [detection(1, lag=-30, vehicle_type="tram")])
    checked_df = quality.with_check_results(repeats.flag_duplicates(df), rules)
    assert collect_sorted_rows(checked_df, "issues") == [(["excessive_speed"],)]


def test_computes_fail_rate_from_log_including_passed_checks(spark):
    df = make_df(
        spark, DETECTIONS, [detection(1), detection(2), detection(3, speed=200.0)]
    )
    checked_df = quality.with_check_results(repeats.flag_duplicates(df))
    log_df = quality.build_log_entries(checked_df, failures_only=False)
    assert collect_sorted_rows(log_df, "severity") == [(0,), (0,), (2,)]
    assert collect_sorted_rows(quality.compute_recent_fail_rate(log_df, at(3600))) == [
        (3, 1 / 3)
    ]
    assert collect_sorted_rows(quality.compute_recent_fail_rate(log_df, at(3601))) == [
        (0, 0.0)
    ]
    assert collect_sorted_rows(
        quality.compute_recent_fail_rate(make_df(spark, CHECK_RESULTS, []), at(0))
    ) == [(0, 0.0)]


def test_hourly_traffic_rounds_mean_once_and_breaks_type_ties_alphabetically(spark):
    def make_staged_row(detection_id, camera_id, vehicle_type, speed):
        return {
            "detection_id": detection_id,
            "camera_id": camera_id,
            "vehicle_type": vehicle_type,
            "speed_kmh": Decimal(speed),
            "detected_at": at(detection_id / 10),
            "ingested_at": at(3600),
        }

    # The second camera's mean is 50.0499975, which double rounding would turn into 50.1.
    rows = [
        make_staged_row(0, "a", "truck", "50.0"),
        make_staged_row(1, "a", "bus", "50.1"),
    ]
    rows += [
        make_staged_row(n, "b", None, "50.04" if n == 2 else "50.05")
        for n in range(2, 4002)
    ]
    enriched_df = loads.enrich_valid_detections(
        loads.clean_staged_loads(make_df(spark, STAGED, rows))
    )
    mart_df = loads.hourly_traffic(
        loads.aggregate_hourly_totals(enriched_df.withColumn("run_id", F.lit(1)))
    )
    assert collect_sorted_rows(mart_df.drop("hour", "first_run", "last_run")) == [
        ("a", 2, Decimal("50.1"), "bus"),
        ("b", 4000, Decimal("50.0"), None),
    ]


def test_merge_partials_is_weighted_and_idempotent(spark):
    rows = [detection(n) for n in range(3)]
    rows += [detection(3, lag=70, speed=30.0), detection(4, lag=130, speed=None)]
    merged_df = congestion.merge_partials(
        congestion.compute_partial_aggregates(make_df(spark, DETECTIONS, rows))
    )
    measures = ("intensity", "speed_count", "avg_speed", "congestion_level")
    assert collect_sorted_rows(merged_df, "partial_rows", *measures) == [
        (3, 5, 4, 45.0, 1)
    ]
    assert collect_sorted_rows(congestion.merge_partials(merged_df), *measures) == [
        (5, 4, 45.0, 1)
    ]


@pytest.mark.parametrize("longest", [5, 100, 2000])
@pytest.mark.parametrize("stretch", [timeline.VERSIONS_PER_STRETCH, 24])
def test_as_of_join_matches_brute_force_search(spark, monkeypatch, longest, stretch):
    monkeypatch.setattr(timeline, "VERSIONS_PER_STRETCH", stretch)
    rng = Random(longest)
    versions = [
        {
            "version_id": version_id,
            "camera_id": rng.choice([1] * 30 + [2, 2, 2, 3]),
            "valid_from": at(start := rng.randrange(1000)),
            "valid_to": at(start + rng.randrange(-1, longest)),
        }
        for version_id in range(600)
    ]
    facts = [detection(n, n // 4 - 10, camera_id=n % 4 + 1) for n in range(4400)]
    facts.append(detection(-1, seconds=None))

    def find_effective_version_id(fact):
        candidates = [
            (version["valid_from"], version["version_id"])
            for version in versions
            if version["camera_id"] == fact["camera_id"]
            and fact["ts"]
            and version["valid_from"] <= fact["ts"] < version["valid_to"]
        ]
        return max(candidates)[1] if candidates else None

    joined_df = timeline.join_version_as_of(
        make_df(spark, DETECTIONS, facts),
        make_df(spark, CAMERA_VERSIONS, versions),
        "camera_id",
        {"found": "version_id"},
    )
    expected = [
        (fact["detection_id"], find_effective_version_id(fact)) for fact in facts
    ]
    assert_same_rows(collect_sorted_rows(joined_df, "detection_id", "found"), expected)


def test_backdated_version_does_not_skew_interval_buckets(spark, monkeypatch):
    lookup_dfs = []
    original_look_up = timeline.look_up
    monkeypatch.setattr(
        timeline,
        "look_up",
        lambda *args: lookup_dfs.append(args[1]) or original_look_up(*args),
    )
    versions = [
        {
            "version_id": n,
            "camera_id": 1,
            "valid_from": at(start),
            "valid_to": at(start + 1),
        }
        for n, start in enumerate([-1e9, *range(3000)])
    ]
    facts_df = make_df(spark, DETECTIONS, [detection(1, 7)])
    versions_df = make_df(spark, CAMERA_VERSIONS, versions)
    joined_df = timeline.join_version_as_of(
        facts_df, versions_df, "camera_id", {"found": "version_id"}
    )
    assert collect_sorted_rows(joined_df, "found") == [(8,)]
    _, intervals_df = lookup_dfs
    bucket_sizes = collect_sorted_rows(
        intervals_df.groupBy("piece_cell").count(), "count"
    )
    assert max(bucket_sizes) == (timeline.INTERVALS_PER_BUCKET,)


def test_latest_validated_minutes_skips_minutes_with_only_invalid_or_duplicate_rows(
    spark,
):
    valid_rows = [detection(n, 60 * n) for n in range(1, 6)]
    invalid_rows = [detection(n, 60 * n, speed=-1.0) for n in range(6, 30)]
    duplicate_rows = [
        detection(100 + n, 60 * n, lag=2, object_id=n) for n in range(6, 30)
    ]
    detections_df = make_df(
        spark, DETECTIONS, valid_rows + invalid_rows + duplicate_rows
    )
    latest_df = congestion.get_latest_validated_minutes(detections_df, 2)
    assert collect_sorted_rows(latest_df, "row_rank", "ts") == [
        (1, at(300)),
        (2, at(240)),
    ]


def test_box_ids_are_increasing_and_null_on_overflow(spark):
    box_keys = [(2, 4096), (3, 0), (3, 2**16), (5, 0), (5 + 2**52, 0)]
    rows = [
        {"frame_id": frame_id, "box_index": box_index}
        for frame_id, box_index in box_keys
    ]
    boxes_df = make_df(spark, "frame_id bigint, box_index int", rows).withColumn(
        "id", box_id()
    )
    first, second, index_overflow, third, frame_overflow = (
        row[2] for row in collect_sorted_rows(boxes_df)
    )
    assert first < second < third
    assert index_overflow is frame_overflow is None


# Synthetic payload fragments: an injected array terminator, duplicate keys and a very long number.
JSON_INJECTION_SUFFIX = ',{}],"x":[{}'
DUPLICATE_KEY_JSON = '{"a":1,"a":2}'
LONG_NUMBER = "7" * 1200


def test_parse_messages_isolates_invalid_fields_and_rejects_trailing_text(spark):
    cases = {
        '{"camera_id":1}' + JSON_INJECTION_SUFFIX: (False, None, None, None),
        '{"camera_id":1},{"_seal":""}': (False, None, None, None),
        f'{{"camera_id":1,"speed":{DUPLICATE_KEY_JSON},"confidence":0.5}}': (
            True,
            None,
            0.5,
            None,
        ),
        f'{{"camera_id":1,"speed":{DUPLICATE_KEY_JSON}}} trailing': (
            False,
            None,
            None,
            None,
        ),
        f'{{"n":{LONG_NUMBER},"camera_id":1,"speed":3}}': (True, 3.0, None, None),
        f'{{"camera_id":1,"speed":0.5{"0" * 1200},"vehicle_type":"\\"{LONG_NUMBER}"}}': (
            (True, 0.5, None, f'"{LONG_NUMBER}')
        ),
    }
    rows = [{"message_id": i, "payload": payload} for i, payload in enumerate(cases)]
    parsed_df = parse_messages(make_df(spark, MESSAGES, rows))
    parsed_rows = collect_sorted_rows(
        parsed_df, "message_id", "readable", "speed", "confidence", "vehicle_type"
    )
    assert [row[1:] for row in parsed_rows] == list(cases.values())


def test_unpack_payloads_isolates_invalid_fields_and_rejects_trailing_text(spark):
    cases = {
        '{"confidence":0.5,"bbox":[0,0,2,2]}' + JSON_INJECTION_SUFFIX: (None, False),
        f'{{"bbox":{DUPLICATE_KEY_JSON},"confidence":0.5}}': (0.5, False),
        f'{{"n":{LONG_NUMBER},"confidence":0.5,"bbox":[0,0,2,2]}}': (0.5, True),
    }
    rows = [
        {"detection_id": i, "raw_payload": payload} for i, payload in enumerate(cases)
    ]
    staged_df = make_df(spark, STAGED, rows)
    unpacked_rows = collect_sorted_rows(
        unpack_payloads(staged_df), "detection_id", "confidence", "payload_ok"
    )
    assert [row[1:] for row in unpacked_rows] == list(cases.values())
    unified_df = unify_feeds(make_df(spark, DETECTIONS, []), staged_df)
    assert collect_sorted_rows(unified_df, "detection_id", "confidence") == [
        row[:2] for row in unpacked_rows
    ]


def test_bucketing_preserves_lag_lead_and_running_totals(spark):
    rng = Random(1)
    rows = [
        {"key": rng.choice([1, 1, 2, None]), "n": n}
        for n in rng.sample(range(900), 300)
    ]
    values_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["n"]):
        values_by_key[row["key"]].append(row["n"])
    expected = [
        (n, previous_value, next_value, sum(values[: index + 1]))
        for values in values_by_key.values()
        for index, (n, previous_value, next_value) in enumerate(
            zip(values, [None, *values], [*values[1:], None])
        )
    ]
    buckets = [F.floor(F.col("n") / 10), F.floor(F.col("n") / 100)]
    lag_lead_df = with_lag_and_lead(
        make_df(spark, "key int, n int", rows), ["key"], ["n"], "n", buckets
    )
    totals_df = with_running_totals(
        lag_lead_df, ["key"], ["n"], {"total": F.col("n")}, buckets[1]
    )
    assert_same_rows(
        collect_sorted_rows(totals_df, "n", "previous", "next", "total"), expected
    )


def test_detects_hot_key(spark):
    df = spark.range(30_000).withColumn("hot", F.when(F.col("id") % 3 > 0, F.col("id")))
    assert has_hot_key(df, ["hot"], limit=5_000)
    assert not has_hot_key(df, ["id"], limit=5_000)
    assert not has_hot_key(df.limit(0), ["id"])


def test_hot_key_plans_match_reference_sql(spark, awkward):
    linked_df = repeats.link_duplicates(
        DETECTIONS.load(spark, awkward), HOUR, hot_key_rows=1
    )
    flags_df = linked_df.select(
        "detection_id", "camera_id", "is_duplicate", "previous_id"
    )
    assert_matches_sql(flags_df, live_sql.DUPLICATE_FLAGS, awkward)
    versions_df = CAMERA_VERSIONS.load(spark, awkward)
    history_df = registry.build_scd2_history(
        versions_df, "camera_id", registry.CAMERA_ATTRIBUTES, 1
    )
    assert_matches_sql(history_df, registry_sql.CAMERA_HISTORY, awkward)


@pytest.mark.parametrize("band_values", [quantiles.BAND_VALUES, 20])
def test_exact_quantiles_match_numpy(spark, monkeypatch, band_values):
    monkeypatch.setattr(quantiles, "BAND_VALUES", band_values)
    rng = Random(2)
    groups = {
        "single": [4.0],
        "pair": [-1e9, 1e9],
        "ties": [rng.choice([0.5, 1.5, 1.5, 2.5]) for _ in range(101)],
        "one band": [rng.random() / 4 for _ in range(500)],
        "outlier": [1e300, *(rng.random() for _ in range(300))],
        "spread": [rng.gauss(0, 50) for _ in range(1000)],
    }
    probabilities = {"low": 0.0, "q1": 0.25, "p85": 0.85, "high": 1.0}
    rows = [{"name": name, "x": x} for name, values in groups.items() for x in values]
    counts_df = value_counts(
        make_df(spark, "name string, x double", rows), ["name"], "x"
    )
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            compute_exact_quantiles(counts_df, ["name"], probabilities)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("speeds", "filled"),
    [
        ([0, 2, 50, 99, 100], [(0, 1), (1, 1), (25, 1), (49, 2)]),
        ([5, 5], [(25, 2)]),
        ([0], [(25, 1)]),
    ],
)
def test_histogram_keeps_empty_bins_and_includes_upper_bound(spark, speeds, filled):
    bins = collect_sorted_rows(
        statistics.compute_speed_histogram(make_speed_series(spark, speeds)),
        "bin",
        "slots",
    )
    assert len(bins) == 50
    assert [row for row in bins if row[1]] == filled


def test_boxplot_stats_match_worked_example(spark):
    speeds_df = make_speed_series(
        spark, [10, 20, 30, 40, 50, 200], weather_type=["rain"] * 6
    )
    assert collect_sorted_rows(statistics.compute_speed_boxplot_stats(speeds_df)) == [
        ("rain", 6, 22.5, 35.0, 47.5, 10.0, 50.0, 1)
    ]


def test_correlation_drops_missing_values_pairwise(spark):
    df = make_speed_series(
        spark, [1, 2, 3, 7, None], temperature=[2, None, 5, 6, 1], cars=[3] * 5
    )
    matrix = {
        (a, b): stats
        for a, b, *stats in collect_sorted_rows(statistics.compute_correlations(df))
    }
    assert len(matrix) == 81
    assert matrix["temperature", "avg_speed"] == [3, pytest.approx(0.891042)]
    assert matrix["avg_speed", "avg_speed"] == [4, 1.0]
    assert matrix["cars", "cars"] == [5, None]
    assert matrix["trucks", "hour"] == [0, None]


def test_aggregations_handle_empty_input(spark):
    assert (
        collect_sorted_rows(
            statistics.compute_speed_histogram(make_speed_series(spark, [None, NAN]))
        )
        == []
    )
    assert collect_sorted_rows(
        statistics.summarize_series(make_speed_series(spark, []))
    ) == [(0,) + (None,) * 8]
    totals_df = marts.compute_traffic_rollup(make_df(spark, DETECTIONS, []))
    assert collect_sorted_rows(totals_df) == [("all", None, None, None, 0, 0, None)]
