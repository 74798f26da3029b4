"""Data quality checks on detections, the quality log, and metrics derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules, arrival_lag
from kerbline.functions.time import HOUR, to_seconds, timestamp_literal
from kerbline.functions.values import null_to_false, plain_decimal
from kerbline.operators.keys import top_rows
from kerbline.operators.repeats import ARRIVAL_ORDER

# Quality log values for the streaming checks: identifiers, details text and severity levels.
JOB_NAME = "streaming_processor"
CHECK_NAME = "comprehensive_quality"
ALL_PASSED = "all_checks_passed"
SEPARATOR = "; "
PASS_SEVERITY = 0
FAILURE_SEVERITY = 2


def _build_checks(rules: QualityRules) -> dict[str, tuple[Column, Column]]:
    """Map each check, in reporting order, to its issue code (null on pass) and offending value."""
    return {
        "time_issue": (
            F.when(rules.stale(), "timestamp_lag").when(
                rules.future(), "timestamp_future"
            ),
            F.concat(arrival_lag().cast("decimal(20,1)").cast("string"), F.lit("s")),
        ),
        "speed_issue": (
            F.when(rules.negative_speed(), "negative_speed").when(
                rules.excessive_speed(), "excessive_speed"
            ),
            plain_decimal("speed"),
        ),
        "duplicate_issue": (
            F.when(F.col("is_duplicate"), "duplicate_detection"),
            F.col("object_id").cast("string"),
        ),
        "type_issue": (
            F.when(rules.invalid_type(), "invalid_vehicle_type"),
            F.coalesce("vehicle_type", F.lit("")),
        ),
        "confidence_issue": (
            F.when(rules.low_confidence(), "low_confidence"),
            F.format_string("%.2f", "confidence"),
        ),
    }


def with_check_results(
    detections: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Run all checks and add `passed`, `issues` and `details`. Requires `is_duplicate`."""
    checks = _build_checks(rules)
    passed = F.coalesce(*checks).isNull()
    # `concat_ws` plus `split` drops nulls like `array_compact`, but supports codegen.
    issues = F.split(F.concat_ws(" ", *checks), " ")
    messages = (
        F.when(F.col(name).isNotNull(), F.concat(name, F.lit(": "), value))
        for name, (_, value) in checks.items()
    )
    return detections.withColumns(
        {name: issue for name, (issue, _) in checks.items()}
    ).select(
        *detections.columns,
        passed.alias("passed"),
        F.when(passed, F.array()).otherwise(issues).alias("issues"),
        F.when(passed, ALL_PASSED)
        .otherwise(F.concat_ws(SEPARATOR, *messages))
        .alias("details"),
    )


def build_log_entries(
    check_results: DataFrame,
    failures_only: bool = True,
    arrival_columns: Sequence[str] = ARRIVAL_ORDER,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build quality log rows from check results. Failure rates require `failures_only=False`."""
    results_to_log = (
        check_results.filter(~F.col("passed")) if failures_only else check_results
    )
    return results_to_log.select(
        F.xxhash64(*arrival_columns).alias("log_id"),
        "detection_id",
        F.lit(JOB_NAME).alias("job_name"),
        F.lit(CHECK_NAME).alias("check_name"),
        F.col("ingested_at").alias("logged_at"),
        "passed",
        "issues",
        "details",
        "camera_id",
        F.coalesce(F.col("object_id").cast("string"), F.lit("None")).alias("object_id"),
        F.when(F.col("passed"), PASS_SEVERITY)
        .otherwise(FAILURE_SEVERITY)
        .alias("severity"),
        *extra_columns,
    )


def with_route(detections: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Add `lag_s` and `route`: late, future, untimed or on_time."""
    route = (
        F.when(rules.stale(), "late")
        .when(rules.future(), "future")
        .when(F.col("ts").isNull(), "untimed")
        .otherwise("on_time")
    )
    return detections.withColumns({"lag_s": to_seconds(arrival_lag()), "route": route})


def summarize_routes(routed: DataFrame) -> DataFrame:
    """Compute the event count and the minimum and maximum lag per camera and route."""
    return routed.groupBy("camera_id", "route").agg(
        F.count("*").alias("events"),
        F.min("lag_s").alias("min_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
    )


def build_camera_scorecard(
    detections: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count the failures of each check per camera and ingestion date. Requires `is_duplicate`."""
    checks = {
        "stale": rules.stale(),
        "future": rules.future(),
        "bad_speed": rules.negative_speed() | rules.excessive_speed(),
        "duplicates": F.col("is_duplicate"),
        "bad_type": rules.invalid_type(),
        "low_confidence": rules.low_confidence(),
        "failed": ~rules.faultless() | F.col("is_duplicate"),
    }
    return (
        detections.groupBy("camera_id", F.to_date("ingested_at").alias("day"))
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .withColumn("fail_rate", F.col("failed") / F.col("events"))
    )


def compute_lag_percentiles(
    detections: DataFrame, rules: QualityRules = DEFAULT_RULES, accuracy: int = 5_000
) -> DataFrame:
    """Estimate arrival lag percentiles per camera. Rank error is at most about n / accuracy."""
    lag = to_seconds(arrival_lag())
    percentiles = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        detections.filter(F.col("ts").isNotNull())
        .groupBy("camera_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(rules.stale()).alias("late_events"),
            F.max(lag).alias("max_lag_s"),
            percentiles[0].alias("lag_p50_s"),
            percentiles[1].alias("lag_p95_s"),
            percentiles[2].alias("lag_p99_s"),
        )
    )


def is_failed_check() -> Column:
    """Return whether a log row is a failure. A null `passed` counts as a failure."""
    return ~null_to_false("passed")


def compute_recent_fail_rate(
    log: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return one row with the count and failure rate of checks logged after `as_of - lookback`."""
    fail_rate = F.try_divide(F.count_if(is_failed_check()), F.count("*"))
    return log.filter(F.col("logged_at") > timestamp_literal(as_of - lookback)).agg(
        F.count("*").alias("total_checks_last_hour"),
        F.coalesce(fail_rate, F.lit(0.0)).alias("quality_fail_rate"),
    )


def summarize_failure_reasons(log: DataFrame) -> DataFrame:
    """Count failed checks per day and reason, with their percentage of that day's failures."""
    messages = F.split("details", SEPARATOR)
    issue_codes = F.transform(
        messages, lambda message: F.substring_index(message, ":", 1)
    )
    reasons = F.array_remove(F.array_distinct(issue_codes), "")
    counts = (
        log.filter(is_failed_check() & F.col("logged_at").isNotNull())
        .select(F.to_date("logged_at").alias("day"), F.posexplode_outer(reasons))
        .groupBy("day", F.coalesce("col", F.lit("unspecified")).alias("reason"))
        .agg(
            F.count("*").alias("failures"),
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("named_first"),
        )
    )
    # Every failed check has exactly one first reason, so this sum counts each check once.
    failed_checks = F.sum("named_first").over(Window.partitionBy("day"))
    share_percent = 100 * F.col("failures") / failed_checks
    return counts.select(
        "day", "reason", "failures", share_percent.alias("share_percent")
    )


def get_latest_log_entries(log: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest `limit` quality log entries, including both passes and failures."""
    timestamped = log.filter(F.col("logged_at").isNotNull())
    return top_rows(timestamped, [F.desc("logged_at"), "log_id"], limit)
