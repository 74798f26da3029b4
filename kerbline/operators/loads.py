"""Batch feed transformations: clean, audit, enrich and aggregate staged loads.

A load is the set of staged rows with the same `ingested_at`. Cleaning deduplicates within each
load; duplicates across loads are reported by the audit but not removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import DAY, HOUR, floor_time
from kerbline.functions.traffic import camera_number, default_weather
from kerbline.functions.values import any_of, null_to_false
from kerbline.operators.keys import first_per_key
from kerbline.operators.ordered import with_running_totals
from kerbline.operators.weather import with_camera_weather

RECORD_KEY = ("camera_id", "detected_at", "vehicle_type")

# The audited table, and a mapping from each check name to the count field in its `details` JSON.
AUDITED_TABLE = "core.cleaned_detections"
AUDIT_CHECKS = {
    "duplicate_check": "duplicate_groups",
    "speed_validation": "invalid_speed_count",
}


def _load_dedup_keys() -> list[Column]:
    """Return the per-load deduplication keys. Rows with a null key column are never duplicates."""
    has_null_key = any_of(F.col(name).isNull() for name in RECORD_KEY)
    unmatchable_id = F.when(has_null_key, F.col("detection_id")).alias("unmatchable_id")
    return [F.col("ingested_at"), *map(F.col, RECORD_KEY), unmatchable_id]


def clean_staged_loads(
    staged: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate each load, keeping the highest ID, and add `is_valid` and `quality_issues`.

    A row with a null speed is invalid, but its `quality_issues` array is empty.
    """
    issues = (
        F.when(rules.negative_speed("speed_kmh"), F.array(F.lit("negative_speed")))
        .when(rules.excessive_speed("speed_kmh"), F.array(F.lit("excessive_speed")))
        .otherwise(F.array().cast("array<string>"))
    )
    return first_per_key(
        staged, _load_dedup_keys(), [F.desc("detection_id")]
    ).withColumns(
        {
            "is_valid": null_to_false(rules.speed_in_range("speed_kmh")),
            "quality_issues": issues,
        }
    )


def cleaning_changes(
    existing: DataFrame, staged: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the change set from merging newly staged rows into cleaned rows with the same keys.

    `change` is 1 for an insert, -1 for an existing row superseded by a later part of the same load,
    and 0 for an unchanged row.
    """
    combined = staged.withColumn("change", F.lit(1)).union(
        existing.select(*staged.columns, F.lit(0))
    )
    deduplicated = clean_staged_loads(combined, rules)
    superseded = existing.join(
        deduplicated.select("detection_id"), "detection_id", "left_anti"
    )
    return deduplicated.unionByName(superseded.withColumn("change", F.lit(-1)))


def summarize_loads(
    staged: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count extracted, duplicate, invalid and valid rows per load, and the hours with valid rows."""
    is_valid = null_to_false(rules.speed_in_range("speed_kmh"))
    return (
        staged.groupBy(*_load_dedup_keys())
        .agg(
            F.count("*").alias("copies"),
            F.max_by("speed_kmh", "detection_id").alias("speed_kmh"),
        )
        .groupBy("ingested_at")
        .agg(
            F.sum("copies").alias("records_extracted"),
            F.sum(F.col("copies") - 1).alias("duplicates_removed"),
            F.count_if(~is_valid).alias("invalid_rows"),
            F.count_if(is_valid).alias("valid_rows"),
            F.count_distinct(F.when(is_valid, floor_time("detected_at", HOUR))).alias(
                "hours_touched"
            ),
        )
    )


def find_duplicate_groups(cleaned: DataFrame) -> DataFrame:
    """Return the record keys that are still duplicated after cleaning. Nulls compare equal here."""
    return (
        cleaned.groupBy(*RECORD_KEY)
        .agg(
            F.min("detection_id").alias("first_detection_id"),
            F.count("*").alias("copies"),
            F.count_distinct("ingested_at").alias("loads"),
            F.min("ingested_at").alias("first_load"),
            F.max("ingested_at").alias("last_load"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_detection_id",
            *RECORD_KEY,
            "copies",
            "loads",
            "first_load",
            "last_load",
        )
    )


def build_audit_rows(counts: DataFrame, checked_at: Column) -> DataFrame:
    """Unpivot the `duplicate_groups` and `invalid_speed_count` columns into one audit row each."""
    checks = (
        F.struct(
            F.lit(check_name).alias("check_name"),
            F.lit(AUDITED_TABLE).alias("table_name"),
            F.col(count_col).alias("issue_count"),
            F.to_json(F.struct(count_col)).alias("details"),
        )
        for check_name, count_col in AUDIT_CHECKS.items()
    )
    return counts.select(checked_at.alias("checked_at"), F.inline(F.array(*checks)))


def build_audit_history(cleaned: DataFrame) -> DataFrame:
    """Build the cumulative audit results as of each load.

    A key counts as a duplicate group starting from the load that contains its second row.
    """
    key_counts = cleaned.groupBy(*RECORD_KEY, "ingested_at").agg(
        F.count("*").alias("rows"), F.count_if(~F.col("is_valid")).alias("invalid")
    )
    running_count = F.sum("rows").over(
        Window.partitionBy(*RECORD_KEY).orderBy("ingested_at")
    )
    by_load = key_counts.withColumn("earlier", running_count - F.col("rows")).groupBy(
        "ingested_at"
    )
    totals = with_running_totals(
        by_load.agg(*_audit_delta_aggregates()),
        keys=[],
        order=["ingested_at"],
        amounts={count_col: F.col(count_col) for count_col in AUDIT_CHECKS.values()},
        block=floor_time("ingested_at", DAY),
    )
    return build_audit_rows(totals, F.col("ingested_at"))


def build_incremental_audit(
    changes: DataFrame, last_audit: DataFrame, checked_at: Column
) -> DataFrame:
    """Update the last cumulative audit with a run's `cleaning_changes` output."""
    change = F.col("change")
    deltas = (
        changes.groupBy(*RECORD_KEY)
        .agg(
            F.count_if(change < 1).alias("earlier"),
            F.sum(change).alias("rows"),
            F.sum(F.when(~F.col("is_valid"), change)).alias("invalid"),
        )
        .agg(*_audit_delta_aggregates())
    )

    def compute_total(check_name: str, count_col: str) -> Column:
        previous_count = (
            last_audit.filter(F.col("check_name") == check_name)
            .select("issue_count")
            .scalar()
        )
        return F.col(count_col) + F.coalesce(previous_count, F.lit(0))

    totals = {
        count_col: compute_total(name, count_col)
        for name, count_col in AUDIT_CHECKS.items()
    }
    return build_audit_rows(deltas.withColumns(totals), checked_at)


def _audit_delta_aggregates() -> list[Column]:
    """Return aggregate expressions for the change in each audit count.

    Expects per-key counts: `earlier` (existing rows), `rows` (net new rows) and `invalid` (net new
    invalid rows).
    """
    becomes_duplicate = (F.col("earlier") < 2) & (F.col("earlier") + F.col("rows") >= 2)
    return [
        F.count_if(becomes_duplicate).alias("duplicate_groups"),
        F.coalesce(F.sum("invalid"), F.lit(0)).alias("invalid_speed_count"),
    ]


def enrich_valid_detections(cleaned: DataFrame) -> DataFrame:
    """Filter to valid rows and add the hour of day, a weekend flag and default weather values."""
    return cleaned.filter("is_valid").withColumns(
        {
            "temperature_c": F.lit(None).cast("double"),
            "weather_condition": default_weather("detected_at"),
            "is_weekend": F.weekday("detected_at") >= 5,
            "hour_of_day": F.hour("detected_at"),
        }
    )


def with_measured_weather(
    enriched: DataFrame, camera_versions: DataFrame, readings: DataFrame
) -> DataFrame:
    """Replace the default weather with the reading from the camera's station, where available."""
    lookup_input = enriched.select(
        F.struct("*").alias("row"),
        camera_number("camera_id").alias("camera_id"),
        F.col("detected_at").alias("ts"),
    )
    weather_condition = F.coalesce("weather_condition", "row.weather_condition")
    row = F.col("row").withField("temperature_c", F.col("temp_c"))
    return (
        with_camera_weather(lookup_input, camera_versions, readings)
        .select(row.withField("weather_condition", weather_condition).alias("row"))
        .select("row.*")
    )


def aggregate_hourly_totals(enriched: DataFrame) -> DataFrame:
    """Pre-aggregate counts and speed sums by run, hour, camera and type for the hourly mart."""
    return (
        enriched.filter(
            F.col("camera_id").isNotNull() & F.col("detected_at").isNotNull()
        )
        .withColumn("hour", floor_time("detected_at", HOUR))
        .groupBy("run_id", "hour", "camera_id", "vehicle_type")
        .agg(F.count("*").alias("vehicles"), F.sum("speed_kmh").alias("speed_sum"))
    )


def hourly_traffic(totals: DataFrame) -> DataFrame:
    """Compute vehicle count, mean speed, most frequent type and run range per hour and camera."""
    type_totals = totals.groupBy("hour", "camera_id", "vehicle_type").agg(
        F.sum("vehicles").alias("vehicles"),
        F.sum((F.col("speed_sum") * 100).cast("bigint")).alias("hundredths"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    )
    # Use integer division to round half up once. Decimal division rounds to its own scale first.
    vehicle_count = F.sum("vehicles")
    avg_speed_tenths = F.call_function(
        "div", F.sum("hundredths") + 5 * vehicle_count, 10 * vehicle_count
    )
    sort_key = F.struct(-F.col("vehicles"), "vehicle_type")
    primary_type = F.min(F.when(F.col("vehicle_type").isNotNull(), sort_key))[
        "vehicle_type"
    ]
    return type_totals.groupBy("hour", "camera_id").agg(
        vehicle_count.alias("total_vehicles"),
        (avg_speed_tenths.cast("decimal(12,0)") / 10)
        .cast("decimal(10,2)")
        .alias("avg_speed_kmh"),
        primary_type.alias("primary_vehicle_type"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )
