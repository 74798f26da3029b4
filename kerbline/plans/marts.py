"""Queries that build the gold marts and dashboard metrics from stored detections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.rules import DEFAULT_RULES
from kerbline.functions.traffic import is_tracked
from kerbline.jobs.congestion import backfill_congestion
from kerbline.jobs.safety import refresh_safety_marts
from kerbline.operators import congestion, marts
from kerbline.operators.actions import recommend_actions
from kerbline.operators.proximity import count_proximity_events
from kerbline.operators.repeats import get_valid_traffic
from kerbline.plans import REPORT_TIME
from kerbline.sources import layouts
from kerbline.sources.feeds import DETECTIONS, SEGMENT_VERSIONS
from kerbline.sources.scratch import new_scratch_path
from kerbline.sources.tables import TableDefinition, Table


def mart_current_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed, intensity and congestion level per segment and minute."""
    minute_metrics = congestion.congestion(_load_valid_traffic(spark, data_dir))
    return (
        _write_table(layouts.CONGESTION, minute_metrics)
        .read()
        .select(*congestion.CONGESTION_COLUMNS)
    )


def congestion_partials_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the congestion mart by merging the partial aggregates flushed every minute."""
    partial_aggregates = congestion.compute_partial_aggregates(
        DETECTIONS.load(spark, data_dir)
    )
    partials_table = _write_table(layouts.CONGESTION_PARTIALS, partial_aggregates)
    merged_table = _write_table(
        layouts.MERGED_CONGESTION, congestion.merge_partials(partials_table.read())
    )
    count_columns = ("partial_rows", "intensity", "speed_count")
    return merged_table.read().select(
        "segment_id", "ts", *count_columns, "avg_speed", "congestion_level"
    )


def congestion_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the live mart with late-arriving detections and return the changed rows."""
    detections = DETECTIONS.load(spark, data_dir)
    on_time_detections = congestion.deduplicate_valid_speeds(
        detections.filter(DEFAULT_RULES.timely())
    )
    mart = _write_table(layouts.CONGESTION, congestion.congestion(on_time_detections))
    metric_columns = (
        "old_intensity",
        "old_level",
        "intensity",
        "avg_speed",
        "congestion_level",
    )
    changes = backfill_congestion(congestion.deduplicate_valid_speeds(detections), mart)
    return changes.select("segment_id", "ts", *metric_columns)


def latest_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest per-minute congestion rows, using detections that pass all checks."""
    return congestion.get_latest_validated_minutes(DETECTIONS.load(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic jams, defined as consecutive minutes of heavy congestion on a segment."""
    return congestion.find_jam_episodes(
        congestion.congestion(_load_valid_traffic(spark, data_dir))
    )


def mart_historical_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week speed change per segment and 15-minute window."""
    window_metrics = congestion.congestion(
        _load_valid_traffic(spark, data_dir), marts.TREND_PERIOD
    )
    return _write_table(
        layouts.HISTORICAL_TRENDS, marts.compute_historical_trends(window_metrics)
    ).read()


def mart_flow_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle type distribution per segment and five-minute window."""
    return _write_table(
        layouts.FLOW_STRUCTURE,
        marts.flow_structure(_load_valid_traffic(spark, data_dir)),
    ).read()


def mart_heavy_truck_hours(
    spark: SparkSession, data_dir: str, threshold: int = marts.TRUCK_THRESHOLD
) -> DataFrame:
    """Count trucks per segment and peak hour, flagging counts above the threshold."""
    tracked = DETECTIONS.load(spark, data_dir).filter(is_tracked())
    mart = _write_table(layouts.TRUCK_HOURS, marts.truck_hours(tracked, threshold))
    return mart.read().drop("ts", "detections")


def mart_dangerous_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count proximity events per segment and direction in 5-minute windows sliding every minute."""
    counts = count_proximity_events(DETECTIONS.load(spark, data_dir))
    return _write_table(layouts.DANGEROUS_PROXIMITY, counts).read()


def mart_prescriptive_actions(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Recommend traffic actions based on current proximity events, congestion and truck volume."""
    actions = recommend_actions(DETECTIONS.load(spark, data_dir), as_of)
    return _write_table(layouts.PRESCRIPTIVE_ACTIONS, actions).read().drop("ts")


def safety_marts_refresh(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 3, 4, 17, 55),
) -> DataFrame:
    """Run the safety job twice and return all historical proximity counts and recommendations."""
    source = DETECTIONS.path(data_dir)
    root = new_scratch_path(spark, "safety")
    refresh_safety_marts(spark, source, root, before=first_run)
    return refresh_safety_marts(spark, source, root).findings()


def speed_limit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize speeding per segment and day, using the limit in effect at detection time."""
    return marts.compute_speed_compliance(
        _load_valid_traffic(spark, data_dir), SEGMENT_VERSIONS.load(spark, data_dir)
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by day, segment and hour, including a network-wide grand total."""
    return marts.compute_traffic_rollup(_load_valid_traffic(spark, data_dir))


def distinct_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct vehicle counts per segment."""
    return marts.estimate_distinct_vehicles(DETECTIONS.load(spark, data_dir))


def speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th speed percentiles per segment and hour of day."""
    return marts.compute_speed_percentiles(DETECTIONS.load(spark, data_dir))


def _load_valid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_traffic(DETECTIONS.load(spark, data_dir))


def _write_table(definition: TableDefinition, rows: DataFrame) -> Table:
    table = definition.create(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "marts")
    )
    table.overwrite(rows)
    return table
