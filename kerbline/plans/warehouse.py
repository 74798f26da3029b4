"""Queries for warehouse table loading, partitioning and retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.time import timestamp_literal
from kerbline.jobs.maintenance import apply_retention
from kerbline.jobs.vault import load_vault, summarize_vault
from kerbline.jobs.warehouse import Warehouse, load_silver, refresh_warehouse
from kerbline.operators.congestion import congestion
from kerbline.operators.detections import compute_sensor_coverage
from kerbline.plans import REPORT_TIME
from kerbline.session import run_concurrently
from kerbline.sources import layouts
from kerbline.sources.feeds import CAMERA_VERSIONS, DETECTIONS, SEGMENT_VERSIONS
from kerbline.sources.scratch import materialize, new_scratch_path
from kerbline.sources.tables import MONTH, Table


def silver_detections_job(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Build silver detections: normalize, validate, deduplicate and assign road segments."""
    bronze_path = DETECTIONS.path(data_dir)
    cameras_path = CAMERA_VERSIONS.path(data_dir)
    silver = load_silver(
        spark, bronze_path, cameras_path, new_scratch_path(spark, "silver"), as_of
    )
    return silver.read().drop("object_id", "direction")


def warehouse_refresh_job(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 2, 16),
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Load the warehouse in two incremental runs and summarize each gold mart by day."""
    bronze_path = DETECTIONS.path(data_dir)
    cameras_path = CAMERA_VERSIONS.path(data_dir)
    root = new_scratch_path(spark, "warehouse")
    refresh_warehouse(
        spark, bronze_path, cameras_path, root, first_run, before=first_run
    )
    return refresh_warehouse(spark, bronze_path, cameras_path, root, as_of).contents()


def registry_restatement_job(
    spark: SparkSession,
    data_dir: str,
    first_registry: datetime = datetime(2026, 2, 9),
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the per-minute congestion rows restated by late-arriving registry versions."""
    cameras_df = CAMERA_VERSIONS.load(spark, data_dir)
    initial_cameras_df = cameras_df.filter(
        F.col("inserted_at") < timestamp_literal(first_registry)
    )
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.refresh(DETECTIONS.path(data_dir), initial_cameras_df, as_of)
    warehouse.restate(cameras_df, as_of)
    return warehouse.changed_minutes()


def data_vault_load(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Load cameras, segments and detections, then summarize each hub, link and satellite."""
    tables = load_vault(
        DETECTIONS.load(spark, data_dir),
        CAMERA_VERSIONS.load(spark, data_dir),
        SEGMENT_VERSIONS.load(spark, data_dir),
        new_scratch_path(spark, "vault"),
        as_of,
    )
    return summarize_vault(tables)


def camera_sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather sensor coverage per camera. Bronze files may lack the weather columns."""
    return compute_sensor_coverage(DETECTIONS.load(spark, data_dir))


def monthly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write detections to sorted files partitioned by month and summarize each partition."""
    archive = layouts.DETECTION_ARCHIVE.create(
        spark, new_scratch_path(spark, "archive")
    )
    archive.overwrite(DETECTIONS.load(spark, data_dir))
    return (
        archive.scan()
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("detections"),
            F.count_distinct("camera_id").alias("cameras"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def retention_expiry(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 8, 10, 12)
) -> DataFrame:
    """Apply retention to detections and congestion, and report expired rows per table and month."""
    raw_df = DETECTIONS.load(spark, data_dir)
    root = new_scratch_path(spark, "retention")
    detections_table = layouts.DETECTIONS_BY_ARRIVAL.create(spark, root)
    congestion_table = layouts.CONGESTION.create(spark, root)
    run_concurrently(
        spark,
        lambda: detections_table.append(raw_df),
        lambda: congestion_table.append(congestion(raw_df)),
    )

    def summarize_partitions() -> DataFrame:
        ages_df = _scan_row_ages("detections", detections_table).union(
            _scan_row_ages("congestion", congestion_table)
        )
        return ages_df.groupBy("table_name", MONTH).agg(
            F.count("*").alias("rows_kept"), F.min("age").alias("oldest_kept")
        )

    counts_df = summarize_partitions().select(
        "table_name", MONTH, F.col("rows_kept").alias("rows_before")
    )
    before_df = materialize(counts_df, "inventory")
    apply_retention(spark, root, as_of)
    rows_expired = (F.col("rows_before") - F.col("rows_kept")).alias("rows_expired")
    return (
        before_df.join(summarize_partitions(), ["table_name", MONTH], "left")
        .fillna(0, ["rows_kept"])
        .select(
            "table_name", MONTH, "rows_before", rows_expired, "rows_kept", "oldest_kept"
        )
    )


def _scan_row_ages(name: str, table: Table) -> DataFrame:
    age = F.col(table.layout.time_column).alias("age")
    return table.scan().select(F.lit(name).alias("table_name"), MONTH, age)
