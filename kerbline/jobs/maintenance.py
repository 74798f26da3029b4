"""Table maintenance: data retention and monitoring metrics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from kerbline.functions.time import HOUR
from kerbline.operators.quality import compute_recent_fail_rate
from kerbline.session import create_literal_df, run_concurrently
from kerbline.sources import layouts
from kerbline.sources.feeds import CHECK_RESULTS
from kerbline.sources.files import Folder
from kerbline.sources.tables import (
    TableDefinition,
    filter_time_range,
    list_partition_paths_since,
)

RETENTION = timedelta(days=180)

# Tables subject to retention, mapped to the timestamp column that determines row age.
RETENTION_COLUMNS = {
    layouts.SILVER_DETECTIONS: "valid_from",
    layouts.DETECTIONS_BY_ARRIVAL: "ingested_at",
    layouts.CONGESTION: "ts",
    layouts.LIVE_CONGESTION: "ts",
}

METRICS_FILE = "quality_metrics.json"


def apply_retention(
    spark: SparkSession,
    root: str,
    as_of: datetime,
    retention: timedelta = RETENTION,
    retention_cols: Mapping[TableDefinition, str] = RETENTION_COLUMNS,
) -> dict[str, list[str]]:
    """Delete rows whose age is at least `retention` and return the rewritten partitions per table."""

    def delete_expired_rows(table_def: TableDefinition) -> list[str]:
        table = table_def.at(spark, root)
        if table.is_new():
            return []
        table.create()
        return table.expire(as_of - retention, retention_cols[table_def])

    rewritten = run_concurrently(
        spark,
        *(partial(delete_expired_rows, table_def) for table_def in retention_cols),
    )
    return {
        table_def.name: partitions
        for table_def, partitions in zip(retention_cols, rewritten)
    }


def publish_quality_metrics(
    spark: SparkSession, log_path: str, root: str, as_of: datetime
) -> str:
    """Write the last hour's check count and failure rate to a JSON file and return its path."""
    log_df = create_literal_df(spark, [], CHECK_RESULTS.columns)
    if partition_paths := list_partition_paths_since(
        Folder(spark, log_path), as_of - HOUR
    ):
        reader = spark.read.schema(CHECK_RESULTS.columns).option(
            "recursiveFileLookup", True
        )
        log_df = reader.parquet(*partition_paths)
    recent_df = filter_time_range(log_df, "logged_at", as_of - HOUR, None)
    metrics = compute_recent_fail_rate(recent_df, as_of).first().asDict()
    monitoring_dir = Folder(spark, root) / "monitoring"
    monitoring_dir.write_json(METRICS_FILE, metrics)
    return f"{monitoring_dir.path}/{METRICS_FILE}"
