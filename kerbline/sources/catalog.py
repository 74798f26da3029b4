"""Registration of warehouse tables in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbline.sources.layouts import WAREHOUSE_LAYOUTS
from kerbline.sources.tables import TableDefinition


def create_layers(
    spark: SparkSession,
    root: str,
    layouts: Sequence[TableDefinition] = WAREHOUSE_LAYOUTS,
    prefix: str = "",
) -> list[str]:
    """Create the tables under `root` and register them, one database per layer.

    They are external tables, so dropping one leaves its files. The call is idempotent, and
    rerunning it registers any new partitions. Returns table names such as `gold.mart_forecast`.
    """
    table_names = []
    for layout in layouts:
        table = layout.create(spark, root)
        table_name = f"{prefix}{layout.name}"
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)",
            [table_name.partition(".")[0]],
        )
        if not spark.catalog.tableExists(table_name):
            schema_ddl = ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema
            )
            partition_clause = f"PARTITIONED BY ({', '.join(layout.partition_by)})"
            location = table.path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet "
                f"{partition_clause if layout.partition_by else ''} LOCATION '{location}'"
            )
        if layout.partition_by:
            spark.catalog.recoverPartitions(table_name)
        spark.catalog.refreshTable(table_name)
        table_names.append(table_name)
    return table_names
