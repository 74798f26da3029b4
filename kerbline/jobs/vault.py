"""The integration layer, modelled as a Data Vault.

Hubs store business keys, links store their relationships, and satellites store descriptive attributes
and their history. Tables are insert-only and keep rows as received. Hash keys are derived from the
business keys, so all tables can load in parallel without key lookups.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.time import timestamp_literal
from kerbline.jobs.runs import RunLog
from kerbline.operators.registry import CAMERA_ATTRIBUTES, SEGMENT_ATTRIBUTES
from kerbline.session import run_concurrently
from kerbline.sources import layouts
from kerbline.sources.feeds import CAMERA_VERSIONS, DETECTIONS, SEGMENT_VERSIONS
from kerbline.sources.inbox import claim_rows
from kerbline.sources.tables import DAY, MONTH, TableDefinition, Table

_DETECTION_ATTRIBUTES = (
    "object_id",
    "ts",
    "vehicle_type",
    "speed",
    "confidence",
    "direction",
    "frame_path",
    "weather_temp",
    "weather_condition",
)
_VERSION_COLUMNS = ("version_id", "inserted_at", "valid_from", "valid_to")


def hash_key(*business_keys: str) -> Column:
    """Return the MD5 hash of the integer business keys, treating nulls as empty strings."""
    parts = (F.coalesce(F.col(key).cast("string"), F.lit("")) for key in business_keys)
    return F.unhex(F.md5(F.concat_ws("|", *parts)))


def build_hub(entity: str, *source_dfs: DataFrame) -> DataFrame:
    """Build an entity's hub from the distinct non-null business keys across all sources."""
    business_key = f"{entity}_id"
    key_dfs = (df.select(business_key, "record_source") for df in source_dfs)
    all_keys_df = reduce(DataFrame.union, key_dfs)
    return (
        all_keys_df.dropna(subset=[business_key])
        .groupBy(business_key)
        .agg(F.max("record_source").alias("record_source"))
        .select(_entity_hash_key(entity), "*")
    )


def link(df: DataFrame, *entities: str, context: Sequence[Column] = ()) -> DataFrame:
    """Build a link between `entities` for each row. An entity with a null ID gets a null hash key."""
    link_key = hash_key(*(f"{entity}_id" for entity in entities)).alias("link_key")
    return df.select(
        link_key, *map(_entity_hash_key, entities), *context, "record_source"
    )


def build_satellite(
    df: DataFrame, entity: str, context: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Build an entity's satellite rows. Rows with identical attributes have the same `hash_diff`."""
    hash_diff = F.xxhash64(*(F.col(name).isNull() for name in attributes), *attributes)
    return df.select(
        _entity_hash_key(entity),
        *context,
        hash_diff.alias("hash_diff"),
        *attributes,
        "record_source",
    )


def _entity_hash_key(entity: str) -> Column:
    business_key = f"{entity}_id"
    return F.when(F.col(business_key).isNotNull(), hash_key(business_key)).alias(
        f"{entity}_key"
    )


def load_vault(
    detections_df: DataFrame,
    camera_versions_df: DataFrame,
    segment_versions_df: DataFrame,
    root: str,
    as_of: datetime,
) -> dict[str, Table]:
    """Insert missing rows into the vault under `root` and return its tables by name.

    Detection-level tables are partitioned by arrival day, and only the matching partitions are
    scanned for existing rows.
    """
    spark = detections_df.sparkSession
    detections_df = detections_df.withColumn("record_source", F.lit(DETECTIONS.name))
    cameras_df = camera_versions_df.withColumn(
        "record_source", F.lit(CAMERA_VERSIONS.name)
    )
    segments_df = segment_versions_df.withColumn(
        "record_source", F.lit(SEGMENT_VERSIONS.name)
    )
    camera_segments_df = cameras_df.select(
        "camera_id", F.col("road_segment_id").alias("segment_id"), "record_source"
    ).dropna()
    arrived_at = F.col("ingested_at").alias("arrived_at")
    arrival_cols = {
        "hub_detection": "arrived_at",
        "link_detection": "arrived_at",
        "sat_detection": "ingested_at",
    }
    table_specs = {
        "hub_camera": (build_hub("camera", cameras_df, detections_df), "camera_key"),
        "hub_segment": (
            build_hub("segment", segments_df, camera_segments_df, detections_df),
            "segment_key",
        ),
        "hub_detection": (
            detections_df.select(
                _entity_hash_key("detection"),
                "detection_id",
                arrived_at,
                "record_source",
            ),
            "detection_key",
        ),
        "link_camera_segment": (
            link(camera_segments_df.distinct(), "camera", "segment"),
            "link_key",
        ),
        "link_detection": (
            link(detections_df, "detection", "camera", "segment", context=[arrived_at]),
            "link_key",
        ),
        "sat_camera": (
            build_satellite(cameras_df, "camera", _VERSION_COLUMNS, CAMERA_ATTRIBUTES),
            "version_id",
        ),
        "sat_segment": (
            build_satellite(
                segments_df, "segment", _VERSION_COLUMNS, SEGMENT_ATTRIBUTES
            ),
            "version_id",
        ),
        "sat_detection": (
            build_satellite(
                detections_df, "detection", ["ingested_at"], _DETECTION_ATTRIBUTES
            ),
            "detection_key",
        ),
    }

    def load_table(name: str, df: DataFrame, key_col: str) -> Table:
        output_df = df.withColumn("loaded_at", timestamp_literal(as_of))
        schema_ddl = ", ".join(
            f"{column} {dtype}" for column, dtype in output_df.dtypes
        )
        time_col = arrival_cols.get(name)
        partition_by = (MONTH, DAY) if time_col else ()
        table = TableDefinition(
            f"vault.{name}", schema_ddl, (key_col,), time_col, partition_by
        ).create(spark, root)
        table.insert_missing(output_df)
        return table

    load_tasks = (
        partial(load_table, name, *spec) for name, spec in table_specs.items()
    )
    return dict(zip(table_specs, run_concurrently(spark, *load_tasks)))


def refresh_vault(
    spark: SparkSession,
    source: str,
    cameras_path: str,
    segments_path: str,
    root: str,
    as_of: datetime,
) -> dict[str, Table]:
    """Load both registries and any detection files in `source` not yet processed by a finished run."""
    run_log = RunLog(spark, root, "vault")
    tables = load_vault(
        claim_rows(
            DETECTIONS,
            source,
            layouts.VAULT_FILES.create(spark, root),
            run_log.next_id(),
        ),
        CAMERA_VERSIONS.read(spark, cameras_path),
        SEGMENT_VERSIONS.read(spark, segments_path),
        root,
        as_of,
    )
    run_log.record({"as_of": as_of.isoformat()})
    return tables


def summarize_vault(tables: dict[str, Table]) -> DataFrame:
    """Return the row count and latest load time for each vault table and record source."""
    table_dfs = (
        table.read().select(
            F.lit(name).alias("table_name"), "record_source", "loaded_at"
        )
        for name, table in tables.items()
    )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", "record_source")
        .agg(
            F.count("*").alias("row_count"), F.max("loaded_at").alias("last_loaded_at")
        )
    )
