"""Maintain the SCD Type 2 history tables for cameras and road segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbline.operators.registry import (
    CAMERA_ATTRIBUTES,
    SEGMENT_ATTRIBUTES,
    build_scd2_history,
)
from kerbline.sources import layouts
from kerbline.sources.tables import TableDefinition, Table


@dataclass(frozen=True)
class Dimension:
    """A dimension's business key, tracked attributes, change log table and SCD2 history table."""

    key: str
    attributes: tuple[str, ...]
    changes: TableDefinition
    history: TableDefinition


CAMERAS = Dimension(
    "camera_id", CAMERA_ATTRIBUTES, layouts.CAMERA_CHANGES, layouts.CAMERA_HISTORY
)
SEGMENTS = Dimension(
    "segment_id", SEGMENT_ATTRIBUTES, layouts.SEGMENT_CHANGES, layouts.SEGMENT_HISTORY
)


def merge_history(versions_df: DataFrame, dimension: Dimension, root: str) -> Table:
    """Merge new, corrected or backdated registry rows into the history table.

    The history omits no-op versions, but a backdated row can turn them into real changes. All rows
    are therefore kept in a change log, from which the affected keys are rebuilt.
    """
    change_log = dimension.changes.create(versions_df.sparkSession, root)
    history = dimension.history.create(versions_df.sparkSession, root)
    change_log.insert_missing(versions_df)
    affected_df = change_log.read().join(
        versions_df.select(dimension.key), dimension.key, "left_semi"
    )
    history.upsert(
        build_scd2_history(affected_df, dimension.key, dimension.attributes),
        [dimension.key],
    )
    return history
