from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbline.sources import layouts
from kerbline.sources.catalog import create_layers
from kerbline.sources.feeds import DETECTIONS
from kerbline.sources.tables import MONTH, TableDefinition, Table
from tests.support import list_data_files, make_df, collect_sorted_rows, corrupt_files

NOTES_DEFINITION = TableDefinition(
    "test.notes", "id int, ts timestamp_ntz, note string", ("id",), "ts", (MONTH,)
)
JANUARY, FEBRUARY, MARCH = (datetime(2026, month, 10) for month in (1, 2, 3))


def make_notes(spark, *rows: tuple):
    return make_df(
        spark,
        NOTES_DEFINITION.columns,
        [dict(zip(("id", "ts", "note"), row)) for row in rows],
    )


def make_populated_table(
    spark, root: str, layout: TableDefinition = NOTES_DEFINITION
) -> Table:
    table = layout.create(spark, root)
    table.append(
        make_notes(spark, (1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, FEBRUARY, "c"))
    )
    return table


def test_new_table_is_empty_with_declared_schema(spark, root):
    df = NOTES_DEFINITION.create(spark, root).read()
    assert df.dtypes == [("id", "int"), ("ts", "timestamp_ntz"), ("note", "string")]
    assert df.count() == 0


def test_create_rejects_non_table_directory_and_schema_mismatch(spark, root):
    non_table_dir = Path(root, "test", "other")
    non_table_dir.mkdir(parents=True)
    (non_table_dir / "minutes.txt").write_text("not a table")
    with pytest.raises(ValueError, match="holds files"):
        replace(NOTES_DEFINITION, name="test.other").create(spark, root)
    NOTES_DEFINITION.create(spark, root)
    with pytest.raises(ValueError, match="another schema"):
        replace(NOTES_DEFINITION, columns="id bigint, ts timestamp_ntz").create(
            spark, root
        )


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, root):
    table = make_populated_table(spark, root)
    january_files = list_data_files(f"{table.path}/yyyymm=202601")
    updates_df = make_notes(
        spark, (2, FEBRUARY, None), (4, JANUARY, "d"), (5, None, "e")
    )
    table.upsert(updates_df)
    expected = [(1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e")]
    assert collect_sorted_rows(table.read(), "id", "note") == expected
    assert january_files < list_data_files(f"{table.path}/yyyymm=202601")
    table.upsert(updates_df)
    assert collect_sorted_rows(table.read(), "id", "note") == expected
    assert not list_data_files(f"{root}/_tables")


def test_exchange_can_delete_all_rows_in_a_partition(spark, root):
    table = make_populated_table(spark, root)
    table.exchange(
        make_notes(spark, (1, JANUARY, "x"), (9, MARCH, "x")),
        make_notes(spark),
        NOTES_DEFINITION.key,
    )
    assert collect_sorted_rows(table.read(), "id") == [(2,), (3,)]


@pytest.mark.parametrize(
    "layout",
    [NOTES_DEFINITION, replace(NOTES_DEFINITION, partition_by=())],
    ids=["monthly", "whole"],
)
def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, root, monkeypatch, layout
):
    table = make_populated_table(spark, root, layout)
    original_replace = Table.replace

    def delete_old_files_and_fail(self, df, partitions=()):
        original_replace(self, df.limit(0), partitions)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", delete_old_files_and_fail)
        table.upsert(make_notes(spark, (2, FEBRUARY, "new")))
    assert (3,) not in collect_sorted_rows(table.read(), "id")
    recovered_table = layout.create(spark, root)
    assert collect_sorted_rows(recovered_table.read(), "id", "note") == [
        (1, "a"),
        (2, "new"),
        (3, "c"),
    ]


def test_orphaned_task_output_is_not_committed_by_next_write(spark, root):
    table = NOTES_DEFINITION.create(spark, root)
    df = make_notes(spark, (1, JANUARY, "a"))
    orphaned_task_dir = Path(
        table.path, "_temporary/0/task_202601_0001_m_000000/yyyymm=202601"
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(df.toArrow(), orphaned_task_dir / "part-00000.parquet")
    table.upsert(df)
    assert collect_sorted_rows(table.read(), "id") == [(1,)]


def test_failed_rewrite_leaves_table_unchanged(spark, root):
    table = make_populated_table(spark, root)
    original_files = list_data_files(table.path)
    with pytest.raises(Exception, match="broken"):
        failing_expr = F.raise_error("broken")
        table.rewrite(table.partitions(), lambda df: df.withColumn("id", failing_expr))
    NOTES_DEFINITION.create(spark, root)
    assert list_data_files(table.path) == original_files


def test_overwrite_replaces_all_partitions(spark, root):
    table = make_populated_table(spark, root)
    table.overwrite(make_notes(spark, (7, FEBRUARY, "z")))
    assert collect_sorted_rows(table.read(), "id") == [(7,)]


def test_expire_includes_cutoff_and_leaves_other_partitions_unchanged(spark, root):
    table = make_populated_table(spark, root)
    just_after_cutoff = FEBRUARY.replace(microsecond=1)
    table.append(
        make_notes(spark, (4, just_after_cutoff, ""), (5, MARCH, ""), (6, None, ""))
    )
    march_files = list_data_files(f"{table.path}/yyyymm=202603")
    assert table.expire(FEBRUARY) == ["yyyymm=202601", "yyyymm=202602"]
    assert collect_sorted_rows(table.read(), "id") == [(4,), (5,), (6,)]
    assert list_data_files(f"{table.path}/yyyymm=202603") == march_files
    assert table.expire(FEBRUARY) == []


def test_expire_by_custom_column_scans_only_partitions_with_expired_rows(spark, root):
    layout = replace(
        NOTES_DEFINITION, columns=f"{NOTES_DEFINITION.columns}, loaded timestamp_ntz"
    )
    table = layout.create(spark, root)
    rows = [
        {"id": 1, "ts": JANUARY, "loaded": MARCH},
        {"id": 2, "ts": MARCH, "loaded": FEBRUARY},
    ]
    table.append(make_df(spark, layout.columns, rows))
    assert table.expire(JANUARY, "loaded") == []
    corrupt_files(list_data_files(f"{table.path}/yyyymm=202601"))
    assert table.expire(FEBRUARY, "loaded") == ["yyyymm=202603"]
    assert table.expire(FEBRUARY, "loaded") == []


def test_read_between_prunes_partitions_outside_time_range(spark, root):
    table = make_populated_table(spark, root)
    table.append(make_notes(spark, (4, MARCH, "d")))
    for month in ("202601", "202603"):
        for path in list_data_files(f"{table.path}/yyyymm={month}"):
            Path(path).write_text("spoilt on purpose: opening this file would fail")
    february_df = table.read_between(datetime(2026, 2, 1), datetime(2026, 3, 1))
    assert collect_sorted_rows(february_df, "id") == [(2,), (3,)]


def test_overwrite_is_idempotent_and_writes_sorted_files(spark, root, awkward):
    detections_df = DETECTIONS.load(spark, awkward)
    archive = layouts.DETECTION_ARCHIVE.create(spark, root)
    archive.overwrite(detections_df)
    archive.overwrite(detections_df)
    assert archive.read().count() == detections_df.count()
    assert archive.read().exceptAll(detections_df).isEmpty()
    for path in list_data_files(archive.path):
        sort_keys = pq.ParquetFile(path).read(["segment_id", "ts"])
        sort_order = [("segment_id", "ascending"), ("ts", "ascending")]
        assert sort_keys == sort_keys.sort_by(sort_order, null_placement="at_start")


def test_layers_can_be_queried_with_sql(spark, root):
    definitions = [NOTES_DEFINITION, layouts.FORECAST_MART]
    table_names = create_layers(spark, root, definitions, "trial_")
    assert table_names == ["trial_test.notes", "trial_gold.mart_forecast"]
    make_populated_table(spark, root)
    create_layers(spark, root, definitions, "trial_")
    february_df = spark.sql("SELECT id FROM trial_test.notes WHERE yyyymm = 202602")
    assert collect_sorted_rows(february_df) == [(2,), (3,)]
    assert spark.table("trial_gold.mart_forecast").count() == 0
