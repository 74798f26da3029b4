"""Helpers for running NumPy code in Spark tasks on cache-sized blocks of rows."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from importlib import resources
from threading import Lock
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.arrays import slices_by_size
from kerbline.sources.files import Folder
from kerbline.sources.scratch import get_checkpoint_dir

Columns = Mapping[str, Any]

BLOCK_BYTES = 1 << 20

# Per-row overhead added to the text size, so blocks of empty texts are also bounded.
_ROW_BYTES = 128

_ARCHIVE = "kerbline-tasks.zip"
_PACKAGE_UPLOAD_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors so this application's tasks can import it."""
    context = spark.sparkContext
    with _PACKAGE_UPLOAD_LOCK:
        if not any(path.endswith(_ARCHIVE) for path in context.listFiles):
            folder = Folder(spark, get_checkpoint_dir(spark)).until_exit("code")
            folder.write_bytes(_ARCHIVE, _zip_package())
            context.addPyFile(f"{folder.path}/{_ARCHIVE}")


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [("kerbline", resources.files("kerbline"))]
        for name, entry in pending:
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def split_into_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into blocks with about `BLOCK_BYTES` of `text` each."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
    return (batch[rows] for rows in slices_by_size(sizes, BLOCK_BYTES))


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    columns: str,
) -> DataFrame:
    """Apply `work` to each partition's Arrow batches. `columns` is the output DDL schema."""
    ship_package(rows.sparkSession)
    schema = _arrow_schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.RecordBatch.from_pydict(result, schema) for result in work(batches))

    return rows.mapInArrow(process_partition, columns)


def map_blocks(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], columns: str
) -> DataFrame:
    """Apply `work` to each block of rows. The input must have a `text` column."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (work(block) for batch in batches for block in split_into_blocks(batch))

    return map_batches(rows, process_blocks, columns)


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.Table], Columns], columns: str
) -> DataFrame:
    """Group by `key` and apply `work` to each group. The caller must bound the group size."""
    ship_package(rows.sparkSession)
    schema = _arrow_schema(columns)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(work(group), schema)

    return rows.groupBy(key).applyInArrow(process_group, columns)


def apply_text_udf(
    spark: SparkSession, work: Callable[[pa.Array], Columns], fields: str
) -> Column:
    """Apply `work` to the `text` column as an Arrow UDF, returning a struct of `fields` per row."""
    ship_package(spark)
    schema = _arrow_schema(fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        blocks = split_into_blocks(pa.record_batch({"text": texts}))
        results = [
            pa.RecordBatch.from_pydict(work(block["text"]), schema) for block in blocks
        ]
        structs = [batch.to_struct_array() for batch in results]
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    return F.arrow_udf(process_batch, StructType.fromDDL(fields))(
        F.col("text").cast("string")
    )


def _arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))
