"""Shared helpers for document keys, labels and adding result columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text() -> Column:
    return F.col("text").cast("string").alias("text")


def document_key() -> Column:
    """Build a non-null `key` that sorts by `doc_id` and distinguishes texts with the same id."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text()).alias("text_hash")).alias("key")


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to findings on `key`, nesting each in a `row` struct to avoid name collisions.

    Findings grow with the corpus, so a sort-merge join hint prevents broadcasting them and keeps
    the plan the same at any scale.
    """
    rows = docs.select(document_key(), F.struct("*").alias("row"))
    return rows.join(findings.hint("merge"), "key", how)


def unpack_rows(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and add the result columns, overwriting any with the same name."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name: result.alias(name) for name, result in results.items()}
    return rows.select(*columns.values())


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same name."""
    rows = docs.select(F.struct("*").alias("row"), struct.alias("result"))
    names = rows.schema["result"].dataType.names
    return unpack_rows(rows, {name: F.col("result")[name] for name in names})


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` modulo `n_folds` is `fold`; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping other values and ids with conflicting labels."""
    label = F.col(label_col).cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
