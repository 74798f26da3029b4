"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "x",
    "\x00\x1f",
    "ünï çödé 😀 日本語 ",
    "1 2 3",
]


def random_words(
    seed: int, num_words: int, letters: str = "abcdefghilmnoprstu"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int, **options) -> str:
    return " ".join(random_words(seed, num_words, **options))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **columns: Sequence[str | None],
) -> DataFrame:
    """Build a documents DataFrame with optional extra string columns. IDs default to 0, 1, ..."""
    data = {
        "doc_id": range(len(texts)) if ids is None else ids,
        "text": texts,
        **columns,
    }
    rows = [dict(zip(data, row)) for row in zip(*data.values(), strict=True)]
    ddl = ", ".join(["doc_id bigint", *(f"{name} string" for name in list(data)[1:])])
    return make_df(spark, ddl, rows)


def make_labels(
    spark: SparkSession, label_column: str, labels: Iterable[tuple]
) -> DataFrame:
    rows = [{"doc_id": doc_id, label_column: label} for doc_id, label in labels]
    return make_df(spark, f"doc_id bigint, {label_column} int", rows)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = """key row result score lines spans start end owner size home host kept n_words secrets
        lang_pred n_lines removed_lines kept_bytes contaminated length offset label statistics"""
    return docs.withColumns(
        {name: F.lit("extra") for name in [*names.split(), "odd.name"]}
    )


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column's values, or tuples for multiple columns, sorted by `doc_id`."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0] or 0)
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]
