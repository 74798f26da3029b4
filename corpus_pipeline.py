"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage but the last preserves its input schema.
Intermediate results are materialized as Parquet in the session's shared directory, so losing an
executor recomputes only part of one stage. Every stage returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.decontamination import remove_contaminated
from kerbline.llm.line_dedup import drop_repeated_lines
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.packing import pack_documents
from kerbline.llm.quality_classifier import fit_quality_classifier
from kerbline.llm.queries import read_table
from kerbline.llm.steps import materialize, workspace
from kerbline.llm.tokens import word_vocabulary


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled corpus and drop the documents it rejects.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    training_dfs = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return fit_quality_classifier(*training_dfs).accepted(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences and drop documents left empty as a result.

    `n_chars` is updated to match the text. Documents with null or empty text are unchanged.
    """
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the lowest id in each near-duplicate cluster.

    Documents with null or empty text belong to no cluster and are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty text never matches."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token ids and position.

    Null or empty text counts as one token.
    """
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus-pipeline") as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        stage_name, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir), stage_name)
