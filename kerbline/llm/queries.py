"""Predefined queries over a folder of `documents`, `labels` and `benchmark` Parquet tables.

Each query runs one operator with its default settings and returns results for every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.credentials import STRONG_DETECTORS, with_secrets
from kerbline.llm.decontamination import flag_contaminated
from kerbline.llm.documents import in_fold
from kerbline.llm.host_rules import apply_host_rules
from kerbline.llm.language import fit_language_identifier
from kerbline.llm.line_dedup import remove_repeated_lines
from kerbline.llm.near_duplicates import find_near_duplicate_groups
from kerbline.llm.packing import pack_documents
from kerbline.llm.quality_classifier import fit_quality_classifier
from kerbline.llm.substring_dedup import remove_repeated_substrings
from kerbline.llm.tokens import word_vocabulary
from kerbline.llm.toxicity import fit_toxicity_classifier

DECISION_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return removal counts and a digest of what remains."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines; return the cleaned text and removed line count."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        F.col("n_lines").cast("bigint"),
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "text",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    predictions = fit_language_identifier(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and whether it and its host pass the quality rules."""
    return apply_host_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_verdict",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of at least 0.75."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document piece a position in a 4,096-token training sequence."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, word_vocabulary(), with_ids=False)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score. A quarter of the labels is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    classifier = fit_quality_classifier(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _select_predictions(classifier.score(docs), held_out)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with substituted values."""
    flagged = flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items"),
        "coverage",
        "reparameterised",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity score. A third of the labels is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    classifier = fit_toxicity_classifier(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _select_predictions(classifier.score(docs), held_out)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of strong matches."""

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda s: s.kind == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    return with_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_secrets(detector.kind) for detector in STRONG_DETECTORS),
        F.sha2(format_spans(F.filter("secrets", lambda s: ~s.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def _select_predictions(scored_docs: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)
