"""Compression-based toxicity scoring, calibrated on documents held out from the dictionaries."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import counts_to_offsets, counts_to_group_ids, sigmoid
from kerbline.llm.compression import (
    NUM_GRADES,
    CompressionDictionaries,
    train_dictionaries,
    extract_windows,
)
from kerbline.llm.documents import binary_labels, text, with_struct_fields
from kerbline.llm.tasks import Columns, split_into_blocks, apply_text_udf
from kerbline.session import create_literal_df

_NUM_FOLDS = 5


class _GradedWindows(NamedTuple):
    """The grade and weight of each window in a batch of texts, and the window count per text."""

    grades: np.ndarray
    shares: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array, dictionaries: CompressionDictionaries
    ) -> _GradedWindows:
        """Grade each window, halving its weight on every repeat within a text to discount spam."""
        windows, offsets = dictionaries.grade(column)
        grades = (windows % NUM_GRADES).astype(np.uint8)
        window_weights = np.ones(len(windows), np.float32)
        hits = np.flatnonzero(grades)
        text_ids = pd.Series(np.searchsorted(offsets, hits, side="right"))
        window_weights[hits] = (
            0.5 ** text_ids.groupby([text_ids, windows[hits]], sort=False).cumcount()
        )
        return cls(grades, window_weights, np.diff(offsets))

    def features(self, grade_weights: np.ndarray) -> np.ndarray:
        """Return per-text features: intercept, maximum subarray sum of scores, and log length."""
        prefix_sums = np.append(0, np.cumsum(grade_weights[self.grades] * self.shares))
        offsets = counts_to_offsets(self.counts).tolist()
        sums_by_text = (
            prefix_sums[start : end + 1] for start, end in zip(offsets, offsets[1:])
        )
        max_sums = np.array(
            [(sums - np.minimum.accumulate(sums)).max() for sums in sums_by_text]
        )
        return np.column_stack(
            [np.ones(len(max_sums)), max_sums.round(6), np.log1p(self.counts)]
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Classifier with per-grade log-likelihood ratios (`weights`) and a logistic `calibration`."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 to every row, replacing any existing column of that name.

        The whole text is scanned and scored by its most toxic span, so a long text does not dilute
        a toxic passage. Text that is null or has no letters or digits scores 0.
        """
        return with_struct_fields(
            docs, apply_text_udf(docs.sparkSession, self._score_block, "score double")
        )

    def _score_block(self, column: pa.Array) -> Columns:
        graded = _GradedWindows.of(column, self.dictionaries)
        scores = sigmoid(graded.features(self.weights) @ self.calibration)
        return {"score": scores * (graded.counts > 0)}


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_training_rows: int = 8_000,
    max_training_bytes: int = 24 << 20,
) -> ToxicityClassifier:
    """Train on the documents labelled 1 (toxic) or 0 (non-toxic) in `labels`, joined on `doc_id`.

    Distinct texts are sampled by hash, with each class capped at half of the row and byte limits.
    Calibration is fitted on out-of-fold grades: each of five folds is graded by dictionaries trained
    on the other four. Without labels, every text that contains a word scores 0.5.
    """
    sample, class_weights = _sample_training_texts(
        docs,
        binary_labels(labels, label_col),
        max_training_rows // 2,
        max_training_bytes // 2,
    )
    folds = [
        sample.take(np.arange(fold, len(sample), _NUM_FOLDS))
        for fold in range(_NUM_FOLDS)
    ]
    fold_freqs = [
        (_count_document_frequencies(fold, 1), _count_document_frequencies(fold, 0))
        for fold in folds
    ]
    toxic_freqs, nontoxic_freqs = (
        sum(counts, Counter()) for counts in zip(*fold_freqs)
    )
    graded = [
        _GradedWindows(
            np.zeros(0, np.uint8), np.zeros(0, np.float32), np.zeros(0, np.int64)
        )
    ]
    for fold, (fold_toxic, fold_nontoxic) in zip(folds, fold_freqs):
        dictionaries = train_dictionaries(
            toxic_freqs - fold_toxic, nontoxic_freqs - fold_nontoxic
        )
        blocks = (
            block for batch in fold.to_batches() for block in split_into_blocks(batch)
        )
        graded.extend(
            _GradedWindows.of(block["text"], dictionaries) for block in blocks
        )
    out_of_fold = _GradedWindows(*map(np.concatenate, zip(*graded)))
    targets = pa.concat_tables(folds)["label"].to_numpy()
    grade_weights = _compute_grade_weights(out_of_fold, targets)
    calibration = _fit_logistic_regression(
        out_of_fold.features(grade_weights), targets, class_weights[targets]
    )
    return ToxicityClassifier(
        train_dictionaries(toxic_freqs, nontoxic_freqs), grade_weights, calibration
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Return sampled texts with their `label`, and class weights that restore the class balance."""
    text_hash = F.xxhash64(text()).alias("lot")
    labelled = (
        docs.select("doc_id", text_hash, F.octet_length(text()).alias("bytes"))
        .join(labels, "doc_id")
        .where(F.col("bytes").between(1, max_bytes))
        .groupBy("lot", "bytes")
        .agg(F.max("label").alias("label"))
    )
    nontoxic, toxic = (
        labelled.where(f"label = {label}").orderBy("lot").limit(max_rows)
        for label in (0, 1)
    )
    selected = nontoxic.union(toxic).toArrow().to_pandas().sort_values(["label", "lot"])
    selected = selected[selected.groupby("label")["bytes"].cumsum() <= max_bytes]
    hash_labels = list(zip(selected["lot"].tolist(), selected["label"].tolist()))
    sample = (
        docs.select(text_hash, text())
        .join(
            F.broadcast(
                create_literal_df(
                    docs.sparkSession, hash_labels, "lot bigint, label int"
                )
            ),
            "lot",
        )
        .distinct()
        .toArrow()
        .sort_by([("label", "ascending"), ("lot", "ascending")])
    )
    total_counts = np.array(
        labels.agg(*(F.count_if(F.col("label") == label) for label in (0, 1))).first()
    )
    sample_counts = np.bincount(selected["label"], minlength=2)
    return sample, (total_counts + 1) / (total_counts.sum() + 2) / (
        (sample_counts + 1) / (len(selected) + 2)
    )


def _count_document_frequencies(sample: pa.Table, label: int) -> Counter[bytes]:
    """Count how many texts with the given label contain each window."""
    counts: Counter[bytes] = Counter()
    texts = sample["text"].filter(sample["label"].to_numpy() == label)
    for content in texts.cast(pa.large_binary()):
        unique_words = " ".join(
            dict.fromkeys(content.as_py().decode(errors="replace").split())
        )
        counts.update(dict.fromkeys(extract_windows(unique_words)).keys())
    return counts


def _compute_grade_weights(graded: _GradedWindows, targets: np.ndarray) -> np.ndarray:
    """Return each grade's toxic to non-toxic log-likelihood ratio, smoothed towards 0 if rare."""
    bin_indices = (
        targets[counts_to_group_ids(graded.counts)] * NUM_GRADES + graded.grades
    )
    counts = np.bincount(bin_indices, graded.shares, 2 * NUM_GRADES).reshape(
        2, NUM_GRADES
    )
    totals = counts.sum(axis=1, keepdims=True) + 1
    nontoxic_probs, toxic_probs = counts / totals + 2 / totals.sum()
    return np.log(toxic_probs / nontoxic_probs)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method. A small L2 penalty keeps coefficients finite on separable data."""
    ridge = np.diag([0.01, 1.0, 1.0])
    coefficients = np.zeros(features.shape[1])
    for _ in range(40):
        predicted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (targets - predicted)) - ridge @ coefficients
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + ridge
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients
