"""Document quality classifier using boosted trees over document-level text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.boosted_trees import BoostedTrees, BoostingSettings, fit_trees
from kerbline.llm.documents import binary_labels, with_struct_fields
from kerbline.llm.tasks import Columns, apply_text_udf
from kerbline.llm.text_statistics import STATISTICS, count_statistics, text_statistics

MIN_SCORE = 0.7

# (numerator, denominator) pairs, used as features along with the word count.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_stops", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_punctuation", "word_chars"),
)


def _build_feature_matrix(statistics: Columns) -> np.ndarray:
    counts = {name: np.asarray(statistics[name], np.float64) for name in STATISTICS}
    ratios = [
        counts[num] / np.maximum(counts[denom], 1) for num, denom in _RATIO_FEATURES
    ]
    return np.column_stack([counts["n_words"], *ratios])


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from their text alone, without a shuffle. Null text is treated as empty."""

    trees: BoostedTrees

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column in the range 0 to 1, replacing any existing column of that name."""
        return with_struct_fields(docs, self._scored(docs.sparkSession))

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return rows scoring at least `min_score`, unchanged, or all rows if the model is empty."""
        if not self.trees.leaves.size:
            return docs
        return docs.filter(self._scored(docs.sparkSession)["score"] >= min_score)

    def _scored(self, spark: SparkSession) -> Column:
        return apply_text_udf(spark, self._score_block, "score double")

    def _score_block(self, texts: pa.Array) -> Columns:
        return {
            "score": self.trees.probability(
                _build_feature_matrix(count_statistics(texts))
            )
        }


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 100_000,
    boosting: BoostingSettings = BoostingSettings(),
) -> QualityClassifier:
    """Train a classifier on documents joined to `labels` (1 = good, 0 = bad) on `doc_id`.

    At most `max_training_rows` are sampled by id hash, and only their statistics and labels are
    collected to the driver. With no training rows, every text scores 0.5.
    """
    sample = (
        docs.select("doc_id", text_statistics(docs.sparkSession).alias("statistics"))
        .join(binary_labels(labels, label_col), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "statistics")
        .limit(max_training_rows)
        .select("label", "statistics.*")
        .toArrow()
    )
    return QualityClassifier(
        fit_trees(_build_feature_matrix(sample), sample["label"].to_numpy(), boosting)
    )
