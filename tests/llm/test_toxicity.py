"""Tests for the toxicity classifier on held-out documents."""

from __future__ import annotations

import random

import pytest

from kerbline.llm.toxicity import fit_toxicity_classifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_labels,
    with_clashing_columns,
    random_words,
)

# Made-up insults.
INSULTS = ["zorkwit", "blatherjack", "quog", "snivvet", "wazzlehead", "gripthunk"]
VOCABULARY = random_words(0, 1500)


def random_message(seed: int, num_words: int, num_insults: int) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=num_words) + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [int(n % 5 == 0) for n in range(400)]
    docs = make_documents(
        spark, [random_message(n, 60 + n, 4 * label) for n, label in enumerate(labels)]
    )
    invalid_labels = [(1, None), (None, 1), (2, 1), (3, 7)]
    labels_df = make_labels(
        spark, "toxic", [*enumerate(labels), *enumerate(labels), *invalid_labels]
    )
    return fit_toxicity_classifier(with_clashing_columns(docs.union(docs)), labels_df)


def test_held_out_accuracy(spark, classifier):
    texts = [
        random_message(1000 + n, 40 + 2 * n, n % 2 * (3 + n // 50)) for n in range(200)
    ]
    scores = collect_by_id(classifier.score(make_documents(spark, texts)), "score")
    assert sum((score >= 0.7) == n % 2 for n, score in enumerate(scores)) >= 196


def test_detects_uppercase_toxicity_at_end_of_long_text(spark, classifier):
    long_text = random_message(1, 200_000, 0)
    docs = make_documents(
        spark, [long_text, f"{long_text} {random_message(2, 60, 5).upper()}"]
    )
    clean_score, toxic_score = collect_by_id(classifier.score(docs), "score")
    assert clean_score < 0.3 and toxic_score > 0.7


def test_handles_edge_cases_duplicate_rows_and_empty_input(spark, classifier):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS))
    scores = collect_by_id(classifier.score(docs.union(docs)), "score")
    assert scores[:6] == [0.0] * 6 and scores[::2] == scores[1::2] and max(scores) < 0.3
    assert classifier.score(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("marks", [[], [(0, 0)], [(0, 1)]])
def test_returns_scores_with_insufficient_labels(spark, marks):
    docs = make_documents(spark, ["some words", None])
    model = fit_toxicity_classifier(docs, make_labels(spark, "toxic", marks))
    text_score, null_text_score = collect_by_id(model.score(docs), "score")
    assert null_text_score == 0 and text_score == pytest.approx(
        marks[0][1] if marks else 0.5, abs=0.1
    )
