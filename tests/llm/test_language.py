"""Tests for language identification: finite-difference gradient checks and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from kerbline.llm.byte_network import ByteNetwork, NetworkSettings, train_network
from kerbline.llm.language import fit_language_identifier
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)

# Syllables of synthetic languages. The first two share their letters and differ only in bigrams.
SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["ko", "ti", "ma"], "cc": "абвгдеж"}


def random_sentence(language: str, seed: int, num_words: int) -> str:
    return random_text(seed, num_words, letters=SYLLABLES[language])


@pytest.fixture(scope="module")
def identifier(spark):
    languages = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 10
    texts = [random_sentence(language, i, 60) for i, language in enumerate(languages)]
    docs = make_documents(
        spark, [*texts, None, "123", "kato"], lang=[*languages, "dd", "dd", None]
    )
    return fit_language_identifier(
        with_clashing_columns(docs), 600, NetworkSettings(steps=200)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(6, size=(9, 20), dtype=np.uint8)
    labels = np.arange(9) % 3
    trained = train_network(windows, labels, NetworkSettings(window_bytes=20, steps=2))
    network = ByteNetwork(
        *(param + rng.normal(0, 0.01, param.shape) for param in trained)
    )

    def compute_loss(model: ByteNetwork) -> float:
        return -np.log(model.probabilities(windows)[np.arange(9), labels]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_held_out_texts_in_lower_and_upper_case(spark, identifier):
    languages = list(SYLLABLES) * 20
    texts = [
        random_sentence(language, 1000 + i, 3 + i)
        for i, language in enumerate(languages)
    ]
    docs = make_documents(spark, texts + [text.upper() for text in texts])
    assert identifier.languages == tuple(SYLLABLES)
    assert collect_by_id(identifier.predict(docs), "lang_pred") == languages * 2


def test_scores_long_text_without_truncation(spark, identifier):
    text = f"{random_sentence('aa', 1, 30_000)} {random_sentence('bb', 2, 90_000)}"
    (prediction,) = collect_by_id(
        identifier.predict(make_documents(spark, [text])), "lang_pred", "score"
    )
    assert prediction == ("bb", pytest.approx(0.75, abs=0.03))


def test_handles_non_alphabetic_text_missing_labels_and_empty_input(spark, identifier):
    texts = [None, "", " \n", "12 + 3 😀"]
    docs = with_clashing_columns(make_documents(spark, texts, ids=[1, 1, 2, None]))
    assert (
        collect_by_id(identifier.predict(docs), "lang_pred", "score")
        == [("und", 0.0)] * 4
    )
    assert identifier.predict(docs.limit(0)).isEmpty()
    unlabelled = make_documents(spark, ["kato"], lang=[None])
    assert collect_by_id(
        fit_language_identifier(unlabelled).predict(unlabelled), "lang_pred"
    ) == ["und"]
