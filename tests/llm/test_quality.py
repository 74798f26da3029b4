"""Tests for text statistics (against a Python reference), host rules and held-out quality scores."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.boosted_trees import BoostingSettings, fit_trees
from kerbline.llm.host_rules import fit_beta_prior, apply_host_rules
from kerbline.llm.quality_classifier import fit_quality_classifier
from kerbline.llm.text_statistics import count_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_labels,
    random_text,
    split_words,
    with_clashing_columns,
    random_words,
)
from tests.support import make_df, collect_sorted_rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def by_brute_force(text: str | None) -> tuple[int, ...]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", " ", " ", "\n", "\r", "\x1f", "\0", "é", "\xa0", "#", "a" * 8]
)


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=60).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_statistics_match_brute_force(texts):
    stats = count_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(stats[name] for name in BASE_METRICS))) == list(
        map(by_brute_force, texts)
    )


def test_rejects_good_pages_from_bad_hosts_but_not_from_small_hosts(spark):
    def make_pages(url: str | None, num_good: int, num_bad: int) -> list[tuple]:
        texts = (
            [random_text(1, 60)] * num_good
            + ["too short"] * num_bad
            + ["### ".join(random_words(1, 60))]
        )
        return [(text, url) for text in texts]

    rows = [
        *(page for n in range(30) for page in make_pages(f"site{n}.example", 30, 1)),
        *make_pages("https://user@WWW.Spam.example:8080/a?b", 2, 20),
        *make_pages("spam.example/other", 2, 20),
        *make_pages("small.example", 1, 1),
        *make_pages(None, 1, 30),
    ]
    texts, sources = zip(*rows)
    accepted_df = apply_host_rules(make_documents(spark, texts, source=sources)).filter(
        "kept"
    )
    assert set(
        collect_sorted_rows(accepted_df, "host", "host_verdict", "failed_rules")
    ) == {
        *(
            (f"site{n}.example", "trusted", failed)
            for n in range(30)
            for failed in ("", "symbols")
        ),
        ("small.example", "suspect", ""),
        ("", "suspect", ""),
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    rows = [{"host_documents": n, "host_failures": k} for n, k in zip(sizes, failures)]
    hosts = make_df(spark, "host_documents bigint, host_failures bigint", rows)
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


def test_host_rules_handle_edge_cases_long_texts_duplicates_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 49),
        random_text(1, 50),
        f"{random_text(2, 150_000)}\n" * 2,
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts, source=[None] * len(texts))
    )
    result = apply_host_rules(docs.union(docs))
    assert collect_by_id(result, *BASE_METRICS)[::2] == list(map(by_brute_force, texts))
    assert collect_sorted_rows(result.filter("kept"), "n_words") == [(50,), (50,)]
    assert apply_host_rules(docs.limit(0)).isEmpty()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    trees = fit_trees(features[:3000], labels[:3000], BoostingSettings(trees=40))
    assert ((trees.probability(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.98


def junk_or_prose(number: int) -> str:
    tokens = random_words(number, 30 + random.Random(number).randrange(200))
    low_quality_texts = {
        0: "### ".join(tokens),
        1: "!! ".join(tokens).upper(),
        2: " ".join(tokens[:3] * 40),
    }
    return low_quality_texts.get(number % 7, " ".join(tokens))


def test_classifier_scores_held_out_and_edge_case_documents(spark):
    docs = with_clashing_columns(
        make_documents(spark, [*map(junk_or_prose, range(500)), *EDGE_CASE_TEXTS])
    )
    labels = [(n, int(n % 7 > 2)) for n in range(300)] * 2 + [
        (None, 1),
        (301, None),
        (0, 1),
    ]
    labels_df = make_labels(spark, "quality", labels)
    classifier = fit_quality_classifier(docs, labels_df, max_training_rows=200)
    scores = collect_by_id(classifier.score(docs), "score")
    assert [score >= 0.7 for score in scores[300:500]] == [
        n % 7 > 2 for n in range(300, 500)
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[500] == scores[501]
    accepted_df = classifier.accepted(docs.union(docs))
    assert accepted_df.columns == docs.columns
    assert accepted_df.count() == 2 * sum(score >= 0.7 for score in scores)


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents(spark, [None, random_text(1, 200_000)])
    classifier = fit_quality_classifier(
        docs.limit(0), make_labels(spark, "quality", [])
    )
    assert collect_by_id(classifier.score(docs), "score") == [0.5, 0.5]
    assert classifier.accepted(docs).count() == 2
    assert classifier.score(docs.limit(0)).isEmpty()
