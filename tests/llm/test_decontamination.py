"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

from __future__ import annotations

import pytest

from kerbline.llm import decontamination
from kerbline.llm.decontamination import flag_contaminated, remove_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
    random_words,
)
from tests.support import collect_sorted_rows

QUESTION_TEMPLATE = (
    "{0} buys {3} {4} of flour and gives {1} half of it. Later {2} sells the rest for {5}. "
    "How much flour does {1} have in the end?"
)
BENCHMARK_ITEMS = [
    QUESTION_TEMPLATE.format("Alice", "Bob", "Alice", 12, "kilograms", "$4.50"),
    random_text(1, 40),
    "what colour is the zenith",
    "yes or no",
    " ".join(map(str, range(30))),
    None,
    "",
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def surround_with_random_text(passage: str) -> str:
    return f"{random_text(2, 30)} {passage}\n{random_text(3, 30)}"


@pytest.mark.parametrize(
    "bits", [decontamination._MAX_BITS, 64], ids=["sparse", "saturated"]
)
def test_flags_verbatim_and_reparameterised_items(spark, monkeypatch, bits):
    monkeypatch.setattr(decontamination, "_MAX_BITS", bits)
    cases = {
        surround_with_random_text(BENCHMARK_ITEMS[0]): ([0], False),
        surround_with_random_text(BENCHMARK_ITEMS[0].upper().replace(" ", "!!\n")): (
            [0],
            False,
        ),
        surround_with_random_text(
            QUESTION_TEMPLATE.format("Zoë", "Ravi", "Zoë", "seven", "lbs", "€1,200")
        ): ([0], True),
        # The seller is no longer the buyer, so this is a different question.
        surround_with_random_text(
            QUESTION_TEMPLATE.format("Zoë", "Ravi", "Ravi", 7, "lbs", "$3")
        ): ([], False),
        f"{random_text(4, 3000)} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]}": (
            [1, 2],
            False,
        ),
        surround_with_random_text(" ".join(random_words(1, 40)[10:23])): ([1], False),
        surround_with_random_text(" ".join(random_words(1, 40)[10:22])): ([], False),
        surround_with_random_text("what colour is the"): ([], False),
        "zenith yes or no": ([], False),
        " ".join(map(str, range(100, 140))): ([], False),
        surround_with_random_text(BENCHMARK_ITEMS[4]): ([4], False),
        surround_with_random_text(BENCHMARK_ITEMS[1].title()): ([1], False),
        **{text: ([], False) for text in EDGE_CASE_TEXTS},
    }
    docs = with_clashing_columns(make_documents(spark, list(cases)))
    flagged = flag_contaminated(
        docs, make_benchmark(spark).union(make_benchmark(spark))
    )
    assert collect_by_id(flagged, "item_ids", "reparameterised", "contaminated") == [
        (item_ids, reparameterised, bool(item_ids))
        for item_ids, reparameterised in cases.values()
    ]


def test_removes_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    texts = [
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[1],
        "clean",
        f"{random_text(5, 300_000)} {BENCHMARK_ITEMS[0]}",
        None,
        None,
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts, ids=[1, 1, 1, None, None, None])
    )
    clean_docs = remove_contaminated(docs, make_benchmark(spark))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (None, None),
        (None, None),
        (1, "clean"),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert remove_contaminated(
        make_documents(spark, []), make_benchmark(spark)
    ).isEmpty()
    assert remove_contaminated(
        make_documents(spark, BENCHMARK_ITEMS), make_benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_flags_long_verbatim_match_followed_by_a_different_name(spark):
    long_prefix = f"Alice {random_text(6, 20)}"
    short_prefix = f"Alice {random_text(7, 11)}"
    items = [
        f"{prefix} Alice {random_text(8, 20)}" for prefix in (long_prefix, short_prefix)
    ]
    texts = [
        surround_with_random_text(f"{prefix} Ravi")
        for prefix in (long_prefix, short_prefix)
    ]
    flagged = flag_contaminated(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert collect_by_id(flagged, "item_ids", "reparameterised") == [
        ([0], False),
        ([], False),
    ]


def test_common_phrase_counts_toward_coverage_without_join_explosion(
    spark, monkeypatch
):
    phrase = "which of the following is the best answer to this"
    hit_counts = []
    original_alignments = decontamination._alignments

    def alignments_spy(hits):
        hit_counts.append(hits.count())
        return original_alignments(hits)

    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    items = [f"{phrase} {random_text(100 + i, 20)}" for i in range(200)]
    at_threshold, below_threshold = (
        " ".join(items[5].split()[:num_words]) for num_words in (13, 12)
    )
    texts = [at_threshold, below_threshold, *(f"{phrase} {i}" for i in range(200))]
    flagged = flag_contaminated(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert collect_sorted_rows(
        flagged.filter("contaminated"), "doc_id", "coverage"
    ) == [(0, 13 / 30)]
    assert hit_counts[0] < len(items)
