"""Tests for line-level deduplication against a brute-force reference implementation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kerbline.llm import steps
from kerbline.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def brute_force_line_dedup(
    texts: list, min_lines: int = 3, min_chars: int = 200
) -> list[tuple]:
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        trimmed = [(i, line.strip(" \t\v\f\r")) for i, line in enumerate(lines)]
        non_blank, removed = [(i, line) for i, line in trimmed if line], set()
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + 2 * min_lines, len(non_blank)) + 1):
                line_numbers, run = zip(*non_blank[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(line_numbers)
                seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((text and deduped_text, sorted(removed)))
    return results


def cleaned(docs, *args) -> list[tuple]:
    return collect_by_id(remove_repeated_lines(docs, *args), "text", "removed_lines")


def test_removes_later_duplicate_runs_and_keeps_short_matches(spark):
    paragraph = random_text(1, 60)
    texts = [
        f"a\nb\nc\nd\n{paragraph}",
        "own\n  a\r\nb\n\nc\nd\nend",
        "a\nb\nother\nc\nd",
        f"first\n{paragraph}\nlast",
        "same\n" * 6,
    ]
    assert collect_by_id(
        remove_repeated_lines(make_documents(spark, texts)), "text"
    ) == [
        texts[0],
        "own\n\nend",
        texts[2],
        "first\nlast",
        "same\n",
    ]


@pytest.mark.parametrize("limits", [(3, 200), (1, 200), (5, 90)])
def test_matches_brute_force_on_random_texts(spark, limits):
    rng = random.Random(limits[0])
    lines = [
        "",
        " ",
        *(random_text(n, count) for n, count in enumerate([1, 1, 2, 3, 9, 20, 25, 45])),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(40)]
    texts += [*EDGE_CASE_TEXTS * 2, *["\n".join(map(str, range(20_000)))] * 2]
    docs = with_clashing_columns(make_documents(spark, texts))
    assert cleaned(docs, *limits) == brute_force_line_dedup(texts, *limits)


def test_filter_drops_emptied_documents_and_preserves_schema(spark):
    texts = ["a\nb\nc", "a\nb\nc", "a\nb\nc\n", "a\nb\nc\nown", "other", "", None]
    docs = with_clashing_columns(
        make_documents(spark, texts, ids=[None, None, 2, 3, 3, 4, 5])
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars", "n_lines") == [
        *[(None, "a\nb\nc", 5, "extra")] * 2,
        (3, "other", 5, "extra"),
        (3, "own", 3, "extra"),
        (4, "", 0, "extra"),
        (5, None, None, "extra"),
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch, capsys):
    original_write = steps._written
    monkeypatch.setattr(
        steps, "_written", lambda df, target: df.explain() or original_write(df, target)
    )
    result = remove_repeated_lines(make_documents(spark, []))
    result.explain()
    plans = capsys.readouterr().out
    assert not any(name in plans for name in ("Python", "Pandas", "Arrow", "Cartesian"))
    assert result.count() == 0
