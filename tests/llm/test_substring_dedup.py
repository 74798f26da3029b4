"""Tests for substring deduplication against brute-force window counts and a naive suffix sort."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from kerbline.llm import substring_dedup
from kerbline.llm.collection_bwt import StringCollection, build_suffix_tables
from kerbline.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)


def brute_force_substring_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + length] for content in contents for i in range(len(content))
    )
    results = []
    for content in contents:
        removed_mask = [False] * len(content)
        for i in range(len(content) - length + 1):
            if window_counts[content[i : i + length]] > 1:
                removed_mask[i : i + length] = [True] * length
        runs = groupby(range(len(removed_mask)), removed_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        deduped = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in removed_runs], deduped))
    return results


def collect_dedup_results(docs, *args, **kwargs) -> list[tuple]:
    result = remove_repeated_substrings(docs, *args, **kwargs)
    return collect_by_id(result, "removed_spans", "kept_bytes")


@pytest.mark.parametrize("alphabet", [1, 2, 5, 70_000])
def test_suffix_tables_match_naive_suffix_sort(tmp_path, alphabet):
    rng = random.Random(alphabet)
    groups = [
        [
            rng.choices(range(1, alphabet + 1), k=size)
            for size in (max_length, 9, 9, 4, 1, 0)
        ]
        for max_length in (9, 30, 300)
    ]
    collections = [
        StringCollection(
            np.array(
                [string + [0] * (len(group[0]) - len(string)) for string in group]
            ).T
        )
        for group in groups
    ]
    tables = build_suffix_tables(collections, str(tmp_path))
    for table, collection, strings in zip(tables, collections, groups, strict=True):
        suffixes = sorted(
            (string[offset:], string_id, offset)
            for string_id, string in enumerate(strings)
            for offset in range(len(string) + 1)
        )
        lcp = [0] + [
            len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)
        ]
        assert table.bwt.tolist() == [
            offset and strings[string_id][offset - 1]
            for _, string_id, offset in suffixes
        ]
        assert table.lcp.tolist() == lcp
        repeats = collection.longest_repeats(table)
        for rank, (suffix, string_id, offset) in enumerate(suffixes):
            assert not suffix or repeats[offset, string_id] == max(lcp[rank : rank + 2])
    assert not list(tmp_path.iterdir())


def test_matches_brute_force_on_varied_repeats_at_default_length(spark):
    passage = random_text(1, 300)
    other_passage = random_text(2, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(3, 90)} {passage} {random_text(4, 20)}",
        f"{passage[:700]}!{passage[701:]}",
        f"A{other_passage[:400]}A{other_passage[500:899]}A",
        f"B{other_passage[:400]}B{other_passage[500:899]}B",
        f"é{other_passage[1000:1398]}é",
        f"©{other_passage[1000:1398]}è",
        "a" * 400,
        "b" * 401,
        "start " + "again " * 900,
        random_text(5, 50) * 7,
        f"{random_text(6, 100)} {random_text(7, 30_000)} {random_text(6, 100)}",
        *[random_text(8, 200)] * 3,
        *["short copy"] * 2,
        # Concatenated, the next two texts duplicate the third, but matches must not span documents.
        random_text(9, 200)[:300],
        random_text(9, 200)[300:600],
        random_text(9, 200)[:300] + "\n" + random_text(9, 200)[300:600],
    ]
    assert collect_dedup_results(
        with_clashing_columns(make_documents(spark, texts))
    ) == brute_force_substring_dedup(texts, 400)


@pytest.mark.parametrize("length", [1, 13, 16])
def test_matches_brute_force_on_random_texts_with_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(150))) + chr(48 + n)
        for n in range(40)
    ]
    assert collect_dedup_results(
        make_documents(spark, texts), length
    ) == brute_force_substring_dedup(texts, length)


def test_splits_partition_skewed_by_frequent_passage(spark, monkeypatch):
    passage = random_text(1, 16)
    max_partition_sizes = []
    original_index = substring_dedup._RepeatFinder._indexed

    def spy_index(finder, excerpts, total):
        sizes = Counter()
        for row in excerpts.collect():
            sizes[row.home] += len(row.text)
        max_partition_sizes.append(max(sizes.values(), default=0))
        return original_index(finder, excerpts, total)

    monkeypatch.setattr(substring_dedup._RepeatFinder, "_indexed", spy_index)
    texts = [
        f"{random_text(n + 2, 9)} {passage} {random_text(n + 5000, 9)}"
        for n in range(1500)
    ]
    assert collect_dedup_results(
        make_documents(spark, texts), 64, shard_bytes=40_000
    ) == brute_force_substring_dedup(texts, 64)
    assert len(max_partition_sizes) == 2 and max_partition_sizes[0] <= 40_000


def test_deduplicates_by_content_regardless_of_duplicate_or_null_ids(spark):
    texts = [
        random_text(1, 100),
        random_text(1, 100),
        random_text(2, 100),
        random_text(3, 100),
        random_text(4, 100),
    ]
    result = collect_dedup_results(make_documents(spark, texts, ids=[1, 1, 2, 2, None]))
    assert sorted(result) == sorted(brute_force_substring_dedup(texts, 400))


def test_handles_empty_input(spark):
    assert collect_dedup_results(make_documents(spark, [])) == []


def test_round_folder_without_uri_scheme_follows_spark_path_resolution(spark, tmp_path):
    docs = make_documents(spark, ["abcdefgh", "xabcdefghy"])
    result = remove_repeated_substrings(
        docs, 8, round_folder=os.path.relpath(tmp_path / "5% é")
    )
    assert collect_by_id(result, "kept_bytes") == [b"", b"xy"]
