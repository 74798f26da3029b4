"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from kerbline.llm import linking
from kerbline.llm.arrays import mix64
from kerbline.llm.components import connected_components
from kerbline.llm.documents import document_key
from kerbline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similarity_join,
)
from kerbline.llm.part_enum import PartEnum
from kerbline.llm.steps import workspace
from kerbline.llm.tally import HashCounter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    split_words,
    with_clashing_columns,
    random_words,
)
from tests.support import make_df, collect_sorted_rows


def find_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def shingle_sets(texts: list, width: int = 5) -> list[set]:
    sets = []
    for text in texts:
        tokens = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        sets.append({tuple(tokens[i : i + width]) for i in starts})
    return sets


def find_similar_pairs(
    sets: list[set], threshold_pct: int = 75
) -> dict[tuple[int, int], float]:
    return {
        (i, j): overlap / (len(a) + len(b) - overlap)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    }


def brute_force_duplicate_groups(
    texts: list, width: int = 5, threshold_pct: int = 75
) -> list[tuple[int, int]]:
    sets = shingle_sets(texts, width)
    return list(
        zip(
            map(len, sets),
            find_connected_components(
                len(sets), find_similar_pairs(sets, threshold_pct)
            ),
        )
    )


def collect_duplicate_groups(docs, *args) -> list[tuple[int, int]]:
    return collect_by_id(
        find_near_duplicate_groups(docs, *args), "n_shingles", "component_id"
    )


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    edited = list(words)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"w{rng.randrange(10**9)}"
    return " ".join(edited)


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(50, 2, 1, 1), PartEnum(90, 5, 2, 1.2), PartEnum(100, 1, 0)],
)
def test_sets_at_threshold_share_a_required_signature(scheme):
    rng = np.random.default_rng(0)

    def get_required_signatures(features: np.ndarray) -> set[int]:
        required = set()
        for band in scheme.bands(len(features)):
            signatures = scheme.signatures(np.sort(features), band)[0].ravel()
            required.update(
                signatures[scheme.needed(np.argsort(signatures), len(features), band)]
            )
        return required

    for union_size in [*range(1, 180), *range(1, 40), 1365, 1366, 4000]:
        features = rng.integers(2**64, size=union_size, dtype=np.uint64)
        diff_size = union_size * (100 - scheme.percent) // 100
        for right_only in {0, diff_size // 2}:
            assert get_required_signatures(
                features[right_only:]
            ) & get_required_signatures(features[: union_size - diff_size + right_only])


def test_groups_match_brute_force_on_duplicates_chains_and_edge_cases(spark):
    rng = random.Random(1)
    long_words = random_words(1, 20_000)
    chain = random_words(2, 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "Few Words",
        "few\twords",
        "ÉCOLE du soir",
        "école du soir",
        " ".join(long_words),
        apply_random_edits(long_words, 300, rng),
        *(" ".join(chain[i : i + 100]) for i in range(0, 300, 12)),
        # Sharing 75 of 100 shingles meets the Jaccard threshold; 74 of 100 does not.
        *(" ".join(random_words(3, 104)[:count]) for count in (104, 79)),
        *(" ".join(random_words(4, 104)[:count]) for count in (104, 78)),
        *(
            apply_random_edits(random_words(5, 120), rng.randint(1, 4), rng)
            for _ in range(120)
        ),
        *(
            f"{random_text(6, 60)} {random_text(n + 10, rng.randint(1, 40))}"
            for n in range(120)
        ),
        "again " * 500,
        "again " * 7,
    ]
    rng.shuffle(texts)
    assert collect_duplicate_groups(
        with_clashing_columns(make_documents(spark, texts))
    ) == brute_force_duplicate_groups(texts)


def test_similarity_join_returns_all_class_pairs_and_counts_duplicate_links(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "_BLOCK_MEMBERS", 16)
    rng = random.Random(7)
    chain = random_words(2, 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(chain[i : i + 100]) for i in range(0, 300, 6)),
        *(
            " ".join(random_words(3, 104)[:count])
            for count in (104, 104, 79, 79, 79, 78)
        ),
        *(
            apply_random_edits(random_words(5, 120), rng.randint(0, 3), rng)
            for _ in range(120)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(4, 40))) for _ in range(150)),
    ]
    rng.shuffle(texts)
    sets = shingle_sets(texts)
    edges = find_similar_pairs(sets)
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    degrees = [sum(doc_id in edge for edge in edges) for doc_id in range(len(sets))]
    expected_pairs = [
        (a, b, jaccard)
        for (a, b), jaccard in edges.items()
        if (a, b) == (class_ids[a], class_ids[b])
    ]
    members, pairs = similarity_join(
        with_clashing_columns(make_documents(spark, texts))
    )
    assert collect_by_id(members, "class_id", "n_links") == list(
        zip(class_ids, degrees)
    )
    assert sorted(map(tuple, pairs.collect())) == expected_pairs


def test_similarity_join_handles_null_ids_duplicate_rows_and_empty_input(spark):
    text = random_text(1, 104)
    docs = make_documents(spark, [text, text, f"{text} more", None], [4, 4, None, 5])
    members, pairs = similarity_join(docs)
    assert collect_by_id(members, "class_id", "n_links") == [
        (None, 2),
        (4, 2),
        (4, 2),
        (5, 0),
    ]
    assert pairs.collect() == [(None, 4, 100 / 101)]
    assert [df.count() for df in similarity_join(docs.limit(0))] == [0, 0]


def test_groups_match_brute_force_on_small_sets_with_few_features(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(400)
    ]
    assert collect_duplicate_groups(
        make_documents(spark, texts), 1, PartEnum(70)
    ) == brute_force_duplicate_groups(texts, 1, 70)


def test_large_group_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = linking._verified

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(linking, "_verified", spy_verify)
    rng = random.Random(3)
    texts = [apply_random_edits(random_words(1, 200), 1, rng) for _ in range(1000)] + [
        random_text(2, 50)
    ] * 1000
    assert [
        group for _, group in collect_duplicate_groups(make_documents(spark, texts))
    ] == [0] * 1000 + [1000] * 1000
    assert sum(pair_counts) < 10 * 1000


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    texts = [
        random_text(1, 90),
        random_text(1, 90),
        random_text(1, 88),
        *(random_text(n, 9) for n in (2, 3, 4)),
        "",
        "",
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts, ids=[5, 5, 7, 8, 8, None, 1, 2])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (5,),
        (8,),
        (8,),
    ]


def test_handles_empty_input(spark):
    assert collect_duplicate_groups(make_documents(spark, [])) == []


def test_finds_connected_components_across_multiple_shards(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(400, n) for n in range(401, 700)]
        + [(800, 801)]
    )
    edges_df = make_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges]
    )
    members = defaultdict(list)
    with workspace(spark, "test") as checkpoint:
        for node, component in collect_sorted_rows(
            connected_components(edges_df, checkpoint, shard_edges=150)
        ):
            members[component].append(node)
    assert sorted(members.values()) == [[*range(301)], [*range(400, 700)], [800, 801]]


def test_hash_counter_counts_across_chunks_and_buckets(spark):
    def compute_hashes(batch):
        ids = batch["key"].field("doc_id").to_numpy()
        row_indices = np.tile(np.arange(len(ids)), 3)
        return row_indices, mix64(
            np.concatenate([ids + 100, ids % 50, np.full(len(ids), -1)])
        )

    counter = HashCounter(expected=300, chunk=40)
    docs = make_documents(spark, [""] * 100).repartition(3)
    rows = counter.recurring(
        docs.select(document_key(), "text"), compute_hashes
    ).collect()
    assert len(rows) == 100
    for key, *buffers in rows:
        hashes, counts = (np.frombuffer(buffer, np.int64) for buffer in buffers)
        pair_hash, common_hash = counter.shorten(mix64(np.array([key.doc_id % 50, -1])))
        assert sorted(zip(counts, hashes)) == [(2, pair_hash), (100, common_hash)]
