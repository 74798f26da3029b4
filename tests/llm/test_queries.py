"""Tests for the built-in queries and the pipeline on the test corpus, against Python references."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from kerbline.llm import queries
from tests.llm import (
    test_credentials,
    test_line_dedup,
    test_quality,
    test_substring_dedup,
)
from tests.llm.corpus import collect_by_id
from tests.llm.test_near_duplicates import (
    brute_force_duplicate_groups as groups_by_brute_force,
)
from tests.llm.test_packing import ids_of
from tests.support import data_dir


def table(scale: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    return table("sf0.001", "documents").sort_values("doc_id").text.tolist()


def contains_any_item(text: str, items: pd.Series) -> bool:
    return any(item.casefold() in text.casefold() for item in items)


def test_substring_dedup_digests_match_brute_force(spark, texts):
    result = queries.substring_dedup(spark, data_dir("sf0.001"))
    expected = zip(
        map(str.encode, texts),
        test_substring_dedup.brute_force_substring_dedup(texts, 400),
    )
    assert collect_by_id(result, *result.columns[1:]) == [
        (
            len(original),
            len(original) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for original, (spans, deduped) in expected
    ]


def test_host_rule_statistics_match_brute_force(spark, texts):
    result = queries.host_quality_rules(spark, data_dir("sf0.001"))
    assert collect_by_id(result, *test_quality.BASE_METRICS, "base_failed") == [
        (*counts, counts[0] < 50 or 2 * counts[-1] > counts[0])
        for counts in map(test_quality.by_brute_force, texts)
    ]
    assert result.where(
        "kept AND base_failed OR NOT kept AND failed_rules = ''"
    ).isEmpty()


def test_secret_scan_digests_match_brute_force(spark, texts):
    def summarize_spans(spans: list[tuple]) -> tuple:
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans).encode()
        return (
            counts["assign"],
            counts["access"],
            counts["hex"],
            hashlib.sha256(serialized).hexdigest(),
        )

    result = queries.secret_scan(spark, data_dir("sf0.001"))
    expected = [
        summarize_spans(test_credentials.by_brute_force(text)) for text in texts
    ]
    assert collect_by_id(result, *result.columns[1:5]) == expected


def test_contamination_flags(spark, texts):
    items = table("sf0.001", "benchmark").text
    result = queries.benchmark_contamination(spark, data_dir("sf0.001"))
    assert collect_by_id(result, "contaminated") == [
        contains_any_item(text, items) for text in texts
    ]


@pytest.mark.parametrize(
    ("query", "fold", "truth", "prediction", "accuracy"),
    [
        (queries.language_id, (0, 5), ("documents", "lang"), "lang_pred", 0.98),
        (queries.quality_scores, (2, 4), ("labels", "quality"), "predicted", 0.96),
        (queries.toxicity_scores, (1, 3), ("labels", "toxic"), "predicted", 0.94),
    ],
    ids=["language", "quality", "toxicity"],
)
def test_held_out_accuracy(spark, query, fold, truth, prediction, accuracy):
    result = query(spark, data_dir("sf0.01")).toPandas()
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
        for doc_id in result.doc_id
    ]
    assert result.held_out.tolist() == in_fold and result.score.between(0, 1).all()
    held_out = result[result.held_out].merge(table("sf0.01", truth[0]), on="doc_id")
    assert (held_out[prediction] == held_out[truth[1]]).mean() >= accuracy


def test_each_pipeline_stage_consumes_previous_stage_output(spark, monkeypatch):
    stage_inputs: list[pd.DataFrame] = []

    def capture_input(stage):
        def run(session, docs, directory):
            stage_inputs.append(
                docs.toPandas().sort_values("doc_id", ignore_index=True)
            )
            return stage(session, docs, directory)

        return run

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001")).toPandas()
    raw, quality_filtered, line_deduped, near_deduped, decontaminated = stage_inputs
    assert all(docs.dtypes.equals(raw.dtypes) for docs in stage_inputs)

    labels_df = table("sf0.001", "labels")
    assert (
        labels_df.doc_id.isin(quality_filtered.doc_id) == labels_df.quality
    ).mean() >= 0.97
    expected_texts = (
        text
        for text, _ in test_line_dedup.brute_force_line_dedup(
            quality_filtered.text.tolist()
        )
    )
    assert line_deduped.text.tolist() == [
        text for text in expected_texts if text.strip()
    ]
    representatives = sorted(
        {
            component
            for _, component in groups_by_brute_force(line_deduped.text.tolist())
        }
    )
    assert near_deduped.doc_id.tolist() == line_deduped.doc_id[representatives].tolist()
    items = table("sf0.001", "benchmark").text
    assert decontaminated.text.tolist() == [
        text for text in near_deduped.text if not contains_any_item(text, items)
    ]
    packed_ids = pieces.sort_values(["doc_id", "piece"]).ids.explode().tolist()
    assert packed_ids == [
        token_id for text in decontaminated.text for token_id in ids_of(text)
    ]
