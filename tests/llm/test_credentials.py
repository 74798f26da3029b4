"""Tests for detecting standalone and multi-part secrets. All credentials here are fake."""

from __future__ import annotations

import random
import re

from kerbline.llm.credentials import with_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HIGH_ENTROPY_SECRET = "Made/Up0Value1For2Tests3Only4xxxxxxxxxxx"
URL = "https://store.example/v1"

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 20),
    "hex": ("[0-9a-f]+", 24),
}


def by_brute_force(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[match.re.groups]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_secrets_are_the_leftmost_matches_of_each_kind(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        ": ",
        "=",
        '"',
        " ",
        "é😀",
        "AKIA",
        "A1" * 4,
        "0a" * 6,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        f"{random_text(1, 200_000)} {ACCESS_KEY}",
    ]
    secrets_per_doc = collect_by_id(
        with_secrets(with_clashing_columns(make_documents(spark, texts))), "secrets"
    )
    strong_spans = [
        [
            (secret.kind, secret.start, secret.end)
            for secret in secrets
            if not secret.weak
        ]
        for secrets in secrets_per_doc
    ]
    assert strong_spans == list(map(by_brute_force, texts))


def test_weak_matches_require_a_related_match_in_scope(spark):
    cases = {
        HIGH_ENTROPY_SECRET: [],
        f"user=sam {URL}": [],
        f"{ACCESS_KEY}\n{HIGH_ENTROPY_SECRET}": [ACCESS_KEY, HIGH_ENTROPY_SECRET],
        f"{ACCESS_KEY}\n\n{HIGH_ENTROPY_SECRET}": [ACCESS_KEY],
        f"[one]\n{ACCESS_KEY}\n[two]\n{HIGH_ENTROPY_SECRET}": [ACCESS_KEY],
        f"{HIGH_ENTROPY_SECRET}{' ' * 300}{ACCESS_KEY}": [
            HIGH_ENTROPY_SECRET,
            ACCESS_KEY,
        ],
        f"{HIGH_ENTROPY_SECRET}{' ' * 301}{ACCESS_KEY}": [ACCESS_KEY],
        f"{URL} login: sam pwd='t0p!'": [URL, "login: sam", "pwd='t0p!"],
        "pg://sam:t0p@db.example/x": ["pg://sam:t0p@db.example/x", "sam", "t0p"],
        f"{URL}/{HIGH_ENTROPY_SECRET}": [],
        "sam@mail.example at 192.0.2.1": [],
        "sam@mail.example pin=1234 192.0.2.1:22": [
            "sam@mail.example",
            "pin=1234",
            "192.0.2.1:22",
        ],
    }
    secrets_per_doc = collect_by_id(
        with_secrets(make_documents(spark, list(cases))), "secrets"
    )
    matched_texts = [
        [text[secret.start : secret.end] for secret in secrets]
        for text, secrets in zip(cases, secrets_per_doc)
    ]
    assert matched_texts == list(cases.values())


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    docs = make_documents(
        spark,
        [ACCESS_KEY, ACCESS_KEY, HIGH_ENTROPY_SECRET, ACCESS_KEY],
        ids=[1, 1, 1, None],
    )
    assert sorted(map(len, collect_by_id(with_secrets(docs), "secrets"))) == [
        0,
        1,
        1,
        1,
    ]
    assert with_secrets(docs.limit(0)).isEmpty()
