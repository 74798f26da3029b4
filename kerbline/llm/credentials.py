"""Detect secrets in text, including multi-part credentials.

Some secrets can be identified by their format alone. Other strings, such as user names, URLs and
random-looking tokens, are common and only sensitive when the rest of a credential appears nearby.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.documents import (
    KEY_TYPE,
    document_key,
    join_findings,
    text,
    unpack_rows,
)
from kerbline.llm.steps import materialize
from kerbline.llm.tasks import Columns, map_blocks

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialDetector:
    """Regex detector for one kind of credential part.

    Reports the leftmost non-overlapping matches of `pattern` whose last group (or the whole match,
    if there are no groups) has at least `min_length` characters. `hint` is an RE2 prefilter that
    must accept every text containing a match; it lets most texts skip the slower search. A `weak`
    part is reported only when linked to another part.
    """

    kind: str
    role: str
    pattern: str
    hint: str
    min_length: int = 1
    weak: bool = False

    def spans(self, content: str) -> Iterator[tuple[int, int]]:
        pattern = re.compile(self.pattern, re.ASCII)
        for match in pattern.finditer(content):
            if len(match[pattern.groups]) >= self.min_length:
                yield match.span()


def _build_assignment_detector(
    kind: str, role: str, key_pattern: str, value_chars: str, **options
) -> CredentialDetector:
    """Build a case-insensitive detector for `key = value` and `key: value` assignments."""
    assignment = rf"""(?i){key_pattern}["']?\x20*[:=]"""
    return CredentialDetector(
        kind,
        role,
        rf"""{assignment}\x20*["']?({value_chars}+)""",
        assignment,
        **options,
    )


STRONG_DETECTORS = (
    _build_assignment_detector(
        "assign",
        SECRET,
        "(password|passwd|secret|token|api_?key)",
        "[A-Za-z0-9+/_.=-]",
        min_length=6,
    ),
    CredentialDetector("access", IDENTIFIER, "AKIA[A-Z0-9]+", "AKIA", min_length=20),
    CredentialDetector("hex", SECRET, "[0-9a-f]{24,}", "[0-9a-f]{24}"),
)

WEAK_DETECTORS = (
    _build_assignment_detector(
        "account",
        IDENTIFIER,
        "(user(?:_?name|_?id)?|login|(?:client|app|account|tenant|key)[_-]?s?id)",
        "[A-Za-z0-9@_.-]",
        min_length=2,
        weak=True,
    ),
    CredentialDetector(
        "session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b", "ASIA", weak=True
    ),
    _build_assignment_detector(
        "passphrase",
        SECRET,
        r"(password|passwd|passphrase|pwd|(?:\b|_)(?:pass|pin)|(?:secret|access|private)[_-]?key)",
        r"""[^\s"',;]""",
        min_length=3,
        weak=True,
    ),
    CredentialDetector(
        "random",
        SECRET,
        r"(?<![\w+/-])(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]{20,}={0,2}",
        r"[\w+/-]{10}\d|\d[\w+/-]{10}",
        weak=True,
    ),
    CredentialDetector(
        "url_account", IDENTIFIER, r"(?<=://)[^\s/:@]+(?=:[^\s/@]+@)", "://", weak=True
    ),
    CredentialDetector(
        "url_password", SECRET, r"(?<=:)[^\s/:@]+(?=@[\w.-]+[:/])", "://", weak=True
    ),
    CredentialDetector(
        "url",
        ENDPOINT,
        r"""\b[A-Za-z][\w+:]{1,24}://[^\s"'<>]*[\w/]""",
        "://",
        weak=True,
    ),
    CredentialDetector(
        "email",
        IDENTIFIER,
        r"(?<![\w.+:-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
        "@",
        weak=True,
    ),
    CredentialDetector(
        "ip",
        ENDPOINT,
        r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b",
        r"\d\.\d+\.\d",
        weak=True,
    ),
    _build_assignment_detector(
        "host", ENDPOINT, "(host(?:name)?|server|endpoint)", r"[\w.:/-]", weak=True
    ),
)

DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# A scope ends at a blank line, a line of dashes, or before a [section] heading.
_SCOPE_END_PATTERN = re.compile(
    r"\n(?=[ \t\r]*\n|---+[ \t\r]*\n|\[[^\]\n]+\][ \t\r]*\n)"
)

_PART_FIELDS = ("scope", "start", "end", "rank", "kind", "role", "weak")
_PARTS_SCHEMA = (
    f"key {KEY_TYPE}, scope int, start int, end int, rank int, kind string, role string, "
    "weak boolean"
)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[CredentialDetector] = DETECTORS,
    max_gap: int = 300,
) -> DataFrame:
    """Return one row per finding: document `key`, `kind`, `role`, `start`, `end` and `linked`.

    Offsets are in code points and `end` is exclusive. Two parts are linked if one is a secret and
    the other an identifier or endpoint, they share a scope, and they are at most `max_gap`
    characters apart. Weak parts are reported only if linked. Random-looking text inside another
    part, such as a URL path, is not linked to that part. Findings are deduplicated across rows with
    the same id and text.
    """
    parts = materialize(
        _find_candidate_parts(docs, detectors).distinct(), "credential-parts"
    )

    def explode_range_bins(margin: int) -> DataFrame:
        start = F.col("start") - margin
        end = F.col("end") + margin
        bins = F.sequence(F.floor(start / (max_gap + 1)), F.floor(end / (max_gap + 1)))
        return parts.withColumn("cell", F.explode(bins))

    linked_parts = (
        explode_range_bins(0)
        .alias("part")
        .join(
            explode_range_bins(max_gap).alias("other"),
            _parts_link_condition(max_gap),
            "left_semi",
        )
        .select("key", "rank", "start", F.lit(True).alias("linked"))
        .distinct()
    )
    return (
        parts.join(linked_parts, ["key", "rank", "start"], "left")
        .fillna(False, ["linked"])
        .filter(F.col("linked") | ~F.col("weak"))
    )


def _parts_link_condition(max_gap: int) -> Column:
    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"part.{name}"), F.col(f"other.{name}")

    def columns_equal(name: str) -> Column:
        return F.col(f"part.{name}") == F.col(f"other.{name}")

    gap = F.greatest(*get_column_pair("start")) - F.least(*get_column_pair("end"))
    has_exactly_one_secret = (F.col("part.role") == SECRET) != (
        F.col("other.role") == SECRET
    )
    has_generic_token = F.arrays_overlap(
        F.array(*get_column_pair("kind")), F.lit(["hex", "random"])
    )
    is_nearby = (
        columns_equal("key")
        & columns_equal("scope")
        & columns_equal("cell")
        & (gap <= max_gap)
    )
    return is_nearby & has_exactly_one_secret & ~(has_generic_token & (gap < 0))


def _find_candidate_parts(
    docs: DataFrame, detectors: Sequence[CredentialDetector]
) -> DataFrame:
    def scan_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
        prefilter_mask = np.array(
            [pc.match_substring_regex(texts, detector.hint) for detector in detectors]
        )
        row_indices, parts = [], []
        for row_index in np.flatnonzero(prefilter_mask.any(axis=0)).tolist():
            content = texts[row_index].as_py().decode(errors="replace")
            scope_ends = [match.end() for match in _SCOPE_END_PATTERN.finditer(content)]
            for rank in np.flatnonzero(prefilter_mask[:, row_index]).tolist():
                detector = detectors[rank]
                for start, end in detector.spans(content):
                    scope = bisect_right(scope_ends, start)
                    row_indices.append(row_index)
                    parts.append(
                        (
                            scope,
                            start,
                            end,
                            rank,
                            detector.kind,
                            detector.role,
                            detector.weak,
                        )
                    )
        columns = {
            name: [part[i] for part in parts] for i, name in enumerate(_PART_FIELDS)
        }
        return {"key": batch["key"].take(pa.array(row_indices, pa.int64())), **columns}

    return map_blocks(docs.select(document_key(), text()), scan_batch, _PARTS_SCHEMA)


def with_secrets(
    docs: DataFrame,
    detectors: Sequence[CredentialDetector] = DETECTORS,
    max_gap: int = 300,
) -> DataFrame:
    """Add a `secrets` column with each row's findings, sorted by start offset, then detector order.

    The array is empty for null or empty text. Any existing `secrets` column is replaced.
    """
    finding = F.struct("start", "rank", "end", "kind", "role", "weak", "linked")
    findings_df = (
        find_secrets(docs, detectors, max_gap)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(finding)).alias("secrets"))
    )
    joined_df = join_findings(docs, materialize(findings_df, "secrets"))
    return unpack_rows(joined_df, {"secrets": F.coalesce("secrets", F.array())})
