"""Document-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from kerbline.llm.arrays import mix64, window_hashes
from kerbline.llm.tasks import apply_text_udf
from kerbline.llm.texts import TextBuffer

REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

# Byte values counted per statistic. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(b" \t\n\v\f\r")),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:?",
    "n_exclamations": b"!",
    "n_punctuation": string.punctuation.encode(),
}

STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_distinct_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_statistics(spark: SparkSession) -> Column:
    """Return a struct of `STATISTICS` for the `text` column; all are 0 for null or empty text."""
    return apply_text_udf(
        spark, count_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )


def count_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute `STATISTICS` for each text.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier line in the text.
    `n_repeat_words` counts the words covered by a trigram that occurs more than once in the text.
    """
    texts = TextBuffer(column)
    text_ids, (starts, ends) = texts.word_owners, texts.word_spans
    salted_hashes = texts.word_hashes + mix64(np.arange(len(texts)))[text_ids]
    line_text_ids, is_duplicate = _flag_duplicate_lines(texts)
    text_ids_by_stat = {
        "n_words": text_ids,
        "n_distinct_words": text_ids[~pd.Series(salted_hashes).duplicated().to_numpy()],
        "n_short_words": text_ids[ends - starts <= SHORT_WORD_BYTES],
        "n_repeat_words": text_ids[_in_repeated_window(salted_hashes, text_ids)],
        "n_lines": line_text_ids,
        "n_dup_lines": line_text_ids[is_duplicate],
    }
    counts = {
        name: np.bincount(ids, minlength=len(texts))
        for name, ids in text_ids_by_stat.items()
    }
    text_bytes = np.split(texts.data, texts.offsets[1:-1])
    histograms = np.array([np.bincount(data, minlength=256) for data in text_bytes])
    return counts | {
        name: histograms[:, list(byte_values)].sum(1)
        for name, byte_values in _COUNTED_BYTES.items()
    }


def _in_repeated_window(salted_hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    windows = window_hashes(salted_hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(pd.Series(windows).duplicated(keep=False).to_numpy())
    starts = starts[text_ids[starts] == text_ids[starts + REPEAT_WINDOW - 1]]
    is_covered = np.zeros(len(salted_hashes), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _flag_duplicate_lines(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's text index and whether the line occurs earlier in that text."""
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(texts.word_spans[0], ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    text_ids = np.searchsorted(texts.offsets, starts, side="right") - 1
    return (
        text_ids,
        pd.Series(texts.hashes(starts, ends) + mix64(text_ids)).duplicated().to_numpy(),
    )
