"""Classify text as toxic or ordinary by which of two Zstandard dictionaries compresses it better.

Often only one word in fifty is abusive, and in a long window its compression gain is masked by
chance matches. Each window is therefore a single delimited word, and each dictionary is trained
only on the windows that are characteristic of its class rather than on whole documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import zstandard
from xxhash import xxh3_64_intdigest

from kerbline.llm.texts import TextBuffer
from kerbline.llm.word_cache import WordCache

# A window's grade is its compressed size with the toxic dictionary, if that is below `NUM_GRADES`
# and at least `_MIN_SAVING` bytes smaller than with the ordinary dictionary. Otherwise it is 0.
NUM_GRADES = 32
_MIN_SAVING = 3

_WINDOW_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]{1,24}")

# Thresholds for a window to be characteristic of toxic text: toxic document frequency, lift over
# ordinary documents, and log-likelihood ratio against equal frequency in both classes.
_MIN_DOCUMENTS = 2
_MIN_LIFT = 8
_MIN_EVIDENCE = 6.0

_TYPICAL_WINDOWS = 4000
_DICTIONARY_BYTES = 128 << 10

# Zstandard dictionary training fails with too few samples.
_MIN_SAMPLES = 64


def extract_windows(content: str) -> list[bytes]:
    """Wrap each word in delimiters so it matches as a whole word and is long enough to compress."""
    normalized = unicodedata.normalize("NFKC", content).casefold()
    return [f"<<<<{word}>>>>".encode() for word in _WINDOW_PATTERN.findall(normalized)]


class CompressionDictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes

    def grade(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return window hashes and per-text offsets. A window's grade is `hash % NUM_GRADES`."""
        return _get_grade_cache(self)(TextBuffer(texts))


def train_dictionaries(
    toxic_counts: Counter[bytes], ordinary_counts: Counter[bytes]
) -> CompressionDictionaries:
    """Train both dictionaries from the per-class document frequency of each window."""
    toxic_prior = (toxic_counts.total() + 1) / (
        toxic_counts.total() + ordinary_counts.total() + 2
    )

    def log_likelihood_ratio(window: bytes) -> float:
        total = toxic_counts[window] + ordinary_counts[window]
        class_stats = (toxic_counts[window], toxic_prior), (
            ordinary_counts[window],
            1 - toxic_prior,
        )
        return sum(
            observed * math.log(observed / total / prior)
            for observed, prior in class_stats
            if observed
        )

    toxic_weights = {
        window: log_likelihood_ratio(window)
        for window, count in toxic_counts.items()
        if count >= _MIN_DOCUMENTS
        and count / toxic_prior
        > _MIN_LIFT * ordinary_counts[window] / (1 - toxic_prior)
        and log_likelihood_ratio(window) > _MIN_EVIDENCE
    }
    ordinary_weights = {
        window: count
        for window, count in ordinary_counts.items()
        if window not in toxic_weights
    }
    return CompressionDictionaries(
        _train_dictionary(toxic_weights), _train_dictionary(ordinary_weights)
    )


def _train_dictionary(weights: dict[bytes, float]) -> bytes:
    windows = [window for window, _ in Counter(weights).most_common(_TYPICAL_WINDOWS)]
    if not windows:
        return b""
    samples = windows * (2 + _MIN_SAMPLES // len(windows))
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=2000, d=6, split_point=1.0
    )
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        9, min_match=4, search_log=8, write_dict_id=False, write_content_size=False
    )
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=settings)


@lru_cache(maxsize=1)
def _get_grade_cache(dictionaries: CompressionDictionaries) -> WordCache:
    compress_toxic, compress_ordinary = (
        _build_compressor(dictionary).compress for dictionary in dictionaries
    )

    def hash_with_grade(window: bytes) -> int:
        toxic_size = len(compress_toxic(window))
        is_likely_toxic = toxic_size < NUM_GRADES and toxic_size + _MIN_SAVING <= len(
            compress_ordinary(window)
        )
        return (
            xxh3_64_intdigest(window) // NUM_GRADES * NUM_GRADES
            + toxic_size * is_likely_toxic
        )

    def encode_words(words: Sequence[str]) -> list[list[int]]:
        return [
            [hash_with_grade(window) for window in extract_windows(word)]
            for word in words
        ]

    return WordCache(encode_words, np.uint64, capacity=3_000_000)
