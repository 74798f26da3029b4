"""Tests for best-fit packing against a linear scan of bins, and for lossless token ID round trips."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm.packing import best_fit, pack_documents, build_training_sequences
from kerbline.llm.texts import TextBuffer
from kerbline.llm.tokens import Vocabulary, word_vocabulary
from kerbline.llm.word_cache import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

TOKENIZER = Tokenizer.from_file(word_vocabulary().path)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x85", "\xa0", "'s", "ΟΣ", "́", "İ", "<|endoftext|>"]
)


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_assigns_each_item_to_fullest_bin_that_fits(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=500)
    bin_loads = Counter()
    for length, (bin_id, offset) in zip(lengths, best_fit(lengths, capacity)):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        assert offset == bin_loads[bin_id] == best_load
        bin_loads[bin_id] += length


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, _ = word_vocabulary().encode(pa.array(texts))
    assert ids.tolist() == [token_id for text in texts for token_id in ids_of(text)]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [*EDGE_CASE_TEXTS, "two  spaces"]
    ids, _ = Vocabulary(path, end_id=1).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(path)
    assert ids.tolist() == [
        token_id for text in texts for token_id in ids_of(text, tokenizer)
    ]


def test_word_cache_resets_when_full():
    cache = WordCache(
        lambda words: [list(word.encode()) for word in words], np.uint8, capacity=50
    )
    for text in (random_text(1, 40), random_text(2, 40), random_text(1, 60)):
        assert cache(TextBuffer(pa.array([text])))[
            0
        ].tobytes().decode() == text.replace(" ", "")


def test_sequences_contain_every_token_once_and_are_nearly_full(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 20_000),
        *(random_text(n, n % 23) for n in range(1200)),
    ]
    docs = with_clashing_columns(make_documents(spark, texts))
    packed_df = pack_documents(
        docs, word_vocabulary(), sequence_tokens=64, shard_pieces=800
    )
    sequences = {
        row.sequence_id: row.ids
        for row in build_training_sequences(packed_df).collect()
    }
    reconstructed = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.start == len(reconstructed[row.doc_id]) == 64 * row.piece
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        reconstructed[row.doc_id] += ids
    assert reconstructed == list(map(ids_of, texts))
    num_tokens = sum(map(len, reconstructed))
    assert sum(map(len, sequences.values())) == num_tokens
    assert (
        max(map(len, sequences.values())) == 64
        and len(sequences) < 1.02 * num_tokens / 64
    )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs = make_documents(spark, ["a b", "a b", None], ids=[1, 1, None])
    placements = (
        pack_documents(docs, word_vocabulary())
        .select("offset", "doc_id", "length")
        .collect()
    )
    assert sorted(placements) == [(0, 1, 3), (3, 1, 3), (6, None, 1)]
    assert pack_documents(docs.limit(0), word_vocabulary()).isEmpty()
