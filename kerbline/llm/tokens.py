"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbline.llm.arrays import counts_to_offsets, counts_to_group_ids, concat_ranges
from kerbline.llm.documents import text
from kerbline.llm.tasks import Columns, map_blocks
from kerbline.llm.texts import TextBuffer
from kerbline.llm.word_cache import WordCache

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)

_ENCODE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Vocabulary:
    """A file of the `tokenizers` library that every executor can open, and the closing id.

    `drops_white_space` promises that a text's ids are those of its words, one after the other.
    Each executor then encodes a word only once, which is several times faster.
    """

    path: str
    end_id: int
    drops_white_space: bool = False

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with `end_id` after each text, and per-text token counts."""
        texts = TextBuffer(column)
        if self.drops_white_space:
            ids, offsets = _get_word_cache(self.path)(texts)
        else:
            raw_texts = texts.cut(texts.offsets[:-1], texts.offsets[1:] - 1)
            id_lists = _encode(
                self.path, [raw.decode(errors="replace") for raw in raw_texts]
            )
            ids = np.concatenate(id_lists)
            offsets = counts_to_offsets(np.array(list(map(len, id_lists))))
        ids_with_eos = np.insert(
            ids.astype("<u4", copy=False), offsets[1:], self.end_id
        )
        return ids_with_eos, np.diff(offsets) + 1


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the lowercase end-of-word BPE in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary(str(path), end_id=1, drops_white_space=True)


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_word_cache(path: str) -> WordCache:
    return WordCache(partial(_encode, path), np.uint32)


def _encode(path: str, texts: list[str]) -> list[list[int]]:
    encode = partial(_load_tokenizer(path).encode_batch_fast, add_special_tokens=False)
    batch_starts = range(0, len(texts), _ENCODE_BATCH_SIZE)
    return [
        encoding.ids
        for start in batch_starts
        for encoding in encode(texts[start : start + _ENCODE_BATCH_SIZE])
    ]


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int, with_ids: bool = True
) -> DataFrame:
    """Tokenize each document into pieces of `max_tokens` tokens; the last piece may be shorter.

    Each output row has the `doc_id`, the `piece` index, its `start` offset in the document, its
    `length`, the CRC-32 of its ids as little-endian 32-bit integers, and the `ids` if `with_ids` is
    set. Null or empty text yields one piece containing only the EOS token. Every input row is
    treated as a separate document.
    """

    def tokenize_block(block: pa.RecordBatch) -> Columns:
        ids, token_counts = vocabulary.encode(block["text"])
        piece_counts = -(-token_counts // max_tokens)
        row_indices = counts_to_group_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * max_tokens, max_tokens
        )
        offsets = counts_to_offsets(lengths)
        return {
            "doc_id": block["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids_crc32": [zlib.crc32(piece) for piece in np.split(ids, offsets[1:-1])],
            "ids": pa.ListArray.from_arrays(offsets, ids.view("<i4")),
        }

    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    texts = docs.select(F.col("doc_id").cast("bigint"), text())
    return map_blocks(texts, tokenize_block, schema)
