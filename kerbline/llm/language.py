"""Language identification using a byte-level CNN trained on the corpus's own labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import counts_to_offsets, concat_ranges
from kerbline.llm.byte_network import ByteNetwork, NetworkSettings, train_network
from kerbline.llm.documents import text, with_struct_fields
from kerbline.llm.tasks import Columns, apply_text_udf
from kerbline.operators.keys import top_per_key

UNDETERMINED = "und"

_WINDOWS_PER_DOCUMENT = 8

# Spark applies a per-key limit before the shuffle only if the limit is below 1,000 rows.
_WINDOWS_PER_SAMPLE = 900


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: ByteNetwork | None
    window_bytes: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` columns, overwriting any with the same name.

        The full text is split into windows, and the score is the language's length-weighted mean
        probability across them. Ties resolve to the first language in sort order. Texts that are
        null or have no letters get `und` and a score of 0, as do all texts if the model had no
        training data.
        """
        schema = "lang_pred string, score double"
        return with_struct_fields(
            docs, apply_text_udf(docs.sparkSession, self._predict_block, schema)
        )

    def _predict_block(self, column: pa.Array) -> Columns:
        texts = _decode_lowercase(column)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows = [row for row, value in enumerate(texts) if any(map(str.isalpha, value))]
        if rows and self.languages:
            windows, counts, window_lengths = _build_byte_windows(
                [texts[row] for row in rows], self.window_bytes
            )
            weighted_probs = (
                self.network.probabilities(windows) * window_lengths[:, None]
            )
            language_scores = np.add.reduceat(
                weighted_probs, counts_to_offsets(counts)[:-1]
            )
            predictions[rows] = np.array(self.languages, object)[
                language_scores.argmax(axis=1)
            ]
            scores[rows] = language_scores.max(axis=1) / language_scores.sum(axis=1)
        return {"lang_pred": predictions, "score": scores}


def fit_language_identifier(
    labelled: DataFrame,
    max_training_windows: int = 36_000,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageIdentifier:
    """Train on rows with a non-null `lang` and a `text` containing at least one letter.

    At most `max_training_windows` windows are collected to the driver. They are sampled by hash
    from throughout the texts, round-robin by language, so that rare languages stay represented.
    """
    sample = _sample_windows(
        labelled, max_training_windows, settings.window_bytes
    ).toArrow()
    if not sample.num_rows:
        return LanguageIdentifier((), None, settings.window_bytes)
    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, counts, _ = _build_byte_windows(
        _decode_lowercase(sample["window"]), settings.window_bytes
    )
    network = train_network(windows[counts_to_offsets(counts)[:-1]], classes, settings)
    return LanguageIdentifier(tuple(languages), network, settings.window_bytes)


def _sample_windows(
    labelled: DataFrame, max_windows: int, window_bytes: int
) -> DataFrame:
    valid_docs = labelled.filter(F.col("lang").isNotNull() & text().rlike(r"\p{L}"))
    last_start = F.greatest(F.length("bytes") - window_bytes, F.lit(0))
    stride = F.greatest(
        F.lit(window_bytes), (last_start / _WINDOWS_PER_DOCUMENT).cast("int") + 1
    )
    windows = (
        valid_docs.select(
            F.col("lang").cast("string"), text().cast("binary").alias("bytes")
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start, stride)))
        .select(
            "lang",
            F.substring("bytes", F.col("start") + 1, window_bytes).alias("window"),
        )
        .withColumn("lot", F.xxhash64("window"))
        .withColumn(
            "draw", F.pmod("lot", F.lit(max_windows // (4 * _WINDOWS_PER_SAMPLE) + 1))
        )
    )
    sampled = top_per_key(windows, ["lang", "draw"], ["lot"], _WINDOWS_PER_SAMPLE)
    return (
        sampled.orderBy("row_rank", "lot", "lang")
        .limit(max_windows)
        .select("lang", "window")
    )


def _decode_lowercase(column: pa.Array) -> list[str]:
    texts = column.cast(pa.large_binary()).to_pylist()
    return [(value or b"").decode(errors="ignore").lower() for value in texts]


def _build_byte_windows(
    texts: list[str], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded `width`-byte windows, their count per text and their unpadded lengths."""
    encoded = [value.encode() or b" " for value in texts]
    padded = b"".join(value + bytes(-len(value) % width) for value in encoded)
    lengths = np.fromiter(map(len, encoded), np.int64)
    counts = -(-lengths // width)
    window_lengths = np.minimum(
        np.repeat(lengths, counts) - width * concat_ranges(0, counts), width
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, width), counts, window_lengths
