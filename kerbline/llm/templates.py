"""Normalize text into templates with typed placeholders for numbers, names and units."""

from __future__ import annotations

import unicodedata
from collections.abc import Collection
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from kerbline.llm.arrays import mix64, counts_to_offsets, window_hashes
from kerbline.llm.texts import TextBuffer
from kerbline.llm.word_cache import WordCache

# A token is encoded as a hash of its case-folded text, with its type in the lowest two bits.
LITERAL, NUMBER, NAME, UNIT = range(4)
TYPE_MASK = 3

_MIN_WINDOW_LITERALS = 2

# English number words. "One" is excluded because it is just as often a pronoun.
NUMBER_WORDS = frozenset(
    """zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, speed, money and proportion. These names pluralize with "s".
_UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
    mile milligram gram kilogram ton tonne ounce pound lb milliliter millilitre liter litre pint
    quart gallon cup second minute hour day week month year cent dollar euro rupee degree""".split()
UNITS = frozenset(
    [
        *"mm cm km ft inch inches foot feet mg kg oz ml sec min hr hrs mph kph yen percent".split(),
        *_UNIT_NAMES,
        *(f"{name}s" for name in _UNIT_NAMES),
    ]
)

# Common first words of English sentences and questions, not treated as names when capitalized.
SENTENCE_OPENERS = frozenset(
    """a after all an and are as at before but by calculate can compute determine did do does each
    every explain find for from given he her his how i if in is it its let of on one she so solve
    suppose that the their then there these they this to was we were what when where which while
    who why will with you""".split()
)

# Matches a number, an adjacent currency or percent sign, a Chinese or Japanese character, or a word.
_TOKEN_PATTERN = regex.compile(
    r"\d+(?:[.,]\d+)*|\p{Sc}(?=\d)|(?<=\d)[\p{Sc}%]|[\p{Han}\p{Hiragana}\p{Katakana}]"
    r"|[[\p{L}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+",
    regex.V1,
)


class Template(NamedTuple):
    """The concatenated tokens of a batch of texts, with per-text offsets."""

    tokens: np.ndarray
    offsets: np.ndarray

    def windows(
        self, width: int, masked_types: Collection[int] = (NUMBER, NAME, UNIT)
    ) -> np.ndarray:
        """Hash each sliding window of `width` tokens, replacing `masked_types` with placeholders.

        Windows with too few literals are hashed unmasked. Otherwise they would match any table of
        numbers or list of names.
        """
        types = self.tokens & np.uint64(TYPE_MASK)
        values = self.tokens - types
        is_masked = np.array(
            [token_type in masked_types for token_type in range(TYPE_MASK + 1)]
        )[types.view(np.int64)]
        cumulative_literals = counts_to_offsets(~is_masked)
        has_enough_literals = (
            cumulative_literals[width:] - cumulative_literals[:-width]
            >= _MIN_WINDOW_LITERALS
        )
        masked_hashes = window_hashes(np.where(is_masked, mix64(types), values), width)
        return np.where(
            has_enough_literals, masked_hashes, window_hashes(values, width)
        )


def build_template(column: pa.Array) -> Template:
    """Tokenize texts, ignoring punctuation and whitespace. Case is only used to detect names."""
    return Template(*_get_word_cache()(TextBuffer(column)))


@lru_cache(maxsize=1)
def _get_word_cache() -> WordCache:
    return WordCache(_tokenize_words, np.uint64, capacity=3_000_000)


def _tokenize_words(words: list[str]) -> list[list[int]]:
    normalized = map(partial(unicodedata.normalize, "NFKC"), words)
    return [
        [_encode_token(token) for token in _TOKEN_PATTERN.findall(word)]
        for word in normalized
    ]


def _encode_token(token: str) -> int:
    casefolded = token.casefold()
    if token[0].isdecimal() or casefolded in NUMBER_WORDS:
        token_type = NUMBER
    elif casefolded in UNITS or token == "%" or unicodedata.category(token[0]) == "Sc":
        token_type = UNIT
    elif (
        token[0].isupper()
        and not token.isupper()
        and casefolded not in SENTENCE_OPENERS
    ):
        token_type = NAME
    else:
        token_type = LITERAL
    return xxh3_64_intdigest(casefolded.encode()) & ~TYPE_MASK | token_type
