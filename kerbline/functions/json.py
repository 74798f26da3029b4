"""Strictly typed field extraction from JSON objects.

`from_json` coerces types (the number 5 becomes the string "5") and ignores trailing content after
the first value. These helpers read each field as a variant and accept it only if it has the
expected JSON type.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"

# Matches a string literal, or more digits than a double can use. The parser rejects very long numbers.
_STRING_OR_LONG_DIGITS_PATTERN = r'("(?:[^"\\]++|\\.)*+")|(\d{320})\d++'


def parse_object(payload: Column | str, keys: Sequence[str]) -> Column:
    """Parse top-level keys into a struct of variants, or null unless given exactly one JSON object.

    Most payloads parse in a single pass. If that fails, each key is parsed separately, so a value
    that a variant cannot represent (such as an object with duplicate keys) does not affect the rest.
    """

    def parse_each_key(json_col: Column) -> Column:
        values = (_parse_single_object(json_col, [key])[key].alias(key) for key in keys)
        return F.when(_parse_single_object(json_col, []).isNotNull(), F.struct(*values))

    sanitised_payload = F.regexp_replace(
        payload, _STRING_OR_LONG_DIGITS_PATTERN, "$1$2"
    )
    return F.coalesce(
        _parse_single_object(payload, keys),
        _evaluate_once(sanitised_payload, parse_each_key),
    )


def _parse_single_object(payload: Column | str, keys: Sequence[str]) -> Column:
    """Parse exactly one JSON object, returning null if it is malformed or has trailing content.

    The payload is wrapped in an array, followed by a sentinel holding its checksum. Trailing content
    invalidates the array or displaces the sentinel, and a payload cannot embed its own checksum.
    """
    checksum = F.md5(payload)
    fields_ddl = ", ".join(["_seal string", *(f"`{key}` variant" for key in keys)])
    envelope = F.from_json(
        F.concat(
            F.lit('{"items":['), payload, F.lit(',{"_seal":"'), checksum, F.lit('"}]}')
        ),
        f"items array<struct<{fields_ddl}>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_fields(parsed: Column) -> Column:
        record = F.get(parsed["items"], 0)
        sentinel = F.get(parsed["items"], 1)
        is_valid = (
            parsed["malformed"].isNull()
            & record.isNotNull()
            & (sentinel["_seal"] == checksum)
        )
        return F.when(is_valid, F.struct(*(record[key].alias(key) for key in keys)))

    return _evaluate_once(envelope, extract_fields)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, binding it as a lambda argument so that it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _typed(field: Column, json_types: Sequence[str], spark_type: str) -> Column:
    variant_type = F.substring_index(F.schema_of_variant(field), "(", 1)
    return F.when(
        variant_type.isin(*json_types), F.try_variant_get(field, "$", spark_type)
    )


def as_integer(field: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits, or null for any other value."""
    return _typed(field, ["BIGINT"], "bigint")


def as_integers(field: Column) -> Column:
    """Extract a JSON array of nullable 64-bit integers, or null for any other value."""
    return _typed(field, ["ARRAY<BIGINT>"], "array<bigint>")


def as_number(field: Column) -> Column:
    """Extract a JSON number as a double, or null for any other value."""
    return _typed(field, ["BIGINT", "DECIMAL", "DOUBLE"], "double")


def as_text(field: Column) -> Column:
    """Extract and unescape a JSON string, or return null for any other value."""
    return _typed(field, ["STRING"], "string")


def as_timestamp(field: Column) -> Column:
    """A JSON string with a real time like 2026-02-03T08:15:02.500, else null."""
    return F.regexp_extract(as_text(field), _ISO_TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )
