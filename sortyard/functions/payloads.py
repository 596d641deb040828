"""Strict parsing of JSON bodies and payloads.

Fields are always parsed as strings, so ``7`` and ``"7"`` yield the same value and validation is
left to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _build_string_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(field, StringType()) for field in fields])


def _elements(text: Column) -> Column:
    return F.from_json(text, ArrayType(StringType()), _STRICT_JSON_OPTIONS)


def is_json_array(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON array. Never returns null.

    Spark stops parsing after the first value and would accept ``[1] junk``. To detect trailing
    content, wrap the text and its checksum in an outer array and require the second parsed element
    to equal the checksum.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = _elements(F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]")))
    return F.coalesce(
        text.rlike(r"\A\s*\[") & (F.get(wrapped, 1) == checksum), F.lit(False)
    )


def parse_json_object(text: Column | str, fields: Sequence[str]) -> Column:
    """Parse ``fields`` from a JSON object into a struct of strings. Missing fields are null."""
    return F.from_json(text, _build_string_schema(fields), _STRICT_JSON_OPTIONS)


def parse_json_objects(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``text``, which must be a JSON array, into one struct of ``fields`` per element.

    Non-object elements keep their position, and all their fields read as null.
    """
    parsed_array = F.from_json(
        text, ArrayType(_build_string_schema(fields)), _STRICT_JSON_OPTIONS
    )
    # Spark returns null for arrays that mix objects and other values, so parse those per element.
    # Masking escapes removes the quotes inside strings, so they cannot be mistaken for objects.
    parsed_per_element = F.zip_with(
        _elements(text),
        _elements(F.regexp_replace(text, r"\\.", "_")),
        lambda element, masked: F.when(
            masked.rlike(r'\A\{\s*"'), parse_json_object(element, fields)
        ),
    )
    return F.coalesce(parsed_array, parsed_per_element)
