"""Parse JSON responses from a reverse geocoder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    from_json,
    get,
    lit,
    md5,
    try_element_at,
    when,
)

RESPONSE_SCHEMA = """
    address_components array<struct<long_name: string, types: array<string>>>,
    formatted_address string,
    geometry struct<location: struct<lat: double, lng: double>>
"""
NEIGHBORHOOD_TYPE = "sublocality"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_complete_json(text: Column | str) -> Column:
    """Check whether the text is a single strictly valid JSON object with no trailing content.

    Duplicate keys are allowed. Spark's JSON parsers stop after the first value, so the text is
    wrapped in an array and followed by a sentinel. The sentinel is the text's MD5 digest, so it
    cannot come from the text itself.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',{"seal":"'), digest, lit('"}]'))
    return (
        get(from_json(wrapped, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS), 1)[
            "seal"
        ]
        == digest
    )


def parse_response(text: Column | str) -> Column:
    """Parse a response into a ``RESPONSE_SCHEMA`` struct; null if missing, truncated or invalid."""
    return when(is_complete_json(text), from_json(text, RESPONSE_SCHEMA))


def last_sublocality(components: Column) -> Column:
    """Return the last address component of type ``sublocality``, or null if there is none."""
    matches = F.filter(
        components, lambda part: array_contains(part["types"], NEIGHBORHOOD_TYPE)
    )
    return try_element_at(matches, lit(-1))
