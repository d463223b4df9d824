"""Parse ``<street>, <number> - <neighborhood>, <city> - <state>, <postcode>, <country>``.

Components are extracted by position and are not validated. Case, accents and Unicode normalization
form are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    rtrim,
    split,
    substring_index,
    try_element_at,
)

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(0x0009, 0x000E),
    *(0x0020, 0x0085, 0x00A0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


def _get_token_from_end(address: Column | str, position: int) -> Column:
    return try_element_at(split(address, ","), lit(-position))


def _substring_after_last_hyphen(text: Column) -> Column:
    return substring_index(text, "-", -1)


def street(address: Column | str, trim: bool = True) -> Column:
    """Return the first comma-separated token, dropping any building name before a hyphen."""
    name = _substring_after_last_hyphen(substring_index(address, ",", 1))
    return F.trim(name) if trim else name


def neighborhood(address: Column | str, trim: bool = True) -> Column:
    """Return the text after the last hyphen of the fourth-to-last comma-separated token.

    Returns null if the address has fewer than four tokens.
    """
    name = _substring_after_last_hyphen(_get_token_from_end(address, 4))
    return F.trim(name) if trim else name


def postcode(address: Column | str, trim: bool = True) -> Column:
    """Return the second-to-last comma-separated token, or null if the address has no comma."""
    code = _get_token_from_end(address, 2)
    return F.trim(code) if trim else code


def names_differ(left: Column | str, right: Column | str) -> Column:
    """Check whether two names differ, ignoring trailing whitespace. True if either is null."""
    whitespace = lit("".join(map(chr, WHITE_SPACE)))
    return coalesce(rtrim(left, whitespace) != rtrim(right, whitespace), lit(True))
