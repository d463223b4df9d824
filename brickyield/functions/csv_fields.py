"""Parse fields and numeric values from individual CSV lines.

``from_csv`` pads short lines, accepts unclosed quotes and needs the column order in advance, so it
cannot report why an input line is malformed. These expressions make that possible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substr,
    when,
)

# Strings that represent a null numeric value in input files.
NULL_MARKERS = ("", "NaN", "NA")

# The quantifiers are possessive, so matching takes linear time on lines of any length.
_FIELD_PATTERN = r'\G( *+(?:"[^"]*+")++(?!")[^,]*+|(?! *+")[^,]*+),'
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unclosed.

    A quote opens a quoted field only at the start of the field, after any spaces. Elsewhere it is
    a literal character.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    is_fully_parsed = octet_length(array_join(fields, ",")) == octet_length(line)
    return when(is_fully_parsed, fields)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    content = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null if invalid or not finite."""
    value = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return when(F.abs(value) < float("inf"), value)


def try_cast_int(value: Column) -> Column:
    """Cast to a 32-bit integer. Return null if the value has a fractional part or overflows."""
    int_value = value.try_cast("int")
    return when(int_value == value, int_value)
