"""Strict validation and splitting of individual CSV lines using JVM regular expressions.

`from_csv` requires a single schema for all lines and silently repairs malformed quoting, so it
cannot handle per-file headers or identify which lines to quarantine.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching linear-time and non-recursive on lines of any length.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2})?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null for a stray or unclosed quote."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), fields
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a CSV field; return null if the value is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DD', optionally with 'T' or a space and 'HH:MM:SS'; return null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
