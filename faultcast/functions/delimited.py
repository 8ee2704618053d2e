"""Split delimited lines into fields, with CSV-style double quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)


def split_fields(line: Column, sep: str = ";") -> Column:
    """Split a line into fields, preserving their quotes. Parsing stops before an unclosed quote."""
    escaped_sep = rf"\x{{{ord(sep):x}}}"
    # A field is either quoted text plus any trailing characters, or text that does not start with a quote.
    # Possessive quantifiers avoid backtracking and deep recursion on long fields.
    field_pattern = rf'\G("[^"]*+(?:""[^"]*+)*+"[^{escaped_sep}]*+|(?!")[^{escaped_sep}]*+){escaped_sep}'
    quote_aware = regexp_extract_all(concat(line, lit(sep)), lit(field_pattern), 1)
    return when(line.contains('"'), quote_aware).otherwise(
        split(line, sep if sep.isalnum() else "\\" + sep)
    )


def is_fully_split(line: Column, fields: Column, sep: str = ";") -> Column:
    """Return whether ``fields`` covers the whole line, meaning it has no unclosed quote."""
    return ~line.contains('"') | (array_join(fields, sep) == line)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
