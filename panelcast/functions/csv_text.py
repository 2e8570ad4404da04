"""Column expressions for parsing CSV text stored in a string column.

Spark's CSV reader cannot report which line it rejected or why, nor apply a separate header to
each file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Matches a field and its trailing comma. Possessive quantifiers avoid stack overflow on long input.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'


def lines(text: Column) -> Column:
    """Split file contents into lines on LF or CRLF."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def header_line(text: Column) -> Column:
    """Return the first line of a file, stripping any byte order mark."""
    return regexp_extract(text, "\\A\ufeff?([^\n]*?)(?:\r?\n|\\z)", 1)


def fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Whitespace is not trimmed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def number(text: Column, dtype: str) -> Column:
    """Strictly parse text as a finite number of type ``dtype``, returning null if invalid."""
    value = text.try_cast(dtype)
    if dtype == "double":
        return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    return when(text.rlike(_INTEGER_PATTERN), value)


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, _QUOTED_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
