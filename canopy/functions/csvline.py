"""CSV parsing of single text lines as Spark column expressions (no Python per row).

A line splits at commas outside double quotes. A field that starts with a quote runs to
its closing quote, with ``""`` read as one quote; text after the closing quote stays in
the field; a quote inside an unquoted field is an ordinary character. A field that opens
a quote and never closes it makes the line *unclosed*. Empty fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field (possessive, so a doubled quote is never taken as the close)
# with any text after it, or an unquoted field not starting with a quote, or nothing.
_QUOTED = '"(?:[^"]++|"")*+"[^,]*'
_PLAIN = '[^,"][^,]*'
_FIELD = f"(?:{_QUOTED}|{_PLAIN}|)"
# A line whose every quote-opened field closes. Repeats are possessive, so that long fields and
# lines of many fields need no deeper stack.
CLOSED_LINE = f"(?s)^{_FIELD}(?:,{_FIELD})*+$"
# Raw fields of a closed line, in order, matched on the line with a comma put in front:
# every match then starts with its comma, so none is empty (an empty first match would
# make the search skip the comma that follows it).
RAW_FIELD = f'(?s),({_QUOTED}|[^,]*)'
# The parts of a quoted raw field: inside the quotes, and text after the close.
QUOTED_PARTS = '(?s)^"((?:[^"]++|"")*+)"(.*)$'

BOM = "﻿"


def strip_cr(line: str | Column) -> Column:
    """The line without one final carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    # \z is the absolute end: "$" would also match before a final \r and drop two.
    return F.regexp_replace(c, "\r\\z", "")


def header_form(line: str | Column) -> Column:
    """A line as compared with a header: no leading byte-order mark, no final ``\\r``."""
    return F.regexp_replace(strip_cr(line), f"^{BOM}", "")


def is_unclosed(text: str | Column) -> Column:
    """True when a field opens a double quote that never closes."""
    c = F.col(text) if isinstance(text, str) else text
    return ~c.rlike(CLOSED_LINE)


def raw_fields(text: str | Column) -> Column:
    """Array of the raw (still quoted) fields of a closed line."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(RAW_FIELD), 1)


def unquote(raw: Column) -> Column:
    """Field value of one raw field: quotes removed, ``""`` read as ``"``, empty as NULL."""
    inner = F.regexp_replace(F.regexp_extract(raw, QUOTED_PARTS, 1), '""', '"')
    after = F.regexp_extract(raw, QUOTED_PARTS, 2)
    value = F.when(raw.startswith('"'), F.concat(inner, after)).otherwise(raw)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def fields(text: str | Column) -> Column:
    """Array of field values of a closed line (NULL for empty fields)."""
    return F.transform(raw_fields(text), unquote)


def field_at(values: Column, index: int) -> Column:
    """Field ``index`` (from zero) of a value array; NULL past the end."""
    return F.try_element_at(values, F.lit(index + 1))
