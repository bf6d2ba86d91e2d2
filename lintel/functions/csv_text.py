"""Expressions for parsing CSV text stored in a column.

Spark's ``from_csv`` requires one schema for all rows and does not expose a record's field count,
so it is unsuitable for per-file headers and malformed-record checks.

A field that starts with a quote extends to its closing quote, or to the end of the text if it is
unclosed. All quantifiers are possessive, so matching takes linear time for any field length.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED = rf'(?:"{_QUOTED_TEXT}"?+)?+'
_FIELD = rf"{_QUOTED}[^,]*+"
_FIELD_IN_FILE = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"


def is_blank(record: Column) -> Column:
    """Return whether a record is empty or contains only spaces."""
    return trim(record) == ""


def extract_header(body: Column) -> Column:
    """Return the first non-blank record of a file, or null if there is none."""
    header = regexp_extract(body, rf"\A{_BYTE_ORDER_MARK}(?: *+\r?\n)*+({_RECORD})", 1)
    return when(~is_blank(header), header)


def extract_data_records(body: Column) -> Column:
    """Return the non-blank records after the header, preserving quoted line breaks."""
    pattern = rf"{_BYTE_ORDER_MARK}({_RECORD})(?:\r?\n|\z)"
    records = F.filter(
        regexp_extract_all(body, lit(pattern)), lambda text: ~is_blank(text)
    )
    return F.filter(records, lambda _, index: index > 0)


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, keeping their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field. Return null if it is empty."""
    quoted_text = regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1)
    return (
        when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), replace(quoted_text, lit('""'), lit('"')))
        .otherwise(field)
    )


def column_names(header: Column) -> Column:
    """Parse a header into column names, trimming spaces and lowercasing ASCII letters."""
    lowercased = translate(header, string.ascii_uppercase, string.ascii_lowercase)
    return transform(
        split_raw_fields(lowercased), lambda field: trim(unquote_field(field))
    )


def outline(record: Column) -> Column:
    """Strip quoted text from a record so that every remaining comma is a delimiter.

    An unclosed field keeps its opening quote.
    """
    closed = rf'"(?<![^,]"){_QUOTED_TEXT}"'
    unclosed = rf'(")(?<![^,]"){_QUOTED_TEXT}\z'
    return regexp_replace(record, f"{closed}|{unclosed}", "$1")


def field_count(stripped: Column) -> Column:
    """Count the fields in a record, given the output of :func:`outline`."""
    return octet_length(stripped) - octet_length(replace(stripped, lit(","))) + 1


def has_unclosed_quote(stripped: Column) -> Column:
    """Return whether a record ends inside a quoted field, given the output of :func:`outline`."""
    return (stripped == '"') | stripped.endswith(',"')
