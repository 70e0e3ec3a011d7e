"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader assigns columns by position and applies one header to all files. Column order
varies between uploaded files, so fields are looked up by each file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

# Field values that mean "missing", compared in lower case.
NULL_TOKENS = ("", "na", "n/a", "nan", "null")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching time linear in the field length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',("{_QUOTED_TEXT}"?[^,]*|[^,]*)'
_QUOTED_FIELD = rf'(?s)"({_QUOTED_TEXT})"?(.*)'
_FIRST_LINE = rf"\A{BYTE_ORDER_MARK}?(?:[ \t\r]*+\n)*+([^\n]*)"
_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_DATE = r"\A(?!0000)[0-9]{4}(?:-[0-9]{2}-[0-9]{2}|/[0-9]{1,2}/[0-9]{1,2})\z"


def has_content(line: Column) -> Column:
    """Return whether the line is non-blank."""
    return line.rlike(rf"[^ \t\r{BYTE_ORDER_MARK}]")


def clean_line(line: Column) -> Column:
    """Strip the leading byte-order mark and trailing carriage return from an LF-delimited line."""
    line = when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def extract_header_line(text: Column) -> Column:
    """Return a file's first non-blank line without the byte-order mark, or null if it has none."""
    line = regexp_replace(regexp_extract(text, _FIRST_LINE, 1), r"\A\s+\z|\r\z", "")
    return nullif(line, lit(""))


def extract_data_lines(text: Column) -> Column:
    """Return the non-blank lines after a file's header as an array."""
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return F.filter(F.filter(lines, has_content), lambda _, index: index > 0)


def split_raw_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving the quotes in each field."""
    quote_aware = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), quote_aware).otherwise(split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    quoted_text, suffix = (
        regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    text = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), text).otherwise(field)


def column_names(line: Column) -> Column:
    """Return a header line's column names in file order, or an empty array for a null line."""
    return coalesce(
        transform(split_raw_fields(line), unquote_field), array().cast("array<string>")
    )


def get_raw_field(fields: Column, header: Column, name: str) -> Column:
    """Return the raw field in the first column called `name`; null if the header or line lacks it."""
    return get(fields, array_position(header, name).cast("int") - 1)


def null_if_missing(text: Column) -> Column:
    """Replace empty fields and null tokens such as `N/A` with null."""
    return when(~lower(text).isin(*NULL_TOKENS), text)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer; return null for anything else, such as `2.5` or ` 2`."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a finite integer or decimal number as a double; return null for anything else."""
    number = when(text.rlike(_NUMBER), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def parse_date(text: Column) -> Column:
    """Parse a valid date formatted like `2026-03-08` or `2026/3/8`; return null otherwise."""
    return when(text.rlike(_DATE), replace(text, lit("/"), lit("-")).try_cast("date"))
