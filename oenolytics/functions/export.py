"""Parsing rules of the laboratory export lines, as column expressions.

A line loses one leading byte-order mark and one trailing carriage return.
It is blank when nothing but spaces and tabs remain, a header when its
';'-separated fields (trimmed, one pair of surrounding double quotes removed)
equal the 12 export header names in order, and a data line otherwise. A data
line is good when it has exactly 12 fields, each empty (null) or a decimal
number, the 11 measurements are at least 0 and the score is a whole number
from 0 to 10.

Each rule reads the cleaned line once: header and number checks are single
regular expressions over the whole line, and fields are parsed only where a
value is needed. The rules stay small when Catalyst inlines them into filters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from oenolytics.columns import EXPORT_HEADER, MEASUREMENTS, QUALITY

N_FIELDS = len(EXPORT_HEADER)
SPACE_AND_TAB = " \t"

# A decimal number: optional sign, digits, optional '.' fraction, optional exponent.
DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = rf"^{DECIMAL}\z"
# A whole number: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

_WS = r"[ \t]*"
# One raw field that trims and unquotes to an empty field or a decimal number.
_NUMBER_FIELD = rf'{_WS}(?:"(?:{DECIMAL})?"|(?:{DECIMAL})?){_WS}'
# A whole line of 12 such fields.
NUMBER_LINE_PATTERN = rf"^{_NUMBER_FIELD}(?:;{_NUMBER_FIELD}){{{N_FIELDS - 1}}}\z"
# A whole line of the 12 header names, each optionally in one pair of double quotes.
# The first 11 fields of a numeric line, each empty or a decimal number that is
# not below zero (a negative zero such as '-0.0' is zero).
_NON_NEGATIVE = r"(?:\+?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|-0+(?:\.0+)?(?:[eE][+-]?[0-9]+)?)"
_NON_NEGATIVE_FIELD = rf'{_WS}(?:"(?:{_NON_NEGATIVE})?"|(?:{_NON_NEGATIVE})?){_WS}'
NON_NEGATIVE_MEASUREMENTS_PATTERN = rf"^(?:{_NON_NEGATIVE_FIELD};){{{N_FIELDS - 1}}}"
HEADER_LINE_PATTERN = "^" + ";".join(
    rf'{_WS}(?:"{re.escape(h)}"|{re.escape(h)}){_WS}' for h in EXPORT_HEADER
) + r"\z"
BLANK_LINE_PATTERN = rf"^{_WS}\z"

BLANK, HEADER, GOOD, BAD = "blank", "header", "good", "bad"
FIELD_COUNT, NOT_A_NUMBER, OUT_OF_RANGE = "field_count", "not_a_number", "out_of_range"


def clean_line(value: str | Column = "value") -> Column:
    """The line without one leading U+FEFF and one trailing carriage return (one pass)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(v, r"^\x{FEFF}|\r\z", "")


def unquote(field: Column) -> Column:
    """A field trimmed of spaces and tabs, then stripped of one pair of surrounding double quotes."""
    return F.regexp_replace(F.btrim(field, F.lit(SPACE_AND_TAB)), r'(?s)^"(.*)"\z', "$1")


def field_count(line: Column) -> Column:
    return F.size(F.split(line, ";", -1))


def field_text(line: Column, position: int) -> Column:
    """The cleaned text of field ``position`` (1-based); null past the last field."""
    return unquote(F.try_element_at(F.split(line, ";", -1), F.lit(position)))


def field_value(line: Column, position: int) -> Column:
    """Field ``position`` as a double; an empty or non-numeric field is null."""
    return field_text(line, position).try_cast("double")


def is_decimal(field: Column) -> Column:
    return field.rlike(DECIMAL_PATTERN)


def reason_of(line: Column) -> Column:
    """The first rule a data line breaks, or null for a good one.

    Each check is one pass over the line; only the score field is parsed, and
    only once the line is known to hold 12 numbers.
    """
    q = field_value(line, N_FIELDS)
    whole_score = F.coalesce(q.between(0, 10) & (F.floor(q) == q), F.lit(True))
    return (
        F.when(field_count(line) != N_FIELDS, F.lit(FIELD_COUNT))
        .when(~line.rlike(NUMBER_LINE_PATTERN), F.lit(NOT_A_NUMBER))
        .when(~line.rlike(NON_NEGATIVE_MEASUREMENTS_PATTERN) | ~whole_score, F.lit(OUT_OF_RANGE))
    )


def kind_of(line: Column, reason: Column) -> Column:
    """blank, header, good or bad, given the line and its reason column."""
    return (
        F.when(line.rlike(BLANK_LINE_PATTERN), F.lit(BLANK))
        .when(line.rlike(HEADER_LINE_PATTERN), F.lit(HEADER))
        .when(reason.isNull(), F.lit(GOOD))
        .otherwise(F.lit(BAD))
    )


def cohort_of(path: str | Column = "source_file") -> Column:
    """The cohort named by the third '/'-separated segment of a file path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(F.split(p, "/", -1), F.lit(3))


def typed_columns(line: Column) -> list[Column]:
    """The 11 measurements as doubles and the score as an int, from a good line."""
    cols = [field_value(line, i + 1).alias(m) for i, m in enumerate(MEASUREMENTS)]
    return cols + [field_value(line, N_FIELDS).try_cast("int").alias(QUALITY)]
