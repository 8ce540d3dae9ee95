"""Text decoding and CIF value handling as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CIF number: a decimal with an optional exponent.  Standard uncertainties in
# brackets, 'nan', '?', '.' and any other text are not numbers.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

WARNING_MARKER = "# WARNING:"


def decode_text(content: Column) -> Column:
    """Bytes to text: invalid UTF-8 becomes U+FFFD, a leading BOM and every CR are removed."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(F.regexp_replace(text, "^﻿", ""), "\r", "")


def starts_with_marker(text: Column) -> Column:
    """True when the first line starts with the post-processing warning marker."""
    return text.startswith(WARNING_MARKER)


def to_number(value: Column) -> Column:
    """A CIF value as a double, or NULL when it is not a plain, finite decimal number."""
    number = value.try_cast("double")
    return F.when(value.rlike(NUMBER_PATTERN) & (F.abs(number) < F.lit(float("inf"))), number)


def share_percent(count: Column, total: Column) -> Column:
    """100 * count / total rounded half up to two decimals, in exact integer arithmetic."""
    numerator = F.lit(20000) * count.cast("long") + total.cast("long")
    denominator = F.lit(2) * total.cast("long")
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    return quotient.cast("double") / 100.0


def before_first(path: Column) -> Column:
    """Text before the first ``/`` (the whole text when there is none)."""
    return F.substring_index(path, "/", 1)


def before_last(path: Column) -> Column:
    """Text before the last ``/`` (NULL when there is none)."""
    return F.when(F.instr(path, "/") > 0, F.regexp_extract(path, r"(?s)^(.*)/", 1))


def after_last(path: Column) -> Column:
    """Text after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(path, "/", -1)
