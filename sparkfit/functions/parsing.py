"""Parsing comma-separated numeric lines into vectors, as column expressions.

A field reads as a number when it is a finite decimal: optional sign, digits
with an optional point, and an optional exponent. ``NaN``, ``Infinity``, ``n/a``,
empty fields and any other text do not parse, and neither does a value that
overflows to infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: sign, digits and point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters trimmed around fields.
TRIM_SPACE_TAB = "[ \\t]"          # spaces and tabs only
TRIM_CONTROL = "[\\x00-\\x20]"     # every character up to and including space

# How trailing commas are treated before splitting.
ONE_TRAILING_COMMA = "one"         # remove a single trailing comma
ALL_TRAILING_COMMAS = "all"        # remove every trailing comma


def _trim(field: Column, chars: str) -> Column:
    return F.regexp_replace(field, f"^{chars}+|{chars}+\\z", "")


def split_fields(
    line,
    *,
    strip_cr: bool = True,
    trailing: str = ONE_TRAILING_COMMA,
    trim: str = TRIM_SPACE_TAB,
) -> Column:
    """The trimmed text fields of a line, as ``array<string>``."""
    s = F.col(line) if isinstance(line, str) else line
    if strip_cr:
        s = F.regexp_replace(s, "\\r\\z", "")
    s = F.regexp_replace(s, ",\\z" if trailing == ONE_TRAILING_COMMA else ",+\\z", "")
    return F.transform(F.split(s, ",", -1), lambda f: _trim(f, trim))


def fields_parse(fields: Column) -> Column:
    """True when every field is a finite decimal number (and there is at least one)."""
    numeric = F.forall(fields, lambda f: f.rlike(DECIMAL_PATTERN))
    finite = F.forall(fields_values(fields), lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce((F.size(fields) > 0) & numeric & finite, F.lit(False))


def fields_values(fields: Column) -> Column:
    """The fields as doubles; only meaningful where :func:`fields_parse` holds."""
    return F.transform(fields, lambda f: F.when(f.rlike(DECIMAL_PATTERN), f.cast("double")))


def parse_line(line, **split_options) -> Column:
    """``struct(ok boolean, values array<double>)`` for one line.

    ``values`` is null when the line does not parse.
    """
    fields = split_fields(line, **split_options)
    ok = fields_parse(fields)
    return F.struct(ok.alias("ok"), F.when(ok, fields_values(fields)).alias("values"))
