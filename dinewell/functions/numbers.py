"""Strict reading of numbers held as text.

A value is taken only when the text, ignoring surrounding white space, is a
number that fits the target type; anything else becomes NULL.  Integers rely
on ``try_cast`` (which rejects fractions, overflow and junk); doubles are first
checked against a decimal-number pattern so that Java-only spellings such as
``4d`` are not accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|infinity|inf))\s*$"
# Optionally signed plain decimal: digits with an optional fraction, no exponent.
_PLAIN_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def _as_text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    return _as_text(c).try_cast("int")


def parse_bigint(c: Column | str) -> Column:
    return _as_text(c).try_cast("bigint")


def parse_double(c: Column | str) -> Column:
    text = _as_text(c)
    return F.when(text.rlike(_DOUBLE_TEXT), text.try_cast("double"))


def parse_typed(c: Column | str, type_name: str) -> Column:
    """Read text as the listing type ``bigint``, ``int``, ``double`` or ``string``."""
    if type_name == "bigint":
        return parse_bigint(c)
    if type_name == "int":
        return parse_int(c)
    if type_name == "double":
        return parse_double(c)
    return _as_text(c)


def is_strict_number(c: Column | str, type_name: str) -> Column:
    """True when text is an optionally signed decimal that fits the type (NaN is not)."""
    text = _as_text(c)
    if type_name in ("int", "bigint"):
        return text.rlike(_INTEGER_TEXT) & parse_typed(text, type_name).isNotNull()
    return text.rlike(_PLAIN_DECIMAL) & text.try_cast("double").isNotNull()


def parse_decimal_degrees(c: Column | str) -> Column:
    """Coordinates: a plain decimal number after trimming, else NULL."""
    text = _as_text(c)
    return F.when(text.rlike(_PLAIN_DECIMAL), F.trim(text).try_cast("double"))
