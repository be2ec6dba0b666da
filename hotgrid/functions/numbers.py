"""Parsing and writing the coordinates of wire messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A coordinate as commonly written: optional sign, digits with an optional
# point (or a point and digits), optional exponent; or NaN / Infinity.
# Surrounding white space is allowed. Spark's own cast is looser (it also
# takes "1d", "0x1p3" and "inf"), so the text is checked before casting.
NUMBER_PATTERN = r"^\s*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def is_number(text: Column) -> Column:
    """True where ``text`` is a coordinate in the wire format, else false (null stays null)."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """The double written in ``text``, or null when it is not a valid coordinate."""
    return F.when(is_number(text), F.trim(text).try_cast("double"))


def format_number(value: Column) -> Column:
    """Write a double so that it reads back to the same value.

    Spark writes the shortest decimal that round-trips (``1.0E7``, ``0.5``),
    and ``NaN``, ``Infinity`` and ``-Infinity`` by name; all of these are
    accepted by :func:`parse_number`.
    """
    return value.cast("string")


def is_finite(value: Column) -> Column:
    """True for a double that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
