"""Casts that return null for unparseable strings, regardless of ANSI mode.

These run on every value in a feed, so common values take a fast path that avoids regex matching.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*[+-]?\d+(?:\.\d*)?\s*\z"
_FRACTION_ONLY_PATTERN = r"\A\s*[+-]?\.\d+\s*\z"
# Spark's built-in casts trim these control characters as if they were whitespace.
_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0e-\x1f\x7f]"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def lenient_int(column: Column | str) -> Column:
    """Parse a 32-bit integer, truncating any fractional part: ``' 2007.9'`` becomes 2007.

    Returns null for scientific notation, non-ASCII digits, overflow and other invalid input.
    """
    text = as_column(column).cast("string")
    as_int = text.try_cast("int")
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return (
        F.when((F.octet_length(text) == 4) & (as_int >= 1000), as_int)
        .when(text.rlike(_DECIMAL_PATTERN), integer_part)
        .when(text.rlike(_FRACTION_ONLY_PATTERN), 0)
    )


def lenient_float(column: Column | str) -> Column:
    """Cast to the nearest 32-bit float. Accepts scientific notation, ``NaN`` and ``Infinity``."""
    return lenient_cast(column, "float")


def lenient_cast(column: Column | str, numeric_type: str) -> Column:
    """Cast to ``numeric_type``, ignoring surrounding whitespace. Return null if the cast fails."""
    text = as_column(column).cast("string")
    is_unpadded = text.between("!", "~") & F.lit(string.digits).contains(
        text.substr(-1, 1)
    )
    return F.when(
        is_unpadded | ~text.rlike(_CONTROL_CHAR_PATTERN), text.try_cast(numeric_type)
    )


def is_finite(column: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return F.coalesce(F.abs(column) < math.inf, F.lit(False))


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(column), as_column(column))
