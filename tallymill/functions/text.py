"""Text normalization and CSV line parsing."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.casts import as_column

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\[\s\S])*+"'


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def normalize_for_matching(column: Column | str) -> Column:
    """Lowercase ASCII and strip its non-alphanumerics: ``'Acme, Inc.'`` becomes ``'acmeinc'``."""
    return F.regexp_replace(ascii_lower(column), r"[\x00-\x7f&&[^a-z0-9]]", "")


def is_blank(column: Column | str) -> Column:
    """Return true for strings that are empty or contain only ASCII whitespace."""
    return ~as_column(column).rlike(r"\S")


def split_csv_line(line: Column | str, sep: str = ",") -> Column:
    """Split a CSV line into any number of fields on the character ``sep``, preserving quotes."""
    line = as_column(line)
    escaped_sep = re.escape(sep)
    field_pattern = F.lit(
        f"{escaped_sep}((?:{_QUOTED_FIELD_PATTERN})?[^{escaped_sep}]*)"
    )
    quote_aware_tokens = F.regexp_extract_all(
        F.concat(F.lit(sep), line), field_pattern, 1
    )
    return F.when(line.contains('"'), quote_aware_tokens).otherwise(
        F.split(line, escaped_sep)
    )


def csv_value(token: Column) -> Column:
    """Unquote a token from :func:`split_csv_line`, returning null if it is empty."""
    unquoted = F.regexp_replace(token, r'\A"|\\(["\\])|"\z', "$1")
    return F.nullif(F.when(token.startswith('"'), unquoted).otherwise(token), F.lit(""))


def parse_csv_header(line: Column | str) -> Column:
    """Parse a CSV header line into lowercase column names with surrounding spaces trimmed."""
    return F.transform(
        split_csv_line(ascii_lower(line)),
        lambda token: F.coalesce(F.trim(csv_value(token)), F.lit("")),
    )
