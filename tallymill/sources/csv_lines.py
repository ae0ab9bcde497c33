"""Parse CSV lines that are already in a DataFrame.

``from_csv`` is avoided because it requires a fixed number of columns and treats U+FFFF as a line
terminator, which truncates that line and corrupts the next.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import split_csv_line, csv_value
from tallymill.operators.cleaning import prevent_filter_pushdown


def parse_lines(
    lines_df: DataFrame,
    passthrough_col: str | None,
    indexes: Mapping[str, Column | int],
    sep: str = ",",
) -> DataFrame:
    """Parse each ``line`` into string columns, preceded by ``passthrough_col`` if given.

    ``indexes`` maps column names to zero-based field indexes. An out-of-range index yields null.
    """
    tokens_df = lines_df.withColumn("tokens", split_csv_line("line", sep))
    fields = [
        csv_value(F.get("tokens", index)).alias(name) for name, index in indexes.items()
    ]
    return prevent_filter_pushdown(
        tokens_df.select([passthrough_col, *fields] if passthrough_col else fields),
        list(indexes),
    )
