"""Split rows into training, test and imputation sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_split(split_key: Column, label_col: str) -> Column:
    """Return ``fill`` for a null label, ``test`` if ``split_key % 5 == 0``, otherwise ``train``.

    Labeled rows with the same key share a split, so duplicates cannot leak into the test set.
    """
    return (
        F.when(F.isnull(label_col), "fill")
        .when(split_key % 5 == 0, "test")
        .otherwise("train")
    )


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the ``train`` split."""
    return df.filter(F.col("split") == "train")
