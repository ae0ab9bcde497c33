"""Row-level cleaning transformations that require no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return a quoted column reference, allowing dots, spaces and backticks as in CSV headers."""
    return F.col("`" + name.replace("`", "``") + "`")


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns in order. ``column_mapping`` maps new names to source names."""
    return df.select([named(old).alias(new) for new, old in column_mapping.items()])


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN."""
    return df.filter(
        reduce(and_, (named(name).isNotNull() for name in columns), F.lit(True))
    )


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is greater than zero."""
    return df.filter(named(column) > 0)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Invalid casts fail in ANSI mode, which is the default."""
    return df.withColumns(
        {name: named(name).cast(dtype) for name, dtype in types.items()}
    )


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown through the derived ``columns``, leaving the rows unchanged.

    Spark pushes a filter towards the scan by inlining a column's expression at every reference.
    For parsed or cast strings this repeats the work, and can make the generated code too large for
    the JVM to compile. The generator used here acts as a pushdown barrier.
    """
    passthrough_cols = [named(name) for name in df.columns if name not in columns]
    barrier = F.inline(F.array(F.struct(*map(named, columns))))
    return df.select(*passthrough_cols, barrier).select(*map(named, df.columns))


@dataclass(frozen=True)
class StagingModel:
    """A model that selects, renames and casts columns, usable on a DataFrame or as a SQL view.

    ``sources`` maps each staged name to its source column. ``types`` and ``required`` refer to
    staged names.
    """

    sources: Mapping[str, str]
    types: Mapping[str, str]
    required: Sequence[str]

    def apply(self, df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        """Apply the model to ``df``, placing ``passthrough_cols`` before the staged columns."""
        return df.filter(self._condition()).selectExpr(
            *passthrough_cols, *self._select_list()
        )

    def sql(self, table: str) -> str:
        """Return the staging SQL query for a catalog table."""
        return f"SELECT {', '.join(self._select_list())} FROM {table} WHERE {self._condition()}"

    def _select_list(self) -> list[str]:
        return [
            (
                f"CAST(`{old}` AS {self.types[new]}) AS `{new}`"
                if new in self.types
                else f"`{old}` AS `{new}`"
            )
            for new, old in self.sources.items()
        ]

    def _condition(self) -> str:
        predicates = [f"`{self.sources[name]}` IS NOT NULL" for name in self.required]
        return " AND ".join(predicates) or "TRUE"
