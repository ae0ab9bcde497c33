"""Not-null and uniqueness checks on named models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"


@dataclass(frozen=True)
class Check:
    """A not-null or uniqueness constraint on a model's column."""

    model: str
    column: str
    kind: str

    def __post_init__(self):
        if self.kind not in (NOT_NULL, UNIQUE):
            raise ValueError(f"Unknown kind of check: {self.kind!r}.")


class ChecksFailedError(RuntimeError):
    """Raised when at least one check finds violations."""


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, identified by ``column_name``."""
    is_null = {name: F.col(name).isNull() for name in columns}
    null_columns = F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in is_null.items()])
    )
    violations = df.filter(reduce(or_, is_null.values()))
    return violations.select(F.explode(null_columns).alias("column_name"), "*")


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of ``column`` with its ``row_count``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Report ``model``, ``column_name``, ``check_name``, ``failures`` and ``passed`` per check.

    ``failures`` counts null rows for not-null checks and distinct duplicated values (not rows) for
    uniqueness checks. A model's not-null checks run in one scan. An empty model passes all checks.
    """
    reports = []
    for name in dict.fromkeys(check.model for check in checks):
        model_checks = [check for check in checks if check.model == name]
        null_counts = {
            c: F.count_if(F.col(c.column).isNull())
            for c in model_checks
            if c.kind == NOT_NULL
        }
        if null_counts:
            reports.append(_build_report(models[name], null_counts))
        reports += [
            _build_report(
                find_duplicate_keys(models[name], check.column), {check: F.count("*")}
            )
            for check in model_checks
            if check.kind == UNIQUE
        ]
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", F.col("failures") == 0
    )


def collect_failed_checks(report: DataFrame) -> list[Row]:
    """Collect the report rows for failed checks."""
    return report.filter(~F.col("passed")).collect()


def enforce_checks(report: DataFrame) -> None:
    """Raise :class:`ChecksFailedError` listing all failed checks, if there are any."""
    if failed := collect_failed_checks(report):
        details = (
            f"{r.model}.{r.column_name} {r.check_name} ({r.failures})" for r in failed
        )
        raise ChecksFailedError(f"Failed checks: {', '.join(sorted(details))}.")


def _build_report(df: DataFrame, failure_counts: Mapping[Check, Column]) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check_name"),
            failures.alias("failures"),
        )
        for check, failures in failure_counts.items()
    ]
    return df.agg(F.array(*result_structs).alias("lines")).select(F.inline("lines"))
