"""Sales cleaning, staging and summary models, and their data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import lenient_cast, lenient_float, lenient_int
from tallymill.operators.checks import NOT_NULL, UNIQUE, Check
from tallymill.operators.cleaning import StagingModel, drop_null_rows
from tallymill.operators.summaries import summarize
from tallymill.schemas import SALES_CSV_COLUMNS

REQUIRED_COLUMNS = ("Name", "Platform", "Year")
SOURCE_SALES_COLUMNS = (
    "NA_Sales",
    "EU_Sales",
    "JP_Sales",
    "Other_Sales",
    "Global_Sales",
)

STAGED_COLUMNS = tuple(name.lower() for name in SALES_CSV_COLUMNS)
SALES_COLUMNS = tuple(name.lower() for name in SOURCE_SALES_COLUMNS)
REGIONS = ("na", "eu", "jp", "other")
REGIONAL_SALES_COLUMNS = tuple(f"{region}_sales" for region in REGIONS)
SUMMARY_MEASURES = (
    "num_games",
    "total_global_sales",
    "avg_global_sales",
    *(f"total_{column}" for column in REGIONAL_SALES_COLUMNS),
)

SALES_STAGING = StagingModel(
    sources=dict(zip(STAGED_COLUMNS, SALES_CSV_COLUMNS, strict=True)),
    types={
        "rank": "bigint",
        "year": "bigint",
        **dict.fromkeys(SALES_COLUMNS, "double"),
    },
    required=("name", "platform", "year"),
)

NOT_NULL_COLUMNS = ("rank", "name", "platform", "year", "global_sales")
SALES_CHECKS = (
    *(Check("staging", column, NOT_NULL) for column in NOT_NULL_COLUMNS),
    Check("staging", "rank", UNIQUE),
    Check("summary", "year", NOT_NULL),
)


def cast_sales(raw: DataFrame) -> DataFrame:
    """Rename columns to their CSV headers and cast the numeric ones. Invalid values become null."""
    renamed = raw.withColumnsRenamed(dict(SALES_STAGING.sources))
    casts = {
        "Year": lenient_int("Year"),
        **{name: lenient_float(name) for name in SOURCE_SALES_COLUMNS},
    }
    if dict(renamed.dtypes)["Rank"] == "string":
        casts["Rank"] = lenient_cast("Rank", "bigint")
    return renamed.withColumns(casts)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Cast the raw sales data, then drop rows missing a name, platform or parseable year.

    Strings are not trimmed, duplicates are retained, and extra columns pass through.
    This transformation is idempotent.
    """
    return drop_null_rows(cast_sales(raw), REQUIRED_COLUMNS)


def get_rejected_sales(raw: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean_sales` drops, with their original values.

    A leading ``reason`` column identifies the first validation rule each row fails.
    """
    renamed = raw.withColumnsRenamed(
        dict(zip(SALES_CSV_COLUMNS, STAGED_COLUMNS, strict=True))
    )
    reason = (
        F.when(F.isnull("name"), "name_missing")
        .when(F.isnull("platform"), "platform_missing")
        .when(F.isnull("year"), "year_missing")
        .when(lenient_int("year").isNull(), "year_unreadable")
    )
    return renamed.select(reason.alias("reason"), "*").filter(F.isnotnull("reason"))


def genre_sales(cleaned: DataFrame) -> DataFrame:
    """Sum the sales columns by genre. Global sales use the source values, not regional totals."""
    return summarize(
        cleaned,
        ["Genre"],
        sums={f"Total_{name}": name for name in SOURCE_SALES_COLUMNS},
    )


def stage_sales(cleaned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the eleven lowercase staging columns with 64-bit numerics."""
    return SALES_STAGING.apply(cleaned, keep)


def yearly_summary(staged: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Aggregate release counts and sales by year. A title on two platforms counts twice."""
    summary = summarize(
        staged,
        ["year"],
        count="num_games",
        sums={f"total_{column}": column for column in SALES_COLUMNS},
        means={"avg_global_sales": "global_sales"},
        ordered=ordered,
    )
    return summary.select("year", *SUMMARY_MEASURES)
