"""Assertion helpers that compare Spark results with expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "FLOAT": "float",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(sql, data_dir):
    """Run an in-process DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual_df, sql, data_dir):
    expected_schema = run_sql(f"DESCRIBE {sql}", data_dir)
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES[dtype]) for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(actual_df, run_sql(sql, data_dir))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that DataFrames or lists of tuples match, including duplicates. NaNs compare equal."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(a, b, tolerance) for a, b in pairs
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _values_equal(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sorted_rows(rows):
    """Sort by non-float values first, so that floating-point error cannot reorder keyed rows."""

    def sort_key(row):
        exact = [repr(value) for value in row if not isinstance(value, float)]
        rounded = [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]
        return exact, rounded

    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=sort_key
    )
