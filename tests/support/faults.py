"""Helpers for injecting faults and checking which files a job wrote."""

from pathlib import Path

from pyspark.sql import functions as F

from tallymill.jobs.lake import Lake


def make_failing_df(df):
    """Return a DataFrame whose tasks fail, so that writing it starts but never completes."""
    always_false = F.spark_partition_id() < 0
    return df.repartition(1).filter(F.assert_true(always_false, "planted").isNull())


def inject_call_failures(monkeypatch, target, attr_name, numbers, *, after=False):
    """Raise OSError on the given 1-based call numbers, before or after the original call runs."""
    original, calls = getattr(target, attr_name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        should_fail = len(calls) in numbers
        result = original(*args, **kwargs) if after or not should_fail else None
        if should_fail:
            raise OSError("planted")
        return result

    monkeypatch.setattr(target, attr_name, wrapper)
    return calls


def reopen_with_empty_catalog(lake):
    """Reopen the lake with its files but no catalog entries, like a new session with no metastore."""
    spark = lake.spark
    for table in spark.catalog.listTables(lake.database):
        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {object_type} {lake.warehouse.full_name(table.name)}")
    return Lake(spark, lake.root, lake.database)


def list_data_files(directory):
    """List data files recursively. Spark generates new file names on every write."""
    return sorted(Path(str(directory).removeprefix("file:")).rglob("part-*"))
