"""A versioned Parquet table that remains readable during writes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.operators.joins import anti_join
from tallymill.operators.records import get_latest_per_key
from tallymill.sinks.folders import IncompleteOutputError, is_complete, create_writer

_VERSION_NAME_PATTERN = re.compile(r"(\d{10})-(full|changes)-(.*)")


class _Version(NamedTuple):
    folder: str
    number: int
    is_full: bool
    label: str


class VersionedTable:
    """A single-writer table that stores each write in a new numbered version directory.

    A version is committed once its ``_SUCCESS`` marker exists, so readers never see a partial
    write. Upserts store only the changed rows, which are merged on read with the latest full
    snapshot. Once there are more than ``max_upserts``, they are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        max_upserts: int = 16,
    ):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.max_upserts = max_upserts

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def label(self) -> str | None:
        """Return the latest committed version's label, which commits atomically with its rows."""
        live_versions = self._live_versions()
        return live_versions[-1].label if live_versions else None

    def read(self) -> DataFrame:
        """Read the current table state. Later writes don't affect the returned DataFrame."""
        live_versions = self._live_versions()
        if not live_versions:
            raise IncompleteOutputError(f"{self.root} holds no finished version.")
        base_df = self.spark.read.parquet(live_versions[0].folder)
        upsert_dfs = [
            self.spark.read.schema(base_df.schema).parquet(v.folder)
            for v in live_versions[1:]
        ]
        if not upsert_dfs:
            return base_df
        if len(upsert_dfs) == 1:
            return self._overlay(base_df, upsert_dfs[0])
        indexed_dfs = [
            df.withColumn("_upsert", F.lit(i)) for i, df in enumerate(upsert_dfs)
        ]
        changes_df = get_latest_per_key(
            reduce(DataFrame.unionByName, indexed_dfs), self.keys, ["_upsert"]
        )
        return self._overlay(base_df, changes_df.drop("_upsert"))

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._write(df, "full", label)

    def upsert(self, changes_df: DataFrame, label: str = "") -> None:
        """Upsert ``changes_df``, which must have one row per key. Key matching is null-safe."""
        if not self.keys:
            raise ValueError("Only a table with keys can take an upsert.")
        live_versions = self._live_versions()
        self._write(changes_df, "changes" if live_versions else "full", label)
        if len(live_versions) > self.max_upserts:
            self.replace(self.read(), label)

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer need, for a retention job to expire."""
        live_versions = self._live_versions()
        return [
            v.folder
            for v in self._all_versions()
            if live_versions and v.number < live_versions[0].number
        ]

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if not self.keys:
            raise ValueError(
                f"{self.root} holds upserts; its keys are needed to read it."
            )
        return anti_join(base_df, changes_df, self.keys).unionByName(changes_df)

    def _write(self, df: DataFrame, version_type: str, label: str) -> None:
        next_version = (
            max((version.number for version in self._all_versions()), default=0) + 1
        )
        create_writer(df, "error").parquet(
            storage.join(self.root, f"{next_version:010d}-{version_type}-{label}")
        )

    def _all_versions(self) -> list[_Version]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, storage.list_names(self.spark, self.root)
        )
        return [
            _Version(
                storage.join(self.root, match[0]),
                int(match[1]),
                match[2] == "full",
                match[3],
            )
            for match in matches
            if match
        ]

    def _live_versions(self) -> list[_Version]:
        """Return the latest committed full snapshot, followed by the upserts committed since."""
        live_versions = []
        for version in reversed(self._all_versions()):
            if is_complete(self.spark, version.folder):
                live_versions.append(version)
                if version.is_full:
                    break
        return live_versions[::-1]
