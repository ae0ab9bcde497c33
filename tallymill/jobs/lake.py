"""Data lake storage layout for a single feed."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import SparkSession

from tallymill import storage
from tallymill.scratch import new_scratch_path
from tallymill.sinks.warehouse import Warehouse


class Lake:
    """Storage paths under ``root`` and their associated catalog database.

    The database name is derived from the root directory unless ``database`` is provided.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.database = database or re.sub(
            r"[^a-z0-9]", "_", self.root.rpartition("/")[2].lower()
        )
        self.raw = self.folder("raw")
        self.processed = self.folder("processed")
        self.cleaned = self.folder("processed", "cleaned")
        self.genre_sales = self.folder("processed", "genre_sales")
        self.download_report = self.folder("reports", "downloads")
        self.check_report = self.folder("reports", "checks")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def folder(self, *parts: str) -> str:
        """Return the path of a directory under the root."""
        return storage.join(self.root, *parts)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The feed's tables and views."""
        return Warehouse(self.spark, self.folder("warehouse"), self.database)
