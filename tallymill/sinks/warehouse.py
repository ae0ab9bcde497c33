"""Manage tables and views in a single Spark catalog database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymill import storage
from tallymill.operators.cleaning import named
from tallymill.sinks.folders import require_complete, create_writer


@dataclass(frozen=True)
class TableDescription:
    """Catalog comments for a table or view and its columns."""

    text: str
    columns: Mapping[str, str]


class Warehouse:
    """A database of external tables backed by Parquet directories under ``root``.

    The directories are the source of truth. If a table is missing from the session catalog, e.g.
    after a restart without a metastore, its directory is registered before reading or appending.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{root}}", root=root
        )

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def folder(self, name: str) -> str:
        """Return a table's storage location."""
        return storage.join(self.root, name)

    def replace(
        self, name: str, df: DataFrame, description: TableDescription | None = None
    ) -> None:
        """Create the table, or overwrite its data, schema and description."""
        self._save(name, df, "overwrite", description)

    def append(
        self, name: str, df: DataFrame, description: TableDescription | None = None
    ) -> None:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        # Register first: Spark would overwrite the files of a table missing from its catalog.
        if storage.has_match(self.spark, storage.join(self.folder(name), "*.parquet")):
            self.register(name)
        self._save(name, df, "append", description)

    def publish_view(
        self, name: str, query: str, description: TableDescription | None = None
    ) -> None:
        """Create or replace a logical view. ``description`` must list all columns in order."""
        view_spec = self.full_name(name)
        if description:
            column_defs = [
                f"`{col}` COMMENT {_quote_sql_string(text)}"
                for col, text in description.columns.items()
            ]
            view_spec += f" ({', '.join(column_defs)}) COMMENT {_quote_sql_string(description.text)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_spec} AS {query}")

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        self.register(name)
        return self.spark.table(self.full_name(name))

    def has(self, name: str) -> bool:
        """Return whether a table or view exists in the session catalog."""
        return self.spark.catalog.tableExists(self.full_name(name))

    def register(self, name: str) -> None:
        """Register a table written by an earlier session if it is missing from the catalog."""
        if not self.has(name):
            require_complete(self.spark, self.folder(name))
            self.spark.catalog.createTable(
                self.full_name(name), self.folder(name), "parquet"
            )

    def _save(
        self, name: str, df: DataFrame, mode: str, description: TableDescription | None
    ) -> None:
        metadata = (
            {col: {"comment": text} for col, text in description.columns.items()}
            if description
            else {}
        )
        df = df.select(
            [named(col).alias(col, metadata=metadata.get(col)) for col in df.columns]
        )
        create_writer(df, mode).saveAsTable(
            self.full_name(name), "parquet", path=self.folder(name)
        )
        if description:
            self.spark.sql(
                f"COMMENT ON TABLE {self.full_name(name)} IS {_quote_sql_string(description.text)}"
            )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
