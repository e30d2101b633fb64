"""Warehouse of flat tables, stored in a SQL database or in Parquet folders.

Appends never merge rows. Each table does track its load IDs and source file versions,
so jobs can overlap or be retried without creating duplicates.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinweir import folders
from coinweir.sinks.jdbc import JdbcWarehouse

# Load IDs for a full table overwrite, without and with a source file log.
_WHOLE_TABLE = "all"
_WHOLE_FROM_FILES = "all-files"

# Source file log inside each load's folder. The leading underscore hides it from table scans.
_FILE_LOG_NAME = "_files"


class Warehouse(Protocol):
    """Warehouse interface used by the jobs."""

    def append(
        self, table: str, df: DataFrame, load_id: str, files_df: DataFrame | None = None
    ) -> None:
        """Atomically append ``df`` and record its source files ``files_df``, creating the table if needed.

        Idempotent for a given ``load_id``.
        """

    def replace(
        self, table: str, df: DataFrame, files_df: DataFrame | None = None
    ) -> None:
        """Overwrite the table with ``df`` and its source file log with ``files_df``."""

    def published(self, table: str) -> DataFrame:
        """Return the ``file_id`` of each source file loaded into the table."""

    def has_load(self, table: str, load_id: str) -> bool:
        """Return whether the table contains the given load."""

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, returning an empty DataFrame if it doesn't exist yet."""


def _overwrite_partitions(df: DataFrame, folder: str, mode: str) -> None:
    df.write.partitionBy("load_id").mode("overwrite").option(
        "partitionOverwriteMode", mode
    ).parquet(folder)


@dataclass(frozen=True)
class FolderWarehouse:
    """Parquet tables at ``<root>/<table>/load_id=<id>/``."""

    spark: SparkSession
    root: str
    table_names: Mapping[str, str] = field(default_factory=dict)

    def _folder(self, table: str) -> str:
        return f"{self.root}/{self.table_names.get(table, table)}"

    def _note(self, files_df: DataFrame | None, folder: str) -> None:
        if files_df is not None:
            files_df.select("file_id").hint("rebalance").write.mode(
                "overwrite"
            ).parquet(f"{folder}/{_FILE_LOG_NAME}")

    def append(
        self, table: str, df: DataFrame, load_id: str, files_df: DataFrame | None = None
    ) -> None:
        folder = self._folder(table)
        success_marker = f"load_id={_WHOLE_FROM_FILES}/{_FILE_LOG_NAME}/_SUCCESS"
        if self.has_load(table, _WHOLE_FROM_FILES) and not folders.holds(
            self.spark, folder, success_marker
        ):
            raise RuntimeError(
                f"A rebuild of {folder} was stopped; run it again before adding to the table."
            )
        if not self.has_load(table, load_id):
            staging_path = f"{folder}/_draft-{load_id}"
            df.write.mode("overwrite").parquet(staging_path)
            self._note(files_df, staging_path)
            folders.commit_folder(
                self.spark, staging_path, f"{folder}/load_id={load_id}"
            )

    def replace(
        self, table: str, df: DataFrame, files_df: DataFrame | None = None
    ) -> None:
        folder = self._folder(table)
        load_id = _WHOLE_TABLE if files_df is None else _WHOLE_FROM_FILES
        folders.require_replaceable(self.spark, folder)
        output_df = df.withColumn("load_id", F.lit(load_id))
        if [
            path.rpartition("=")[2]
            for path in folders.matching(self.spark, folder, "load_id=*")
        ] != [load_id]:
            _overwrite_partitions(output_df, folder, "static")
        else:
            # Dynamic overwrite swaps the only partition once the new one is complete, but is a no-op on empty input.
            old_files = folders.matching(self.spark, folder, "*/part-*")
            _overwrite_partitions(output_df, folder, "dynamic")
            if folders.matching(self.spark, folder, "*/part-*") == old_files:
                _overwrite_partitions(output_df.limit(0), folder, "static")
        if self.has_load(table, load_id):
            self._note(files_df, f"{folder}/load_id={load_id}")

    def published(self, table: str) -> DataFrame:
        folder = self._folder(table)
        log_glob = f"load_id=*/{_FILE_LOG_NAME}/part-*"
        paths = (
            [f"{folders.escape_glob(folder)}/{log_glob}"]
            if folders.holds(self.spark, folder, log_glob)
            else []
        )
        return self.spark.read.schema("file_id string").parquet(*paths)

    def has_load(self, table: str, load_id: str) -> bool:
        return folders.holds(
            self.spark, f"{self._folder(table)}/load_id={load_id}", "part-*"
        )

    def read(self, table: str, schema: StructType) -> DataFrame:
        read_schema = StructType(list(schema)).add("load_id", "string")
        return folders.read_folder(self.spark, self._folder(table), read_schema).drop(
            "load_id"
        )


def refresh_table(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a derived table with ``df`` and read it back."""
    warehouse.replace(table, df)
    return warehouse.read(table, df.schema)


def open_warehouse(
    spark: SparkSession,
    location: str,
    options: Mapping[str, str] | None = None,
    table_names: Mapping[str, str] | None = None,
) -> Warehouse:
    """Open the warehouse at a ``jdbc:`` URL or folder path. ``table_names`` maps logical names to existing tables."""
    if location.startswith("jdbc:"):
        return JdbcWarehouse(spark, location, options or {}, table_names or {})
    return FolderWarehouse(spark, location, table_names or {})
