"""Parquet data lake storing the flattened rows of every loaded file, one snapshot per file.

Layout under the lake root::

    <feed>/<folder>/snapshot_name=<stem>/   flattened rows; multi-file snapshots are named batch-<id>
    quarantine/load_id=<id>/                rejected files and their rejection reasons
    incomplete/load_id=<id>/                loaded rows with a missing field
    begun/<id>@<file id>                    empty start marker for each single-file load
    load_log/load_id=<id>/                  load status of each file
    exports/<feed>/<folder>/quoted/<id>/    CSV exports of history loads
    exports/news/<folder>/plain/latest/     CSV export of the latest news load
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinweir import folders, small_files
from coinweir.functions.text import file_stem, percent_decode
from coinweir.functions.times import utc_day
from coinweir.operators.joins import lookup_join
from coinweir.operators.latest import get_latest_per_key
from coinweir.session import defaults
from coinweir.sources.landing import FEED_FOLDERS_GLOB, FILE_ORDER_COLUMNS
from coinweir.workspace import checkpoint

SNAPSHOT_COLUMN = "snapshot_name"

# Name prefix for snapshots that contain multiple source files.
BATCH_PREFIX = "batch-"

# Every lake row records its source file's version, name, landing time and row count.
LINEAGE_COLUMN_TYPES = {
    "file_id": "string",
    "file_name": "string",
    "landed_at": "timestamp",
    "file_rows": "long",
}

AUXILIARY_TABLE_SCHEMAS = {
    "quarantine": "path string, feed string, folder string, modified_at timestamp, reason string, body string",
    "incomplete": "path string, coin_id bigint, last_update timestamp, missing string",
    "load_log": """
        feed string, path string, status string, row_count bigint, first_time timestamp,
        last_time timestamp, file_id string, modified_at timestamp, was_published boolean""",
}


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Replace ``fetched_at`` with its UTC date as ``snapshot_date``, for rows without a named source file."""
    return df.withColumn("snapshot_date", utc_day(F.col("fetched_at"))).drop(
        "fetched_at"
    )


def write_snapshots(df: DataFrame, folder: str, snapshot_column: str) -> None:
    """Overwrite only the snapshot partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(snapshot_column).parquet(folder)


def repartition_and_write_snapshots(
    df: DataFrame, folder: str, snapshot_column: str
) -> None:
    """Like :func:`write_snapshots`, for unclustered rows that would otherwise produce a file per task and snapshot.

    Rows are rebalanced by snapshot first, though a very large snapshot is still split across tasks.
    """
    # File-open overhead dominates when writing small snapshots, so spread even small inputs across tasks.
    with defaults(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"},
    ):
        write_snapshots(df.hint("rebalance", snapshot_column), folder, snapshot_column)


def get_latest_snapshots(catalog_df: DataFrame) -> DataFrame:
    """Return the snapshot with the most recently written data file per feed and folder, along with its size.

    A snapshot is a folder of several files, so taking just the latest file would lose rows.
    Marker files and partially copied files are ignored.
    """
    snapshots_df = (
        catalog_df.filter(F.col("path").endswith(".parquet"))
        .groupBy("feed", "folder", SNAPSHOT_COLUMN)
        .agg(
            F.max(F.struct(*FILE_ORDER_COLUMNS)).alias("newest"),
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .select("*", "newest.*")
    )
    columns = [SNAPSHOT_COLUMN, "path", "modified_at", "file_count", "total_bytes"]
    latest_df = get_latest_per_key(
        snapshots_df,
        ["feed", "folder"],
        columns,
        [*FILE_ORDER_COLUMNS, SNAPSHOT_COLUMN],
    )
    return latest_df.withColumnRenamed("path", "newest_path")


def with_lineage(df: DataFrame, feed: str, folder: str) -> DataFrame:
    """Fill in missing lineage, treating each snapshot written without it as one file named after the snapshot."""
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in LINEAGE_COLUMN_TYPES.items()
        if name not in df.columns
    }
    fallback_id = F.concat(
        F.lit(f"{feed}-{folder}-"), F.hex(F.xxhash64(SNAPSHOT_COLUMN))
    )
    filled = {
        "file_id": F.coalesce("file_id", fallback_id),
        "file_name": F.coalesce("file_name", SNAPSHOT_COLUMN),
    }
    return df.withColumns(missing).withColumns(filled)


def select_latest_complete_files(df: DataFrame) -> DataFrame:
    """Deduplicate a lake folder's rows, keeping one copy of the latest complete version of each file.

    An interrupted load may have left a partially written file, or a batch whose files were later reloaded.
    """
    join_keys = [SNAPSHOT_COLUMN, "file_id"]
    counts_df = df.groupBy(SNAPSHOT_COLUMN, *LINEAGE_COLUMN_TYPES).count()
    is_complete = F.col("count") == F.coalesce("file_rows", "count")
    window = Window.partitionBy("file_name").orderBy(
        is_complete.desc(), F.desc("landed_at"), SNAPSHOT_COLUMN
    )
    flagged_df = counts_df.select(
        *join_keys,
        (~is_complete | (F.row_number().over(window) > 1)).alias("is_surplus"),
    )
    excluded_df = checkpoint(flagged_df.filter("is_surplus"))
    if excluded_df.isEmpty():
        return df
    return (
        lookup_join(df, excluded_df, join_keys, "left")
        .filter("is_surplus IS NULL")
        .drop("is_surplus")
    )


def with_per_file_snapshot_names(df: DataFrame) -> DataFrame:
    """Replace batch snapshot names with the source file's stem, as if each file had been loaded individually."""
    stem = F.when(
        F.col(SNAPSHOT_COLUMN).startswith(BATCH_PREFIX), file_stem(F.col("file_name"))
    )
    return df.withColumn(SNAPSHOT_COLUMN, F.coalesce(stem, SNAPSHOT_COLUMN))


def _add_lineage_fields(schema: StructType) -> StructType:
    return StructType(
        [
            *schema,
            *StructType.fromDDL(", ".join(map(" ".join, LINEAGE_COLUMN_TYPES.items()))),
        ]
    )


def _parse_snapshot_name(folder_name: Column) -> Column:
    return percent_decode(F.substring_index(folder_name, "=", -1)).alias(
        SNAPSHOT_COLUMN
    )


def _parse_file_listing(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    path = percent_decode(F.col("_metadata.file_path"))
    segments = F.split(path, "/")
    return files_df.select(
        path.alias("path"),
        F.element_at(segments, -4).alias("feed"),
        F.element_at(segments, -3).alias("folder"),
        _parse_snapshot_name(F.element_at(segments, -2)),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        *extra_columns,
    )


@dataclass(frozen=True)
class Lake:
    """A data lake at ``root``, on any file system that Spark can write to.

    ``news_csv`` overrides the fixed output folder for the CSV of the latest news load, daily or history.
    """

    spark: SparkSession
    root: str
    news_csv: str | None = None

    def write(
        self,
        feed: str,
        folder: str,
        df: DataFrame,
        many: bool = False,
        is_clustered: bool = False,
    ) -> None:
        """Write ``df`` partitioned by ``snapshot_name``, overwriting only the matching snapshots.

        Spark commits overwritten partitions sequentially. For materialized input with ``many`` snapshots, only
        existing ones are overwritten that way, and tasks commit the new ones directly. If ``is_clustered`` is set,
        each snapshot's rows are stored contiguously, so a write to an empty mounted folder skips the sort.
        """
        target = f"{self.root}/{feed}/{folder}"
        if not many:
            write_snapshots(df, target, SNAPSHOT_COLUMN)
            return
        if subfolder_dfs := folders.list_subfolders(self.spark, target):
            paths_df = reduce(DataFrame.union, subfolder_dfs).filter(
                F.col("path").rlike(f"/{SNAPSHOT_COLUMN}=[^/]*$")
            )
            existing_df = paths_df.select(
                _parse_snapshot_name(F.col("path")), F.lit(True).alias("is_present")
            )
            flagged_df = lookup_join(df, existing_df, [SNAPSHOT_COLUMN], "left")
            write_snapshots(
                flagged_df.filter("is_present").drop("is_present"),
                target,
                SNAPSHOT_COLUMN,
            )
            df = flagged_df.filter("is_present IS NULL").drop("is_present")
        if mounted_path := folders.mounted_path(self.spark, target):
            small_files.append_partitions(
                df, mounted_path, SNAPSHOT_COLUMN, is_clustered and not subfolder_dfs
            )
            return
        writer = df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        )
        writer.partitionBy(SNAPSHOT_COLUMN).parquet(target)

    def read(self, feed: str, folder: str, schema: StructType) -> DataFrame:
        """Read all snapshots in a feed's folder, with lineage. Filtering on ``snapshot_name`` prunes partitions."""
        df = folders.read_folder(
            self.spark, f"{self.root}/{feed}/{folder}", _add_lineage_fields(schema)
        )
        return with_lineage(df, feed, folder)

    def read_all(self, feed: str, folder: str, schema: StructType) -> DataFrame:
        """Like :meth:`read`, for full scans: per-file overhead is lower, but partition pruning may not apply."""
        if mounted_path := folders.mounted_path(
            self.spark, f"{self.root}/{feed}/{folder}"
        ):
            df = small_files.read_partitions(
                self.spark, mounted_path, _add_lineage_fields(schema), SNAPSHOT_COLUMN
            )
            return with_lineage(df, feed, folder)
        return self.read(feed, folder, schema)

    def has_snapshots(self, feed: str) -> bool:
        """Return whether the feed has any snapshots."""
        return folders.holds(
            self.spark, f"{self.root}/{feed}", f"*/{SNAPSHOT_COLUMN}=*"
        )

    def catalog(self, pattern: str = FEED_FOLDERS_GLOB) -> DataFrame:
        """List the snapshot files under the ``<feed>/<folder>`` paths that match ``pattern``.

        A batch file is listed once per source file stem it contains, which requires reading its ``file_name`` column.
        No other files are opened.
        """
        roots = folders.matching(self.spark, self.root, pattern)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = _parse_file_listing(
            reader.load([folders.escape_glob(root) for root in roots])
        )
        batch_glob = f"{SNAPSHOT_COLUMN}={BATCH_PREFIX}*"
        batch_roots = [
            root for root in roots if folders.holds(self.spark, root, batch_glob)
        ]
        batch_paths = [
            f"{folders.escape_glob(root)}/{batch_glob}" for root in batch_roots
        ]
        df = (
            self.spark.read.schema("file_name string")
            .option("recursiveFileLookup", True)
            .parquet(*batch_paths)
        )
        batch_files_df = with_per_file_snapshot_names(
            _parse_file_listing(
                df.select("_metadata", "file_name").distinct(), "file_name"
            )
        ).drop("file_name")
        return files_df.filter(
            ~F.col(SNAPSHOT_COLUMN).startswith(BATCH_PREFIX)
        ).unionByName(batch_files_df)

    def record(self, table: str, load_id: str, df: DataFrame) -> DataFrame:
        """Write a load's partition of an auxiliary table and read it back. A retry overwrites the partition."""
        folder = f"{self.root}/{table}/load_id={load_id}"
        # Each task has only a few rows, so rebalance to avoid writing small files.
        df.hint("rebalance").write.mode("overwrite").parquet(folder)
        return folders.read_folder(self.spark, folder, AUXILIARY_TABLE_SCHEMAS[table])

    def recorded(self, table: str) -> DataFrame:
        """Read an auxiliary table across all loads, deduplicating files between loads except in the load log."""
        schema = f"{AUXILIARY_TABLE_SCHEMAS[table]}, load_id string"
        df = folders.read_folder(self.spark, f"{self.root}/{table}", schema)
        if table == "load_log":
            return df
        file_window = Window.partitionBy(
            *(name for name in FILE_ORDER_COLUMNS if name in df.columns)
        )
        return (
            df.withColumn("chosen", F.max("load_id").over(file_window))
            .filter("load_id = chosen")
            .drop("chosen")
        )

    def log_of(self, feed: str, folder: str) -> DataFrame | None:
        """Return the load log for one feed folder, or ``None``. Other feeds may be writing theirs concurrently."""
        pattern = f"load_log/load_id={feed}-{folder}-*/part-*"
        if not folders.holds(self.spark, self.root, pattern):
            return None
        return self.spark.read.schema(AUXILIARY_TABLE_SCHEMAS["load_log"]).parquet(
            f"{folders.escape_glob(self.root)}/{pattern}"
        )

    def note_begun(self, load_id: str, file_id: str) -> None:
        """Create a start marker before a single-file load writes, so a later run can resume it if interrupted."""
        marker = f"{self.root}/begun/{load_id}@{file_id}"
        if not folders.exists(self.spark, marker):
            folders.create_marker(self.spark, marker)

    def unfinished(self) -> list[str]:
        """Return the IDs of files whose load has a start marker but no load log entry."""
        started = [
            path.rpartition("/")[2].split("@")
            for path in folders.matching(self.spark, self.root, "begun/*")
        ]
        logged = {
            path.split("/")[-2]
            for path in folders.matching(
                self.spark, self.root, "load_log/*/part-00000*"
            )
        }
        return [
            file_id
            for load_id, file_id in started
            if f"load_id={load_id}" not in logged
        ]

    def quoted_csv_folder(self, feed: str, folder: str, load_id: str) -> str:
        """Return the output folder for a load's fully quoted CSV export."""
        return f"{self.root}/exports/{feed}/{folder}/quoted/{load_id}"

    def plain_csv_folder(self, feed: str, folder: str) -> str:
        """Return the fixed output folder for the latest load's plain CSV export."""
        return self.news_csv or f"{self.root}/exports/{feed}/{folder}/plain/latest"
