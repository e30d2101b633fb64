"""Path and directory utilities for any Hadoop-compatible file system."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinweir.session import defaults

# Matches the output of Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = r"(?s)\{path=(.*); isDirectory=.*?; modification_time=(-?\d+);"
_EMPTY_FILE_STATUS = "; isDirectory=false; length=0;"
_LISTING_BATCH_SIZE = 200_000


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with its scheme, matching the paths reported by a scan."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local path for ``location``, or None if it is only accessible through Hadoop."""
    qualified_path = qualify_path(spark, location)
    return (
        qualified_path.removeprefix("file:")
        if re.match("file:/(?!/)", qualified_path)
        else None
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def holds(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under ``folder`` matches a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return bool(file_system.globStatus(path))


def _list_entries(spark: SparkSession, folder: str, mark: str) -> list[DataFrame]:
    """Return DataFrames of ``path`` and ``modified_at`` for entries whose status string contains ``mark``.

    Uses a single listing and no Spark job. Entries are filtered as strings inside the JVM, since
    fetching them into Python would take several Py4J calls per entry.
    """
    file_system, path = _resolve_hadoop_path(spark, folder)
    jvm, batch_dfs = spark._jvm, []
    separator_pattern = jvm.java.util.regex.Pattern.compile(
        rf"\x00(?:(?![^\x00]*{mark})[^\x00]*\x00)*+"
    )
    batches = jvm.scala.Predef.genericWrapArray(file_system.listStatus(path)).grouped(
        _LISTING_BATCH_SIZE
    )
    while batches.hasNext():
        status_text = batches.next().addString(
            jvm.scala.collection.mutable.StringBuilder(), "\0", "\0", "\0"
        )
        matches = (
            jvm.scala.Predef.genericWrapArray(separator_pattern.split(status_text))
            .toSeq()
            .drop(1)
        )
        if matches.nonEmpty():
            jdf = spark._jsparkSession.createDataset(
                matches, jvm.org.apache.spark.sql.Encoders.STRING()
            ).toDF()
            entry_path, millis = (
                F.regexp_extract("value", _FILE_STATUS_PATTERN, group)
                for group in (1, 2)
            )
            entries_df = DataFrame(jdf, spark).select(
                entry_path, F.timestamp_millis(millis.cast("bigint"))
            )
            batch_dfs.append(entries_df.toDF("path", "modified_at"))
    return batch_dfs


def list_empty_files(spark: SparkSession, folder: str) -> list[DataFrame]:
    """List zero-byte files, which Spark skips in scans and streams, as one DataFrame per batch."""
    return _list_entries(spark, folder, _EMPTY_FILE_STATUS)


def list_subfolders(spark: SparkSession, folder: str) -> list[DataFrame]:
    """List the immediate subdirectories of ``folder`` without opening them, as one DataFrame per batch."""
    return (
        _list_entries(spark, folder, "; isDirectory=true;")
        if exists(spark, folder)
        else []
    )


def commit_folder(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a completed staging directory to ``target``, which must not already exist."""
    file_system, source = _resolve_hadoop_path(spark, draft)
    if exists(spark, target) or not file_system.rename(
        source, _resolve_hadoop_path(spark, target)[1]
    ):
        raise FileExistsError(f"{draft} could not become {target}.")


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame from a scan of zero files, so evaluating it launches no tasks."""
    return spark.read.schema(schema).parquet()


def read_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table directory, returning an empty DataFrame if it doesn't exist."""
    # By default Spark launches one listing task per partition directory, which costs more than the listing itself.
    listing_tasks = str(2 * spark.sparkContext.defaultParallelism)
    with defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
    ):
        return spark.read.load(
            [escape_glob(folder)] if exists(spark, folder) else [], file_format, schema
        )


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is a file or a non-empty directory without Spark output, such as a mistyped target."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    has_spark_output = holds(
        spark, folder, "{_SUCCESS,_temporary,_draft-*,part-*,load_id=*}"
    )
    has_unrelated_content = holds(spark, folder, "*") and not has_spark_output
    if has_unrelated_content or file_system.isFile(path):
        raise FileExistsError(f"{folder} holds something other than an earlier output.")
