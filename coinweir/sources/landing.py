"""Read the landing area, where fetched responses arrive as JSON files in one folder per feed.

Jobs see it as a table with ``path``, ``feed``, ``folder``, ``modified_at`` and ``body``. These
readers build that table from the folders; the collected ``raw_files`` table already has this schema.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir import folders
from coinweir.functions.text import file_name, file_stem, percent_decode
from coinweir.functions.times import parse_iso_date
from coinweir.operators.evaluation import repartition_filtered_scan
from coinweir.operators.joins import lookup_join
from coinweir.operators.latest import get_latest_per_key
from coinweir.operators.series import scan_series, total_after
from coinweir.sources.tables import MAX_BYTES_PER_BATCH
from coinweir.workspace import checkpoint

FEED_NAMES = ("fear_greed", "index", "categories", "coins", "news", "etf")
HISTORY_FEED_NAMES = ("fear_greed", "index", "news")
FOLDER_NAMES = ("daily", "history")

# Sort key that orders files from oldest to newest. File names alone don't sort chronologically.
FILE_ORDER_COLUMNS = ("modified_at", "path")

FEED_FOLDERS_GLOB = f"{{{','.join(FEED_NAMES)}}}/{{{','.join(FOLDER_NAMES)}}}"

# Either a root path containing ``<feed>/<folder>``, or a mapping from (feed, folder) to its location.
LandingArea = str | Mapping[tuple[str, str], str]

_FILES_SCHEMA = (
    "path string, feed string, folder string, modified_at timestamp, content binary"
)


def resolve_feed_folders(area: LandingArea) -> dict[tuple[str, str], str]:
    """Return the locations of each feed's daily and history folders, keyed by (feed, folder)."""
    if isinstance(area, str):
        return {
            (feed, folder): f"{area}/{feed}/{folder}"
            for feed in FEED_NAMES
            for folder in FOLDER_NAMES
        }
    return dict(area)


def find_existing_folders(
    spark: SparkSession, area: LandingArea
) -> dict[tuple[str, str], str]:
    """Return the folders from :func:`resolve_feed_folders` that exist."""
    return {
        key: location
        for key, location in resolve_feed_folders(area).items()
        if folders.exists(spark, location)
    }


def _with_feed_and_folder(files_df: DataFrame, feed: str, folder: str) -> DataFrame:
    return files_df.select(
        "path",
        F.lit(feed).alias("feed"),
        F.lit(folder).alias("folder"),
        "modified_at",
        "content",
    )


def _union_files(spark: SparkSession, dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName, dfs, folders.create_empty_df(spark, _FILES_SCHEMA)
    )


def _decode_content(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("body", F.col("content").cast("string")).drop("content")


def _scan_empty_files(spark: SparkSession, area: LandingArea) -> list[DataFrame]:
    return [
        _with_feed_and_folder(files_df.withColumn("content", F.lit(b"")), *key)
        for key, location in find_existing_folders(spark, area).items()
        for files_df in folders.list_empty_files(spark, location)
    ]


def read_empty_files(spark: SparkSession, area: LandingArea) -> DataFrame:
    """Return the zero-byte files. These are often failed downloads, which must be rejected, not silently skipped."""
    return _decode_content(_union_files(spark, _scan_empty_files(spark, area)))


def read_files(spark: SparkSession, area: LandingArea) -> DataFrame:
    """Scan the files directly inside the feed folders, including empty ones, with their bytes as ``content``.

    All other columns come from the file listing, so files excluded by a filter on them are never opened.
    """
    metadata_columns = {
        "path": percent_decode(F.col("_metadata.file_path")),
        "modified_at": F.col("_metadata.file_modification_time"),
    }
    scans = [
        _with_feed_and_folder(
            spark.read.format("binaryFile")
            .load(folders.escape_glob(location))
            .withColumns(metadata_columns),
            *key,
        )
        for key, location in find_existing_folders(spark, area).items()
    ]
    return _union_files(spark, scans + _scan_empty_files(spark, area))


def read_landing(spark: SparkSession, area: LandingArea) -> DataFrame:
    """Read the landing area with :func:`read_files` and decode each file's content into ``body``."""
    return _decode_content(read_files(spark, area))


def stream_landing(spark: SparkSession, area: LandingArea) -> DataFrame:
    """Stream each landed file once as it arrives, regardless of its modification time.

    Files must appear atomically, by rename or atomic upload, because a path is never reread. The
    stream omits zero-byte files; use :func:`read_empty_files` for those.
    """

    def stream_folder(location: str) -> DataFrame:
        parent, separator, name = folders.escape_glob(location.rstrip("/")).rpartition(
            "/"
        )
        return (
            spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                pathGlobFilter="*.json",
                maxFileAge="36500d",
                maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
            )
            # Without this, Spark duplicates a batch's files for each file name in it that looks like a glob.
            .option("recursiveFileLookup", True)
            # Use a glob so that the folder can be created after the stream has started.
            .load(parent + separator + "{" + name.replace(",", "\\,") + "}")
            .filter(
                F.col("path")
                == F.concat(
                    F.lit(f"{folders.qualify_path(spark, location)}/"),
                    file_name(F.col("path")),
                )
            )
            .withColumnRenamed("modificationTime", "modified_at")
        )

    streams = (
        _with_feed_and_folder(stream_folder(location), *key)
        for key, location in sorted(resolve_feed_folders(area).items())
    )
    return _decode_content(reduce(DataFrame.unionByName, streams))


def with_file_id(files_df: DataFrame) -> DataFrame:
    """Add a ``file_id`` that identifies one version of a file, regardless of where the landing area is mounted."""
    version_hash = F.hex(F.xxhash64(file_name(F.col("path")), "modified_at"))
    return files_df.withColumn(
        "file_id", F.concat_ws("-", "feed", "folder", version_hash)
    )


def filter_by_listing(
    files_df: DataFrame, listing_df: DataFrame, condition: Column
) -> DataFrame:
    """Keep the files that match ``condition`` in ``listing_df``, a materialized listing of all their paths and times.

    These are usually just the newest files, which a timestamp filter selects directly from the scan without
    opening other files or shuffling file bodies. Only late arrivals that overlap with older files need a join.
    """
    modified_at = F.col("modified_at")
    min_selected_micros, max_excluded_micros = listing_df.agg(
        F.unix_micros(F.min(F.when(condition, modified_at))),
        F.unix_micros(F.max(F.when(~condition, modified_at))),
    ).first()
    if max_excluded_micros is None:
        return files_df
    is_newer = modified_at > F.timestamp_micros(F.lit(max_excluded_micros))
    if min_selected_micros is None or min_selected_micros > max_excluded_micros:
        return files_df.filter(is_newer)
    is_in_overlap = (
        modified_at >= F.timestamp_micros(F.lit(min_selected_micros))
    ) & ~is_newer
    late_paths_df = listing_df.filter(condition & is_in_overlap).select("path")
    return files_df.filter(is_newer).unionByName(
        lookup_join(files_df.filter(is_in_overlap), late_paths_df, ["path"])
    )


def filter_json_files(files_df: DataFrame) -> DataFrame:
    """Keep completed downloads, which end in ``.json``; ``.json.tmp`` and ``.JSON`` files are excluded."""
    return files_df.filter(F.col("path").endswith(".json"))


def filter_feed_files(files_df: DataFrame) -> DataFrame:
    """Keep the JSON files of known feeds and folders."""
    return filter_json_files(files_df).filter(
        F.col("feed").isin(*FEED_NAMES) & F.col("folder").isin(*FOLDER_NAMES)
    )


def filter_daily_files(files_df: DataFrame) -> DataFrame:
    """Keep the candidate files for daily runs."""
    return filter_feed_files(files_df).filter(F.col("folder") == "daily")


def filter_history_files(files_df: DataFrame) -> DataFrame:
    """Keep the candidate files for backfills: history files with ``historical`` in their name."""
    return filter_json_files(files_df).filter(
        F.col("feed").isin(*HISTORY_FEED_NAMES)
        & (F.col("folder") == "history")
        & file_name(F.col("path")).contains("historical")
    )


def select_feed_folder(files_df: DataFrame, feed: str, folder: str) -> DataFrame:
    """Select one feed's daily or history files and repartition them across the available cores."""
    candidates_df = (
        filter_daily_files(files_df)
        if folder == "daily"
        else filter_history_files(files_df)
    )
    return repartition_filtered_scan(
        candidates_df.filter(F.col("feed") == feed), "path"
    )


def get_latest_files(files_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``modified_at`` of the latest file per feed and folder, without reading file bodies."""
    return get_latest_per_key(
        files_df, ["feed", "folder"], ["path", "modified_at"], FILE_ORDER_COLUMNS
    )


def catalog(files_df: DataFrame) -> DataFrame:
    """List files with their name, size and ``recency`` rank, which is 1 for the latest file in a folder.

    ``name_date`` is informational only: it may not match the date of the file or of its data.
    """
    # Range partitioning scans its input twice, so checkpoint to avoid reading the file bodies twice.
    listing_df = checkpoint(
        files_df.withColumn("size_bytes", F.octet_length("body").cast("bigint")).drop(
            "body"
        )
    )
    name = file_name(F.col("path"))
    return scan_series(
        listing_df, ["feed", "folder"], FILE_ORDER_COLUMNS, newer=total_after(F.lit(1))
    ).select(
        "path",
        "feed",
        "folder",
        name.alias("file_name"),
        file_stem(F.col("path")).alias("stem"),
        parse_iso_date(F.regexp_extract(name, r"\d{4}-\d\d-\d\d", 0)).alias(
            "name_date"
        ),
        "modified_at",
        "size_bytes",
        (F.col("newer") + 1).alias("recency"),
    )
