"""Load files from the landing area into the lake and the warehouse.

Loads are idempotent per file version. The warehouse tracks published versions together with their rows,
and the lake's load log tracks processed versions. Full loads, daily runs, backfills and ingest can
therefore run in any order, and be interrupted and retried, without duplicating rows.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from coinweir.concurrency import run_concurrently
from coinweir.folders import create_empty_df, read_folder
from coinweir.functions.text import file_name, file_stem
from coinweir.operators.documents import flat_row_count, with_typed_records
from coinweir.plans.feeds import DAILY_FEEDS, HISTORY_FEEDS, Feed
from coinweir.plans.publish import publish_files
from coinweir.quality.files import quarantine_rows
from coinweir.quality.records import find_missing_name_or_symbol
from coinweir.sinks import exports
from coinweir.sinks.lake import (
    BATCH_PREFIX,
    LINEAGE_COLUMN_TYPES,
    AUXILIARY_TABLE_SCHEMAS,
    SNAPSHOT_COLUMN,
    Lake,
)
from coinweir.sinks.warehouse import Warehouse
from coinweir.sources import landing
from coinweir.sources.landing import FILE_ORDER_COLUMNS
from coinweir.workspace import checkpoint, scratch_folder

REPORT_COLUMNS = ("feed", "path", "status", "row_count", "first_time", "last_time")

# Metadata included in parsed rows alongside the feed's own columns.
_FILE_METADATA_COLUMNS = (
    "path",
    "modified_at",
    "file_id",
    "file_rows",
    "problem",
    "body",
    "is_row",
    "time_text",
)

# Flattens to exactly one row in every feed. That row holds the file-level metadata.
_PLACEHOLDER_RECORD = '{"constituents": [{}], "topics": [{}]}'


def run_daily(files: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Load the latest daily file for each of the six feeds and return a load report.

    If that file is empty or rejected, the feed publishes nothing. There is no fallback to an older file,
    since its rows are already in the warehouse. The exception is an interrupted load, which is resumed first.
    """
    return _load_latest(landing.filter_daily_files(files), DAILY_FEEDS, lake, warehouse)


def run_backfill(files: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Backfill the daily tables from the latest file of each of the three history feeds."""
    return _load_latest(
        landing.filter_history_files(files), HISTORY_FEEDS, lake, warehouse
    )


def load_all(
    files: DataFrame, feed: Feed, lake: Lake, warehouse: Warehouse
) -> DataFrame:
    """Load all files in a feed's folder in one batch, e.g. to populate a new warehouse."""
    return load_files(
        landing.select_feed_folder(files, feed.name, feed.folder), feed, lake, warehouse
    )


def _load_latest(
    files: DataFrame, feeds: Sequence[Feed], lake: Lake, warehouse: Warehouse
) -> DataFrame:
    spark = files.sparkSession
    latest_paths = dict(
        landing.get_latest_files(files).select("feed", "path").collect()
    )
    if not latest_paths:
        return to_load_report(
            create_empty_df(spark, AUXILIARY_TABLE_SCHEMAS["load_log"])
        )
    # Find all feeds' files in a single scan, so later stages don't run a task per landing area input split.
    latest_files = checkpoint(
        files.filter(F.col("path").isin(*latest_paths.values())).repartition(
            len(latest_paths), "path"
        )
    )

    def load_feed(feed: Feed) -> DataFrame:
        return load_files(
            latest_files.filter(F.col("feed") == feed.name).coalesce(1),
            feed,
            lake,
            warehouse,
        )

    resumed_reports = _resume_interrupted_loads(
        files.filter(~F.col("path").isin(*latest_paths.values())),
        feeds,
        lake,
        warehouse,
    )
    reports = run_concurrently(
        spark, [partial(load_feed, feed) for feed in feeds if feed.name in latest_paths]
    )
    return reduce(DataFrame.unionByName, resumed_reports + reports)


def _resume_interrupted_loads(
    files: DataFrame, feeds: Sequence[Feed], lake: Lake, warehouse: Warehouse
) -> list[DataFrame]:
    """Resume interrupted loads of files that are no longer the latest, and report those that published rows."""
    files_with_id = landing.with_file_id(files)
    return [
        load_files(
            files_with_id.filter(F.col("file_id") == file_id), feed, lake, warehouse
        ).filter("status = 'loaded'")
        for file_id in lake.unfinished()
        for feed in feeds
        if file_id.startswith(f"{feed.name}-{feed.folder}-")
    ]


def load_files(
    files: DataFrame, feed: Feed, lake: Lake, warehouse: Warehouse
) -> DataFrame:
    """Load ``files``, which must all belong to ``feed``, and report each outcome; see :func:`to_load_report`.

    Files returned by :func:`get_completed_files` aren't read again.
    """
    files = landing.with_file_id(files)
    completed = get_completed_files(feed, lake, warehouse)
    if completed is None:
        return to_load_report(_load(files, feed, lake, warehouse))
    completed = completed.drop(*FILE_ORDER_COLUMNS).hint("merge")
    listing = checkpoint(
        files.select(*FILE_ORDER_COLUMNS, "file_id").join(completed, "file_id", "left")
    )
    is_pending = F.isnull("status")
    outcomes = listing.filter(~is_pending).withColumn("was_published", F.lit(False))
    if not listing.filter(is_pending).isEmpty():
        outcomes = outcomes.unionByName(
            _load(
                landing.filter_by_listing(files, listing, is_pending),
                feed,
                lake,
                warehouse,
            )
        )
    return to_load_report(outcomes)


def to_load_report(load_log: DataFrame) -> DataFrame:
    """Convert load log entries to a report. ``row_count`` and the time range cover only rows the run published.

    The status is ``loaded``, ``empty``, ``rejected``, or ``skipped`` if the warehouse already had the file's
    rows or a newer full history.
    """
    was_published = F.col("was_published")
    return load_log.withColumns(
        {
            "status": F.when(
                ~was_published & (F.col("status") == "loaded"), "skipped"
            ).otherwise(F.col("status")),
            "row_count": F.when(was_published, F.col("row_count")).otherwise(0),
            **{
                name: F.when(was_published, F.col(name))
                for name in ("first_time", "last_time")
            },
        }
    ).select(*REPORT_COLUMNS)


def get_completed_files(
    feed: Feed, lake: Lake, warehouse: Warehouse
) -> DataFrame | None:
    """Return the log entry of each fully processed file version, or None before the feed's first load.

    The load log and the published file list grow with every file, so they are combined in one shuffle, never broadcast.
    """
    load_log = lake.log_of(feed.name, feed.folder)
    if load_log is None:
        return None
    expected_files = load_log.filter("status = 'loaded'")
    if feed.is_full_history:
        expected_files = expected_files.orderBy(*map(F.desc, FILE_ORDER_COLUMNS)).limit(
            1
        )
    published_files = warehouse.published(feed.table).select(
        "file_id", F.lit(True).alias("is_held")
    )
    publish_flags = published_files.union(
        expected_files.select("file_id", F.lit(False))
    )
    is_completed = F.coalesce(
        F.max("is_held").over(Window.partitionBy("file_id")), F.lit(True)
    )
    flagged_log = load_log.unionByName(
        publish_flags, allowMissingColumns=True
    ).withColumn("is_settled", is_completed)
    return (
        flagged_log.filter("is_settled AND is_held IS NULL")
        .select(*load_log.columns)
        .dropDuplicates(["file_id"])
    )


def _load(files: DataFrame, feed: Feed, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Parse and flatten the files once, stage them as Parquet, and write all outputs from it without a shuffle.

    The warehouse is written after the lake, so it can always be restored from the lake. The load log
    entries are written last and returned.
    """
    spark = files.sparkSession
    with scratch_folder(spark, "rows") as staging_folder:
        parsed = _parse_files(files, feed)
        parsed.write.mode("append").parquet(staging_folder)
        parsed = read_folder(spark, staging_folder, parsed.schema)
        rows = parsed.filter("is_row")
        file_metadata = parsed.filter("NOT is_row")
        summary = _summarize(file_metadata, feed)
        if summary.id is None:
            return create_empty_df(spark, AUXILIARY_TABLE_SCHEMAS["load_log"])
        if summary.files_with_rows == 1 and feed.snapshot_per_file:
            lake.note_begun(summary.id, summary.newest)
        run_concurrently(
            spark, _plan_lake_writes(file_metadata, rows, feed, lake, summary)
        )
        published_files = _publish(parsed, summary, feed, lake, warehouse)
        return lake.record(
            "load_log", summary.id, _get_file_outcomes(parsed, published_files, feed)
        )


def _publish(
    parsed: DataFrame, summary: Row, feed: Feed, lake: Lake, warehouse: Warehouse
) -> DataFrame:
    """Publish this load's files that are missing from the warehouse, and return those files."""
    rows, candidates = parsed.filter("is_row"), parsed.filter(
        "NOT is_row AND file_rows > 0"
    ).select(*FILE_ORDER_COLUMNS, "file_id")
    if (
        summary.newest is None
        or feed.is_full_history
        and _is_superseded(candidates, summary.newest, feed, lake)
    ):
        return candidates.limit(0)
    if feed.is_full_history:
        rows, candidates = (
            df.filter(F.col("file_id") == summary.newest) for df in (rows, candidates)
        )
    return publish_files(rows, candidates, summary.id, feed, warehouse)


def _parse_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return the flattened rows plus one metadata row per file, so empty and rejected files are still tracked."""
    documents = with_typed_records(files, feed.record_schema, feed.name)
    records = F.concat(
        F.array(F.from_json(F.lit(_PLACEHOLDER_RECORD), feed.record_schema)),
        F.coalesce("records", F.array()),
    )
    with_row_counts = documents.withColumn("file_rows", flat_row_count(feed.name))
    exploded = with_row_counts.select(
        "*", F.posexplode(records).alias("record_no", "record")
    )
    time_text = (
        F.col("record")[feed.time_column]
        if feed.exports_plain_csv
        else F.lit(None).cast("string")
    )
    with_metadata = exploded.withColumns(
        {"is_row": F.col("record_no") > 0, "time_text": time_text}
    )
    return feed.lake_rows(
        with_metadata.select(*_FILE_METADATA_COLUMNS, "record.*"),
        _FILE_METADATA_COLUMNS,
    )


def _summarize(file_metadata: DataFrame, feed: Feed) -> Row:
    return file_metadata.agg(
        feed.load_id().alias("id"),
        F.count("problem").alias("rejected_files"),
        F.count_if(F.col("file_rows") > 0).alias("files_with_rows"),
        F.max_by(
            "file_id", F.when(F.col("file_rows") > 0, F.struct(*FILE_ORDER_COLUMNS))
        ).alias("newest"),
    ).first()


def _is_superseded(
    incoming_files: DataFrame, latest_file_id: str, feed: Feed, lake: Lake
) -> bool:
    """Check whether the lake has a file newer than all ``incoming_files``. An older full history must not replace it."""
    load_log = lake.log_of(feed.name, feed.folder)
    if load_log is None:
        return False
    existing_files = (
        load_log.filter("status = 'loaded'")
        .join(incoming_files, "path", "left_anti")
        .select(*incoming_files.columns)
    )
    return (
        incoming_files.union(existing_files)
        .agg(F.max_by("file_id", F.struct(*FILE_ORDER_COLUMNS)))
        .first()[0]
        != latest_file_id
    )


def _get_file_outcomes(
    parsed: DataFrame, published_files: DataFrame, feed: Feed
) -> DataFrame:
    """Return each file's status, flattened row count, time range, and whether this load published it."""
    row_count = F.count_if("is_row")
    status = (
        F.when(F.count("problem") > 0, "rejected")
        .when(row_count == 0, "empty")
        .otherwise("loaded")
    )
    with_publish_flags = parsed.unionByName(
        published_files.withColumn("was_published", F.lit(True)),
        allowMissingColumns=True,
    )
    return with_publish_flags.groupBy(
        F.lit(feed.name).alias("feed"), *FILE_ORDER_COLUMNS, "file_id"
    ).agg(
        status.alias("status"),
        row_count.alias("row_count"),
        F.min(feed.time()).alias("first_time"),
        F.max(feed.time()).alias("last_time"),
        (F.count("was_published") > 0).alias("was_published"),
    )


def _as_snapshots(rows: DataFrame, feed: Feed, load_id: str) -> DataFrame:
    path = F.col("path")
    snapshot_name = (
        file_stem(path) if feed.snapshot_per_file else F.lit(BATCH_PREFIX + load_id)
    )
    snapshot_rows = rows.withColumns(
        {
            SNAPSHOT_COLUMN: snapshot_name,
            "file_name": file_name(path),
            "landed_at": F.col("modified_at"),
        }
    )
    return snapshot_rows.select(
        *rows.drop(*_FILE_METADATA_COLUMNS).columns,
        *LINEAGE_COLUMN_TYPES,
        SNAPSHOT_COLUMN,
    )


def _plan_lake_writes(
    file_metadata: DataFrame, rows: DataFrame, feed: Feed, lake: Lake, summary: Row
) -> list[Callable[[], None]]:
    """Return the lake writes required by this load as independent callables."""
    writes = []
    if summary.rejected_files:
        with_feed_columns = file_metadata.withColumns(
            {"feed": F.lit(feed.name), "folder": F.lit(feed.folder)}
        )
        writes.append(
            partial(
                lake.record,
                "quarantine",
                summary.id,
                quarantine_rows(with_feed_columns),
            )
        )
    if not summary.files_with_rows:
        return writes
    has_multiple_snapshots = is_contiguous = (
        feed.snapshot_per_file and summary.files_with_rows > 1
    )
    writes.append(
        partial(
            lake.write,
            feed.name,
            feed.folder,
            _as_snapshots(rows, feed, summary.id),
            has_multiple_snapshots,
            is_contiguous,
        )
    )
    if feed.exports_plain_csv:
        with_raw_times = rows.withColumn(feed.time_column, F.col("time_text")).drop(
            *_FILE_METADATA_COLUMNS
        )
        writes.append(
            partial(
                exports.write_csv,
                with_raw_times,
                lake.plain_csv_folder(feed.name, feed.folder),
            )
        )
    if feed.exports_quoted_csv:
        folder = lake.quoted_csv_folder(feed.name, feed.folder, summary.id)
        writes.append(
            partial(
                exports.write_quoted_csv, rows.drop(*_FILE_METADATA_COLUMNS), folder
            )
        )
    if feed.reports_incomplete:
        writes.append(
            partial(
                lake.record,
                "incomplete",
                summary.id,
                find_missing_name_or_symbol(rows, ["path"]),
            )
        )
    return writes
