"""Publish lake rows to the warehouse, exactly once per file version."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coinweir.folders import read_folder
from coinweir.operators.joins import lookup_join
from coinweir.operators.normalize import convert_nanos
from coinweir.plans.feeds import Feed, find_feed
from coinweir.sinks.lake import (
    SNAPSHOT_COLUMN,
    Lake,
    get_latest_snapshots,
    select_latest_complete_files,
    with_lineage,
)
from coinweir.sinks.warehouse import Warehouse
from coinweir.sources.landing import FOLDER_NAMES
from coinweir.workspace import checkpoint, scratch_folder


def publish_files(
    rows: DataFrame, files: DataFrame, load_id: str, feed: Feed, warehouse: Warehouse
) -> DataFrame:
    """Publish the lake ``rows`` of files not yet in the warehouse and return those files. ``files`` must be non-empty."""
    published_files = warehouse.published(feed.table).hint("merge")
    if (
        not published_files.isEmpty()
        and not files.join(published_files, "file_id", "left_semi").isEmpty()
    ):
        files = checkpoint(files.join(published_files, "file_id", "left_anti"))
        if files.isEmpty():
            return files
        rows = lookup_join(rows, files.select("file_id"), ["file_id"])
    if feed.is_full_history:
        warehouse.replace(feed.table, feed.mart(rows), files)
    else:
        warehouse.append(feed.table, feed.mart(rows), load_id, files)
    return files


def get_latest_snapshot_name(catalog: DataFrame, feed: Feed) -> str | None:
    """Return the name of the feed's most recently written snapshot, or None if it has no snapshots."""
    feed_files = catalog.filter(
        (F.col("feed") == feed.name) & (F.col("folder") == feed.folder)
    )
    latest = get_latest_snapshots(feed_files).select(SNAPSHOT_COLUMN).first()
    return latest[SNAPSHOT_COLUMN] if latest else None


def _get_latest_lineage(rows: DataFrame) -> Row | None:
    """Return the latest file's lineage. Lineage order is stable when snapshots are written together or rewritten."""
    return rows.agg(
        F.max(F.struct("landed_at", "file_name", SNAPSHOT_COLUMN, "file_id"))
    ).first()[0]


def get_snapshot_rows(rows: DataFrame, snapshot_name: str | None) -> DataFrame:
    """Return all rows of one snapshot, converting any nanosecond time columns to timestamps."""
    return convert_nanos(rows.filter(F.col(SNAPSHOT_COLUMN) == F.lit(snapshot_name)))


def _publish_snapshot(snapshot: DataFrame, feed: Feed, warehouse: Warehouse) -> None:
    files = snapshot.select("file_id").distinct()
    if load_id := files.agg(feed.load_id()).first()[0]:
        publish_files(snapshot, files, load_id, feed, warehouse)


def publish_latest(
    catalog: DataFrame, rows: DataFrame, feed: Feed, warehouse: Warehouse
) -> str | None:
    """Publish the latest snapshot in the lake's ``catalog`` and return its name.

    Nothing is written if the lake is empty or the snapshot is already in the warehouse.
    """
    snapshot_name = get_latest_snapshot_name(catalog, feed)
    _publish_snapshot(
        with_lineage(get_snapshot_rows(rows, snapshot_name), feed.name, feed.folder),
        feed,
        warehouse,
    )
    return snapshot_name


def rebuild_table(
    snapshots: Sequence[DataFrame], feed: Feed, warehouse: Warehouse
) -> None:
    """Overwrite the feed's table with the given lake rows. As with appends, duplicates are preserved.

    If the rows have a ``file_id``, those files are marked as published, so reloading an unchanged file adds nothing.
    """
    mart_dfs = (
        feed.mart(convert_nanos(rows), *{"file_id"}.intersection(rows.columns))
        for rows in snapshots
    )
    mart_df = reduce(DataFrame.unionByName, mart_dfs)
    files = (
        mart_df.select("file_id").distinct() if "file_id" in mart_df.columns else None
    )
    warehouse.replace(feed.table, mart_df.drop("file_id"), files)


def _read_lake_rows(lake: Lake, feed: Feed) -> DataFrame:
    return select_latest_complete_files(
        lake.read(feed.name, feed.folder, feed.lake_schema(lake.spark))
    )


def run_publish(lake: Lake, feed: Feed, warehouse: Warehouse) -> str | None:
    """Publish the latest snapshot by landing time, falling back to write time if landing times are missing."""
    rows = _read_lake_rows(lake, feed)
    latest = _get_latest_lineage(rows)
    if latest is None or latest.landed_at is None:
        return publish_latest(
            lake.catalog(f"{feed.name}/{feed.folder}"), rows, feed, warehouse
        )
    _publish_snapshot(get_snapshot_rows(rows, latest[SNAPSHOT_COLUMN]), feed, warehouse)
    return latest[SNAPSHOT_COLUMN]


def _stage_lake_rows(lake: Lake, feed: Feed, staging_folder: str) -> DataFrame:
    """Stage the lake rows in a few large files, so each snapshot is read only once across multiple passes."""
    rows = lake.read_all(feed.name, feed.folder, feed.lake_schema(lake.spark))
    rows.write.parquet(staging_folder)
    return select_latest_complete_files(
        read_folder(lake.spark, staging_folder, rows.schema)
    )


def restore_table(lake: Lake, feed: Feed, warehouse: Warehouse) -> None:
    """Rebuild the feed's table from all daily and history snapshots, or only the latest for a full-history feed."""
    with scratch_folder(lake.spark, "rows") as staging_root:
        staged_dfs = [
            _stage_lake_rows(
                lake, find_feed(feed.name, folder), f"{staging_root}/{folder}"
            )
            for folder in FOLDER_NAMES
        ]
        if feed.is_full_history and (
            latest := _get_latest_lineage(reduce(DataFrame.unionByName, staged_dfs))
        ):
            is_latest = F.col("file_id") == latest.file_id
            staged_dfs = [
                get_snapshot_rows(rows, latest[SNAPSHOT_COLUMN]).filter(is_latest)
                for rows in staged_dfs
            ]
        rebuild_table(staged_dfs, feed, warehouse)


def run_rebuild(lake: Lake, feed: Feed, warehouse: Warehouse) -> None:
    """Run :func:`restore_table`. Raise if the feed has no snapshots, so a mistyped lake path can't empty the table."""
    if not lake.has_snapshots(feed.name):
        raise FileNotFoundError(
            f"The lake at {lake.root} holds no snapshot of {feed.name}."
        )
    restore_table(lake, feed, warehouse)
