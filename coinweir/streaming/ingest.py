"""Incremental ingestion that loads every landed file once, rather than only each day's latest file."""

import zlib
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coinweir.concurrency import run_concurrently
from coinweir.folders import exists, read_folder
from coinweir.operators.evaluation import repartition_if_needed
from coinweir.plans.feeds import DAILY_FEEDS, find_feed
from coinweir.plans.loads import REPORT_COLUMNS, to_load_report, load_files
from coinweir.sinks.lake import Lake
from coinweir.sinks.warehouse import Warehouse
from coinweir.sources.landing import (
    LandingArea,
    read_empty_files,
    filter_feed_files,
    resolve_feed_folders,
    stream_landing,
)
from coinweir.streaming.job import StreamJob
from coinweir.workspace import checkpoint, scratch_folder

# A full-history feed repeatedly overwrites the same path, which a file stream would read
# only once, so it is left to the daily run.
INCREMENTAL_FEEDS = tuple(feed.name for feed in DAILY_FEEDS if not feed.is_full_history)


def _filter_incremental_files(files_df: DataFrame) -> DataFrame:
    return filter_feed_files(files_df).filter(F.col("feed").isin(*INCREMENTAL_FEEDS))


class IncrementalIngest(StreamJob):
    """Loads new files into the lake and the warehouse, skipping those already processed by any load.

    To avoid turning millions of small files into as many lake files, each batch is written as one snapshot per
    feed and folder, with each row recording its source file. ``source`` keeps each stream's checkpoint separate.
    """

    def __init__(self, lake: Lake, warehouse: Warehouse, source: str = "files"):
        super().__init__(lake.spark, f"{lake.root}/ingest")
        self.lake = lake
        self.warehouse = warehouse
        self.source = source

    def writers(self, files_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            self.source: _filter_incremental_files(files_df).writeStream.foreachBatch(
                lambda batch_df, _: self.load(batch_df)
            )
        }

    def read(self) -> DataFrame:
        """Return the load result of each file loaded into this lake, regardless of which run published it."""
        return (
            self.lake.recorded("load_log")
            .select(*REPORT_COLUMNS, "file_id")
            .distinct()
            .drop("file_id")
        )

    def catch_up(
        self,
        files_df: DataFrame,
        static_files_df: DataFrame | None = None,
        every: str | None = None,
    ) -> DataFrame:
        """Load ``static_files_df`` if given, then :meth:`run` the stream and return a load report for the new files."""
        previous_loads_df = checkpoint(
            self.lake.recorded("load_log").select("load_id").distinct()
        )
        if static_files_df is not None:
            self.load(_filter_incremental_files(static_files_df))
        self.run(files_df, every=every)
        return to_load_report(
            self.lake.recorded("load_log").join(
                previous_loads_df, "load_id", "left_anti"
            )
        )

    def load(self, batch_df: DataFrame) -> None:
        """Read a batch of files once, stage it partitioned by feed and folder, then load the feeds concurrently."""
        with scratch_folder(self.spark, "arrivals") as staging_dir:
            repartition_if_needed(batch_df, "path").write.mode("append").partitionBy(
                "feed", "folder"
            ).parquet(staging_dir)
            run_concurrently(
                self.spark,
                [
                    partial(self._load_feed, staging_dir, name)
                    for name in INCREMENTAL_FEEDS
                ],
            )

    def _load_feed(self, staging_dir: str, feed_name: str) -> None:
        # Load daily files last so that their rows are the latest in a CSV shared by both folders.
        for folder in ("history", "daily"):
            partition_dir = f"{staging_dir}/feed={feed_name}/folder={folder}"
            if exists(self.spark, partition_dir):
                files_df = read_folder(
                    self.spark,
                    partition_dir,
                    "path string, modified_at timestamp, body string",
                )
                feed = find_feed(feed_name, folder)
                exports_csv = feed.exports_plain_csv and self.lake.news_csv is not None
                feed = replace(
                    feed,
                    snapshot_per_file=False,
                    exports_plain_csv=exports_csv,
                    exports_quoted_csv=False,
                )
                labelled_df = files_df.withColumns(
                    {"feed": F.lit(feed_name), "folder": F.lit(folder)}
                )
                load_files(labelled_df, feed, self.lake, self.warehouse)


def run_ingest(
    area: LandingArea, lake: Lake, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Load the files that have landed since the last run and return a load report for those files only.

    If the watched folders change, the stream starts from a new checkpoint and skips already loaded files.
    """
    watched_folders = {
        key: location
        for key, location in resolve_feed_folders(area).items()
        if key[0] in INCREMENTAL_FEEDS
    }
    if not watched_folders:
        raise ValueError(
            f"Ingest needs a folder of one of the feeds {', '.join(INCREMENTAL_FEEDS)}."
        )
    job = IncrementalIngest(
        lake,
        warehouse,
        f"folders-{zlib.crc32(repr(sorted(watched_folders.items())).encode()):08x}",
    )
    return job.catch_up(
        stream_landing(lake.spark, watched_folders),
        read_empty_files(lake.spark, watched_folders),
        every,
    )
