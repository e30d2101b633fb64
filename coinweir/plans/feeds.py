"""Per-feed load configuration. To add a feed, start by defining it here."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinweir import schemas
from coinweir.folders import create_empty_df
from coinweir.operators import marts, normalize, unnest
from coinweir.sinks.lake import SNAPSHOT_COLUMN


def _passthrough_records(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    return records


def _parse_reading_times(readings: DataFrame) -> DataFrame:
    parsed = normalize.merge_epoch_column(readings, "timestamp")
    return parsed.select(
        "update_time", *(name for name in parsed.columns if name != "update_time")
    )


@dataclass(frozen=True, kw_only=True)
class Feed:
    """Configuration for loading a feed's daily or history files into the lake and warehouse.

    ``parse_times`` and ``flatten`` turn records into lake rows, which ``mart`` transforms for ``table``.
    If ``is_full_history`` is set, the latest file overwrites the table instead of being appended.
    """

    name: str
    record_schema: str
    table: str
    mart: Callable[..., DataFrame]
    time_column: str | None
    folder: str = "daily"
    flatten: Callable[[DataFrame, Sequence[str]], DataFrame] = _passthrough_records
    parse_times: Callable[[DataFrame], DataFrame] = normalize.parse_times
    is_full_history: bool = False
    snapshot_per_file: bool = True
    exports_plain_csv: bool = False
    exports_quoted_csv: bool = False
    reports_incomplete: bool = False

    def lake_rows(self, records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse timestamps, then flatten, so parsing runs once per record rather than per exploded row."""
        return self.flatten(self.parse_times(records), keep)

    def time(self) -> Column:
        """Return the timestamp column for lake or warehouse rows, or a null literal if the feed has none."""
        return (
            F.col(self.time_column)
            if self.time_column
            else F.lit(None).cast("timestamp")
        )

    def load_id(self) -> Column:
        """Return an aggregate expression that derives a load ID from ``file_id`` values, which must be distinct."""
        return F.concat(
            F.lit(f"{self.name}-{self.folder}-"),
            F.hex(F.bit_xor(F.xxhash64("file_id"))),
        )

    def _no_rows(self, spark: SparkSession) -> DataFrame:
        return self.lake_rows(
            create_empty_df(spark, f"{self.record_schema}, {SNAPSHOT_COLUMN} string"),
            [SNAPSHOT_COLUMN],
        )

    def lake_schema(self, spark: SparkSession) -> StructType:
        """Return the schema of this feed's lake snapshots."""
        return self._no_rows(spark).schema

    def table_schema(self, spark: SparkSession) -> StructType:
        """Return the schema of this feed's warehouse table."""
        return self.mart(self._no_rows(spark)).schema


FEAR_GREED = Feed(
    name="fear_greed",
    record_schema=schemas.FEAR_GREED_RECORD,
    parse_times=_parse_reading_times,
    time_column="update_time",
    mart=marts.fear_greed,
    table="fear_greed",
)
INDEX = Feed(
    name="index",
    record_schema=schemas.INDEX_RECORD,
    flatten=unnest.daily_constituents,
    time_column="last_update",
    mart=marts.index_constituents,
    table="index_constituents",
)
CATEGORIES = Feed(
    name="categories",
    record_schema=schemas.CATEGORY_RECORD,
    time_column="last_updated",
    mart=marts.categories,
    table="categories",
)
COINS = Feed(
    name="coins",
    record_schema=schemas.COIN_RECORD,
    time_column="date_added",
    mart=marts.coin_metadata,
    table="coin_metadata",
)
NEWS = Feed(
    name="news",
    record_schema=schemas.NEWS_RECORD,
    flatten=unnest.news_rows,
    time_column="time_published",
    mart=marts.news,
    table="news",
    exports_plain_csv=True,
)
ETF = Feed(
    name="etf",
    record_schema=schemas.ETF_RECORD,
    time_column=None,
    mart=marts.etf_totals,
    table="etf_totals",
    is_full_history=True,
)

FEAR_GREED_HISTORY = replace(FEAR_GREED, folder="history", exports_quoted_csv=True)
INDEX_HISTORY = replace(
    INDEX,
    folder="history",
    record_schema=schemas.INDEX_HISTORY_RECORD,
    flatten=unnest.history_constituents,
    exports_quoted_csv=True,
    reports_incomplete=True,
)
NEWS_HISTORY = replace(NEWS, folder="history", exports_quoted_csv=True)

DAILY_FEEDS = (FEAR_GREED, INDEX, CATEGORIES, COINS, NEWS, ETF)
HISTORY_FEEDS = (FEAR_GREED_HISTORY, INDEX_HISTORY, NEWS_HISTORY)


def find_feed(name: str, folder: str) -> Feed:
    """Look up a feed by name and folder, reusing its daily format if it has no separate history format."""
    feeds_by_key = {
        (feed.name, feed.folder): feed for feed in DAILY_FEEDS + HISTORY_FEEDS
    }
    return feeds_by_key.get((name, folder)) or replace(
        feeds_by_key[name, "daily"], folder=folder
    )
