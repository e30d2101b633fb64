"""Normalize time columns to UTC timestamps."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinweir.functions import times

# Time column names used by the source feeds.
TIME_COLUMNS = (
    "last_update",
    "last_updated",
    "update_time",
    "date_added",
    "time_published",
)


def _convert_time_columns(
    rows: DataFrame, source_type: str, convert: Callable[[Column], Column]
) -> DataFrame:
    columns = [
        name
        for name, dtype in rows.dtypes
        if name in TIME_COLUMNS and dtype == source_type
    ]
    return rows.withColumns({name: convert(F.col(name)) for name in columns})


def parse_times(rows: DataFrame) -> DataFrame:
    """Parse string time columns to timestamps. Invalid values become null; no rows are dropped."""
    return _convert_time_columns(rows, "string", times.parse_time)


def convert_nanos(rows: DataFrame) -> DataFrame:
    """Convert time columns from epoch nanoseconds, used by older lake files, to timestamps."""
    return _convert_time_columns(rows, "bigint", times.from_nanos)


def floor_times(rows: DataFrame) -> DataFrame:
    """Floor every timestamp column to the millisecond."""
    columns = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
    return rows.withColumns(
        {name: times.floor_to_millis(F.col(f"`{name}`")) for name in columns}
    )


def merge_epoch_column(readings: DataFrame, epoch_column: str) -> DataFrame:
    """Set Fear & Greed ``update_time`` from historical epoch seconds if present, else from the live timestamp.

    An invalid epoch string yields null rather than falling back to the live timestamp.
    """
    epoch = F.col(epoch_column)
    update_time = F.when(epoch.isNotNull(), times.parse_epoch(epoch)).otherwise(
        F.col("update_time")
    )
    return (
        parse_times(readings).withColumn("update_time", update_time).drop(epoch_column)
    )
