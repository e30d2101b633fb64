"""Report backfill progress and the API requests that remain."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweir.functions.text import count_non_null
from coinweir.functions.times import as_utc, to_millis, parse_time, utc_day
from coinweir.operators.selection import (
    INDEX_HISTORY,
    NEWS_HISTORY_START,
    filter_time_range,
)

# Maximum time range of a single index history request.
REQUEST_WINDOW = timedelta(days=9)


def news_progress(
    articles: DataFrame, start: datetime = NEWS_HISTORY_START
) -> DataFrame:
    """Return each fetched news page's article count, oldest publish time, and the next request's end time.

    Pagination runs from newest to oldest and requests have minute precision, so the next one resumes a
    minute before the oldest article. The backfill is complete once that article is at or before ``start``.
    """
    publish_times = articles.groupBy("fetch_id", "item_no").agg(
        F.min(parse_time(F.col("time_published"))).alias("published")
    )
    oldest_published = F.min("published")
    return publish_times.groupBy("fetch_id").agg(
        F.count("*").alias("article_count"),
        F.count_if(F.isnull("published")).alias("unreadable_count"),
        oldest_published.alias("oldest_published"),
        (oldest_published - F.expr("INTERVAL 1 MINUTE")).alias("resume_at"),
        F.coalesce(oldest_published <= as_utc(start), F.lit(False)).alias(
            "reached_start"
        ),
    )


def window_coverage(
    snapshots: DataFrame,
    end: datetime,
    lookback: timedelta = INDEX_HISTORY,
    window_size: timedelta = REQUEST_WINDOW,
) -> DataFrame:
    """Split the ``lookback`` period before ``end`` into request windows and report index history coverage for each.

    Windows are start-inclusive and end-exclusive, so no snapshot is counted twice. The last is truncated
    at ``end``. Empty windows are included, as they identify the requests to retry.
    """
    end = as_utc(end)
    start_millis = F.unix_millis(F.lit(end - lookback))
    window_index = F.call_function(
        "div",
        F.unix_millis("last_update") - start_millis,
        F.lit(to_millis(window_size)),
    )
    counts = (
        filter_time_range(
            snapshots, "last_update", end - lookback, end - timedelta(microseconds=1)
        )
        .groupBy(window_index.alias("id"))
        .agg(
            F.count("*").alias("snapshot_count"),
            F.count_distinct(utc_day(F.col("last_update"))).alias("days_covered"),
            F.sum(count_non_null(F.col("constituents"))).alias("constituent_count"),
        )
    )
    window_start_millis = start_millis + F.col("id") * to_millis(window_size)
    return (
        snapshots.sparkSession.range(math.ceil(lookback / window_size))
        .join(counts, "id", "left")
        .select(
            (F.col("id") + 1).cast("int").alias("window_no"),
            F.timestamp_millis(window_start_millis).alias("window_start"),
            F.least(
                F.timestamp_millis(window_start_millis + to_millis(window_size)),
                F.lit(end),
            ).alias("window_end"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in counts.columns[1:]),
        )
    )
