"""Streaming jobs for fetched news pages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coinweir.folders import read_folder
from coinweir.functions.numbers import parse_number
from coinweir.functions.times import epoch_hour, to_millis, parse_time
from coinweir.operators.evaluation import with_computed_once, with_non_null_column
from coinweir.operators.normalize import parse_times
from coinweir.sinks.keyed_table import WEEKLY_PARTITION_EXPR, KeyedTable
from coinweir.streaming.job import StreamJob
from coinweir.streaming.state import deduplicate_stream

ALLOWED_LATENESS = timedelta(hours=48)

# A burst is a session with at least this many mentions, each within the session gap of the previous one.
MIN_BURST_MENTIONS = 3
BURST_SESSION_GAP = "INTERVAL 60 MINUTES"

# A session is keyed by its start day, or by this sentinel if it extends beyond the following day.
_ANY_DAY_SENTINEL = -(10**8)


class NewsDeduplication(StreamJob):
    """Emits the first record for each URL, no matter how far apart its duplicates arrive."""

    _SCHEMA = """
        url string, fetch_id bigint, item_no int, title string, source string,
        overall_sentiment_score double, time_published timestamp, batch bigint"""

    def writers(self, news: DataFrame) -> dict[str, DataStreamWriter]:
        raw_articles = news.filter("url IS NOT NULL").select(
            "url",
            "fetch_id",
            "item_no",
            "title",
            "source",
            "overall_sentiment_score",
            "time_published",
        )
        articles = parse_times(deduplicate_stream(raw_articles, ["url"]))
        return {
            "articles": articles.writeStream.outputMode("update").foreachBatch(
                self._append
            ),
            "set_aside": self.set_aside(news.filter("url IS NULL")),
        }

    def read(self) -> DataFrame:
        """Return one row per URL."""
        return read_folder(self.spark, f"{self.root}/articles", self._SCHEMA).drop(
            "batch"
        )

    def _append(self, articles: DataFrame, batch_id: int) -> None:
        articles.write.mode("overwrite").parquet(
            f"{self.root}/articles/batch={batch_id}"
        )


class HourlySentiment(StreamJob):
    """Aggregates mention counts and sentiment scores by ticker and publication hour.

    Lateness is based on each row's fetch time rather than a watermark, so it does not depend on
    processing order. Redelivered mentions are deduplicated.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = KeyedTable(
            spark,
            f"{root}/hours",
            """hour bigint, ticker string, mention_count bigint, scored bigint, score_sum double,
            min_score double, max_score double""",
            ["hour", "ticker"],
            WEEKLY_PARTITION_EXPR,
        )

    def writers(self, news: DataFrame) -> dict[str, DataStreamWriter]:
        delay_micros = F.unix_micros("fetched_at") - F.unix_micros("published")
        reason = (
            F.when(F.isnull("url"), "no_url")
            .when(F.isnull("published"), "unreadable_time")
            .when(delay_micros > 1000 * to_millis(ALLOWED_LATENESS), "late")
        )
        validated = with_computed_once(
            news, "published", parse_time(F.col("time_published"))
        ).withColumn("reason", reason)
        mentions = (
            validated.filter("reason IS NULL")
            .select("url", "published", F.inline("ticker_sentiment"))
            .filter("ticker IS NOT NULL")
            .select(
                "url",
                "published",
                "ticker",
                parse_number(F.col("ticker_sentiment_score")).alias("score"),
            )
        )
        return {
            "hours": deduplicate_stream(mentions, mentions.columns)
            .writeStream.outputMode("update")
            .foreachBatch(self._add),
            "set_aside": self.set_aside(
                validated.filter("reason IS NOT NULL").drop("published")
            ),
        }

    def read(self) -> DataFrame:
        """Return one row per ticker and hour, including the current hour."""
        avg_score = F.try_divide("score_sum", "scored").alias("avg_score")
        hour_start = F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start")
        return self.hours.read().select(
            "ticker", hour_start, "mention_count", avg_score, "min_score", "max_score"
        )

    def _sum_up(self, partial_aggs: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("mention_count", "scored", "score_sum")
        )
        min_max_exprs = F.min("min_score").alias("min_score"), F.max("max_score").alias(
            "max_score"
        )
        return partial_aggs.groupBy(*self.hours.keys).agg(*sum_exprs, *min_max_exprs)

    def _add(self, mentions: DataFrame, batch_id: int) -> None:
        score = F.col("score")
        partial_aggs = mentions.withColumns(
            {
                "hour": epoch_hour(F.col("published")),
                "mention_count": F.lit(1),
                "scored": score.isNotNull().cast("int"),
                **dict.fromkeys(("score_sum", "min_score", "max_score"), score),
            }
        )
        incoming = self.hold(self._sum_up(partial_aggs))
        existing = self.hours.read(
            before=batch_id, matching=incoming.select(*self.hours.keys)
        )
        self.hours.commit(batch_id, self._sum_up(existing.unionByName(incoming)))


class NewsBursts(StreamJob):
    """Sessionizes mentions by ticker to detect bursts. A late mention may extend a session or merge two.

    Sessions of any size are stored, since a small one can still grow. Mentions in the same clock hour always
    share a session, so they are pre-aggregated, leaving at most two rows per hour in a ticker's window.
    A batch reads only the sessions from the days around its mentions, plus its tickers' few long sessions.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.runs = KeyedTable(
            spark,
            f"{root}/runs",
            "day bigint, ticker string, burst_start timestamp, burst_end timestamp, mention_count bigint",
            ["day", "ticker", "burst_start", "burst_end"],
            "day DIV 7",
        )

    def writers(self, news: DataFrame) -> dict[str, DataStreamWriter]:
        articles = news.filter("url IS NOT NULL").selectExpr(
            "url", "time_published", "ticker_sentiment.ticker AS tickers"
        )
        mentions = (
            with_non_null_column(
                articles, "published", parse_time(F.col("time_published"))
            )
            .select("url", "published", F.explode("tickers").alias("ticker"))
            .filter("ticker IS NOT NULL")
        )
        return {
            "runs": deduplicate_stream(mentions, mentions.columns)
            .writeStream.outputMode("update")
            .foreachBatch(self._extend)
        }

    def read(self) -> DataFrame:
        """Return one row per burst, including ongoing bursts."""
        return (
            self.runs.read()
            .filter(F.col("mention_count") >= MIN_BURST_MENTIONS)
            .drop("day")
        )

    def _extend(self, mentions: DataFrame, batch_id: int) -> None:
        incoming = self.hold(
            mentions.groupBy("ticker", epoch_hour(F.col("published")).alias("hour"))
            .agg(
                F.min("published").alias("burst_start"),
                F.max("published").alias("burst_end"),
                F.count("*").alias("mention_count"),
            )
            .drop("hour")
        )
        first_day = _epoch_day("burst_start")
        last_day = _epoch_day("burst_end")
        days = F.array_append(
            F.sequence(first_day - 2, first_day + 1), F.lit(_ANY_DAY_SENTINEL)
        )
        existing = self.runs.read(
            before=batch_id,
            matching=incoming.select(F.explode(days).alias("day"), "ticker"),
        )
        merged = _merge_sessions(existing.drop("day").unionByName(incoming))
        updated = merged.withColumn(
            "day",
            F.when(last_day <= first_day + 1, first_day).otherwise(_ANY_DAY_SENTINEL),
        )
        self.runs.commit_difference(batch_id, existing, updated)


def _epoch_day(time_col: str) -> Column:
    return F.floor(epoch_hour(F.col(time_col)) / 24)


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each ticker's sessions that overlap or are at most ``BURST_SESSION_GAP`` apart."""
    ticker_window = Window.partitionBy("ticker").orderBy("burst_start")
    previous_max_end = F.max("burst_end").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause",
            F.col("burst_start") > previous_max_end + F.expr(BURST_SESSION_GAP),
        )
        .withColumn("run_no", F.count_if("after_pause").over(ticker_window))
        .groupBy("ticker", "run_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("mention_count").alias("mention_count"),
        )
        .drop("run_no")
    )
