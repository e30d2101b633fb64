"""Tables with one current row per key, upserted from batches that may overlap or be replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.concurrency import run_concurrently
from coinweir.folders import read_folder
from coinweir.functions.text import join_distinct
from coinweir.operators.latest import get_latest_per_key
from coinweir.operators.normalize import parse_times
from coinweir.schemas import RECEIPT, RECEIPT_ORDER, TABLES
from coinweir.sinks.keyed_table import KeyedTable, hash_partition_expr

DELIVERY_KEY = ("fetch_id", "item_no")

# A table's partition count is fixed at creation. Allow one partition per ten million expected keys.
NUM_PARTITIONS = 16


def _open_quarantine_table(
    spark: SparkSession, root: str, source_table: str, partitions: int
) -> KeyedTable:
    return KeyedTable(
        spark,
        root,
        TABLES[source_table],
        DELIVERY_KEY,
        hash_partition_expr("fetch_id", partitions),
    )


def _write_to_quarantine(table: KeyedTable, rows: DataFrame) -> None:
    table.commit(table.next_version(), rows.dropDuplicates(list(DELIVERY_KEY)))


class ArticleStore:
    """Stores the current version of each article, with its delivery count and first and last fetch times.

    Merges are idempotent, and batches may overlap or arrive out of order, because merged deliveries
    are tracked. They are stored in a separate table, since an array on the article's row would grow
    too large for a frequently redelivered article.
    """

    _CONTENT = (
        "title",
        "source",
        "time_published",
        "overall_sentiment_score",
        "overall_sentiment_label",
    )

    def __init__(
        self, spark: SparkSession, root: str, partitions: int = NUM_PARTITIONS
    ):
        self.spark, self.root = spark, root
        self.articles = KeyedTable(
            spark,
            f"{root}/articles",
            """url string, title string, source string, time_published timestamp,
            overall_sentiment_score double, overall_sentiment_label string, fetched_at timestamp,
            fetch_id bigint, item_no int, first_fetched_at timestamp, deliveries bigint""",
            ["url"],
            hash_partition_expr("url", partitions),
        )
        self.without_url = _open_quarantine_table(
            spark, f"{root}/without_url", "news_articles", partitions
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of ``news_articles``, quarantining rows with a null url in ``without_url``."""
        run_concurrently(
            self.spark,
            [
                lambda: self._merge_articles(batch.filter("url IS NOT NULL")),
                lambda: _write_to_quarantine(
                    self.without_url, batch.filter("url IS NULL")
                ),
            ],
        )

    def _unseen(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the batch's distinct deliveries that weren't merged before ``version``."""
        deliveries = batch.select("url", *self._CONTENT, *RECEIPT_ORDER).distinct()
        if version == 0:
            return deliveries
        # Duplicates have the same fetch time, so only history within the batch's time range needs checking.
        min_fetched_at, max_fetched_at = (
            batch.agg(agg_func("fetched_at")).scalar() for agg_func in (F.min, F.max)
        )
        history = read_folder(
            self.spark, f"{self.root}/deliveries", f"{RECEIPT}, version bigint"
        )
        already_merged = history.filter(
            (F.col("version") < version)
            & F.col("fetched_at").between(min_fetched_at, max_fetched_at)
        )
        return deliveries.join(already_merged, list(DELIVERY_KEY), "left_anti")

    def _merge_articles(self, batch: DataFrame) -> None:
        version = self.articles.next_version()
        # Deliveries count as merged only once the matching articles version is committed. Until then a
        # retry overwrites them, even if it uses a different batch.
        new_deliveries = self._unseen(batch, version)
        folder = f"{self.root}/deliveries/version={version}"
        new_deliveries.write.mode("overwrite").parquet(folder)
        staged = read_folder(self.spark, folder, new_deliveries.schema)

        incoming = parse_times(staged).withColumns(
            {"first_fetched_at": F.col("fetched_at"), "deliveries": F.lit(1)}
        )
        existing = self.articles.read(before=version, matching=staged.select("url"))
        merged = (
            existing.unionByName(incoming)
            .groupBy(F.xxhash64("url"), "url")
            .agg(
                F.max_by(
                    F.struct(*self._CONTENT, *RECEIPT_ORDER), F.struct(*RECEIPT_ORDER)
                ).alias("newest"),
                F.min("first_fetched_at").alias("first_fetched_at"),
                F.sum("deliveries").alias("deliveries"),
            )
        )
        self.articles.commit(
            version, merged.select("url", "newest.*", "first_fetched_at", "deliveries")
        )

    def read(self) -> DataFrame:
        """Return one row per url with the content of its latest delivery, including nulls."""
        return self.articles.read().select(
            "url",
            *self._CONTENT,
            "first_fetched_at",
            F.col("fetched_at").alias("last_fetched_at"),
            "deliveries",
        )


class CoinDimension:
    """SCD Type 1 dimension with one row per coin, instead of the full snapshot that each daily run appends.

    Coins missing from a batch are left unchanged, and a late-arriving batch never overwrites newer data.
    """

    _VALUES = ("name", "symbol", "category", "slug", "notice", "tags")

    def __init__(
        self, spark: SparkSession, root: str, partitions: int = NUM_PARTITIONS
    ):
        self.spark = spark
        self.coins = KeyedTable(
            spark,
            f"{root}/coins",
            """id bigint, name string, symbol string, category string, slug string, notice string,
            tags string, fetched_at timestamp, fetch_id bigint, item_no int, action string, merge_no bigint""",
            ["id"],
            hash_partition_expr("id", partitions),
        )
        self.without_id = _open_quarantine_table(
            spark, f"{root}/without_id", "coin_records", partitions
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of ``coin_records``, quarantining rows with a null id in ``without_id``."""
        run_concurrently(
            self.spark,
            [
                lambda: self._merge_coins(batch.filter("id IS NOT NULL")),
                lambda: _write_to_quarantine(
                    self.without_id, batch.filter("id IS NULL")
                ),
            ],
        )

    def _merge_coins(self, batch: DataFrame) -> None:
        version = self.coins.next_version()
        latest_records = get_latest_per_key(
            batch, ["id"], [*self._VALUES, *RECEIPT_ORDER]
        )
        incoming = latest_records.withColumn("tags", join_distinct(F.col("tags")))
        row_struct = F.struct(
            F.struct(*RECEIPT_ORDER).alias("receipt"),
            F.struct(*self._VALUES).alias("values"),
        )
        existing = self.coins.read(before=version, matching=batch.select("id")).select(
            "id", row_struct.alias("stored")
        )
        joined = incoming.select("id", row_struct.alias("arrived")).join(
            existing, "id", "left"
        )
        action = (
            F.when(F.isnull("stored"), "inserted")
            .when(F.col("newest.values") == F.col("stored.values"), "unchanged")
            .otherwise("updated")
        )
        merged = joined.withColumn("newest", F.greatest("arrived", "stored")).select(
            "id",
            "newest.values.*",
            "newest.receipt.*",
            action.alias("action"),
            F.lit(version).alias("merge_no"),
        )
        self.coins.commit(version, merged)

    def read(self) -> DataFrame:
        """Return one row per coin with the last merge's ``action``: inserted, updated, unchanged or kept."""
        version = self.coins.next_version()
        action = F.when(F.col("merge_no") == version - 1, F.col("action")).otherwise(
            "kept"
        )
        return self.coins.read(before=version).select(
            "id", *self._VALUES, "fetched_at", action.alias("action")
        )
