"""Streaming jobs for index snapshots and Fear & Greed readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coinweir.analytics import entities
from coinweir.analytics.mood import find_band_changes
from coinweir.functions.times import HOUR_MILLIS, epoch_hour
from coinweir.operators.joins import salted_join, collect_salts, skew_join
from coinweir.operators.latest import get_latest_per_key
from coinweir.operators.unnest import explode_with_position
from coinweir.schemas import RECEIPT_ORDER
from coinweir.sinks.keyed_table import WEEKLY_PARTITION_EXPR, KeyedTable
from coinweir.streaming.job import StreamJob
from coinweir.workspace import checkpoint


class MoodAlerts(StreamJob):
    """Maintains an alert for each reading whose band differs from the previous reading's in event time.

    A late reading can insert, update or delete its own alert and that of the next reading. Each batch
    therefore recomputes the affected hours, plus the next non-empty hour after each of them.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.readings = KeyedTable(
            spark,
            f"{root}/readings",
            "hour bigint, time timestamp, value int, fetched_at timestamp, fetch_id bigint, item_no int",
            ["hour", "time"],
            WEEKLY_PARTITION_EXPR,
        )
        self.occupied_hours = KeyedTable(
            spark, f"{root}/occupied_hours", "hour bigint", ["hour"]
        )
        self.alerts = KeyedTable(
            spark,
            f"{root}/alerts",
            """hour bigint, alert_time timestamp, value int, band string, previous_time timestamp,
            previous_value int, previous_band string""",
            ["hour", "alert_time"],
            WEEKLY_PARTITION_EXPR,
        )

    def writers(self, raw_readings: DataFrame) -> dict[str, DataStreamWriter]:
        readings = entities.get_valid_readings(raw_readings).withColumn(
            "hour", epoch_hour(F.col("time"))
        )
        return {"alerts": readings.writeStream.foreachBatch(self._correct)}

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self.alerts.read().drop("hour")

    def _newest(self, readings: DataFrame) -> DataFrame:
        return get_latest_per_key(
            readings, self.readings.keys, ["value", *RECEIPT_ORDER]
        )

    def _correct(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self.hold(self._newest(batch_df))
        existing = self.readings.read(
            before=batch_id, matching=incoming.select(*self.readings.keys)
        )
        self.readings.commit(batch_id, self._newest(existing.unionByName(incoming)))
        affected_hours = incoming.select("hour").distinct()
        self.occupied_hours.commit(batch_id, affected_hours)

        # One row per non-empty hour. Recomputing an hour also requires the previous one.
        hour_window = Window.orderBy("hour")
        hours = checkpoint(
            self.occupied_hours.read()
            .join(affected_hours.withColumn("touched", F.lit(True)), "hour", "left")
            .select(
                "hour",
                F.bool_or("touched")
                .over(hour_window.rowsBetween(-1, 0))
                .alias("redone"),
                F.bool_or("touched")
                .over(hour_window.rowsBetween(-1, 1))
                .alias("needed"),
            )
        )
        hours_to_recompute = hours.filter("redone").select("hour")
        readings = self.readings.read(
            matching=hours.filter("needed").select("hour")
        ).select("time", "value")
        band_changes = find_band_changes(readings).withColumn(
            "hour", epoch_hour(F.col("alert_time"))
        )
        alerts = band_changes.join(hours_to_recompute, "hour", "left_semi")
        self.alerts.commit_difference(
            batch_id,
            self.alerts.read(before=batch_id, matching=hours_to_recompute),
            alerts,
        )


class LatestCoinWeights(StreamJob):
    """Maintains each coin's latest snapshot entry and whether it is still an index constituent.

    Snapshots are ordered by event time, so a stale one that arrives late never overwrites newer data.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.coins = KeyedTable(
            spark,
            f"{root}/coins",
            """coin_id bigint, coin_name string, symbol string, weight double, first_seen timestamp,
            last_seen timestamp, in_index boolean, fetch_id bigint""",
            ["coin_id"],
        )

    def writers(self, snapshots: DataFrame) -> dict[str, DataStreamWriter]:
        entry = F.expr(
            "struct(item.name AS coin_name, item.symbol, item.weight, time AS last_seen, fetch_id)"
        )
        coins = (
            explode_with_position(
                entities.parse_snapshot_times(snapshots), "constituents"
            )
            .filter("item.id IS NOT NULL")
            .groupBy(F.col("item.id").alias("coin_id"))
            .agg(
                F.max_by(entry, F.expr("struct(time, fetch_id, -place)")).alias(
                    "latest"
                ),
                F.min("time").alias("first_seen"),
            )
            .select("coin_id", "latest.*", "first_seen")
        )
        return {
            "coins": coins.writeStream.outputMode("update").foreachBatch(self._upsert)
        }

    def read(self) -> DataFrame:
        """Return one row per coin that has ever been in the index."""
        return self.coins.read().drop("fetch_id")

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self.hold(batch_df)
        # Include existing constituents: they may have left the index, and they identify the latest stored snapshot.
        constituents = (
            self.coins.read(before=batch_id).filter("in_index").drop("in_index")
        )
        unmatched = constituents.join(incoming, "coin_id", "left_anti")
        candidates = incoming.unionByName(unmatched)
        snapshot_key = F.struct("last_seen", "fetch_id")
        latest_key = candidates.agg(F.max(snapshot_key)).scalar()
        self.coins.commit(
            batch_id, candidates.withColumn("in_index", snapshot_key == latest_key)
        )


class IndexMoodJoin(StreamJob):
    """Left-joins each snapshot to the distinct Fear & Greed readings in the hour up to its timestamp.

    Spark's stream-stream outer join requires a watermark, which would drop late rows and delay
    unmatched ones. Instead, both streams write to one table keyed by hour, and each batch rejoins the
    affected hours. An unmatched snapshot is emitted immediately and replaced once a reading matches.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.events = KeyedTable(
            spark,
            f"{root}/events",
            "hour bigint, time timestamp, fetch_id bigint, fear_greed int, index_value double",
            ["hour", "time", "fetch_id", "fear_greed"],
            WEEKLY_PARTITION_EXPR,
        )
        self.matches = KeyedTable(
            spark,
            f"{root}/matches",
            """hour bigint, fetch_id bigint, last_update timestamp, index_value double,
            reading_time timestamp, fear_greed int""",
            ["hour", "fetch_id", "reading_time", "fear_greed"],
            WEEKLY_PARTITION_EXPR,
        )

    def writers(
        self, snapshots: DataFrame, raw_readings: DataFrame
    ) -> dict[str, DataStreamWriter]:
        levels = entities.parse_snapshot_times(snapshots).selectExpr(
            "time", "fetch_id", "value AS index_value"
        )
        readings = entities.get_valid_readings(raw_readings).selectExpr(
            "time", "value AS fear_greed"
        )
        events = levels.unionByName(readings, allowMissingColumns=True).withColumn(
            "hour", epoch_hour(F.col("time"))
        )
        return {"matches": events.writeStream.foreachBatch(self._match)}

    def read(self) -> DataFrame:
        """Return one row per snapshot and reading, with null reading columns for unmatched snapshots."""
        return self.matches.read().drop("hour")

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self.hold(batch_df.distinct())
        self.events.commit(batch_id, incoming)

        # A reading can match snapshots in its own clock hour and in the next.
        affected_hours = incoming.select("hour").distinct()
        hours_to_recompute = affected_hours.selectExpr(
            "explode(sequence(hour, hour + 1)) AS hour"
        )
        hours_to_read = affected_hours.selectExpr(
            "explode(sequence(hour - 1, hour + 1)) AS hour"
        )
        events = checkpoint(self.events.read(matching=hours_to_read))
        snapshots = events.filter("fetch_id IS NOT NULL").join(
            hours_to_recompute, "hour", "left_semi"
        )
        matches = _join_recent_readings(snapshots, events.filter("fetch_id IS NULL"))
        self.matches.commit_difference(
            batch_id,
            self.matches.read(before=batch_id, matching=hours_to_recompute),
            matches,
        )


def _join_recent_readings(snapshots: DataFrame, readings: DataFrame) -> DataFrame:
    """Run the range join as an equi-join on hour, salted because many snapshots can share an hour."""
    levels = snapshots.selectExpr(
        "hour", "fetch_id", "time AS last_update", "index_value"
    )
    exploded = readings.selectExpr(
        "explode(sequence(hour, hour + 1)) AS hour",
        "time AS reading_time",
        "fear_greed",
    )
    candidates = skew_join(
        exploded, levels.groupBy("hour").agg(collect_salts("fetch_id")), ["hour"]
    )
    age_millis = F.unix_millis("last_update") - F.unix_millis("reading_time")
    return salted_join(
        levels,
        candidates,
        ["hour"],
        "fetch_id",
        "left",
        also=age_millis.between(0, HOUR_MILLIS - 1),
    )
