"""Maintenance jobs that compact the duplicate rows accumulated by append-only loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweir.concurrency import run_concurrently
from coinweir.functions.numbers import finite
from coinweir.functions.text import join_distinct
from coinweir.operators.latest import get_latest_per_key
from coinweir.operators.normalize import convert_nanos, floor_times
from coinweir.operators.series import changes, nearest_after, scan_series, total_before
from coinweir.sinks.lake import SNAPSHOT_COLUMN
from coinweir.sinks.warehouse import Warehouse, refresh_table

TRACKED_COLUMNS = ("name", "symbol", "category", "notice", "tags")
_HAS_KEY = "id IS NOT NULL AND last_update IS NOT NULL"


def build_coin_versions(coin_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a coin's tracked columns were unchanged.

    Reverting to earlier values starts a new version. A coin's absence from a response doesn't close
    its version, and ``valid_to`` is null for the current version.
    """
    deduplicated = get_latest_per_key(
        coin_records.filter("id IS NOT NULL"), ["id", "fetched_at"], TRACKED_COLUMNS
    )
    changed_rows = changes(
        deduplicated.withColumn("tags", join_distinct(F.col("tags"))),
        ["id"],
        "fetched_at",
        TRACKED_COLUMNS,
    )
    versions = scan_series(
        changed_rows,
        ["id"],
        ["fetched_at"],
        earlier=total_before(F.lit(1)),
        valid_to=nearest_after(F.col("fetched_at")),
    )
    return versions.select(
        "id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        *TRACKED_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def deduplicate_index(lake_rows: DataFrame) -> DataFrame:
    """Keep one row per timestamp and coin, with the original row count in ``copies``.

    The row with the greatest snapshot name is kept. Ties are broken by the row's own values, so
    the result doesn't depend on input order.
    """
    sort_key = F.struct(
        SNAPSHOT_COLUMN,
        finite(F.col("weight")).alias("usable_weight"),
        finite(F.col("index_value")).alias("usable_value"),
        "name",
        "symbol",
        "url",
        "weight",
        "index_value",
    )
    return (
        floor_times(convert_nanos(lake_rows.filter(_HAS_KEY)))
        .groupBy("last_update", "id")
        .agg(F.max(sort_key).alias("kept"), F.count("*").alias("copies"))
        .selectExpr(
            "id AS coin_id",
            "kept.name AS coin_name",
            "kept.symbol",
            "kept.weight",
            "kept.url",
            "kept.index_value",
            "last_update",
            "copies",
        )
    )


def compact_index(lake_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Refresh and return ``index_compacted``, quarantining rows with a null id or timestamp in ``index_set_aside``."""
    compacted, _ = run_concurrently(
        lake_rows.sparkSession,
        [
            lambda: refresh_table(
                warehouse, "index_compacted", deduplicate_index(lake_rows)
            ),
            lambda: warehouse.replace(
                "index_set_aside", lake_rows.filter(f"NOT ({_HAS_KEY})")
            ),
        ],
    )
    return compacted
