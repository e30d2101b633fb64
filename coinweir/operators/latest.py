"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweir.schemas import RECEIPT_ORDER


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str] = RECEIPT_ORDER,
) -> DataFrame:
    """For each key, return ``columns`` from the row with the greatest ``order_by`` values.

    Uses an aggregation instead of a ranking window: partial aggregation emits one candidate per key per task,
    so a key with billions of duplicates adds no more shuffle cost than any other.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")
