"""Stateful streaming operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires ``update`` output mode.

    ``dropDuplicates`` would send every duplicate of a key to one task, whereas partial aggregation combines
    them before the shuffle. A key is new if and only if all its rows have the same batch timestamp.
    The minimum row in that first batch is emitted, so replays are deterministic.
    """
    value_cols = [name for name in stream.columns if name not in keys]
    aggregated = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
            *([F.min(F.struct(*value_cols)).alias("_copy")] if value_cols else []),
        )
    )
    return aggregated.filter("_is_new").select(
        *keys, *(f"_copy.{name}" for name in value_cols)
    )
