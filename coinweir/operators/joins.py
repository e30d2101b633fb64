"""Joins for large tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BROADCAST_LIMIT_SETTING = "spark.coinweir.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16

# One bucket per bit of the 64-bit salt mask.
_SALT_BUCKETS = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame of scalar columns fits within the broadcast limit.

    This triggers a Spark job, so pass a checkpoint or a materialized table.
    """
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split hot keys across tasks.

    Spark only splits a skewed partition when both sides come directly from a shuffle. A lookup
    aggregated on the join keys keeps its partitioning instead, so the join also compares a hash of the
    keys, which forces both sides to shuffle. ``also`` is an additional join condition. The
    lookup's non-key columns follow those of ``df``.
    """
    lookup_keys = [f"_{key}" for key in keys]
    cast_keys = {
        name: F.col(key).cast(df.schema[key].dataType)
        for name, key in zip(lookup_keys, keys)
    }
    conditions = [
        F.xxhash64(*keys) == F.xxhash64(*lookup_keys),
        *(F.col(key) == F.col(f"_{key}") for key in keys),
    ]
    if also is not None:
        conditions.append(also)
    return df.join(lookup.withColumns(cast_keys).drop(*keys), conditions, how).drop(
        *lookup_keys
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized ``lookup``, using a broadcast join if it is small enough and :func:`skew_join` otherwise."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how).select(
            *dict.fromkeys(df.columns + lookup.columns)
        )
    return skew_join(df, lookup, keys, how)


def _salt(salt_by: str) -> Column:
    return F.pmod(F.hash(salt_by), F.lit(_SALT_BUCKETS))


def collect_salts(salt_by: str) -> Column:
    """Aggregate each group's salts into a bitmask. Add this to the summary passed to :func:`salted_join`."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), _salt(salt_by))
    ).alias("_salts")


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join ``df`` with its own per-key ``summary``, salting each key with a hash of the ``salt_by`` column.

    A summary row is replicated only for the salts that occur in its key's rows. A hot key is split
    into 64 buckets, which AQE may split further, while the many single-row keys
    need no replication.
    """
    salts = F.expr(
        f"""CASE WHEN _salts > 0 AND bit_count(_salts) = 1 THEN array(bit_count(_salts - 1))
        ELSE filter(sequence(0, {_SALT_BUCKETS - 1}), salt -> bit_get(_salts, salt) = 1) END"""
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication and could wrongly trigger a broadcast.
    replicated = (
        summary.withColumn("_salt", F.explode(salts)).drop("_salts").hint("merge")
    )
    return skew_join(
        df.withColumn("_salt", _salt(salt_by)), replicated, [*keys, "_salt"], how, also
    ).drop("_salt")
