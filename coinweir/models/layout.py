"""Deterministic partitioning for reproducible seeded training."""

from pyspark.sql import DataFrame

_MIN_PARTITIONS = 8


def repartition_deterministically(
    df: DataFrame, key: str, row_count: int, rows_per_partition: int
) -> DataFrame:
    """Repartition by the unique ``key`` and sort by it within each partition.

    A seed only determines which row positions are sampled. The rows at those positions must not depend on
    the input partitioning or the cluster size.
    """
    num_partitions = max(row_count // rows_per_partition, _MIN_PARTITIONS)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
