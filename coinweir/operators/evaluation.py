"""Control the evaluation and parallelism of expensive per-row expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters and projections reuse instead of recomputing.

    The optimizer pushes a filter below a projection by inlining the projected expression
    once per reference. It never inlines a generator's output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, computed once, and drop the rows where it is null."""
    return with_computed_once(df, name, expr).filter(F.isnotnull(name))


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan evenly across all cores if it has too few partitions to keep them busy.

    Documents compress so well that one input split can take minutes to parse while others have
    no work. A scan with enough partitions is returned unchanged, so large inputs are never shuffled here.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < 2 * num_cores
        else df
    )


def repartition_filtered_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`repartition_if_needed`, for a filtered scan whose rows may be skewed into a few of many partitions.

    Counting rows per partition reads only the filter columns. The shuffle is skipped if there are enough
    partitions and the largest holds at most half the average row count per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= 2 * num_cores:
        partition_counts = df.groupBy(F.spark_partition_id()).count()
        max_partition_rows, total_rows = partition_counts.agg(
            F.max("count"), F.sum("count")
        ).first()
        if not total_rows or 2 * num_cores * max_partition_rows <= total_rows:
            return df
    return df.repartition(num_cores, *keys)
