"""Spark configuration: a session builder for the CLI and temporary defaults for individual steps."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loading six feeds generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every operator triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Opening files is much faster on local disk than in an object store, so small inputs are worth splitting.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    app_name: str = "coinweir",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the library's defaults, overridden by ``settings``.

    Leave ``master`` unset under ``spark-submit``. Every job also runs on an externally created
    session: results do not depend on the session time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        num_cores = str(spark.sparkContext.defaultParallelism)
        _apply_missing_settings(
            spark,
            {**SINGLE_MACHINE_SETTINGS, "spark.sql.shuffle.partitions": num_cores},
        )
    return spark


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    The session is shared across threads, so use this only for performance settings that cannot affect results.
    """
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
