"""Read the collected tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from coinweir.folders import escape_glob
from coinweir.schemas import TABLES

# Limit the micro-batch size so that a large initial backlog isn't processed as one all-or-nothing batch.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a collected table with its declared schema, or with a narrower ``schema``.

    Spark prunes columns automatically, but reads entire array elements if a query checks them for null.
    """
    return spark.read.schema(schema or TABLES[name]).parquet(
        f"{escape_glob(str(data_dir))}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several collected tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a collected table as a file stream, regardless of file age."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(TABLES[name]).options(
        maxFileAge="36500d", **rate_limit
    )
    escaped_dir = escape_glob(str(data_dir))
    # Without this, Spark duplicates a batch's files if their paths look like globs.
    reader = reader.option("recursiveFileLookup", escaped_dir != str(data_dir))
    # A file stream requires a folder or a glob; the braces form a glob that also matches a single file.
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
