"""The payload archive: one nested JSON document per feed and day, for replay and audits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.folders import holds, read_folder
from coinweir.functions.times import utc_day
from coinweir.operators import documents
from coinweir.operators.joins import lookup_join, skew_join
from coinweir.operators.latest import get_latest_per_key
from coinweir.sources.landing import FILE_ORDER_COLUMNS
from coinweir.workspace import checkpoint

_SCHEMA = "path string, folder string, payload variant, body string, feed string, snapshot_date date"

# JSON that may not parse losslessly: numbers with an exponent of three or more digits, and unpaired surrogates.
_EXTREME_NUMBER = r"\d[eE][+-]?\d{3,}+\s*+[,\]}]"
_HIGH_HALF = r"\\u[dD][89abAB]\w\w"
_LOW_HALF = r"\\u[dD][c-fC-F]\w\w"
_LONE_SURROGATE = f"{_HIGH_HALF}(?!{_LOW_HALF})|{_LOW_HALF}(?<!{_HIGH_HALF}{_LOW_HALF})"


def _body_if_parse_is_lossy() -> Column:
    body = F.col("body")
    has_surrogates = body.contains("\\ud") | body.contains("\\uD")
    return F.when(
        body.rlike(_EXTREME_NUMBER) | (has_surrogates & body.rlike(_LONE_SURROGATE)),
        body,
    ).alias("body")


def write_archive(files_df: DataFrame, root: str) -> None:
    """Archive the latest valid file per feed and day at ``<root>/feed=<feed>/snapshot_date=<day>/``.

    Only partitions with a valid file in ``files_df`` are overwritten, so an error response never replaces
    valid data. A day's older files are inspected only if its latest file is invalid. When the parsed
    ``payload`` may differ from the source (e.g. ``1e999``), the raw ``body`` is stored alongside it.
    """
    partition_columns = ["feed", "snapshot_date"]
    listing_df = files_df.select(
        *FILE_ORDER_COLUMNS,
        "feed",
        utc_day(F.col("modified_at")).alias("snapshot_date"),
    )
    inspected_df = checkpoint(
        documents.inspect_selected(
            files_df,
            checkpoint(
                get_latest_per_key(
                    listing_df,
                    partition_columns,
                    FILE_ORDER_COLUMNS,
                    FILE_ORDER_COLUMNS,
                )
            ),
        )
    )
    invalid_df = inspected_df.filter("problem IS NOT NULL").select(
        *partition_columns, F.col("path").alias("newest")
    )
    fallback_df = checkpoint(
        skew_join(listing_df, invalid_df, partition_columns)
        .filter("path <> newest")
        .drop("newest")
    )
    if not fallback_df.isEmpty():
        inspected_df = inspected_df.unionByName(
            documents.inspect_selected(files_df, fallback_df)
        )
    latest_valid_df = checkpoint(
        get_latest_per_key(
            inspected_df.filter("problem IS NULL"),
            partition_columns,
            ["path"],
            FILE_ORDER_COLUMNS,
        ).drop("feed")
    )
    payloads_df = documents.with_payload(
        lookup_join(files_df, latest_valid_df, ["path"])
    )
    writer = payloads_df.select(
        "path", "folder", "payload", _body_if_parse_is_lossy(), *partition_columns
    ).write
    if holds(files_df.sparkSession, root, "feed=*"):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        # With no partitions to overwrite, use committer v2 so tasks commit their files in parallel.
        writer = writer.mode("append").option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        )
    writer.partitionBy(*partition_columns).json(root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive with ``payload`` as a variant column; filters on feed and date prune partitions."""
    return read_folder(spark, root, _SCHEMA, "json")
