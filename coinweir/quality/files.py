"""Data quality reports for the landing zone.

Each file is reduced to a few metrics in the task that reads it. Window functions operate on one row
per feed and calendar day, regardless of the number of files.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweir.functions.text import file_stem
from coinweir.functions.times import date_range, utc_day
from coinweir.operators import documents
from coinweir.operators.joins import skew_join
from coinweir.sinks.lake import SNAPSHOT_COLUMN, Lake
from coinweir.sources.landing import FILE_ORDER_COLUMNS
from coinweir.workspace import checkpoint


def quarantine_rows(inspected_df: DataFrame) -> DataFrame:
    """Return files with a non-null ``problem``, renamed to ``reason``, along with their raw body."""
    return inspected_df.filter("problem IS NOT NULL").selectExpr(
        "path", "feed", "folder", "modified_at", "problem AS reason", "body"
    )


def validate_files(files_df: DataFrame, lake: Lake) -> DataFrame:
    """Validate each file without loading it, and copy rejected files to the lake's quarantine.

    ``verdict`` is ``ok``, ``empty`` (no data that day, not an error) or the rejection reason.
    Each validation run overwrites the quarantine entries of the previous one.
    """
    inspected_df = checkpoint(documents.inspect(files_df))
    lake.record("quarantine", "check", quarantine_rows(inspected_df))
    verdict = F.coalesce(
        "problem", F.when(F.col("flat_row_count") == 0, "empty").otherwise("ok")
    )
    return inspected_df.select(
        "path",
        "feed",
        "folder",
        verdict.alias("verdict"),
        "record_count",
        "flat_row_count",
    )


def filter_files_with_data(files_df: DataFrame) -> DataFrame:
    """Return valid files that produce at least one flattened row, with their record and row counts."""
    return documents.inspect(files_df).filter("flat_row_count > 0").drop("problem")


def report_schema_drift(files_df: DataFrame) -> DataFrame:
    """Report counts and first/last seen times for each top-level record field and JSON type.

    Loads ignore unknown fields and null out numeric fields that arrive as strings, so upstream
    schema changes surface here, as a field or type with a recent ``first_seen``.
    """
    field_types_df = documents.with_field_types(files_df)
    field_and_type = F.inline(F.flatten("records")).alias("field", "kind")
    fields_df = field_types_df.select(
        "path", "feed", "folder", "modified_at", field_and_type
    )
    return (
        fields_df.groupBy(*fields_df.columns)
        .agg(F.count("*").alias("records"))
        .groupBy("feed", "folder", "field", "kind")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )


def feed_gaps(files_df: DataFrame) -> DataFrame:
    """Return the date ranges in which a feed delivered no valid file and needs a backfill.

    ``rejected_files`` distinguishes invalid provider responses from a fetcher that didn't run.
    """
    feed_window = Window.partitionBy("feed").orderBy("day")
    covered_days_df = (
        documents.inspect(files_df)
        .groupBy("feed", utc_day(F.col("modified_at")).alias("day"))
        .agg(
            F.bool_or(F.isnull("problem")).alias("covered"), F.count("*").alias("files")
        )
        .withColumn(
            "rejected_so_far",
            F.sum(F.when(F.col("covered"), 0).otherwise(F.col("files"))).over(
                feed_window
            ),
        )
        .filter("covered")
    )
    previous_day = F.lag("day").over(feed_window)
    return covered_days_df.select(
        "feed",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", previous_day) - 1).alias("gap_days"),
        (F.col("rejected_so_far") - F.lag("rejected_so_far").over(feed_window)).alias(
            "rejected_files"
        ),
    ).filter("gap_days > 0")


def find_unloaded_files(files_df: DataFrame, lake_catalog_df: DataFrame) -> DataFrame:
    """Return files with data that are ``missing`` from the lake or ``stale`` (modified since loading).

    The file listings are compared first, so only candidate files are parsed.
    """
    join_keys = ["feed", "folder", SNAPSHOT_COLUMN]
    load_times_df = (
        lake_catalog_df.filter(F.col("path").endswith(".parquet"))
        .groupBy(*join_keys)
        .agg(F.max("modified_at").alias("loaded_at"))
    )
    listing_df = files_df.drop("body").withColumn(
        SNAPSHOT_COLUMN, file_stem(F.col("path"))
    )
    candidates_df = skew_join(listing_df, load_times_df, join_keys, "left").filter(
        "loaded_at IS NULL OR modified_at > loaded_at"
    )
    status = F.when(F.isnull("loaded_at"), "missing").otherwise("stale")
    return (
        documents.inspect_selected(files_df, checkpoint(candidates_df))
        .filter("flat_row_count > 0")
        .select(
            "path",
            "feed",
            "folder",
            "modified_at",
            status.alias("status"),
            "loaded_at",
            "flat_row_count",
        )
    )


def _runs_with_new_files(files_df: DataFrame) -> DataFrame:
    """Return the file selected for each feed and ``day`` with files; ``until`` is its last day as the latest file."""
    latest_files_df = checkpoint(
        files_df.groupBy("feed", utc_day(F.col("modified_at")).alias("day")).agg(
            F.max(F.struct(*FILE_ORDER_COLUMNS))["path"].alias("path"),
            (F.count("*") - 1).alias("files_missed"),
        )
    )
    feed_window = Window.partitionBy("feed").orderBy("day")
    rows_written = F.col("rows_written")
    rows_after_append = F.sum(rows_written).over(feed_window)
    rows_after_overwrite = F.coalesce(
        F.last(F.when(rows_written > 0, rows_written), ignorenulls=True).over(
            feed_window
        ),
        F.lit(0),
    )
    return (
        documents.inspect_selected(files_df, latest_files_df)
        .withColumn("rows_written", F.coalesce("flat_row_count", F.lit(0)))
        .withColumn(
            "status",
            F.when(F.isnotnull("problem"), "rejected")
            .when(rows_written > 0, "loaded")
            .otherwise("empty"),
        )
        .withColumn(
            "table_rows",
            F.when(F.col("feed") == "etf", rows_after_overwrite).otherwise(
                rows_after_append
            ),
        )
        .withColumn("next_day", F.lead("day").over(feed_window))
        .withColumn(
            "until",
            F.coalesce(
                F.date_sub("next_day", 1), latest_files_df.agg(F.max("day")).scalar()
            ),
        )
    )


def build_run_ledger(files_df: DataFrame) -> DataFrame:
    """Report the outcome of each end-of-day run per feed, assuming it loads only the latest file.

    ``files_missed`` counts the files these runs never load, which shows the need for incremental ingestion.
    Only the latest file of each day is parsed.
    """
    has_new_file = F.col("run_date") == F.col("day")
    return (
        _runs_with_new_files(files_df)
        .withColumn("run_date", F.explode(date_range(F.col("day"), F.col("until"))))
        .select(
            "feed",
            "run_date",
            "path",
            F.when(has_new_file, F.col("status"))
            .otherwise("unchanged")
            .alias("status"),
            F.when(has_new_file, F.col("rows_written"))
            .otherwise(0)
            .alias("rows_written"),
            F.when(has_new_file, F.col("files_missed"))
            .otherwise(0)
            .alias("files_missed"),
            "table_rows",
        )
    )
