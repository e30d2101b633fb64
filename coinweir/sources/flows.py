"""Read daily flows per exchange-traded fund from downloaded CSV files and saved web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.folders import escape_glob
from coinweir.functions import markup
from coinweir.functions.numbers import parse_number
from coinweir.functions.text import signed_amount
from coinweir.functions.times import parse_spelled_date
from coinweir.operators.evaluation import with_non_null_column
from coinweir.schemas import FUNDS

AMOUNT_COLUMNS = (*FUNDS, "Total")


def _read_downloads(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(escape_glob(folder))
    )
    return files_df.select(
        F.xxhash64("path"), "modificationTime", F.col("content").cast("string")
    )


def read_flow_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``.csv`` downloads with the schema of the collected ``etf_flow_files`` table."""
    return _read_downloads(spark, folder, "*.csv").toDF("file_id", "fetched_at", "body")


def read_flow_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of saved ``.html`` pages with the schema of the collected ``etf_flow_pages`` table."""
    return _read_downloads(spark, folder, "*.html").toDF(
        "page_id", "fetched_at", "html"
    )


def flow_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per non-header ``line`` that starts with a valid ``Date``, with its ``line_no``.

    Blank lines and footers are dropped. Amount parsing is deferred to :func:`with_amounts`, so callers
    can deduplicate to the latest line per date first.
    """
    lines_df = files_df.select(
        "*", F.posexplode(F.split("body", r"\r?\n")).alias("line_no", "line")
    ).drop("body")
    date = parse_spelled_date(F.substring_index("line", ",", 1))
    return with_non_null_column(lines_df.filter("line_no > 0"), "Date", date)


def with_amounts(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with a column per fund and ``Total``, in millions of dollars.

    ``-`` means no value was reported, not a zero flow. It becomes null, like any unparseable or missing cell.
    """
    amounts = {
        name: parse_number(F.get("cells", index))
        for index, name in enumerate(AMOUNT_COLUMNS, start=1)
    }
    return (
        lines_df.withColumn("cells", F.split("line", ","))
        .withColumns(amounts)
        .drop("line", "cells")
    )


def table_rows(pages_df: DataFrame) -> DataFrame:
    """Extract the data rows of each page's first table body as ``page_id``, ``row_no`` and the text of ``cells``.

    The body's first row (the header) and rows without data cells (captions) are dropped before
    numbering. Nested tables and unclosed tags aren't supported.
    """
    body = markup.extract_first_element(
        markup.strip_hidden_markup(F.col("html")), "tbody"
    )
    rows = F.transform(
        markup.elements(body, "tr"), lambda row: markup.elements(row, "td")
    )
    data_rows = F.filter(
        rows, lambda cells, index: (index > 0) & (F.array_size(cells) > 0)
    )
    return pages_df.select(
        "page_id", F.posexplode(data_rows).alias("place", "cells")
    ).select(
        "page_id",
        (F.col("place") + 1).alias("row_no"),
        F.transform("cells", markup.visible_text).alias("cells"),
    )


def with_signed_amounts(rows_df: DataFrame) -> DataFrame:
    """Rewrite accounting-style negatives in ``cells`` as signed numbers."""
    return rows_df.withColumn("cells", F.transform("cells", signed_amount))


def table_cells(rows_df: DataFrame) -> DataFrame:
    """Explode ``cells`` into one row per cell, numbered from 1 within its table row."""
    cells = F.posexplode("cells").alias("cell_no", "cell_text")
    return rows_df.select("page_id", "row_no", cells).withColumn(
        "cell_no", F.col("cell_no") + 1
    )
