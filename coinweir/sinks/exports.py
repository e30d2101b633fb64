"""CSV exports compatible with spreadsheets and RFC 4180 parsers.

By default, Spark escapes quotes with a backslash and trims surrounding whitespace; both are disabled here.
Each export overwrites the previous one with a folder of part files, each normally with its own header.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinweir import folders
from coinweir.concurrency import in_turn
from coinweir.functions.times import utc_text

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted line breaks make a CSV file unsplittable, so files are kept small enough for one task.
_ROWS_PER_FILE = 250_000


@contextmanager
def _locked_overwrite(rows: DataFrame, folder: str) -> Iterator[DataFrameWriter]:
    """Yield a writer under a per-folder lock, since overwriting would delete another export's in-progress files."""
    with in_turn(folders.qualify_path(rows.sparkSession, folder)):
        folders.require_replaceable(rows.sparkSession, folder)
        yield rows.write.mode("overwrite").option("maxRecordsPerFile", _ROWS_PER_FILE)


def _format_timestamps(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: utc_text(F.col(name))
            for name, dtype in rows.dtypes
            if dtype == "timestamp"
        }
    )


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV with minimal quoting. Nulls and empty strings are both written as empty fields."""
    with _locked_overwrite(_format_timestamps(rows), folder) as writer:
        writer.options(**_CSV_OPTIONS, emptyValue="").csv(folder)


def write_quoted_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV with every field quoted and timestamps formatted as ``2025-03-04 05:06:07+00:00``."""
    with _locked_overwrite(_format_timestamps(rows), folder) as writer:
        writer.options(**_CSV_OPTIONS, emptyValue="", quoteAll=True).csv(folder)


def write_ragged_csv(rows: DataFrame, folder: str) -> None:
    """Write headerless CSV, one line per row, with the variable-length ``cells`` after the other columns.

    Line breaks within a cell are replaced with a space, matching how the source page renders them.
    """

    def escape_field(text: Column) -> Column:
        single_line = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\r\n]+", " ")
        quoted = F.concat(
            F.lit('"'), F.replace(single_line, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[,"]'), quoted).otherwise(single_line)

    leading_fields = F.array(
        *(F.col(name).cast("string") for name in rows.columns if name != "cells")
    )
    lines_df = rows.select(
        F.array_join(F.transform(F.concat(leading_fields, "cells"), escape_field), ",")
    )
    with _locked_overwrite(lines_df, folder) as writer:
        writer.text(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`write_csv`; empty fields are read as null."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, charToEscapeQuoteEscaping='"'
    )
    return reader.csv(folders.escape_glob(folder))


def read_quoted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records of a fully quoted export into ``line``, excluding headers and line terminators."""
    files_df = spark.read.text(folders.escape_glob(folder), wholetext=True)
    records = F.regexp_extract_all("value", F.lit(r'((?:"[^"]*+",?+)++)\n'))
    return (
        files_df.select(F.posexplode(records).alias("place", "line"))
        .filter("place > 0")
        .select("line")
    )
