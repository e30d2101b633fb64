"""Column expressions shared by the operators. None of them uses a Python UDF."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinweir.functions.text import ascii_lower


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, with a fast path for long, all-ASCII strings."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(ascii_lower(text))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns of ``df`` except ``names``, matched case-insensitively. ``names`` must be lowercase."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in names
    ]


def pack_row_struct(df: DataFrame, *exclude: str) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*columns_except(df, *exclude)).alias("row")


def with_struct_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add the named fields of a struct as top-level columns."""
    packed_df = df.select(pack_row_struct(df, *names), struct_col.alias("result"))
    return packed_df.select("row.*", *(f"result.{name}" for name in names))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
