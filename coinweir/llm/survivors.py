"""Apply deduplication results to the source documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinweir.operators.joins import fits_broadcast
from coinweir.workspace import stage


def _row_key(docs: DataFrame) -> Column:
    """Build a key from the id and text hash to distinguish rows with null or duplicate ids."""
    return F.concat_ws(":", docs["doc_id"], F.xxhash64(docs["text"]))


def deduplicate_by_group(
    docs: DataFrame,
    mark_duplicates: Callable[[DataFrame], DataFrame],
    group_col: str,
    keep_condition: Column,
) -> DataFrame:
    """Keep exactly one row of ``docs`` per ``group_col`` value, preserving all columns.

    ``mark_duplicates`` must return one result per row and pass other columns through. Ties among a group's
    rows that satisfy ``keep_condition`` are broken by row key (id and text hash), then arbitrarily if both
    id and text match. Texts are shuffled only if the set of keys to remove is too large to broadcast.
    """
    verdicts = mark_duplicates(
        docs.select("doc_id", "text", _row_key(docs).alias("row_key"))
    )
    verdicts = stage(
        verdicts.select("row_key", group_col, keep_condition.alias("stays")), "verdicts"
    )
    keys_to_keep = (
        verdicts.filter("stays")
        .groupBy(group_col)
        .agg(F.min("row_key").alias("row_key"))
    )
    flagged_keys = verdicts.selectExpr("row_key", "false AS won").unionByName(
        keys_to_keep.selectExpr("row_key", "true AS won")
    )
    key_stats = flagged_keys.groupBy("row_key").agg(
        F.bool_or("won").alias("won"), F.count_if(~F.col("won")).alias("copies")
    )
    keys_to_remove = stage(
        key_stats.filter("copies > 1 OR NOT won").select("row_key", "won"), "removed"
    )
    join_hint = "broadcast" if fits_broadcast(keys_to_remove) else "merge"

    def join_on_row_key(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(keys.hint(join_hint), _row_key(docs) == keys["row_key"], how)

    unique_docs = join_on_row_key(keys_to_remove, "left_anti")
    duplicate_keys = keys_to_remove.filter("won")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_row_key(duplicate_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )
