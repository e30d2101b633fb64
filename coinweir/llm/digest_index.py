"""Exact deduplication against a persistent index of text digests. No Python runs on the executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.folders import escape_glob, matching
from coinweir.llm.columns import pack_row_struct, lower_ascii
from coinweir.llm.survivors import deduplicate_by_group
from coinweir.operators.joins import skew_join
from coinweir.workspace import stage


def text_digest(text: Column | str = "text") -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased text. Null is treated as an empty string."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


class DigestIndex:
    """An index of all text digests seen so far, stored as a Parquet table bucketed and sorted by digest.

    Each batch is repartitioned to match the index's buckets, so the index is never shuffled or rewritten.
    ``buckets`` is fixed on the first write and defaults to the session's shuffle partition count. Allow
    one bucket per ten million texts that the index is expected to hold. Batches must not be added
    concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        if escape_glob(folder) != folder:
            raise ValueError(f"Spark's catalog would take {folder} for a pattern.")
        self._spark = spark
        stored_buckets = [
            int(path.rpartition("-")[2])
            for path in matching(spark, folder, "buckets-*")
        ]
        if stored_buckets and buckets not in (None, stored_buckets[0]):
            raise ValueError(
                f"The index in {folder} has {stored_buckets[0]} buckets, not {buckets}."
            )
        self.buckets = (
            stored_buckets[0]
            if stored_buckets
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._location = f"{folder}/buckets-{self.buckets}"

    @contextmanager
    def _attached(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield the table name.

        Spark only reads bucketing metadata from a catalog. Dropping an external table leaves its files intact.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(f"""
            CREATE TABLE {table} (text_sha256 string, keep_id bigint, batch string) USING parquet
            CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS
            LOCATION '{location}'""")
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def entries(self) -> DataFrame:
        """Return the current index: each ``text_sha256`` with its ``keep_id`` and the ``batch`` that added it."""
        with self._attached() as table:
            return self._spark.table(table)

    def _merge_join(self, digests: DataFrame, how: str) -> DataFrame:
        repartitioned = digests.repartition(self.buckets, "text_sha256")
        return repartitioned.join(self.entries().hint("merge"), "text_sha256", how)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return rows missing from the index, using a sort-merge anti-join. Expects distinct ``text_sha256``."""
        return self._merge_join(digests, "left_anti")

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Append the new digests of the named ``batch`` and return a deduplication result for each row.

        Among duplicates, the row from the earliest batch is kept, with ties broken by the largest ``doc_id``.
        The result replaces ``text`` with ``keep_id`` (the retained row's id), ``group_size`` (within this
        batch), ``kept`` and ``text_sha256``. Null text is treated as empty. Null ids rank last, and rows
        with the same id and digest get the same result. Each text is read once, without truncation.

        This is idempotent: rerunning a batch under the same name, even after a failure, appends only the
        missing digests and returns the same results. An empty batch is a no-op.
        """
        row_struct = pack_row_struct(
            docs, "text", "keep_id", "group_size", "kept", "text_sha256"
        )
        digests = stage(
            docs.select(row_struct, text_digest().alias("text_sha256")), "digests"
        )
        aggregations = F.max("row.doc_id").alias("keep_id"), F.count("*").alias(
            "group_size"
        )
        # Materialize, or the optimizer would join before aggregating and send all copies of a text to one task.
        groups = stage(
            digests.groupBy("text_sha256").agg(*aggregations), "digest-groups"
        )
        with self._attached() as table:
            self.unseen(groups).select(
                "text_sha256", "keep_id", F.lit(batch)
            ).write.insertInto(table)
        indexed_groups = self._merge_join(groups.drop("keep_id"), "inner")
        is_kept = (F.col("batch") == batch) & F.col("row.doc_id").eqNullSafe(
            F.col("keep_id")
        )
        return skew_join(digests, indexed_groups, ["text_sha256"]).select(
            "row.*", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def drop_copies(self, docs: DataFrame, batch: str) -> DataFrame:
        """:meth:`add` a batch and return its retained rows unchanged. Identical rows are returned only once."""
        return deduplicate_by_group(
            docs,
            lambda keyed_docs: self.add(keyed_docs, batch),
            "text_sha256",
            F.col("kept"),
        )
