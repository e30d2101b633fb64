"""A partitioned, merge-on-read Parquet table that supports upserts and deletes.

A commit adds one delta folder to each affected partition and becomes visible once its marker exists.
Reads take each key's row from the latest folder. The cost of lookups, writes and compaction therefore
scales with the affected partitions, and an interrupted commit leaves all earlier versions readable::

    part=<number>/piece=<commit>-changes/    rows changed by the commit
    part=<number>/piece=<commit>-full/       full snapshot of the partition as of the commit
    _commits/<commit>                        empty commit marker
"""

import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir import folders
from coinweir.operators.latest import get_latest_per_key

WEEKLY_PARTITION_EXPR = "hour DIV 168"

# Maximum number of first-key values to push down as a filter, which lets Parquet skip pages.
_MAX_FILTER_VALUES = 256


def hash_partition_expr(key: str, partitions: int) -> str:
    """Return a hash partitioning expression, for keys that are not time-based."""
    return f"pmod(xxhash64({key}), {partitions})"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``root`` with primary key ``keys``. Concurrent writers are not supported.

    ``partition_by`` is an integer SQL expression over the first key and cannot change after table creation.
    A commit compacts each partition it writes to that has more than ``compact_after`` folders into one folder.
    The older folders are retained for in-flight readers; see :meth:`superseded`.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    partition_by: str = "0"
    compact_after: int = 16

    @property
    def _layout(self) -> str:
        return f"{zlib.crc32(self.partition_by.encode()):08x}"

    def _partition(self) -> Column:
        return F.zeroifnull(F.expr(self.partition_by).cast("bigint")).alias("part")

    def _commits(self, before: int | None = None) -> dict[str, int]:
        """Map commit names to versions. Names are unique, so a failed attempt's folders never become visible."""
        names = [
            marker.rpartition("/")[2]
            for marker in folders.matching(self.spark, self.root, "_commits/*")
        ]
        if any(name.split("-")[1] != self._layout for name in names):
            raise ValueError(
                f"The table at {self.root} isn't partitioned by {self.partition_by}."
            )
        versions = {name: int(name.split("-")[0]) for name in names}
        return {
            name: version
            for name, version in versions.items()
            if before is None or version < before
        }

    def _pieces(
        self, before: int | None = None, partitions: Iterable = "*"
    ) -> tuple[list[list[str]], list[str]]:
        """Return each partition's active folders, oldest first, and the folders superseded by compaction."""
        commits = self._commits(before)
        active_paths = defaultdict(list)
        superseded_paths = []
        for partition in partitions:
            for path in folders.matching(
                self.spark, self.root, f"part={partition}/piece=*"
            ):
                parent, _, name = path.rpartition("/piece=")
                commit, _, kind = name.rpartition("-")
                if commit in commits:
                    superseded_paths += (
                        active_paths.pop(parent, []) if kind == "full" else []
                    )
                    active_paths[parent].append(path)
        return list(active_paths.values()), superseded_paths

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self._commits().values(), default=-1) + 1

    def superseded(self) -> list[str]:
        """List the folders not needed to read the last two versions, for a retention job to delete."""
        return self._pieces(before=self.next_version() - 1)[1]

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _version bigint, _deleted boolean"
        )
        return reader.parquet(*map(folders.escape_glob, paths))

    def _merged(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        return (
            get_latest_per_key(df, self.keys, value_columns, ["_version"])
            .filter("NOT _deleted")
            .select(*df.columns)
        )

    def _whole(self, partitions: Sequence[list[str]]) -> DataFrame:
        """Apply the deltas to each partition's base folder. Unchanged base rows skip the sort and merge."""
        base_df = self._scan(paths[0] for paths in partitions).filter("NOT _deleted")
        if not (delta_paths := [path for paths in partitions for path in paths[1:]]):
            return base_df
        changes_df = self._scan(delta_paths)
        key = F.struct(*self.keys)
        unchanged_df = base_df.join(
            changes_df.select(key.alias("_key")), key == F.col("_key"), "left_anti"
        )
        return unchanged_df.unionByName(self._merged(changes_df))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were prior to version ``before``.

        ``matching`` restricts the read to its key values. It must contain the first key column and may
        contain others. Only the partitions for those keys are listed and scanned.
        """
        if matching is None or not self._commits(before):
            return self._whole(self._pieces(before)[0]).drop("_version", "_deleted")
        keys_df = matching.select(self.keys[0], self._partition()).distinct()
        can_push_down = (
            len(key_rows := keys_df.take(_MAX_FILTER_VALUES + 1)) <= _MAX_FILTER_VALUES
        )
        partitions = {
            row.part
            for row in (
                key_rows
                if can_push_down
                else keys_df.select("part").distinct().collect()
            )
        }
        df = self._scan(chain.from_iterable(self._pieces(before, partitions)[0]))
        if can_push_down:
            df = df.filter(F.col(self.keys[0]).isin([row[0] for row in key_rows]))
        df = df.join(matching.distinct(), matching.columns, "left_semi").select(
            *df.columns
        )
        return self._merged(df).drop("_version", "_deleted")

    def _write(self, df: DataFrame, piece_name: str) -> None:
        partitioned_df = df.select(
            "*", self._partition(), F.lit(piece_name).alias("piece")
        ).hint("rebalance", "part")
        sorted_df = partitioned_df.sortWithinPartitions("part", "piece", *self.keys)
        sorted_df.write.mode("append").partitionBy("part", "piece").parquet(self.root)

    def commit(
        self, version: int, upserts_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> None:
        """Upsert ``upserts_df`` and delete the keys in ``deletes_df``, unless ``version`` is already committed.

        Each key may appear at most once across both inputs.
        """
        commits = self._commits()
        if version <= max(commits.values(), default=-1):
            return
        changes_df = upserts_df.withColumn("_deleted", F.lit(False))
        if deletes_df is not None and commits:
            tombstones_df = deletes_df.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        name = f"{version:010d}-{self._layout}-{uuid.uuid4().hex[:12]}"
        self._write(
            changes_df.withColumn("_version", F.lit(version)).to(self._scan([]).schema),
            f"{name}-changes",
        )
        if len(commits) >= self.compact_after:
            self._compact(name)
        folders.create_marker(self.spark, f"{self.root}/_commits/{name}")

    def _compact(self, commit_name: str) -> None:
        new_paths = folders.matching(
            self.spark, self.root, f"part=*/piece={commit_name}-changes"
        )
        affected, _ = self._pieces(
            partitions=[path.split("/")[-2].removeprefix("part=") for path in new_paths]
        )
        to_compact = [paths for paths in affected if len(paths) >= self.compact_after]
        if to_compact:
            inputs = [
                [*paths, f"{paths[0].rpartition('/')[0]}/piece={commit_name}-changes"]
                for paths in to_compact
            ]
            self._write(self._whole(inputs), f"{commit_name}-full")

    def commit_difference(
        self, version: int, old_df: DataFrame, new_df: DataFrame
    ) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
        if not self._commits():
            self.commit(version, new_df)
            return
        row = F.struct(*old_df.columns)
        before_df = old_df.select(*self.keys, row.alias("old"))
        after_df = new_df.select(*self.keys, row.alias("new"))
        combined_df = before_df.unionByName(after_df, allowMissingColumns=True)
        paired_df = combined_df.groupBy(*self.keys).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        changed_df = paired_df.filter("old IS DISTINCT FROM new")
        self.commit(
            version,
            changed_df.filter("new IS NOT NULL").select("new.*"),
            changed_df.filter("new IS NULL"),
        )
