"""Upserts on plain Parquet.

A table consists of a snapshot and versioned change sets, each in its own directory:

    <path>/snapshot-0/    <path>/changes-1/    <path>/changes-2/    ...

An upsert writes only the changed rows, which replace earlier rows with the same key at read time
(merge-on-read). A directory is visible only once Spark has written its success marker, so partial
writes are ignored and rewriting a version is idempotent. Small change sets are merged to keep the
number of active directories low.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgauge.sources.storage import (
    SUCCESS_MARKER,
    file_sizes,
    folder_bytes,
    write_table,
)

VERSION = "table_version"

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED = "merged"
_PART = "table_part"
_COMPLETE_FOLDER_PATTERN = re.compile(
    rf"/({_SNAPSHOT}|{_CHANGES}|{_MERGED})-(\d+)/{SUCCESS_MARKER}$"
)


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with one current row per key. Concurrent writers are not supported.

    Key comparison is null-safe. The row with the latest version takes precedence, unless
    `newest_by` lists ordering columns, which rank a key's rows regardless of arrival order.
    `part` is a low-cardinality integer SQL expression over the keys. The table is partitioned by
    it, and `rows_for` uses it for partition pruning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    part: str | None = None
    min_changes_to_compact: int = 8

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using its stored schema and keys."""
        markers = file_sizes(spark, f"{path}/*/{SUCCESS_MARKER}")
        if not markers:
            raise FileNotFoundError(f"{path} holds no table")
        folders = [marker.removesuffix(SUCCESS_MARKER) for marker in markers]
        snapshot = spark.read.parquet(*folders, recursiveFileLookup=True)
        return cls(
            spark,
            path,
            snapshot.drop(VERSION).schema,
            **snapshot.schema[VERSION].metadata,
        )

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max((version for _, version in self._complete()), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were prior to version `before`."""
        return self.read_versioned(before).drop(VERSION)

    def read_versioned(self, before: int | None = None) -> DataFrame:
        """Like `read`, with the version that wrote each row in `table_version`."""
        return self._current(self._live_folders(before))

    def _current(
        self, folders: Sequence[str], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        snapshot = self._scan(folders[:1], partitions)
        if len(folders) < 2:
            return snapshot
        changes = self._scan(folders[1:], partitions)
        unchanged_df = self._match(snapshot, changes, "left_anti")
        if self.newest_by:
            changes = changes.unionByName(self._match(snapshot, changes, "left_semi"))
        latest_row = F.max_by(
            F.struct(*changes.columns), F.struct(*self.newest_by, VERSION)
        )
        latest_df = (
            changes.groupBy(*self.keys)
            .agg(latest_row.alias("winner"))
            .select("winner.*")
        )
        return unchanged_df.unionByName(latest_df)

    def rows_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but return only the rows whose keys appear in `keys_df`."""
        folders = self._live_folders(before)
        partitions = None
        if self.part and folders:
            partitions = [
                row[0] for row in keys_df.selectExpr(self.part).distinct().collect()
            ]
        return self._match(self._current(folders, partitions), keys_df, "left_semi")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df` (at most one row per key) as `version`. Retrying the latest one is safe."""
        if version < (self.latest_version() or 0):
            raise ValueError(f"{self.path} is already past version {version}")
        previous_folders = self._live_folders(before=version)
        folder = self._folder(_CHANGES if previous_folders else _SNAPSHOT, version)
        version_col = F.lit(version).cast("bigint").alias(VERSION)
        self._write(df.select(*self.schema.names, version_col), folder)
        snapshot, *changes = self._live_folders()
        if len(changes) < max(self.min_changes_to_compact, 2):
            return
        # Compact only once the changes reach the snapshot's size, to keep rewrite cost linear.
        if sum(map(self._size, changes)) >= self._size(snapshot):
            self.compact()
        else:
            self._write(self._current(changes), self._folder(_MERGED, version))

    def compact(self) -> None:
        """Merge the changes into a new snapshot, keeping old directories for in-flight readers."""
        if len(self._live_folders()) > 1:
            self._write(
                self.read_versioned(), self._folder(_SNAPSHOT, self.latest_version())
            )

    def _write(self, df: DataFrame, folder: str) -> None:
        metadata = {
            "keys": list(self.keys),
            "newest_by": list(self.newest_by),
            "part": self.part,
        }
        df = df.withMetadata(VERSION, metadata)
        if self.part:
            partitioned_df = df.withColumn(_PART, F.expr(self.part)).hint(
                "rebalance", _PART
            )
            write_table(partitioned_df, folder, [_PART])
        else:
            write_table(df, folder)

    def _match(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        other_keys = other_df.select(
            [F.col(key).alias(f"other_{key}") for key in self.keys]
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in self.keys
        ]
        return df.join(other_keys, join_condition, how)

    def _size(self, folder: str) -> int:
        return folder_bytes(self.spark, folder)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version}"

    def _complete(self) -> list[tuple[str, int]]:
        markers = file_sizes(self.spark, f"{self.path}/*/{SUCCESS_MARKER}")
        matches = filter(None, map(_COMPLETE_FOLDER_PATTERN.search, markers))
        return [(match[1], int(match[2])) for match in matches]

    def _live_folders(self, before: int | None = None) -> list[str]:
        """Return the path of the latest snapshot, followed by those of later change sets."""
        commits = [
            (kind, v) for kind, v in self._complete() if before is None or v < before
        ]
        base = max((v for kind, v in commits if kind == _SNAPSHOT), default=None)
        if base is None:
            return []
        merged = sorted(v for kind, v in commits if kind == _MERGED and v > base)[-1:]
        unmerged = sorted(
            v for kind, v in commits if kind == _CHANGES and v > max([base, *merged])
        )
        active = [
            (_SNAPSHOT, base),
            *[(_MERGED, v) for v in merged],
            *[(_CHANGES, v) for v in unmerged],
        ]
        return [self._folder(kind, v) for kind, v in active]

    def _scan(
        self, folders: Sequence[str], partitions: Sequence[int] | None
    ) -> DataFrame:
        schema = StructType(list(self.schema)).add(VERSION, "long")
        if partitions is not None:
            partition_suffixes = tuple(
                f"/{_PART}={partition}" for partition in partitions
            )
            paths = [
                path
                for folder in folders
                for path in file_sizes(self.spark, f"{folder}/*")
            ]
            folders = [path for path in paths if path.endswith(partition_suffixes)]
        if folders:
            return self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).limit(0).select(null_cols)
