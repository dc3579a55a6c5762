"""A merge-on-read change log of the feeds applied to a set of tables since their last build.

The base tables are never modified. Each feed writes only the rows for the keys that it changes:

    <folder>/1/fact_usage.parquet    <folder>/1/dim_customer.parquet    <folder>/1/_LINEAGE
    <folder>/2/...

A feed's lineage file is written last and acts as its commit marker. Each feed therefore becomes
visible to readers atomically, and an interruption at any point leaves earlier feeds intact.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgauge.sources.lineage import LINEAGE_FILE, Lineage
from tollgauge.sources.storage import file_sizes, write_table

# A feed's rows replace all earlier rows with the same key. Key matching is null-safe.
CHANGE_KEYS = {
    "care_records": ("customer_id",),
    "rated_events": ("usage_id",),
    "dim_customer": ("customer_key",),
    "fact_usage": ("usage_id",),
    "fact_billing": ("bill_id",),
    "fact_usage_daily": ("customer_id", "usage_date"),
    "reconcile_usage_billing": ("customer_id", "m"),
    "rolling_usage_rows": ("customer_key", "usage_date"),
    "revenue_drops": ("customer_id", "bill_month"),
}

REMOVED = "removed"

_FEED_NUMBER = "feed_number"


@dataclass(frozen=True)
class FeedLog:
    """A snapshot of the first `count` feeds on top of the base tables with lineage `built`.

    An instance is unaffected by later commits. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    built: Lineage
    count: int = 0

    @classmethod
    def open(cls, spark: SparkSession, root: str, base_lineage: Lineage) -> Self:
        """Return the latest committed snapshot."""
        folder = f"{root}/{base_lineage.version}"
        log = cls(
            spark,
            folder,
            base_lineage,
            len(file_sizes(spark, f"{folder}/*/{LINEAGE_FILE}")),
        )
        return log if log.lineage else replace(log, count=log.count - 1)

    @property
    def lineage(self) -> Lineage | None:
        """The lineage of this snapshot, or None until its last feed is committed."""
        return (
            Lineage.read(self.spark, f"{self.folder}/{self.count}")
            if self.count
            else self.built
        )

    def changes(self, table: str, schema: StructType, since: int = 0) -> DataFrame:
        """Read a table's change records after the first `since` feeds. Deletes carry only a key."""
        schema = (
            StructType(list(schema))
            .add(_FEED_NUMBER, "integer")
            .add(REMOVED, "boolean")
        )
        paths = [
            self._path(feed_number, table)
            for feed_number in range(since + 1, self.count + 1)
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def apply(self, table: str, base_df: DataFrame, since: int = 0) -> DataFrame:
        """Merge this snapshot's changes into `base_df`, the table after its first `since` feeds."""
        if self.count == since or table not in CHANGE_KEYS:
            return base_df
        changes = self.changes(table, base_df.schema, since)
        keys = CHANGE_KEYS[table]
        latest = changes.groupBy(*keys).agg(F.max(_FEED_NUMBER).alias(_FEED_NUMBER))
        if self.count - since > 1:
            changes = _null_safe_join(
                changes, latest, [*keys, _FEED_NUMBER], "left_semi"
            )
        upserts = changes.where(~F.col(REMOVED)).select(base_df.columns)
        return _null_safe_join(base_df, latest, keys, "left_anti").union(upserts)

    def begin(self) -> Self:
        """Return the next, uncommitted snapshot. Call `write` for each table, then `commit`."""
        return replace(self, count=self.count + 1)

    def write(
        self, table: str, df: DataFrame, touched: DataFrame | None = None
    ) -> DataFrame:
        """Write and return a table's upserted rows.

        Existing rows for the keys in `touched` are deleted, whether or not `df` replaces them.
        """
        if self.lineage:
            raise ValueError(f"feed {self.count} of {self.folder} is already committed")
        changes = df.withColumn(REMOVED, F.lit(False))
        if touched is not None:
            tombstones = touched.select(*CHANGE_KEYS[table], F.lit(True).alias(REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versioned_changes = changes.withColumn(_FEED_NUMBER, F.lit(self.count))
        stored = write_table(versioned_changes, self._path(self.count, table))
        return stored.where(~F.col(REMOVED)).select(df.columns)

    def commit(self, feed_lineage: Lineage) -> None:
        """Commit this snapshot, deriving its version from the previous one and `feed_lineage`."""
        previous = replace(self, count=self.count - 1).lineage
        feed_lineage.plus(previous=previous.version).write(
            self.spark, f"{self.folder}/{self.count}"
        )

    def _path(self, feed_number: int, table: str) -> str:
        return f"{self.folder}/{feed_number}/{table}.parquet"


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select([F.col(key).alias(f"other_{key}") for key in keys])
    return left.join(
        right_keys, [F.expr(f"{key} <=> other_{key}") for key in keys], how
    )
