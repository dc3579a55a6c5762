"""Readers for the input tables shared by all jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from tollgauge.sources.conform import conform_schema
from tollgauge.sources.growing_table import AppendOnlyTable
from tollgauge.sources.landing import file_fingerprints, read_grouped_by_schema
from tollgauge.sources.lineage import Lineage
from tollgauge.sources.schemas import INPUT_TABLES, to_ddl
from tollgauge.sources.storage import (
    file_sizes,
    folder_bytes,
    is_empty_folder,
    is_folder,
)


@dataclass
class Inputs:
    """A folder that holds `<table>.parquet` for each table, as one file or a folder of files.

    `elsewhere` maps table names to paths that override the default location.
    """

    spark: SparkSession
    folder: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    _versions: dict[str, str] = field(default_factory=dict, init=False)

    def path(self, table: str) -> str:
        """Return the table's path."""
        return self.elsewhere.get(table, f"{self.folder}/{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read a table that already has its declared types, excluding incomplete loads."""
        if is_empty_folder(self.spark, self.path(table)):
            raise FileNotFoundError(
                f"{self.path(table)} holds no files; was its load cut short?"
            )
        schema = INPUT_TABLES[table]
        if (
            append_only_table := AppendOnlyTable(self.spark, self.path(table), schema)
        ).is_started:
            return append_only_table.read()
        return (
            self.spark.read.schema(to_ddl(schema))
            .parquet(self.path(table))
            .select(*schema)
        )

    def landed(
        self, table: str, convert: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a table's files grouped by schema, `convert` each group and union the results."""
        return reduce(
            DataFrame.union,
            map(convert, read_grouped_by_schema(self.spark, self.path(table))),
        )

    def conformed(self, table: str) -> DataFrame:
        """Read a landed table and cast it to its declared schema."""
        return self.landed(table, lambda df: conform_schema(df, INPUT_TABLES[table]))

    def lineage(self, *tables: str) -> Lineage:
        """Return the tables' versions, cached on this instance at first access.

        An unmodified raw copy inherits the version of its source files.
        """
        for table in set(tables) - self._versions.keys():
            path = self.path(table)
            copy_lineage = (
                Lineage.read(self.spark, path) if is_folder(self.spark, path) else None
            )
            if copy_lineage and copy_lineage.includes(self._extent(table)):
                self._versions[table] = copy_lineage.sources["landed_files"]
        uncached = {
            table: self.path(table) for table in tables if table not in self._versions
        }
        self._versions |= file_fingerprints(self.spark, uncached)
        return Lineage({table: self._versions[table] for table in tables})

    def mark_as_copy(self, source_lineage: Lineage) -> None:
        """Record the source version of each newly copied table in its lineage."""
        for table, version in source_lineage.sources.items():
            self._extent(table).plus(landed_files=version).write(
                self.spark, self.path(table)
            )

    def _extent(self, table: str) -> Lineage:
        marker_bytes = sum(file_sizes(self.spark, f"{self.path(table)}/_*").values())
        return Lineage.of(
            stored_bytes=folder_bytes(self.spark, self.path(table)) - marker_bytes
        )

    def stream(self, table: str, batch_bytes: int) -> DataFrame:
        """Stream a table's files as they arrive, about `batch_bytes` per micro-batch."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
        # A plain path must be a directory, whereas a glob pattern also matches a single file.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    @cached_property
    def plans(self) -> DataFrame:
        """One row per tariff plan."""
        return self.read("dim_plan")

    @cached_property
    def dates(self) -> DataFrame:
        """One row per day of the billing period."""
        return self.read("dim_date")

    @cached_property
    def customers(self) -> DataFrame:
        """One row per registration; a `customer_id` may have multiple `customer_key` values."""
        return self.read("dim_customer")

    @cached_property
    def usage(self) -> DataFrame:
        """Rated events; rows that share a `usage_id` are duplicates."""
        return self.read("fact_usage")

    @cached_property
    def billing(self) -> DataFrame:
        """One row per issued bill line."""
        return self.read("fact_billing")

    @cached_property
    def ledger(self) -> DataFrame:
        """One row per logged billing anomaly."""
        return self.read("anomaly_ledger")
