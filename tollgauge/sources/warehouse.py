"""The output directory, laid out as `<layer>/<table>.parquet`."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tollgauge.sources.feed_log import CHANGE_KEYS, FeedLog
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.lineage import Lineage
from tollgauge.sources.storage import (
    SUCCESS_MARKER,
    file_sizes,
    is_complete,
    publish_view,
    new_scratch_path,
    run_concurrently,
    write_table,
)

PREPARED = "prepared"
REPAIRED = "repaired"
RAW = "raw"
MARTS = "marts"
SUSPENSE = "suspense"
FEEDS = "feeds"
QA = "qa"
REPORTS = "reports"
EXPORTS = "exports"
MERGED = "merged"
MODELS = "models"
VIEWS = "views"
STREAMS = "streams"
CONTROL_TESTS = "control_tests"
RESULTS = "results"
RUNS = "runs"

# Tables with this column are partitioned by it, enabling partition pruning by month.
MONTH_FOLDER = "fact_month"


class Warehouse:
    """Reads and writes job output tables.

    If `root` is omitted, tables are written to a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self._written: dict[str, DataFrame] = {}

    @property
    def raw(self) -> Inputs:
        """The raw layer, which has the same layout and types as an input directory."""
        return Inputs(self.spark, self.folder(RAW))

    def folder(self, *parts: str) -> str:
        """Return the path of a directory under the warehouse root."""
        return "/".join([self.root, *parts])

    def path(self, layer: str, table: str) -> str:
        """Return a table's storage path."""
        return self.folder(layer, f"{table}.parquet")

    def has(self, layer: str, table: str) -> bool:
        """Return whether the table exists and is fully written."""
        return is_complete(self.spark, self.path(layer, table))

    def lineage(self, layer: str, table: str) -> Lineage | None:
        """Return a table's lineage, or None if the table is incomplete or has none recorded."""
        return Lineage.read(self.spark, self.path(layer, table))

    def common_lineage(self, layer: str, tables: Sequence[str]) -> Lineage:
        """Return the lineage shared by the tables, raising if it is missing or inconsistent."""
        lineage, *others = (self.lineage(layer, table) for table in tables)
        if not lineage or any(other != lineage for other in others):
            raise ValueError(
                f"{self.folder(layer)} stems from different inputs; rebuild it"
            )
        return lineage

    def feeds(self, base_lineage: Lineage) -> FeedLog:
        """Open the log of feeds applied to the tables built with `base_lineage`.

        Feeds are scoped to the input version: rebuilding from the same files keeps them, while
        rebuilding from new files starts an empty log.
        """
        return FeedLog.open(self.spark, self.folder(FEEDS), base_lineage)

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table with all feed changes applied."""
        df = self.read_as_built(layer, table)
        feed_log = self._feeds_of(layer, table)
        return feed_log.apply(table, df) if feed_log else df

    def read_as_built(self, layer: str, table: str) -> DataFrame:
        """Read a base table without feed changes, raising if it is missing or incomplete."""
        path = self.path(layer, table)
        if path in self._written:
            return self._written[path]
        if not self.has(layer, table):
            raise FileNotFoundError(
                f"{path} is missing or incomplete; rebuild the {layer} layer"
            )
        return self.spark.read.parquet(path)

    def read_together(
        self, layer: str, tables: Sequence[str]
    ) -> tuple[Lineage, list[DataFrame]]:
        """Like `read`, but return a consistent snapshot of several tables with its lineage."""
        base_tables = {table: self.read_as_built(layer, table) for table in tables}
        feed_log = self.feeds(self.common_lineage(layer, tables))
        return feed_log.lineage, [
            feed_log.apply(table, df) for table, df in base_tables.items()
        ]

    def publish_views(self, layer: str) -> list[str]:
        """Register a `<layer>_<table>` temp view per complete table and return the view names.

        The views include the feeds applied so far. Republish them to pick up later feeds.
        """
        markers = file_sizes(self.spark, f"{self.path(layer, '*')}/{SUCCESS_MARKER}")
        tables = sorted(PurePosixPath(marker).parent.stem for marker in markers)
        for table in tables:
            if self._feeds_of(layer, table):
                self.read(layer, table).createOrReplaceTempView(f"{layer}_{table}")
            else:
                publish_view(self.spark, f"{layer}_{table}", self.path(layer, table))
        return [f"{layer}_{table}" for table in tables]

    def write(
        self, layer: str, table: str, df: DataFrame, lineage: Lineage | None = None
    ) -> DataFrame:
        """Overwrite a table, record its lineage if given, and read it back."""
        path = self.path(layer, table)
        partition_by = [column for column in df.columns if column == MONTH_FOLDER]
        self._written[path] = write_table(df, path, partition_by)
        if partition_by and not file_sizes(self.spark, f"{path}/{MONTH_FOLDER}=*"):
            # An empty partitioned write has no data files, but readers need one for the schema.
            self._written[path] = write_table(df.limit(0), path)
        if lineage:
            lineage.write(self.spark, path)
        return self._written[path]

    def write_all(
        self,
        layer: str,
        tables: Mapping[str, DataFrame],
        lineage: Lineage | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently."""
        writes = (
            partial(self.write, layer, name, df, lineage) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def provide(
        self, layer: str, table: str, lineage: Lineage, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the stored table if its lineage matches; otherwise rebuild it with `build`."""
        if self.lineage(layer, table) == lineage:
            return self.read_as_built(layer, table)
        return self.write(layer, table, build(), lineage)

    def _feeds_of(self, layer: str, table: str) -> FeedLog | None:
        base_lineage = self.lineage(layer, table) if table in CHANGE_KEYS else None
        feed_log = base_lineage and self.feeds(base_lineage)
        return feed_log if feed_log and feed_log.count else None
