"""An append-only, typed table that ingests each file in a landing folder exactly once.

    <path>/_files/1    <path>/load=1/    <path>/_files/2    <path>/load=2/    ...

Each load writes its file manifest first, then the data. The manifest takes effect only once the
data is fully written. A failed or interrupted load is retried under the same load ID.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.sources.conform import conform_schema
from tollgauge.sources.landing import list_landed_files, read_grouped_by_schema
from tollgauge.sources.schemas import Schema, to_ddl
from tollgauge.sources.storage import (
    SUCCESS_MARKER,
    file_sizes,
    is_complete,
    is_folder,
    mark_complete,
    write_table,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table at `path` with the declared `schema`. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: Schema

    @property
    def is_started(self) -> bool:
        """Whether any load has started, in which case the folder may contain a partial load."""
        return is_folder(self.spark, f"{self.path}/_files")

    def read(self) -> DataFrame:
        """Read the rows of all completed loads."""
        folders = [f"{self.path}/load={load_id}" for load_id in self._loads()]
        if not folders:
            return conform_schema(self.spark.range(0), self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*folders)

    def pending(self, landing_path: str) -> DataFrame:
        """Return the `list_landed_files` entries under `landing_path` that are not yet loaded.

        Files are identified by path. Files modified after loading are skipped with a warning.
        """
        load_ids = self._loads()
        files = list_landed_files(self.spark, landing_path)
        if not load_ids and is_complete(self.spark, self.path):
            raise ValueError(
                f"{self.path} was loaded as a whole, so its files are not on record"
            )
        if load_ids:
            manifests = self.spark.read.parquet(
                *[f"{self.path}/_files/{load_id}" for load_id in load_ids]
            )
            loaded = manifests.select(
                "file", F.struct("bytes", "modified").alias("as_loaded")
            )
            joined = files.join(loaded, "file", "left")
            if modified_count := joined.where("as_loaded <> (bytes, modified)").count():
                _log.warning(
                    "%d files in %s changed after they were loaded",
                    modified_count,
                    landing_path,
                )
            files = joined.where("as_loaded IS NULL").drop("as_loaded")
        return files

    def load(self, landing_path: str, files: DataFrame) -> int:
        """Ingest the given `pending` files and return the file count."""
        load_ids = self._loads()
        load_id = len(load_ids) + 1
        files = write_table(files, f"{self.path}/_files/{load_id}")
        if file_count := files.count():
            dfs = read_grouped_by_schema(self.spark, landing_path, files)
            conformed = reduce(
                DataFrame.union, [conform_schema(df, self.schema) for df in dfs]
            )
            write_table(conformed, f"{self.path}/load={load_id}")
        if file_count or load_ids:
            mark_complete(self.spark, self.path)
        return file_count

    def _loads(self) -> range:
        return range(
            1, len(file_sizes(self.spark, f"{self.path}/load=*/{SUCCESS_MARKER}")) + 1
        )
