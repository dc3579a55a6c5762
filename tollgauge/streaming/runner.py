"""Shared streaming job utilities: storage paths, triggers and exactly-once aggregation.

Spark may replay the last micro-batch after a restart. Every write here is keyed by batch ID
and reads only what earlier batches wrote, so replays are idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgauge.operators.rowsets import deduplicate
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.keyed_table import KeyedTable
from tollgauge.sources.schemas import Schema, to_ddl
from tollgauge.sources.storage import cached, write_table
from tollgauge.sources.warehouse import STREAMS, Warehouse

# Spark conf keys: maximum input bytes per micro-batch, and a trigger interval that keeps a job running.
BATCH_BYTES_SETTING = "spark.tollgauge.stream.batchBytes"
INTERVAL_SETTING = "spark.tollgauge.stream.interval"

_BATCH_BYTES = 256 * 2**30
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB state store defaults without overriding session settings.

    State never expires, so it is kept off-heap.
    """
    unset_keys = [
        conf_key
        for conf_key in _ROCKSDB_SETTINGS
        if spark.conf.get(conf_key, None) is None
    ]
    for conf_key in unset_keys:
        spark.conf.set(conf_key, _ROCKSDB_SETTINGS[conf_key])
    try:
        yield
    finally:
        for conf_key in unset_keys:
            spark.conf.unset(conf_key)


class StreamJob:
    """A streaming job with its input tables and its `streams/<name>` warehouse directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, name: str
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = Warehouse(spark, out_dir)
        self.folder = self.warehouse.folder(STREAMS, name)

    def source(self, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
        return self.inputs.stream(table, int(batch_bytes))

    def table(
        self,
        schema: Schema,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        part: str | None = None,
    ) -> KeyedTable:
        """Return the target table that the job upserts into."""
        spark_schema = StructType.fromDDL(to_ddl(schema))
        return KeyedTable(
            self.spark, f"{self.folder}/table", spark_schema, keys, newest_by, part
        )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the query, passing each micro-batch's new or updated rows to `process_batch`."""
        interval = self.spark.conf.get(INTERVAL_SETTING, None)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        with _use_rocksdb_state_store(self.spark):
            query = writer.start(
                outputMode="update", checkpointLocation=f"{self.folder}/progress"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def first_sightings(
        self, batch_df: DataFrame, batch_id: int, keys: Sequence[str]
    ) -> DataFrame:
        """Deduplicate the batch on `keys` and drop rows whose keys appeared in earlier batches.

        The set of seen keys grows with the fact data, so it is stored in Parquet rather than the
        state store. Only files that overlap the batch's min/max range of the first key are scanned.
        """
        seen_keys_path = f"{self.folder}/seen"
        batch_keys_df = write_table(
            batch_df.select(*keys).distinct(), f"{seen_keys_path}/batch={batch_id}"
        )
        deduped_df = deduplicate(batch_df, keys)
        if batch_id == 0:
            return deduped_df
        min_key, max_key = batch_keys_df.agg(F.min(keys[0]), F.max(keys[0])).first()
        seen_keys_df = self.spark.read.schema(batch_keys_df.schema).parquet(
            seen_keys_path
        )
        prior_keys_df = seen_keys_df.where(
            (F.col("batch") < batch_id) & F.col(keys[0]).between(min_key, max_key)
        )
        # Avoid an anti join: Spark may push it below the deduplication and shuffle every duplicate.
        joined_df = deduped_df.join(prior_keys_df, list(keys), "left")
        return joined_df.where(F.col("batch").isNull()).select(batch_df.columns)


@contextmanager
def running_totals(
    table: KeyedTable, increments: DataFrame, batch_id: int
) -> Iterator[DataFrame]:
    """Yield updated totals for the keys in a batch by adding `increments` to the stored totals."""
    keys = list(table.keys)
    sum_exprs = [
        F.sum(col_name).cast(table.schema[col_name].dataType).alias(col_name)
        for col_name in increments.columns
        if col_name not in keys
    ]
    batch_totals_df = increments.groupBy(keys).agg(*sum_exprs)
    if batch_id == 0:
        yield batch_totals_df
        return
    with cached(batch_totals_df):
        stored_totals_df = table.rows_for(batch_totals_df, before=batch_id).select(
            batch_totals_df.columns
        )
        yield batch_totals_df.unionByName(stored_totals_df).groupBy(keys).agg(
            *sum_exprs
        )
