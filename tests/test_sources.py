"""Tests for schema conformance of landed files, warehouse storage and keyed tables."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, make_df, collect_dicts, write_inputs
from tollgauge.sources import storage
from tollgauge.sources.conform import try_conform_schema, conform_schema
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.keyed_table import KeyedTable
from tollgauge.sources.warehouse import MARTS, Warehouse

ENTRY_SCHEMA = {"key": "string", "sequence": "bigint", "value": "string"}


def test_columns_match_by_name_ignoring_case(spark):
    raw_df = spark.createDataFrame(
        pa.table({"AMOUNT": [1.005], "Extra": [1], "Id": [7.0]})
    )
    schema = {"id": "bigint", "amount": "decimal(12,2)", "note": "string"}
    conformed_df = conform_schema(raw_df, schema)
    assert collect_dicts(conformed_df) == [
        {"id": 7, "amount": Decimal("1.01"), "note": None}
    ]


@pytest.mark.parametrize(
    "value",
    [
        date(2021, 9, 1),
        datetime(2021, 9, 1, 23, 59),
        datetime(2021, 9, 1, 0, 30, tzinfo=UTC),
        1_630_454_400_000,
        1_630_454_400_000.0,
        "2021-09-01",
    ],
)
def test_date_column_accepts_any_time_representation(
    spark, as_if_huge, tmp_path, value
):
    pq.write_table(pa.table({"day": [value, None]}), tmp_path / "landed.parquet")
    raw_df = spark.read.parquet(str(tmp_path))
    assert collect_dicts(try_conform_schema(raw_df, {"day": "date"})) == [
        {"day": date(2021, 9, 1), "cast_error": None},
        {"day": None, "cast_error": None},
    ]


@pytest.mark.parametrize(
    ("value", "data_type"),
    [
        ("abc", "bigint"),
        (1.5, "bigint"),
        (1e12, "decimal(12,2)"),
        (float("nan"), "decimal(12,2)"),
    ],
)
def test_invalid_cast_raises_or_sets_cast_error(spark, value, data_type):
    raw_df = spark.createDataFrame(pa.table({"number": [value]}))
    lenient_df = try_conform_schema(raw_df, {"number": data_type})
    assert collect_dicts(lenient_df) == [{"number": None, "cast_error": "number"}]
    with pytest.raises(PySparkException, match="number cannot be stored"):
        conform_schema(raw_df, {"number": data_type}).collect()


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert Warehouse(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Warehouse(spark).root != Warehouse(spark).root


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_reading_partially_written_table_raises(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).write(MARTS, "numbers", spark.range(3))
    reopened = Warehouse(spark, str(tmp_path))
    assert reopened.read(MARTS, "numbers").count() == 3
    Path(reopened.path(MARTS, "numbers"), storage.SUCCESS_MARKER).unlink()
    with pytest.raises(FileNotFoundError, match="incomplete"):
        reopened.read(MARTS, "numbers")


def test_interrupted_load_is_not_treated_as_empty_input(spark, tmp_path):
    (tmp_path / "fact_usage.parquet" / "_temporary").mkdir(parents=True)
    inputs = Inputs(spark, write_inputs(tmp_path, {"fact_billing": []}))
    assert collect_dicts(inputs.billing) == []
    with pytest.raises(FileNotFoundError, match="cut short"):
        inputs.read("fact_usage")


def test_published_views_reflect_overwritten_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(MARTS, "numbers", spark.range(3))
    assert warehouse.publish_views(MARTS) == ["marts_numbers"]
    warehouse.write(MARTS, "numbers", spark.range(5))
    assert collect_dicts(spark.sql("SELECT max(id) AS top FROM marts_numbers")) == [
        {"top": 4}
    ]


class KeyValueTestTable:
    def __init__(self, spark, table_dir, **options):
        self.spark = spark
        self.table = KeyedTable(
            spark, str(table_dir), self.rows().schema, ["key"], **options
        )

    def rows(self, *entries):
        return make_df(
            self.spark,
            ENTRY_SCHEMA,
            [dict(zip(ENTRY_SCHEMA, entry)) for entry in entries],
        )

    def upsert(self, version, *entries):
        self.table.upsert(self.rows(*entries), version)

    def values(self, before=None):
        rows = collect_dicts(self.table.read(before))
        assert len({row["key"] for row in rows}) == len(rows)
        return {row["key"]: row["value"] for row in rows}


def test_upsert_replaces_rows_by_key_and_is_idempotent(spark, tmp_path):
    store = KeyValueTestTable(spark, tmp_path)
    assert store.values() == {}
    store.upsert(0, ("a", 9, "first"), (None, 9, "first"), ("b", 9, "first"))
    store.upsert(1, ("a", 1, None), (None, 1, "second"))
    for _ in range(2):
        store.upsert(2, ("c", 1, "third"), (None, 1, "third"))
    assert store.values() == {"a": None, "b": "first", "c": "third", None: "third"}
    assert store.values(before=2) == {"a": None, "b": "first", None: "second"}


def test_upsert_rejects_stale_version(spark, tmp_path):
    store = KeyValueTestTable(spark, tmp_path)
    store.upsert(5, ("a", 0, "kept"))
    with pytest.raises(ValueError, match="past version 0"):
        store.upsert(0, ("a", 0, "stale"))


def test_late_arriving_row_does_not_overwrite_newer_row(spark, tmp_path):
    store = KeyValueTestTable(spark, tmp_path, newest_by=["sequence"])
    store.upsert(0, ("a", 5, "new"), ("b", None, "old"))
    store.upsert(1, ("a", 4, "old"), ("b", 1, "new"))
    assert store.values() == {"a": "new", "b": "new"}
    reopened = KeyedTable.open(spark, str(tmp_path))
    assert_same_rows(collect_dicts(reopened.read()), collect_dicts(store.table.read()))


def test_uncommitted_upsert_is_not_visible(spark, tmp_path):
    store = KeyValueTestTable(spark, tmp_path)
    store.upsert(0, ("a", 0, "kept"))
    store.upsert(1, ("a", 0, "lost"))
    (tmp_path / "changes-1" / storage.SUCCESS_MARKER).unlink()
    assert (store.table.latest_version(), store.values()) == (0, {"a": "kept"})


def test_compaction_preserves_rows_when_version_is_replayed(spark, tmp_path):
    store = KeyValueTestTable(spark, tmp_path, min_changes_to_compact=2)
    for version in (0, 1, 2, 2, 3):
        store.upsert(version, ("shared", 0, str(version)), (str(version), 0, "own"))
    assert (tmp_path / "snapshot-2" / storage.SUCCESS_MARKER).exists()
    assert store.values() == {"shared": "3", **dict.fromkeys("0123", "own")}
    active_dirs = {Path(file).parent.name for file in store.table.read().inputFiles()}
    assert active_dirs == {"snapshot-2", "changes-3"}


def test_small_upserts_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    store = KeyValueTestTable(spark, tmp_path, min_changes_to_compact=3)
    expected = {str(i): "old" for i in range(20_000)}
    store.upsert(0, *[(key, 0, value) for key, value in expected.items()])
    for version in (1, 2, 3, 3, 4, 5, 6):
        store.upsert(version, (str(version % 4), 0, str(version)))
        expected[str(version % 4)] = str(version)
    active_dirs = {Path(file).parent.name for file in store.table.read().inputFiles()}
    assert active_dirs == {"snapshot-0", "merged-5", "changes-6"}
    assert store.values() == expected


def test_active_dir_count_stays_bounded_over_fifty_upserts(spark, tmp_path):
    store = KeyValueTestTable(spark, tmp_path)
    expected = {}
    for version in range(51):
        keys = [str(version % 7)] if version else list(map(str, range(20_000)))
        store.upsert(version, *[(key, 0, str(version)) for key in keys])
        expected |= dict.fromkeys(keys, str(version))
        active_dirs = {
            Path(file).parent.name for file in store.table.read().inputFiles()
        }
        assert len(active_dirs) <= store.table.min_changes_to_compact
    assert store.values() == expected


def test_key_lookup_prunes_partitions(spark, tmp_path):
    store = KeyValueTestTable(spark, tmp_path, part="length(key)")
    store.upsert(0, ("a", 0, "old"), ("bb", 0, "old"), ("cc", 0, "old"))
    store.upsert(1, ("bb", 0, "new"), ("ddd", 0, "new"))
    matched_df = KeyedTable.open(spark, str(tmp_path)).rows_for(
        store.rows(("bb",), ("eeee",))
    )
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "table_part=2"
    }
    assert [row["value"] for row in collect_dicts(matched_df)] == ["new"]


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_schema_drift_across_files_preserves_values(spark, tmp_path, names):
    table_dir = tmp_path / "fact_usage.parquet"
    table_dir.mkdir()
    files = [
        {"usage_id": [1], "plan_id": ["P"]},
        {"Expected_Charge": [2.5], "USAGE_ID": [2]},
    ]
    for name, columns in zip(names, files):
        pq.write_table(pa.table(columns), table_dir / f"{name}.parquet")
    rows = collect_dicts(Inputs(spark, str(tmp_path)).conformed("fact_usage"))
    actual = {row["usage_id"]: (row["plan_id"], row["expected_charge"]) for row in rows}
    assert actual == {1: ("P", None), 2: (None, 2.5)}
