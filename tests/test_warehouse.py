"""Tests for warehouse table write semantics, atomicity and crash recovery."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from ledgerflow.jobs.maintenance import MaintenanceResult, maintain_table
from ledgerflow.schemas import CURRENCIES, ETL_LOGS, Field, Table
from ledgerflow.sources.locations import Location
from ledgerflow.sources.scratch import scratch_folder
from ledgerflow.sources.warehouse import ConstraintError, Warehouse
from tests.helpers import read_audit_trail, to_multiset, list_data_files, make_df

PARTITIONED_TABLE = Table(
    "daily", (Field("day", "date"), Field("value", "bigint")), partition_by="day"
)
UNPARTITIONED_TABLE = replace(PARTITIONED_TABLE, name="flat", partition_by=None)
KEYED_TABLE = replace(PARTITIONED_TABLE, name="keyed", key=("day", "value"))
MON, TUE, WED, THU = (date(2018, 1, day) for day in range(1, 5))
INITIAL_ROWS = [(MON, 1), (TUE, 2), (WED, 3)]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_at_rename(monkeypatch, crash_index):
    rename_counter = count()
    original_move_to = Location.move_to

    def move_or_crash(self, target):
        if next(rename_counter) == crash_index:
            raise SimulatedCrash
        original_move_to(self, target)

    monkeypatch.setattr(Location, "move_to", move_or_crash)


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.table(PARTITIONED_TABLE).exists()
    assert warehouse.read(PARTITIONED_TABLE).dtypes == [
        ("day", "date"),
        ("value", "bigint"),
    ]
    assert warehouse.read(PARTITIONED_TABLE).isEmpty()


def test_partition_overwrite_clears_empty_targets_and_preserves_other_partitions(
    spark, warehouse
):
    table = warehouse.table(PARTITIONED_TABLE)
    table.replace(make_df(spark, PARTITIONED_TABLE, INITIAL_ROWS))
    monday_files = {
        path
        for path in list_data_files(warehouse, PARTITIONED_TABLE)
        if str(MON) in path
    }
    assert (
        table.replace(make_df(spark, PARTITIONED_TABLE, [(TUE, 20)]), [TUE, WED, THU])
        == 1
    )
    assert to_multiset(table.read()) == Counter([(MON, 1), (TUE, 20)])
    assert to_multiset(table.read([TUE, THU])) == Counter([(TUE, 20)])
    assert table.days() == {MON, TUE, WED, THU}
    assert monday_files <= list_data_files(warehouse, PARTITIONED_TABLE)


def test_write_conforms_rows_to_table_schema(spark, warehouse):
    warehouse.table(UNPARTITIONED_TABLE).replace(
        spark.sql("SELECT 'x' AS extra, 7 AS value, '2018-01-01' AS day")
    )
    assert to_multiset(spark.read.parquet(f"{warehouse.root}/flat")) == Counter(
        [(MON, 7)]
    )


@pytest.mark.parametrize("partitions", [None, [MON, TUE]])
def test_failed_write_preserves_existing_rows(spark, warehouse, partitions):
    table = warehouse.table(PARTITIONED_TABLE)
    table.replace(make_df(spark, PARTITIONED_TABLE, INITIAL_ROWS))
    failing_df = table.read().withColumn(
        "value", expr("IF(value = 2, raise_error('bad row'), 0)")
    )
    with pytest.raises(PySparkException, match="bad row"):
        table.replace(failing_df, partitions)
    assert to_multiset(warehouse.read(PARTITIONED_TABLE)) == Counter(INITIAL_ROWS)


@pytest.mark.parametrize(
    ("partitions", "renames", "expected"),
    [
        (None, 3, [(TUE, 20), (THU, 40)]),
        ([TUE, WED], 7, [(MON, 1), (TUE, 20), (THU, 40)]),
    ],
)
def test_overwrite_is_atomic_on_crash_during_publish(
    spark, tmp_path, monkeypatch, partitions, renames, expected
):
    for crash_index in range(renames):
        root = str(tmp_path / str(crash_index))
        table = Warehouse(spark, root).table(PARTITIONED_TABLE)
        table.replace(make_df(spark, PARTITIONED_TABLE, INITIAL_ROWS))
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_at_rename(patch, crash_index)
            table.replace(
                make_df(spark, PARTITIONED_TABLE, [(TUE, 20), (THU, 40)]), partitions
            )
        assert to_multiset(Warehouse(spark, root).read(PARTITIONED_TABLE)) == Counter(
            expected if crash_index else INITIAL_ROWS
        )


def test_overwritten_rows_are_retained_in_retired_folder(spark, warehouse):
    warehouse.table(UNPARTITIONED_TABLE).replace(
        make_df(spark, UNPARTITIONED_TABLE, INITIAL_ROWS)
    )
    warehouse.table(UNPARTITIONED_TABLE).clear()
    assert warehouse.read(UNPARTITIONED_TABLE).isEmpty()
    (retired_dir,) = Path(str(warehouse.root), "_retired/flat").iterdir()
    assert to_multiset(spark.read.parquet(str(retired_dir))) == Counter(INITIAL_ROWS)


def test_appends_accumulate_rows_and_record_receipts(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_TABLE)
    table.append(make_df(spark, UNPARTITIONED_TABLE, INITIAL_ROWS), "first")
    table.append(make_df(spark, UNPARTITIONED_TABLE, INITIAL_ROWS), "second")
    assert to_multiset(table.read()) == Counter(INITIAL_ROWS * 2)
    assert table.has_receipt("second") and not table.has_receipt("third")


@pytest.mark.parametrize(
    ("table", "rows", "rule"),
    [
        (CURRENCIES, [(2, MON, None, "840", "USD")] * 2, "repeated_key in 2"),
        (CURRENCIES, [(None, MON, None, "840", "USD")], "null_value in 1"),
        (CURRENCIES, [(2, MON, None, "8400000", "USD")], "too_long in 1"),
        (
            ETL_LOGS,
            [(2, "load", "2018-01-01", None, "BOGUS", None, None)],
            "not_allowed in 1",
        ),
    ],
)
def test_constraint_violation_rejects_entire_write(spark, warehouse, table, rows, rule):
    stored_table = warehouse.table(table)
    stored_table.clear()
    files_before = list_data_files(warehouse, table)
    for write in (stored_table.append, stored_table.replace):
        with pytest.raises(ConstraintError, match=rule):
            write(make_df(spark, table, rows))
    assert list_data_files(warehouse, table) == files_before


def test_append_rejects_existing_keys(spark, warehouse):
    table = warehouse.table(KEYED_TABLE)
    table.append(make_df(spark, KEYED_TABLE, INITIAL_ROWS))
    with pytest.raises(ConstraintError, match="repeated_key in 1"):
        table.append(make_df(spark, KEYED_TABLE, [(MON, 1), (MON, 2)]))
    table.append(make_df(spark, KEYED_TABLE, [(MON, 2)]))
    assert to_multiset(table.read()) == Counter([*INITIAL_ROWS, (MON, 2)])


def test_partitioned_append_is_atomic_on_crash(spark, warehouse, monkeypatch):
    warehouse.table(PARTITIONED_TABLE).append(
        make_df(spark, PARTITIONED_TABLE, INITIAL_ROWS)
    )
    for crash_index in range(5):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_at_rename(patch, crash_index)
            warehouse.table(PARTITIONED_TABLE).append(
                make_df(spark, PARTITIONED_TABLE, INITIAL_ROWS)
            )
        assert to_multiset(warehouse.read(PARTITIONED_TABLE)) == Counter(
            INITIAL_ROWS * (crash_index + 1)
        )


@pytest.mark.parametrize("definition", [PARTITIONED_TABLE, UNPARTITIONED_TABLE])
def test_change_sets_preserve_base_files_until_compaction(
    spark, warehouse, monkeypatch, definition
):
    monkeypatch.setattr("ledgerflow.sources.warehouse.MAX_CHANGE_SETS", 3)
    table = warehouse.table(replace(definition, changed_by=("day",)))
    table.replace(make_df(spark, definition, INITIAL_ROWS))
    base_files = list_data_files(warehouse, definition)

    def publish_changes(days, rows, receipt=None):
        keys_df = make_df(spark, definition, [(day, None) for day in days]).select(
            "day"
        )
        table.stage_changes(keys_df, make_df(spark, definition, rows)).publish(receipt)

    publish_changes([MON, TUE], [(MON, 10), (MON, 11)])
    publish_changes([MON, THU], [(MON, 12), (THU, 4)], "second")
    assert base_files <= list_data_files(warehouse, definition)
    assert to_multiset(table.read()) == Counter([(MON, 12), (WED, 3), (THU, 4)])
    publish_changes([THU], [])
    base_df = spark.read.parquet(f"{warehouse.root}/{definition.name}")
    assert to_multiset(base_df.select("day", "value")) == Counter([(MON, 12), (WED, 3)])
    assert table.has_receipt("second")
    publish_changes([MON], [(MON, 13)])
    table.append(make_df(spark, definition, [(MON, 14)]))
    assert to_multiset(table.read()) == Counter([(MON, 13), (MON, 14), (WED, 3)])


def test_change_set_with_duplicate_keys_is_rejected(spark, warehouse):
    table = warehouse.table(replace(UNPARTITIONED_TABLE, key=("day",)))
    table.replace(make_df(spark, UNPARTITIONED_TABLE, INITIAL_ROWS))
    keys_df = make_df(spark, UNPARTITIONED_TABLE, [(MON, None)]).select("day")
    with pytest.raises(ConstraintError, match="repeated_key in 2"):
        table.stage_changes(
            keys_df, make_df(spark, UNPARTITIONED_TABLE, [(MON, 10), (MON, 11)])
        )
    assert to_multiset(table.read()) == Counter(INITIAL_ROWS)
    table.stage_changes(
        keys_df, make_df(spark, UNPARTITIONED_TABLE, [(MON, 10)])
    ).publish()
    assert to_multiset(table.read()) == Counter([(MON, 10), *INITIAL_ROWS[1:]])


def test_read_keys_merges_change_sets_in_single_scan(
    spark, warehouse, as_if_large, capsys
):
    def make_keys_df(*days):
        return make_df(
            spark, UNPARTITIONED_TABLE, [(day, None) for day in days]
        ).select("day")

    table = warehouse.table(replace(UNPARTITIONED_TABLE, key=("day",)))
    lookup_keys_df = make_keys_df(MON, TUE, WED, None)
    table.replace(make_df(spark, UNPARTITIONED_TABLE, INITIAL_ROWS))
    assert to_multiset(table.read_keys(make_keys_df(MON, THU))) == Counter(
        INITIAL_ROWS[:1]
    )
    table.stage_changes(
        None, make_df(spark, UNPARTITIONED_TABLE, [(MON, 10), (THU, 4)])
    ).publish()
    staged_write = table.stage_changes(
        make_keys_df(MON, TUE), make_df(spark, UNPARTITIONED_TABLE, [(MON, 11)])
    )
    assert to_multiset(staged_write.changed_rows()) == Counter([(MON, 11)])
    staged_write.publish()
    assert to_multiset(table.read()) == Counter([(MON, 11), (WED, 3), (THU, 4)])
    assert to_multiset(table.read_keys(lookup_keys_df)) == Counter(
        [(MON, 11), (WED, 3)]
    )
    table.read_keys(lookup_keys_df).explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_maintenance_compacts_partitions_and_deletes_expired_files(spark, warehouse):
    retired_dir = Path(str(warehouse.root), "_retired")
    for rows in (INITIAL_ROWS, INITIAL_ROWS[:1], INITIAL_ROWS[:2]):
        warehouse.table(PARTITIONED_TABLE).append(
            make_df(spark, PARTITIONED_TABLE, rows)
        )
    rows_before = to_multiset(warehouse.read(PARTITIONED_TABLE))
    wednesday_files = {
        path
        for path in list_data_files(warehouse, PARTITIONED_TABLE)
        if str(WED) in path
    }

    assert maintain_table(
        warehouse, PARTITIONED_TABLE, timedelta(hours=1)
    ) == MaintenanceResult(5, [])
    files = list_data_files(warehouse, PARTITIONED_TABLE)
    assert len(files) == 3 and wednesday_files <= files
    assert len(list(retired_dir.rglob("*.parquet"))) == 5
    assert maintain_table(
        warehouse, PARTITIONED_TABLE, timedelta(0)
    ) == MaintenanceResult(0, [])
    assert not list(retired_dir.glob("daily/*"))
    assert (
        list_data_files(warehouse, PARTITIONED_TABLE) == files
        and to_multiset(warehouse.read(PARTITIONED_TABLE)) == rows_before
    )


def test_expired_files_from_other_runs_are_reported_but_not_deleted(spark, warehouse):
    make_df(spark, UNPARTITIONED_TABLE, INITIAL_ROWS).write.parquet(
        f"{warehouse.root}/flat"
    )
    warehouse.table(UNPARTITIONED_TABLE).clear()
    (expired_path,) = maintain_table(
        warehouse, UNPARTITIONED_TABLE, timedelta(0)
    ).left_to_delete
    assert to_multiset(spark.read.parquet(expired_path)) == Counter(INITIAL_ROWS)


def test_create_table_fails_if_table_exists(spark, warehouse):
    assert warehouse.create_table("numbers", spark.range(3)).read().count() == 3
    with pytest.raises(FileExistsError):
        warehouse.create_table("numbers", spark.range(5))


def test_audit_log_records_success_and_failure(warehouse):
    with warehouse.audit.run("job") as run:
        run.rows = 5_000_000_000
    with pytest.raises(KeyError), warehouse.audit.run("job"):
        raise KeyError("счёт")
    assert read_audit_trail(warehouse, "job") == [
        ("STARTED", None, None),
        ("SUCCESS", 5_000_000_000, None),
        ("STARTED", None, None),
        ("FAILED", None, "KeyError: 'счёт'"),
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(unconfigured_spark, "table")
