"""Tests that streaming jobs converge to the batch result regardless of arrival order or restarts."""

from collections import Counter
from datetime import date
from functools import partial
from itertools import chain
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from ledgerflow.jobs.detail_load import load_detail_layer
from ledgerflow.plans.extracts import BALANCE_FEED
from ledgerflow.queries import streams_sql
from ledgerflow.queries.context import JANUARY, QUARTER, read_table
from ledgerflow.queries.loans import read_stored_mart
from ledgerflow.queries.marts_sql import MART_BACKFILL
from ledgerflow.schemas import (
    ACCOUNTS,
    BALANCES,
    ETL_LOGS,
    HOLIDAYS,
    POSTINGS,
    RATES,
    BALANCES_WITH_LINEAGE,
    TURNOVER_MART,
)
from ledgerflow.sources.layers import SourceFolder
from ledgerflow.sources.scratch import scratch_folder
from ledgerflow.sources.warehouse import StagedWrite, StoredTable
from ledgerflow.streaming import balance_files, postings
from ledgerflow.streaming.batches import for_each_batch, replay, read_parquet_stream
from ledgerflow.streaming.loan_holidays import keep_loan_mart_current
from ledgerflow.streaming.run_alerts import ALERTS, RunAlertMonitor
from tests import example_bank
from tests.helpers import (
    make_arrow_table,
    assert_tables_equal,
    to_multiset,
    run_sql,
    write_files,
    write_source_folder,
)


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def stop_after_first_write(monkeypatch):
    """Run a streaming job and simulate a crash after its first publish, before the batch commits."""
    original_publish = StagedWrite.publish

    def publish_then_crash(staged_write, receipt=None):
        original_publish(staged_write, receipt)
        raise InterruptedError("stopped by the test")

    def run_until_crash(writer):
        with monkeypatch.context() as patch:
            patch.setattr(StagedWrite, "publish", publish_then_crash)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_available_now(writer)

    return run_until_crash


@pytest.fixture
def feed(spark, awkward_folder, tmp_path, stop_after_first_write):
    """Stream a table in two randomly ordered batches, with a crash and restart during the second."""

    def stream_table(table, job):
        arrow_table = pq.read_table(f"{awkward_folder}/{table.name}.parquet")
        shuffled_indices = Random(0).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_index in (0, 1):
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_index::2]),
                input_dir / f"{batch_index}.parquet",
            )
            if batch_index:
                stop_after_first_write(
                    job(read_parquet_stream(spark, str(input_dir), table))
                )
            run_available_now(job(read_parquet_stream(spark, str(input_dir), table)))

    return stream_table


@pytest.fixture
def assert_equals_sql(awkward_folder):
    return lambda df, sql: assert_tables_equal(
        df.toArrow(), run_sql(awkward_folder, sql)
    )


def test_replay_emits_ordered_batches_and_cleans_up_scratch_folders(
    spark, warehouse, awkward_folder
):
    log_df = read_table(spark, awkward_folder, ETL_LOGS)
    batches = []
    scratch_folders = []

    def record_batch(batch_df, _):
        batches.append(sorted(row.log_id for row in batch_df.collect()))
        scratch_folders.append(scratch_folder(spark, "test"))

    replay(
        log_df,
        ETL_LOGS,
        log_df.log_id,
        partial(for_each_batch, warehouse, "test", apply=record_batch),
    )
    assert len(batches) == 3
    assert list(chain(*batches)) == sorted(row.log_id for row in log_df.collect())
    assert not any(folder.exists() for folder in scratch_folders)


def test_turnover_stream_matches_batch_result(
    spark, warehouse, awkward_folder, feed, assert_equals_sql
):
    source = SourceFolder(spark, awkward_folder)
    feed(POSTINGS, partial(postings.keep_turnover_current, warehouse, source))
    assert_equals_sql(warehouse.read(TURNOVER_MART), streams_sql.STREAM_DAILY_TURNOVER)


def test_balance_stream_retains_all_turnover_and_handles_period_change(
    spark, warehouse, awkward_folder, tmp_path, feed, assert_equals_sql
):
    job = partial(
        postings.keep_balances_current, warehouse, SourceFolder(spark, awkward_folder)
    )
    feed(POSTINGS, partial(job, JANUARY))
    closing_balances_sql = f"SELECT * EXCLUDE (on_date) FROM ({MART_BACKFILL}) WHERE on_date = '{JANUARY.last}'"
    assert_equals_sql(warehouse.read(postings.CURRENT_BALANCES), closing_balances_sql)
    assert_equals_sql(warehouse.read(TURNOVER_MART), streams_sql.STREAM_DAILY_TURNOVER)

    run_available_now(
        job(QUARTER, read_parquet_stream(spark, str(tmp_path / "inbox"), POSTINGS))
    )
    assert_equals_sql(
        warehouse.read(postings.CURRENT_BALANCES), streams_sql.STREAM_ACCOUNT_BALANCES
    )


def test_running_stream_uses_updated_rates_and_writes_only_affected_accounts(
    spark, warehouse, bank, tmp_path
):
    for table, df in (
        (ACCOUNTS, bank.accounts),
        (RATES, bank.rates),
        (BALANCES, bank.balances),
    ):
        warehouse.table(table).replace(df)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_parquet_stream(spark, str(input_dir), POSTINGS)
    writer = postings.keep_balances_current(
        warehouse, warehouse, example_bank.JANUARY, stream_df
    )
    query = writer.start()
    try:
        for batch_index, posting in enumerate(example_bank.TABLES[POSTINGS][:2]):
            new_rates_df = bank.rates.withColumn(
                "reduced_cource", lit(69 + batch_index)
            )
            warehouse.table(RATES).replace(new_rates_df)
            pq.write_table(make_arrow_table(POSTINGS, [posting]), tmp_path / "landing")
            (tmp_path / "landing").rename(input_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(warehouse.read(postings.CURRENT_BALANCES)) == Counter(
        [(1, 15, 15), (2, 12, 840), (3, 540, 540), (4, 7, 7)]
    )
    change_set = pq.read_table(
        f"{warehouse.root}/dm_current_balance/_changes/change_no=0"
    )
    assert set(change_set["account_rk"].to_pylist()) == {1, 2}


@pytest.fixture
def post(spark, warehouse, tmp_path):
    """Stream postings to the balance job, using the example bank with duplicated account versions."""
    tables = example_bank.TABLES | {ACCOUNTS: example_bank.TABLES[ACCOUNTS] * 2}
    source = SourceFolder(spark, write_source_folder(tmp_path / "bank", tables))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_batch(*batch):
        arrow_table = make_arrow_table(
            POSTINGS, [("2020-01-02", *row, "2020-01-02 10:00") for row in batch]
        )
        pq.write_table(
            arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )
        stream_df = read_parquet_stream(spark, str(input_dir), POSTINGS)
        run_available_now(
            postings.keep_balances_current(
                warehouse, source, example_bank.JANUARY, stream_df
            )
        )
        return to_multiset(warehouse.read(postings.CURRENT_BALANCES))

    return process_batch


def test_change_sets_avoid_mart_rescan_and_write_new_keys_once(
    warehouse, post, monkeypatch
):
    original_stage_changes = StoredTable.stage_changes
    input_files = []

    def spy_stage_changes(table, keys, rows):
        input_files.extend(rows.inputFiles())
        return original_stage_changes(table, keys, rows)

    monkeypatch.setattr(StoredTable, "stage_changes", spy_stage_changes)
    post((1, 2, 125, 2))
    post((1, 3, 5, 5))
    mart_path = f"{warehouse.root}/{TURNOVER_MART.name}"
    assert not [file for file in input_files if mart_path in file]
    assert pq.read_table(f"{mart_path}/_changes/change_no=0").num_rows == 2


def test_balance_stream_handles_duplicates_nulls_reversals_and_empty_batches(
    warehouse, post, as_if_large
):
    opening_balances = [(1, 100, 100), (2, 10, 600), (3, 500, 500), (4, 7, 7)]
    updated_balances = Counter([(1, 90, 90), (2, 14, 850), *opening_balances[2:]])
    assert post((1, 2, 5, 2), (1, 2, 5, 2), (3, 4, None, None)) == updated_balances
    assert post((8, 9, 0, None)) == post() == updated_balances
    assert post((1, 2, -10, -4)) == Counter(opening_balances)
    assert warehouse.read(TURNOVER_MART).isEmpty()
    assert warehouse.table(TURNOVER_MART).days() == {date(2020, 1, 2)}


def test_arrival_stream_matches_batch_result(
    warehouse, feed, assert_equals_sql, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    feed(POSTINGS, partial(postings.track_arrivals, warehouse))
    assert_equals_sql(
        warehouse.read(postings.POSTING_ARRIVALS), streams_sql.STREAM_POSTING_ARRIVALS
    )


def test_loan_mart_stream_matches_batch_result(
    spark, warehouse, awkward_folder, feed, assert_equals_sql
):
    source = SourceFolder(spark, awkward_folder)
    feed(HOLIDAYS, partial(keep_loan_mart_current, warehouse, source, QUARTER.last))
    assert_equals_sql(read_stored_mart(warehouse), streams_sql.STREAM_LOAN_HOLIDAY_MART)


def test_alert_stream_matches_batch_result(
    warehouse, feed, assert_equals_sql, configure
):
    # The log spans the start of daylight saving time in this time zone.
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    monitor = RunAlertMonitor(warehouse)
    feed(ETL_LOGS, monitor.watch)
    monitor.finish()
    assert_equals_sql(monitor.current(), streams_sql.STREAM_RUN_ALERTS)
    assert monitor.finish() == 0


def test_alert_is_emitted_once_on_timeout_and_retracted_by_late_success(
    spark, warehouse, tmp_path
):
    monitor = RunAlertMonitor(warehouse)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_and_get_alerts(log_id, process_name, start_time, status):
        entry = (
            log_id,
            process_name,
            f"2018-01-01 {start_time}",
            None,
            status,
            None,
            None,
        )
        pq.write_table(
            make_arrow_table(ETL_LOGS, [entry]), input_dir / f"{log_id}.parquet"
        )
        run_available_now(
            monitor.watch(read_parquet_stream(spark, str(input_dir), ETL_LOGS))
        )
        return [
            row.alert for row in warehouse.read(ALERTS).orderBy("revision").collect()
        ]

    assert ingest_and_get_alerts(1, "load", "01:00", "STARTED") == []
    assert ingest_and_get_alerts(2, "other", "02:01", "SUCCESS") == ["silent"]
    assert ingest_and_get_alerts(3, "other", "03:00", "SUCCESS") == ["silent"]
    assert ingest_and_get_alerts(4, "load", "02:00", "SUCCESS") == ["silent", None]
    assert monitor.current().isEmpty()


def test_older_balance_file_does_not_overwrite_newer_data(
    spark, warehouse, tmp_path, stop_after_first_write
):
    def build_writer():
        stream_df = balance_files.read_extract_stream(spark, str(tmp_path / "inbox"))
        return balance_files.keep_source_balances_current(warehouse, stream_df)

    # Synthetic files, each with one deliberately invalid line.
    header = "ON_DATE;ACCOUNT_RK;BALANCE_OUT"
    write_files(
        tmp_path / "inbox", {"ft_balance_f_2.csv": [header, "1.1.2018;1;", "bad"]}
    )
    run_available_now(build_writer())
    other_account_files = {"ft_balance_f_5.csv": [header, "1.1.2018;3;30"]}
    load_detail_layer(
        warehouse, write_files(tmp_path / "batch", other_account_files), [BALANCE_FEED]
    )
    older_lines = [header, "1.1.2018;1;10", "1.1.2018;2;20", "1.1.2018;;30"]
    write_files(
        tmp_path / "inbox",
        {"ft_balance_f_1.csv": older_lines, "md_account_d_3.csv": older_lines},
    )
    (tmp_path / "inbox/ft_balance_f_9.csv").write_text(
        f"{header}\n1.1.2018;1;9\nя", "cp1251"
    )
    stop_after_first_write(build_writer())
    run_available_now(build_writer())

    day = date(2018, 1, 1)
    assert to_multiset(warehouse.read(BALANCES_WITH_LINEAGE)) == Counter(
        [(day, 1, None, None, 2, 2), (day, 2, None, 20, 1, 3), (day, 3, None, 30, 5, 2)]
    )
    rejected_df = warehouse.read(balance_files.STREAM_QUARANTINE).select(
        "file_id", "line_no", "reason"
    )
    encoding_errors = [(9, line_no, "bad_encoding") for line_no in (1, 2, 3)]
    assert to_multiset(rejected_df) == Counter(
        [(2, 3, "cell_count"), (1, 4, "null_value"), *encoding_errors]
    )
