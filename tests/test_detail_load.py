"""Tests for loading CSV files from disk. All contents, including malformed lines, are synthetic."""

import gzip
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from ledgerflow.jobs import detail_load
from ledgerflow.jobs.detail_load import LoadAbortedError, load_detail_layer, load_file
from ledgerflow.jobs.encoding_check import check_encodings
from ledgerflow.jobs.report_transfer import import_reports
from ledgerflow.plans.extracts import ACCOUNT_FEED, BALANCE_FEED, FEEDS, POSTING_FEED
from ledgerflow.schemas import ACCOUNTS, BALANCES, CURRENCIES, POSTINGS, QUARANTINE
from ledgerflow.sources.deliveries import DeliveryError, read_extracts
from tests import example_bank
from tests.helpers import (
    read_audit_trail,
    to_multiset,
    list_data_files,
    make_df,
    write_files,
)

POSTING_LINES = example_bank.EXTRACTS["ft_posting_f.csv"]
ACCOUNT_LINES = example_bank.EXTRACTS["md_account_d.csv"]


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = ["" if number % 50 == 7 else f"строка {number}" for number in range(1, 500)]
    folder = write_files(
        tmp_path, {"a_f_2.csv": lines, "a_f_2018-01-31.csv": lines[:9], "x.txt": "x"}
    )
    (tmp_path / "b1_f.csv.gz").write_bytes(gzip.compress("﻿A\nB".encode()))
    expected = [("a_f", 2, number, line) for number, line in enumerate(lines, start=1)]
    expected += [
        ("a_f", 20180131000000, *line) for line in enumerate(lines[:9], start=1)
    ]
    expected += [("b1_f", 0, 1, "A"), ("b1_f", 0, 2, "B")]
    assert to_multiset(read_extracts(spark, folder)) == Counter(expected)


def test_rejects_duplicate_file_numbers_within_feed(spark, tmp_path):
    folder = write_files(tmp_path, {"a_1.csv": ["x"], "a_01.csv": ["y"]})
    with pytest.raises(PySparkException, match="end in the same number"):
        read_extracts(spark, folder)


def test_upsert_keeps_latest_row_and_leaves_other_partitions_untouched(
    spark, warehouse, tmp_path
):
    existing_rows = [
        ("2017-11-30", 1, 1, 1),
        ("2017-12-31", 1, 1, 1),
        ("2017-12-31", 2, 1, 2),
    ]
    warehouse.table(BALANCES).replace(make_df(spark, BALANCES, existing_rows))
    november_files = {
        path for path in list_data_files(warehouse, BALANCES) if "2017-11" in path
    }
    files = {
        "ft_balance_f_9.csv": [
            "ON_DATE;ACCOUNT_RK;CURRENCY_RK",
            "31.12.2017;1;9",
            "20171231;3;9",
        ],
        "ft_balance_f_10.csv": [
            "BALANCE_OUT;NOTE;ACCOUNT_RK;ON_DATE",
            "7;;1;2017-12-31",
            '8;"a;b";1;12/31/2017',
            "9,5;;1;2017-12-31",
        ],
    }
    (load,) = load_detail_layer(
        warehouse, write_files(tmp_path / "in", files), [BALANCE_FEED]
    )

    assert (load.rows_accepted, load.rows_rejected) == (4, 1)
    year_end = date(2017, 12, 31)
    assert to_multiset(warehouse.table(BALANCES).read([year_end])) == Counter(
        [(year_end, 1, None, 8), (year_end, 2, 1, 2), (year_end, 3, 9, None)]
    )
    assert november_files <= list_data_files(warehouse, BALANCES)
    assert to_multiset(warehouse.read(QUARANTINE)) == Counter(
        [("ft_balance_f", 10, 4, "bad_number", "9,5;;1;2017-12-31")]
    )


def test_load_aborts_on_missing_file_and_completes_on_rerun(spark, warehouse, tmp_path):
    incomplete_extracts = {
        name: lines
        for name, lines in example_bank.EXTRACTS.items()
        if "account_d" not in name
    }
    with pytest.raises(LoadAbortedError, match="md_account_d") as exc_info:
        load_detail_layer(warehouse, write_files(tmp_path / "in", incomplete_extracts))
    statuses = [table.status for table in exc_info.value.tables]
    assert statuses == ["SUCCESS", "SUCCESS", "FAILED", "SKIPPED", "SKIPPED", "SKIPPED"]
    assert [warehouse.table(feed.table).exists() for feed in FEEDS] == [True] * 2 + [
        False
    ] * 4

    load_detail_layer(warehouse, write_files(tmp_path / "in", example_bank.EXTRACTS))
    assert warehouse.read(POSTINGS).count() == 4
    assert to_multiset(warehouse.read(ACCOUNTS)) == to_multiset(
        make_df(spark, ACCOUNTS, example_bank.TABLES[ACCOUNTS])
    )
    assert warehouse.read(CURRENCIES).first().currency_code == "036"
    assert warehouse.read(QUARANTINE).count() == 1
    audit_trail = read_audit_trail(warehouse, "load_md_account_d")
    assert [entry[:2] for entry in audit_trail] == [
        ("STARTED", None),
        ("FAILED", None),
        ("STARTED", None),
        ("SUCCESS", 4),
    ]
    assert "no file" in audit_trail[1][2]


def test_every_file_is_loaded_or_logged_as_skipped(warehouse, tmp_path):
    names = [
        "ft_posting_f_1.csv",
        "FT_POSTING_F_2.CSV",
        "notes.txt",
        "other_3.csv",
        "_draft.csv",
    ]
    folder = write_files(tmp_path / "in", dict.fromkeys(names, POSTING_LINES))
    (tmp_path / "in/ft_posting_f_4.csv").touch()
    compressed = gzip.compress("\n".join(POSTING_LINES).encode())
    (tmp_path / "in/ft_posting_f_5.CSV.GZ").write_bytes(compressed)
    load_detail_layer(warehouse, folder, [POSTING_FEED])
    assert warehouse.read(POSTINGS).count() == 12
    assert warehouse.audit.read().filter(
        "process_name = 'skip_files'"
    ).first().note.split("; ") == [
        "_draft.csv: hidden",
        "ft_posting_f_4.csv: empty",
        "notes.txt: not a CSV file",
        "other_3.csv: not of a feed to load",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "ft_posting_f_part3.csv",
        "ft_posting_f_20180201_2.csv",
        "ft_posting_f_3.csv.zip",
        "extract_lines.parquet",
    ],
)
def test_unsupported_file_rejects_entire_delivery(warehouse, tmp_path, name):
    folder = write_files(
        tmp_path / "in", dict.fromkeys(["ft_posting_f.csv", name], POSTING_LINES)
    )
    with pytest.raises(DeliveryError, match=name):
        load_detail_layer(warehouse, folder, [POSTING_FEED])
    assert not warehouse.table(POSTINGS).exists()


def test_mixed_precision_file_timestamps_sort_chronologically(spark, tmp_path):
    suffixes = ["7", "20180201_0930", "2018-02-01T093001", "20180202", "2018-02-02_01"]
    folder = write_files(
        tmp_path, {f"ft_balance_f_{suffix}.csv": [suffix] for suffix in suffixes}
    )
    assert [
        row.line_text for row in sorted(read_extracts(spark, folder).collect())
    ] == suffixes


@pytest.mark.parametrize("lines", [ACCOUNT_LINES, [f"{ACCOUNT_LINES[0]};ПРИМЕЧАНИЕ"]])
def test_non_utf8_file_fails_table_load(warehouse, tmp_path, lines):
    folder = write_files(tmp_path / "in", {"md_account_d_1.csv": ACCOUNT_LINES})
    (tmp_path / "in/md_account_d_2.csv").write_text("\n".join(lines), "cp1251")
    with pytest.raises(LoadAbortedError, match=r"\[2\] are not UTF-8"):
        load_detail_layer(warehouse, folder, [ACCOUNT_FEED])
    assert not warehouse.table(ACCOUNTS).exists()


def test_invalid_encoding_is_detected_across_splits_and_rejected_on_import(
    warehouse, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    header = "from_date,to_date,ledger_account"
    line = "2016-01-01,2016-01-31,"
    folder = write_files(
        tmp_path / "in", {"r1.csv": [header, f"{line}\ufffd"], "r[3].csv": []}
    )
    cp1251_lines = [header, *[f"{line}1"] * 40, "", f"{line}Б", f"{line}2", "я"]
    (tmp_path / "in/r2.csv").write_text("\n".join(cp1251_lines), "cp1251")
    assert sorted(
        check_encodings(warehouse, folder).drop("feed", "file_id").collect()
    ) == [
        ("r1.csv", 2, 0, None, "SUCCESS"),
        ("r2.csv", 45, 2, 43, "FAILED"),
        ("r[3].csv", 0, 0, None, "SUCCESS"),
    ]
    assert ("FAILED", 45, "line 43 is not UTF-8") in read_audit_trail(
        warehouse, "check_file_encoding"
    )
    reasons = import_reports(warehouse, folder).select("file_id", "reason")
    assert dict(reasons.collect()) == {1: None, 2: "bad_encoding"}


def test_load_file_loads_any_file_name_into_target_table(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "in", {"mail [1].txt": POSTING_LINES, "wrong": ACCOUNT_LINES}
    )
    assert (
        load_file(warehouse, f"{folder}/mail [1].txt", POSTINGS.name).rows_accepted == 4
    )
    with pytest.raises(DeliveryError, match="OPER_DATE"):
        load_file(warehouse, f"{folder}/wrong", POSTINGS.name)
    with pytest.raises(FileNotFoundError):
        load_file(warehouse, f"{folder}/absent.csv", POSTINGS.name)
    assert warehouse.read(POSTINGS).count() == 4
    statuses = [
        entry[0] for entry in read_audit_trail(warehouse, "load_ft_posting_f")[1::2]
    ]
    assert statuses == ["SUCCESS", "FAILED", "FAILED"]


def test_table_load_is_logged_as_started_before_staging(
    warehouse, tmp_path, monkeypatch
):
    audit_trails = []

    def capture_audit_trail_and_fail(_delivery, feed, *_tables):
        audit_trails.append(read_audit_trail(warehouse, f"load_{feed.name}"))
        raise InterruptedError

    monkeypatch.setattr(detail_load, "stage_feed", capture_audit_trail_and_fail)
    with pytest.raises(LoadAbortedError):
        load_detail_layer(
            warehouse, write_files(tmp_path / "in", example_bank.EXTRACTS)
        )
    assert audit_trails == [[("STARTED", None, None)]] * len(FEEDS)
    assert warehouse.audit.read().filter("status = 'FAILED'").count() == len(FEEDS) + 1
