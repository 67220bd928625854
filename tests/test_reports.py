"""Tests for the example bank's trial balance, its CSV export and import, and month-end close."""

import csv
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from ledgerflow.functions.accounts import ASSET, LIABILITY
from ledgerflow.jobs.daily_marts import backfill
from ledgerflow.jobs.detail_load import LoadAbortedError
from ledgerflow.jobs.month_end import close_month
from ledgerflow.jobs.report import fill_report
from ledgerflow.jobs.report_transfer import (
    ImportRejectedError,
    export_report,
    import_export,
    import_reports,
)
from ledgerflow.plans.trial_balance import (
    compute_measures_from_detail,
    build_legacy_trial_balance,
)
from ledgerflow.schemas import (
    MIXED_SIDES,
    REPORT,
    REPORT_CLASSES,
    REPORT_COPY,
    REPORT_MEASURES,
    TURNOVER_MART,
)
from tests.example_bank import EXTRACTS, JANUARY
from tests.helpers import read_audit_trail, to_multiset, make_df, write_files

# Opening, debit, credit and closing amounts, each for rouble, foreign-currency and all accounts.
EXPECTED_MEASURES = {
    "10001": [(100, 600, 700), (40, 125, 165), (125, 0, 125), (15, 725, 740)],
    "20002": [(500, 0, 500), (5, 0, 5), (40, 0, 40), (535, 0, 535)],
    "30003": [(0, 7, 7), (0, None, None), (0, None, None), (0, 7, 7)],
}


def collect_measures(report, measures=REPORT_MEASURES):
    return {
        row.ledger_account: [
            tuple(row[f"{measure}_{suffix}"] for suffix in REPORT_CLASSES)
            for measure in measures
        ]
        for row in report.collect()
    }


def test_report_and_mixed_sides_are_written_when_audit_logging_fails(warehouse, bank):
    Path(str(warehouse.root)).mkdir()
    Path(str(warehouse.root), "audit_log").write_text(
        "a file where the log's folder should be"
    )
    backfill(warehouse, bank, JANUARY)
    assert fill_report(warehouse, bank, date(2020, 2, 17)) == 3
    assert collect_measures(warehouse.read(REPORT)) == EXPECTED_MEASURES
    assert warehouse.read(MIXED_SIDES).isEmpty()

    single_ledger_df = bank.accounts.withColumn("account_number", lit("10001"))
    assert (
        fill_report(
            warehouse, replace(bank, accounts=single_ledger_df), date(2020, 2, 1)
        )
        == 2
    )
    assert warehouse.read(REPORT).count() == 2
    assert warehouse.read(MIXED_SIDES).collect() == [
        (JANUARY.first, "10001", f"{ASSET},{LIABILITY}")
    ]


def test_legacy_report_counts_balance_once_per_day_with_turnover(bank):
    report = build_legacy_trial_balance(
        compute_measures_from_detail(bank, JANUARY), bank, JANUARY
    )
    assert collect_measures(report, ["balance_in", "balance_out"]) == {
        "10001": [(200, 600, 800), (30, 725, 755)],
        "20002": [(1000, 0, 1000), (1070, 0, 1070)],
        "30003": [(0, 7, 7), (0, 7, 7)],
    }


def test_aborted_close_completes_on_rerun_and_balances_carry_forward(
    warehouse, tmp_path
):
    incomplete_extracts = {
        name: lines for name, lines in EXTRACTS.items() if "ledger" not in name
    }
    with pytest.raises(LoadAbortedError):
        close_month(
            warehouse, write_files(tmp_path / "in", incomplete_extracts), JANUARY.first
        )
    assert not warehouse.table(TURNOVER_MART).exists()

    folder = write_files(tmp_path / "in", EXTRACTS)
    close_month(warehouse, folder, JANUARY.first)
    assert collect_measures(warehouse.read(REPORT)) == EXPECTED_MEASURES
    export_dir = close_month(
        warehouse, folder, date(2020, 2, 29), str(tmp_path / "out")
    )
    february = collect_measures(
        warehouse.table(REPORT).read([date(2020, 2, 1)]), ["balance_in"]
    )
    assert february == {
        ledger: measures[-1:] for ledger, measures in EXPECTED_MEASURES.items()
    }
    assert sorted(path.name for path in Path(export_dir).glob("*.csv")) == [
        "2020-01.csv",
        "2020-02.csv",
    ]
    outcomes = [entry[:2] for entry in read_audit_trail(warehouse, "close_month")[1::2]]
    assert outcomes == [("FAILED", None), ("SUCCESS", 3), ("SUCCESS", 3)]


def test_csv_export_round_trips_and_rejects_duplicate_import(
    spark, warehouse, tmp_path
):
    amounts = [None, "0", "-0.00000012", "999999999999999.99999999"] * 6
    # Synthetic ledger accounts with CSV edge cases: leading zeros, spaces, commas, quotes, CR/LF.
    ledgers = ["00123", " 1 ", 'a,"b', "a\r\nb", "a\nb\r"]
    rows = [
        (month, month, "Б", ledger, side, *amounts)
        for month in ("2020-01-01", "2020-02-01")
        for ledger in ledgers
        for side in (ASSET, None)
    ]
    warehouse.table(REPORT).replace(make_df(spark, REPORT, rows))
    export_dir = export_report(
        warehouse, str(tmp_path / "out"), datetime(2020, 3, 1, 7, 8, 9)
    )

    assert export_dir.endswith("_20200301_070809")
    content = Path(export_dir, "2020-01.csv").read_bytes()
    assert content.startswith(",".join(REPORT.columns).encode() + b"\r\n")
    assert (
        f"\r\n2020-01-01,2020-01-01,Б,00123,{ASSET},,0E-8,-1.2E-7,".encode() in content
    )
    with Path(export_dir, "2020-02.csv").open(newline="", encoding="utf-8") as file:
        assert sorted(row["ledger_account"] for row in csv.DictReader(file)) == sorted(
            ledgers * 2
        )

    assert import_export(warehouse, export_dir) == len(rows)
    with pytest.raises(ImportRejectedError, match="key_exists"):
        import_export(warehouse, export_dir)
    assert to_multiset(warehouse.read(REPORT_COPY)) == to_multiset(
        warehouse.read(REPORT)
    )
    statuses = [
        entry[0] for entry in read_audit_trail(warehouse, "import_export")[1::2]
    ]
    assert statuses == ["SUCCESS", "FAILED"]


def test_manually_edited_export_can_be_imported(spark, warehouse):
    rows = [
        ("2020-01-01", "2020-01-31", "Б", ledger, ASSET, *[1] * 24)
        for ledger in ("1", "2")
    ]
    warehouse.table(REPORT).replace(make_df(spark, REPORT, rows))
    csv_path = Path(export_report(warehouse), "2020-01.csv")
    # Simulate an editor that also changes the line endings and drops the trailing newline.
    edited = "\n".join(
        csv_path.read_text("utf-8").replace("1.00000000", "7").splitlines()
    )

    csv_path.write_text(edited.replace("Б", '"Б', 1), "utf-8")
    with pytest.raises(ImportRejectedError, match="cell_count"):
        import_export(warehouse, str(csv_path.parent))
    csv_path.write_text(edited, "utf-8")
    assert import_export(warehouse, str(csv_path.parent)) == 2
    assert {
        row.r_balance_out_total for row in warehouse.read(REPORT_COPY).collect()
    } == {7}


def test_export_fails_when_no_report_exists(warehouse):
    with pytest.raises(FileNotFoundError):
        export_report(warehouse)
    assert read_audit_trail(warehouse, "export_report")[-1][0] == "FAILED"


def test_rejected_file_does_not_block_later_files(warehouse, tmp_path):
    def make_report_lines(*ledgers):
        return [
            "LEDGER_ACCOUNT,from_date,to_date",
            *(f"{n},2016-01-01,2016-01-31" for n in ledgers),
        ]

    first_folder = write_files(
        tmp_path / "first", {"january.csv": make_report_lines(1)}
    )
    import_reports(warehouse, f"{first_folder}/january.csv")
    later_files = {
        "r1.csv": make_report_lines(1, 2),
        "r2.csv": make_report_lines(2, 3),
        "r3.csv": make_report_lines(3, 4),
        "r4.csv": make_report_lines(4),
    }
    import_results = import_reports(
        warehouse, write_files(tmp_path / "later", later_files)
    )

    reasons = dict(import_results.select("file_id", "reason").collect())
    assert reasons == {1: "key_exists", 2: None, 3: "key_exists", 4: None}
    imported = [row.ledger_account for row in warehouse.read(REPORT_COPY).collect()]
    assert sorted(imported) == list("1234")
    logged = sorted(
        entry[:2] for entry in read_audit_trail(warehouse, "import_report_file")
    )
    assert logged == [
        ("FAILED", 0),
        ("FAILED", 0),
        ("SUCCESS", 1),
        ("SUCCESS", 1),
        ("SUCCESS", 2),
    ]
