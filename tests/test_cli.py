"""End-to-end CLI tests, from loading source files to re-importing an export."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerflow.cli import STREAM_NAMES, main
from ledgerflow.schemas import POSTINGS
from tests import example_bank
from tests.helpers import make_arrow_table, write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command on the test warehouse and returns its stdout."""

    def run_command(name, *args):
        main([name, str(tmp_path / "warehouse"), *map(str, args)])
        return capsys.readouterr().out.strip()

    return run_command


def test_monthly_workflow_end_to_end(run, tmp_path):
    folder = write_files(tmp_path / "in", example_bank.EXTRACTS)
    assert "ft_balance_f: 5 lines accepted, 1 rejected" in run("load", folder)
    assert run("seed", "2019-12-31") == "5 rows"
    assert run("turnover", "2020-01-01") == "2 rows"
    assert run("balances", "2020-01-01") == "4 rows"
    resume_output = run("backfill", "2020-01-01", "2020-01-31", "--resume")
    assert resume_output == "filled 2020-01-02..2020-01-31"
    assert run("report", "2020-02-01") == "3 rows"
    export_path = run("export", "--output", tmp_path / "out")
    assert Path(export_path, "2020-01.csv").exists()
    assert run("import-export", export_path) == "3 rows"
    with pytest.raises(SystemExit, match="1 with status = 'FAILED'"):
        run("import", export_path, "--output", tmp_path / "verdicts")
    assert pq.read_table(tmp_path / "verdicts")["reason"].to_pylist() == ["key_exists"]
    assert "fill_report" in run("runs")


def test_loan_mart_commands(run, awkward_folder):
    run("init", awkward_folder)
    assert run("loan-refresh", "--as-of", "2018-01-01").endswith(" rows")
    assert "new_count" in run("loan-candidate")
    with pytest.raises(SystemExit, match="stale"):
        run("loan-check")
    assert run("loan-swap").endswith("swapped")
    assert "false" in run("loan-check")


def test_validation_selective_load_and_maintenance_commands(run, tmp_path):
    folder = write_files(tmp_path / "in", example_bank.EXTRACTS)
    assert run("check-files", folder).count("SUCCESS") == 6
    expected_output = "ft_posting_f: 4 lines accepted, 0 rejected"
    assert run("load", folder, "--feed", "ft_posting_f") == expected_output
    assert (
        run("load-file", f"{folder}/ft_posting_f.csv", "ft_posting_f")
        == expected_output
    )
    assert run("maintain", "ft_posting_f", "--retention", "0") == "0 rows rewritten"


def test_stream_once_processes_available_files_and_stops(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(POSTINGS, example_bank.TABLES[POSTINGS]),
        tmp_path / "inbox/a.parquet",
    )
    assert run("stream", "arrivals", tmp_path / "inbox", "--once") == "stopped"
    assert pq.read_table(tmp_path / "warehouse/dm_posting_arrivals").num_rows == 4


@pytest.mark.parametrize("job", STREAM_NAMES)
def test_every_stream_starts_on_an_empty_folder(run, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    date_args = ["--opening", "2019-12-31", "--as-of", "2020-01-31"]
    assert run("stream", job, tmp_path / "inbox", *date_args, "--once") == "stopped"


def test_restatement_commands_run_on_empty_warehouse(run, tmp_path):
    folder = write_files(tmp_path / "in", example_bank.EXTRACTS)
    assert "new_rate" in run("correct-rates", folder)
    assert "new_balance_out" in run(
        "restate", "2020-01-01", "2020-01-31", "--since", "2020-02-01"
    )


def test_lists_and_runs_builtin_queries(spark, sample_folder, tmp_path, capsys):
    main(["queries"])
    assert "loan_orphan_report: The numbers of" in capsys.readouterr().out
    main(
        [
            "query",
            "loan_orphan_report",
            sample_folder,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == 2
