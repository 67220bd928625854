"""Tests for splitting, parsing and formatting CSV cells. The malformed input is synthetic."""

from datetime import date
from decimal import Decimal

from ledgerflow.functions.cells import (
    EXTRACT_DIALECT,
    REPORT_DIALECT,
    format_cell,
    parse_value,
    split_cells,
)
from ledgerflow.functions.constraints import violations
from ledgerflow.schemas import ETL_LOGS, MONEY, Field
from tests.helpers import make_df


def assert_expression_results(spark, expression, cases, sql_type="string"):
    input_df = spark.createDataFrame([(value,) for value in cases], f"value {sql_type}")
    assert dict(input_df.select("value", expression).collect()) == cases


def test_quotes_must_enclose_entire_cell(spark):
    cases = {
        "a;;b; ;": ["a", "", "b", " ", ""],
        '"a;b";"say ""hi""";""': ["a;b", 'say "hi"', ""],
        '"""";x': ['"', "x"],
        'a"b;c': None,
        '"a"b;c': None,
        ' "a";c': None,
        '"a;c': None,
        '"a"\n': None,
    }
    assert_expression_results(spark, split_cells("value", EXTRACT_DIALECT), cases)


def test_splits_very_long_quoted_line(spark):
    line = '"' + 'x""' * 100_000 + '"' + ';"y"' * 50_000
    assert_expression_results(
        spark,
        split_cells("value", EXTRACT_DIALECT),
        {line: ['x"' * 100_000, *"y" * 50_000]},
    )


def test_date_parsing_is_strict(spark):
    first_of_february = [
        "01.02.2018",
        "1-2-2018",
        "2/1/2018",
        "2018-02-01",
        " 20180201 ",
    ]
    invalid_dates = [
        "29.02.2018",
        "13/1/2018",
        "2018-2-1",
        "1.2.18",
        "00000101",
        "2018",
        "2018-02-01 0",
    ]
    cases = dict.fromkeys(first_of_february, date(2018, 2, 1)) | dict.fromkeys(
        invalid_dates
    )
    cases |= {"29.02.2020": date(2020, 2, 29), "31.12.9999": date.max}
    assert_expression_results(
        spark, parse_value("value", "date", EXTRACT_DIALECT), cases
    )


def test_number_parsing_rejects_invalid_formats_and_overflow(spark):
    integers = {
        " -007 ": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        "+1": None,
    }
    assert_expression_results(
        spark, parse_value("value", "bigint", EXTRACT_DIALECT), integers
    )
    amounts = {"-0.000000005": Decimal("-1E-8"), "1." + "0" * 60 + "1": Decimal(1)}
    amounts |= dict.fromkeys(["1,5", "1e2", ".5", "5.", "1" + "0" * 15, "1\n"])
    assert_expression_results(
        spark, parse_value("value", MONEY, EXTRACT_DIALECT), amounts
    )


def test_report_dialect_parses_scientific_notation(spark):
    cases = {
        "0E-8": 0,
        "1.5e+2": 150,
        "0E99": 0,
        "1E-999999999": 0,
        "1E999999999": None,
        "1E": None,
    }
    assert_expression_results(spark, parse_value("value", MONEY, REPORT_DIALECT), cases)


def test_cells_are_quoted_only_when_required(spark):
    texts = {
        None: "",
        "": "",
        " 01 ": " 01 ",
        "a,b": '"a,b"',
        'a"': '"a"""',
        "a\nb": '"a\nb"',
    }
    assert_expression_results(
        spark, format_cell(Field("value", "string"), REPORT_DIALECT), texts
    )
    amounts = {
        Decimal(text): text
        for text in ("0E-8", "-1.2E-7", "0.00000100", "1234.50000000")
    }
    assert_expression_results(
        spark,
        format_cell(Field("value", MONEY), REPORT_DIALECT),
        amounts | {None: ""},
        MONEY,
    )


def test_reports_all_constraint_violations(spark):
    rows = [
        (1, "я" * 100, "2018-01-01", None, None, None, None),
        (2, "я" * 101, None, None, "DONE", None, None),
    ]
    violations_by_id = dict(
        make_df(spark, ETL_LOGS, rows)
        .select("log_id", violations(ETL_LOGS.fields))
        .collect()
    )
    assert violations_by_id == {
        1: [],
        2: [
            ("too_long", "process_name"),
            ("null_value", "start_time"),
            ("not_allowed", "status"),
        ],
    }
