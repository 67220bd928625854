"""Definitions of every table: columns, constraints, keys and partitioning.

Names follow the bank's data exchange formats, including spellings such as
``debet_amount`` and ``reduced_cource``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

MONEY = "decimal(23,8)"
RATE = "decimal(14,8)"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``length`` is the maximum length in characters."""

    name: str
    type: str
    nullable: bool = True
    length: int | None = None
    allowed: tuple[str, ...] = ()


@dataclass(frozen=True)
class Versioning:
    """The entity key and inclusive effective date columns of a versioned (SCD Type 2) table."""

    id: str
    start: str
    end: str


@dataclass(frozen=True)
class Table:
    """A table definition. An empty ``key`` means that duplicate rows are allowed.

    A change set replaces rows matched on ``key``, or on ``changed_by`` if the table has no key.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    versioning: Versioning | None = None
    changed_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        """Return the definition of the named column."""
        return self.fields[self.columns.index(name)]


_ACCOUNT_DAY_FIELDS = (
    Field("on_date", "date", nullable=False),
    Field("account_rk", "bigint", nullable=False),
)

# Detail layer

BALANCES = Table(
    "ft_balance_f",
    (
        *_ACCOUNT_DAY_FIELDS,
        Field("currency_rk", "bigint"),
        Field("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
    partition_by="on_date",
)

# The same physical table with each row's source file and line, so a stream can detect files that
# arrive out of order. The lineage columns are null for rows not loaded from a delivered file.
BALANCES_WITH_LINEAGE = replace(
    BALANCES,
    fields=(
        *BALANCES.fields,
        Field("source_file_id", "bigint"),
        Field("source_line_no", "bigint"),
    ),
)

POSTINGS = Table(
    "ft_posting_f",
    (
        Field("oper_date", "date", nullable=False),
        Field("credit_account_rk", "bigint", nullable=False),
        Field("debit_account_rk", "bigint", nullable=False),
        Field("credit_amount", MONEY),
        Field("debit_amount", MONEY),
        Field("received_at", "timestamp_ntz", nullable=False),
    ),
    partition_by="oper_date",
)

ACCOUNTS = Table(
    "md_account_d",
    (
        Field("data_actual_date", "date", nullable=False),
        Field("data_actual_end_date", "date", nullable=False),
        Field("account_rk", "bigint", nullable=False),
        Field("account_number", "string", nullable=False, length=20),
        Field("char_type", "string", nullable=False, length=1),
        Field("currency_rk", "bigint", nullable=False),
        Field("currency_code", "string", nullable=False, length=3),
    ),
    key=("data_actual_date", "account_rk"),
    versioning=Versioning("account_rk", "data_actual_date", "data_actual_end_date"),
)

CURRENCIES = Table(
    "md_currency_d",
    (
        Field("currency_rk", "bigint", nullable=False),
        Field("data_actual_date", "date", nullable=False),
        Field("data_actual_end_date", "date"),
        Field("currency_code", "string", length=3),
        Field("code_iso_char", "string", length=3),
    ),
    key=("currency_rk", "data_actual_date"),
    versioning=Versioning("currency_rk", "data_actual_date", "data_actual_end_date"),
)

RATES = Table(
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", nullable=False),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", nullable=False),
        Field("reduced_cource", RATE),
        Field("code_iso_num", "string", length=3),
    ),
    key=("data_actual_date", "currency_rk"),
    versioning=Versioning("currency_rk", "data_actual_date", "data_actual_end_date"),
)

LEDGER = Table(
    "md_ledger_account_s",
    (
        Field("chapter", "string", length=1),
        Field("chapter_name", "string", length=16),
        Field("section_number", "int"),
        Field("section_name", "string", length=22),
        Field("subsection_name", "string", length=21),
        Field("ledger1_account", "int"),
        Field("ledger1_account_name", "string", length=47),
        Field("ledger_account", "bigint", nullable=False),
        Field("ledger_account_name", "string", length=153),
        Field("characteristic", "string", length=1),
        Field("is_resident", "int"),
        Field("is_reserve", "int"),
        Field("is_reserved", "int"),
        Field("is_loan", "int"),
        Field("is_reserved_assets", "int"),
        Field("is_overdue", "int"),
        Field("is_interest", "int"),
        Field("pair_account", "string", length=5),
        Field("start_date", "date", nullable=False),
        Field("end_date", "date"),
        Field("is_rub_only", "int"),
        Field("min_term", "string", length=1),
        Field("min_term_measure", "string", length=1),
        Field("max_term", "string", length=1),
        Field("max_term_measure", "string", length=1),
        Field("ledger_acc_full_name_translit", "string", length=1),
        Field("is_revaluation", "string", length=1),
        Field("is_correct", "string", length=1),
    ),
    key=("ledger_account", "start_date"),
    versioning=Versioning("ledger_account", "start_date", "end_date"),
)

DETAIL_TABLES = (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, LEDGER)

# Daily marts

TURNOVER_MART = Table(
    "dm_account_turnover_f",
    (
        *_ACCOUNT_DAY_FIELDS,
        Field("credit_amount", MONEY),
        Field("credit_amount_rub", MONEY),
        Field("debet_amount", MONEY),
        Field("debet_amount_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partition_by="on_date",
)

BALANCE_MART = Table(
    "dm_account_balance_f",
    (
        *_ACCOUNT_DAY_FIELDS,
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partition_by="on_date",
)

BALANCE_RESTATEMENT = Table(
    "dm_balance_restatement",
    (
        *_ACCOUNT_DAY_FIELDS,
        Field("old_balance_out", MONEY),
        Field("new_balance_out", MONEY),
        Field("old_balance_out_rub", MONEY),
        Field("new_balance_out_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
)

TURNOVER_RESTATEMENT = Table(
    "dm_turnover_restatement",
    (
        *_ACCOUNT_DAY_FIELDS,
        Field("old_rate", RATE),
        Field("new_rate", RATE),
        Field("old_credit_rub", MONEY),
        Field("new_credit_rub", MONEY),
        Field("old_debit_rub", MONEY),
        Field("new_debit_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
)

# Trial balance: each measure is reported for rouble, foreign-currency and all accounts, both exact
# and rounded to kopecks (r_ prefix).

REPORT_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_CLASSES = ("rub", "val", "total")
REPORT_AMOUNTS = tuple(
    f"{measure}_{currency_class}"
    for measure in REPORT_MEASURES
    for currency_class in REPORT_CLASSES
)

REPORT = Table(
    "dm_f101_round_f",
    (
        Field("from_date", "date", nullable=False),
        Field("to_date", "date", nullable=False),
        Field("chapter", "string", length=1),
        Field("ledger_account", "string", nullable=False, length=5),
        Field("characteristic", "string", length=1),
        *(
            Field(name, MONEY)
            for amount in REPORT_AMOUNTS
            for name in (amount, f"r_{amount}")
        ),
    ),
    key=("from_date", "ledger_account", "characteristic"),
    partition_by="from_date",
)

REPORT_COPY = Table(
    "dm_f101_round_f_v2", REPORT.fields, key=("from_date", "ledger_account")
)

REPORT_RESTATEMENT = Table(
    "dm_f101_restatement",
    (
        *map(REPORT.field, REPORT.key),
        Field("measure", "string", nullable=False),
        Field("old_value", MONEY),
        Field("new_value", MONEY),
    ),
    key=(*REPORT.key, "measure"),
)

MIXED_SIDES = Table(
    "dm_f101_mixed_sides",
    (
        Field("from_date", "date", nullable=False),
        Field("ledger_account", "string", nullable=False),
        Field("sides", "string"),
    ),
    key=("from_date", "ledger_account"),
    partition_by="from_date",
)

# Loans

_EFFECTIVE_DATE_FIELDS = (
    Field("effective_from_date", "date"),
    Field("effective_to_date", "date"),
)

_HOLIDAY_FIELDS = (
    Field("loan_holiday_type_cd", "string"),
    Field("loan_holiday_start_date", "date"),
    Field("loan_holiday_finish_date", "date"),
    Field("loan_holiday_fact_finish_date", "date"),
    Field("loan_holiday_finish_flg", "boolean"),
    Field("loan_holiday_last_possible_date", "date"),
)

DEALS = Table(
    "deal_info",
    (
        Field("deal_rk", "bigint"),
        Field("deal_num", "string"),
        Field("deal_name", "string"),
        Field("deal_sum", MONEY),
        Field("client_rk", "bigint"),
        Field("agreement_rk", "bigint"),
        Field("department_rk", "bigint"),
        Field("product_rk", "bigint"),
        Field("deal_type_cd", "string"),
        Field("deal_start_date", "date"),
        *_EFFECTIVE_DATE_FIELDS,
    ),
    versioning=Versioning("deal_rk", "effective_from_date", "effective_to_date"),
)

HOLIDAYS = Table(
    "loan_holiday",
    (Field("deal_rk", "bigint"), *_HOLIDAY_FIELDS, *_EFFECTIVE_DATE_FIELDS),
    versioning=Versioning("deal_rk", "effective_from_date", "effective_to_date"),
)

PRODUCTS = Table(
    "loan_product",
    (
        Field("product_rk", "bigint"),
        Field("product_name", "string"),
        *_EFFECTIVE_DATE_FIELDS,
    ),
    versioning=Versioning("product_rk", "effective_from_date", "effective_to_date"),
)

LOAN_TABLES = (DEALS, HOLIDAYS, PRODUCTS)

LOAN_MART = Table(
    "loan_holiday_info",
    (
        Field("deal_rk", "bigint"),
        *_EFFECTIVE_DATE_FIELDS,
        Field("agreement_rk", "bigint"),
        Field("client_rk", "bigint"),
        Field("department_rk", "bigint"),
        Field("product_rk", "bigint"),
        Field("product_name", "string"),
        Field("deal_type_cd", "string"),
        Field("deal_start_date", "date"),
        Field("deal_name", "string"),
        Field("deal_number", "string"),
        Field("deal_sum", MONEY),
        *_HOLIDAY_FIELDS,
    ),
    changed_by=("deal_rk",),
)

# Delivered files, one row per line. file_id increases in delivery order.

REPORT_LINES = Table(
    "report_lines",
    (
        Field("file_id", "bigint", nullable=False),
        Field("line_no", "bigint", nullable=False),
        Field("line_text", "string", nullable=False),
    ),
    key=("file_id", "line_no"),
)

EXTRACT_LINES = replace(
    REPORT_LINES,
    name="extract_lines",
    fields=(Field("feed", "string", nullable=False), *REPORT_LINES.fields),
)

QUARANTINE = Table(
    "extract_quarantine",
    (
        Field("feed", "string", nullable=False),
        Field("file_id", "bigint", nullable=False),
        Field("line_no", "bigint", nullable=False),
        Field("reason", "string", nullable=False),
        Field("line_text", "string", nullable=False),
    ),
    key=("feed", "file_id", "line_no"),
    partition_by="feed",
)

# Logs

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

ETL_LOGS = Table(
    "etl_logs",
    (
        Field("log_id", "bigint", nullable=False),
        Field("process_name", "string", nullable=False, length=100),
        Field("start_time", "timestamp_ntz", nullable=False),
        Field("end_time", "timestamp_ntz"),
        Field("status", "string", length=20, allowed=(STARTED, SUCCESS, FAILED)),
        Field("rows_processed", "int"),
        Field("error_message", "string"),
    ),
    key=("log_id",),
)

LOAD_LOG = Table(
    "load_log",
    (
        Field("table_name", "string", nullable=False),
        Field("load_date", "timestamp_ntz", nullable=False),
        Field("records_loaded", "bigint", nullable=False),
    ),
)
