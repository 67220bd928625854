"""Synthetic data for a bank with four accounts, small enough to verify results by hand."""

from datetime import date

from ledgerflow import schemas
from ledgerflow.functions.accounts import ASSET, LIABILITY
from ledgerflow.periods import Period

JANUARY = Period.month_of(date(2020, 1, 1))

TABLES = {
    schemas.ACCOUNTS: [
        ("2019-12-01", "2050-12-31", 1, "10001643000000000001", ASSET, 1, "643"),
        ("2019-12-01", "2050-12-31", 2, "10001840000000000002", ASSET, 2, "840"),
        ("2019-12-01", "2050-12-31", 3, "20002810000000000003", LIABILITY, 1, "810"),
        ("2020-01-01", "2050-12-31", 4, "30003840000000000004", ASSET, 2, "840"),
    ],
    schemas.RATES: [
        ("2019-12-31", "2020-01-01", 2, "60", "840"),
        ("2020-01-02", "2020-01-31", 2, "62.5", "840"),
    ],
    schemas.BALANCES: [
        ("2019-12-31", account, None, balance)
        for account, balance in {1: 100, 2: 10, 3: 500, 4: 7, 9: 1}.items()
    ],
    schemas.POSTINGS: [
        ("2020-01-01", 3, 1, 40, 40, "2020-01-01 10:00"),
        ("2020-01-02", 1, 2, 125, 2, "2020-01-02 10:00"),
        ("2020-01-02", 9, 3, 5, 5, "2020-02-03 10:00"),
        ("2020-01-03", 1, 3, 0, 0, "2020-01-03 10:00"),
    ],
}

# The same bank as raw CSV extracts, with one deliberately invalid balance line.
EXTRACTS = {
    "ft_balance_f.csv": [
        "ON_DATE;ACCOUNT_RK;BALANCE_OUT",
        *(
            f"31.12.2019;{account};{balance}"
            for _, account, _, balance in TABLES[schemas.BALANCES]
        ),
        "31.02.2019;1;0",
    ],
    "ft_posting_f.csv": [
        "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT",
        *(";".join(map(str, row[:-1])) for row in TABLES[schemas.POSTINGS]),
    ],
    "md_account_d.csv": [
        ";".join(schemas.ACCOUNTS.columns).upper(),
        *(";".join(map(str, row)) for row in TABLES[schemas.ACCOUNTS]),
    ],
    "md_currency_d.csv": [
        ";".join(schemas.CURRENCIES.columns).upper(),
        "2;2019-01-01;;036;AUD",
    ],
    "md_exchange_rate_d.csv": [
        ";".join(schemas.RATES.columns).upper(),
        *(";".join(map(str, row)) for row in TABLES[schemas.RATES]),
    ],
    "md_ledger_account_s.csv": [
        "CHAPTER;LEDGER_ACCOUNT;START_DATE;END_DATE",
        "Б;10001;1.1.2014;",
    ],
}
