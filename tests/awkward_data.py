"""Generators for small source tables with many edge cases.

All data is synthetic, including the deliberately corrupted file lines. Values are sampled from
small pools so that overlaps, ties, duplicates and nulls occur together.
"""

from datetime import date, datetime, timedelta
from random import Random

from ledgerflow import schemas
from ledgerflow.functions.accounts import ASSET, LIABILITY
from ledgerflow.plans.extracts import FEEDS

DAYS = [
    date.fromisoformat(day)
    for day in (
        *(
            "2017-06-30",
            "2017-12-30",
            "2017-12-31",
            "2018-01-01",
            "2018-01-02",
            "2018-01-14",
        ),
        *(
            "2018-01-15",
            "2018-01-16",
            "2018-01-31",
            "2018-02-01",
            "2018-02-15",
            "2018-02-28",
        ),
        *("2018-03-01", "2018-03-31", "2018-04-01"),
    )
]
END_DATES = [*DAYS, *[date(2050, 12, 31)] * 4, date(9999, 12, 31)]
PLAIN_AMOUNTS = [None, "0", "5", "5", "-5", "-5"]
AMOUNTS = [*PLAIN_AMOUNTS, "0.00000001", "-0.00000012", "2.345", "98765432101.23456789"]
LEDGER_ACCOUNTS = [10101, 10101, 20202, 30303]
ACCOUNT_NUMBERS = [
    *(f"{ledger}810000000000001" for ledger in LEDGER_ACCOUNTS),
    " 101",
    '0,"\n1',
]
CURRENCY_CODES = ["810", "643", "840", "036"]

VALID_CELLS = {
    "date": [
        "31.12.2017",
        "1.1.2018",
        " 15-1-2018 ",
        "1/16/2018",
        '"2018-01-31"',
        "20501231",
    ],
    "bigint": ["1", "2", " 3 ", "004", '"5"'],
    "int": ["0", "-1", "2147483647"],
    schemas.MONEY: ["1", "-2.5", "0.000000005", " 7.123456784 ", "0"],
    schemas.RATE: ["1", "61.5", "0.333333335"],
    "string": [ASSET, LIABILITY, "A", " ", '";"', '""""', "\x98"],
}
INVALID_CELLS = {
    "date": [
        "31.02.2018",
        "2018-1-5",
        "1.1.18",
        "01.01.0000",
        " ",
        "2018-01-05T00",
        "1.1.2018\t",
    ],
    "bigint": ["1.0", "+1", "9223372036854775808", "１", "1 2", "-"],
    "int": ["2147483648", "1e2"],
    schemas.MONEY: ["1,5", ".5", "5.", "1e3", "999999999999999.999999995", "NaN"],
    schemas.RATE: ["1000000", "x"],
    "string": ["x" * 200, 'a"b', '"a"b', '"a', "a;b"],
}


def generate_edge_case_tables(seed):
    """Generate random rows for every source table."""
    rng = Random(seed)
    return {
        schemas.POSTINGS: _generate_postings(rng),
        schemas.BALANCES: _generate_unique_rows(
            rng, schemas.BALANCES, 150, account_rk=range(1, 16)
        ),
        schemas.ACCOUNTS: _generate_unique_rows(
            rng,
            schemas.ACCOUNTS,
            50,
            data_actual_end_date=END_DATES,
            account_rk=range(1, 13),
            account_number=ACCOUNT_NUMBERS,
            char_type=[ASSET, ASSET, LIABILITY, LIABILITY, "A"],
            currency_code=CURRENCY_CODES,
        ),
        schemas.CURRENCIES: _generate_unique_rows(
            rng,
            schemas.CURRENCIES,
            8,
            currency_rk=range(1, 4),
            currency_code=[None, *CURRENCY_CODES],
        ),
        schemas.RATES: _generate_unique_rows(
            rng, schemas.RATES, 30, reduced_cource=[None, "0.5", "1", "57.12345678"]
        ),
        schemas.LEDGER: _generate_unique_rows(
            rng, schemas.LEDGER, 8, ledger_account=[101, 10101, 20202]
        ),
        schemas.DEALS: _add_duplicates(
            rng, _rows(rng, schemas.DEALS, 30, **_get_loan_ids(seed))
        ),
        schemas.HOLIDAYS: _add_duplicates(
            rng, _rows(rng, schemas.HOLIDAYS, 50, deal_rk=[None, *range(3, 14)])
        ),
        schemas.PRODUCTS: _add_duplicates(rng, _rows(rng, schemas.PRODUCTS, 8)),
        schemas.ETL_LOGS: _generate_log_entries(rng),
        schemas.EXTRACT_LINES: _generate_extract_lines(rng),
        schemas.REPORT_LINES: _generate_report_lines(rng),
    }


def _get_loan_ids(seed):
    """Return deal ID choices. Only even seeds get a null, as one in the mart masks all missing holidays."""
    return {"deal_rk": [*range(1, 10), *([] if seed % 2 else [None])]}


def _rows(rng, table, num_rows, **choices):
    default_choices = {
        "date": DAYS,
        "bigint": range(1, 5),
        "int": range(2),
        "string": ["", "Б", "б", ","],
        "boolean": [False, True],
        schemas.MONEY: AMOUNTS,
    }

    def get_choices(field):
        if field.name in choices:
            return choices[field.name]
        if table.versioning and field.name == table.versioning.end:
            return [*END_DATES, None, None, None]
        return [*default_choices[field.type], *[None] * field.nullable]

    return [
        tuple(rng.choice(get_choices(field)) for field in table.fields)
        for _ in range(num_rows)
    ]


def _generate_unique_rows(rng, table, max_rows, **choices):
    key_indices = [table.columns.index(name) for name in table.key]
    rows = _rows(rng, table, max_rows, **choices)
    return list(
        {tuple(row[index] for index in key_indices): row for row in rows}.values()
    )


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 4)


def _generate_postings(rng):
    accounts = [*range(1, 15), *[1] * 10, *[2] * 6]
    rows = []
    for _ in range(500):
        day = rng.choice(DAYS)
        credit = rng.choice(AMOUNTS)
        debit = credit if rng.random() < 0.8 else rng.choice(AMOUNTS)
        delay = timedelta(hours=rng.choice([-1, 0, 0, 0.5, 24, 24 * 17, 24 * 40]))
        received_at = datetime.combine(day, datetime.min.time()) + delay
        rows.append(
            (
                day,
                rng.choice(accounts),
                rng.choice(accounts),
                credit,
                debit,
                received_at,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_log_entries(rng):
    times = [
        datetime(2018, 3, 24, 20) + timedelta(minutes=30 * step) for step in range(120)
    ]
    times += [time + timedelta(microseconds=1) for time in times[::7]]
    rows = _rows(
        rng,
        schemas.ETL_LOGS,
        400,
        process_name=["load/1", "load/1", "load/2", "Load", "/"],
        start_time=times,
        end_time=[None] * 300 + times,
        status=["STARTED", "STARTED", "SUCCESS", "SUCCESS", "FAILED", "success", None],
        rows_processed=[None, -4, 0, 10, 10, 10, 20, 21, 2_147_483_647],
        error_message=[None, "", "ошибка\n" * 60],
    )
    ids = rng.sample(range(-50, 5000), len(rows))
    return [(log_id, *row[1:]) for log_id, row in zip(ids, rows, strict=True)]


def _generate_cell(rng, sql_type, error_rate):
    if rng.random() < error_rate:
        return rng.choice([*INVALID_CELLS[sql_type], "", '""', ""])
    return rng.choice(VALID_CELLS[sql_type])


def _generate_extract_lines(rng):
    lines = [("other_feed", 0, 1, "A;B"), ("other_feed", 0, 2, "1")]
    for feed_index, feed in enumerate(FEEDS):
        known_headers = list(feed.fields)
        layouts = [
            known_headers,
            [*reversed(known_headers), "NOTE", "", known_headers[0]],
            feed.required_headers,
            [
                header.lower() if header == feed.required_headers[-1] else header
                for header in known_headers
            ],
            ['"BROKEN', *known_headers],
            known_headers,
        ]
        for layout_index, headers in enumerate(layouts):
            file_id = 10 * feed_index + layout_index + 1
            if layout_index != len(layouts) - 1:
                lines.append((feed.name, file_id, 1, ";".join(headers)))
            types = [
                feed.fields[h].type if h in known_headers else "string" for h in headers
            ]
            for line_no in range(2, 60 if layout_index < 3 else 6):
                text = ";".join(
                    _generate_cell(rng, sql_type, 0.6 / len(types))
                    for sql_type in types
                )
                text = rng.choices([text, "", ";".join(headers)], [30, 1, 1])[0]
                lines.append((feed.name, file_id, 2 * line_no, text))
    return lines


def _generate_report_lines(rng):
    header = "from_date,to_date,ledger_account,chapter,balance_in_rub"
    amounts = ["0E-8", "", '""', "1.5e2", " -1.000000005 ", "12E-9"]
    invalid_lines = [
        "2016-01-01,2016-01-31,123456,,1",
        "2016-01-01,2016-01-31,,,1",
        "2016-01-01,31.01.2016,7,,1",
        "2016-01-01,2016-01-31,7,,1E15",
        '2016-01-01,2016-01-31,7,",1',
        "2016-01-01,2016-01-31,7",
    ]
    headers = [
        *[header] * 12,
        header.upper(),
        f"{header},note",
        f"{header},CHAPTER",
        "",
        None,
    ]
    lines = []
    for file_id in range(40):
        data_lines = [
            f"2016-01-01,2016-01-31,{rng.randrange(25):03}, ,{rng.choice(amounts)}"
            for _ in range(rng.randrange(4))
        ]
        data_lines += rng.sample(invalid_lines, rng.choice([0, 0, 0, 0, 0, 1, 2]))
        numbered_lines = enumerate([rng.choice(headers), "", *data_lines], start=1)
        lines += [
            (file_id, line_no, text)
            for line_no, text in numbered_lines
            if text is not None
        ]
    return lines
