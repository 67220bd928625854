"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerflow import schemas
from ledgerflow.plans.extracts import FEEDS

SOURCE_TABLES = (
    *(feed.table for feed in FEEDS),
    schemas.DEALS,
    schemas.HOLIDAYS,
    schemas.PRODUCTS,
    schemas.ETL_LOGS,
    schemas.EXTRACT_LINES,
    schemas.REPORT_LINES,
)

# Force the large-data code paths on small tables: broadcast joins are disabled, hot keys are
# salted, and long sequences span several blocks.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    schemas.MONEY: (pa.decimal128(23, 8), lambda value: Decimal(str(value))),
    schemas.RATE: (pa.decimal128(14, 8), lambda value: Decimal(str(value))),
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
}


def make_arrow_table(table, rows):
    """Build an Arrow table from tuples. Dates, timestamps and amounts may be given as strings."""
    columns = {}
    for index, field in enumerate(table.fields):
        arrow_type, convert = _ARROW_TYPES[field.type]
        values = [None if row[index] is None else convert(row[index]) for row in rows]
        columns[field.name] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_df(spark, table, rows):
    """Build a DataFrame from tuples using the table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_source_folder(folder, rows_by_table):
    """Write a source folder with the given rows per table; all other tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            f"{folder}/{table.name}.parquet",
        )
    return str(folder)


def write_files(folder, files):
    """Write text files with CRLF line endings from a mapping of file name to lines."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        Path(folder, name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(folder)


def run_sql(folder, sql):
    """Run a DuckDB query against a source folder and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_multiset(result):
    """Return the rows of a DataFrame or an Arrow table as a multiset of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert actual_rows - expected_rows == expected_rows - actual_rows == Counter()


def read_audit_trail(warehouse, process_name):
    """Return a process's audit entries in order, as (status, row count, error) tuples."""
    entries = (
        warehouse.audit.read().filter(f"process_name = '{process_name}'").collect()
    )
    return [(e.status, e.rows_processed, e.error_message) for e in sorted(entries)]


def list_data_files(warehouse, table):
    """Return the relative paths of a table's Parquet files. Rewritten files get new paths."""
    folder = Path(str(warehouse.root), table.name)
    return {str(path.relative_to(folder)) for path in folder.rglob("*.parquet")}
