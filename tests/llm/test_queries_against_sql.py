"""Compare corpus queries with their reference SQL on sample data and edge-case texts."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow.llm import queries, queries_sql
from tests.helpers import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

CASES = {
    queries.exact_copy_groups: queries_sql.EXACT_COPY_GROUPS,
    queries.near_copy_components: queries_sql.NEAR_COPY_COMPONENTS,
    queries.archive_round_trip: queries_sql.ARCHIVED_PAYLOADS,
    queries.quality_verdicts: queries_sql.QUALITY_SIGNALS,
}


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 6,
        "x\n\nx\r\n x\nx\n \n \n",
        "#1 *$%&|<>",
        prose(1, 300),
    ] * 2
    ids = pa.array(range(len(texts)))
    nulls = pa.nulls(len(texts), pa.string())
    tables = {
        "documents": {"doc_id": ids, "text": texts, "lang": nulls},
        "pages": {"page_id": ids, "url": nulls, "html": texts},
        "labels": {"doc_id": ids, "quality": nulls.cast(pa.int32())},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["larger_folder", "odd_folder"])
@pytest.mark.parametrize("query", CASES)
def test_query_matches_reference_sql(request, spark, query, tables):
    folder = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(CASES[query]).to_arrow_table()
    assert_tables_equal(
        query(spark, folder).toArrow().select(range(expected.num_columns)), expected
    )
