"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from ledgerflow.llm.queries import PSEUDONYM_KEY_SETTING
from ledgerflow.sources.scratch import materialize
from tests.helpers import to_multiset
from tests.llm.corpus import documents, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = {
    1: prose(1, 100),
    2: prose(1, 100).replace("a", "A"),
    3: prose(2, 100),
    4: f"{prose(2, 100)} more",
    5: f"{prose(3, 50)} jane@example.org 1.2.1990",
    6: prose(4, 9000),
    7: "spam " * 50,
    8: None,
    9: "",
    None: prose(5, 40),
}
ROWS = [
    (doc_id, text, None, None, text and len(text) or None)
    for doc_id, text in TEXTS.items()
]


@pytest.fixture
def session(spark):
    keyed_session = spark.newSession()
    keyed_session.conf.set(PSEUDONYM_KEY_SETTING, "a key made up for the tests")
    return keyed_session


def write_tables(spark, folder, rows):
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    documents(spark, [], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(session, tmp_path):
    folder = write_tables(session, tmp_path, [*ROWS, ROWS[2]])
    results = [session.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(session, results[-1], folder)))

    assert [
        sorted(row.doc_id or 0 for row in result.collect()) for result in results[1:-1]
    ] == [
        [0, 1, 2, 3, 3, 4, 5, 6],
        [0, 2, 3, 4, 5, 6],
        [0, 2, 3, 5, 6],
        [0, 2, 3, 5, 6],
    ]
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    ((doc_id, text, _, _, n_chars, *_),) = to_multiset(results[4]) - to_multiset(
        results[0]
    )
    assert (doc_id, n_chars) == (5, len(text)) and "jane@" not in text
    assert {row.doc_id for row in results[5].filter("piece_no > 0").collect()} == {6}
    assert to_multiset(corpus_pipeline.run(session, folder)) == to_multiset(results[5])


def test_empty_corpus_returns_no_rows(session, tmp_path):
    assert corpus_pipeline.run(session, write_tables(session, tmp_path, [])).isEmpty()
