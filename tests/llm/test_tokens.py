"""Compare token encoding, decoding and counting with the reference tokenizer libraries."""

from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer, models, normalizers

from ledgerflow.llm import byte_bpe, queries
from ledgerflow.llm.plain_words import PlainWordCounter
from ledgerflow.llm.token_counts import (
    TokenCountTable,
    TokenCounter,
    count_tokens,
    frequent_pre_tokens,
)
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_edge_case_ids

ROWS = with_edge_case_ids(
    [*EDGE_CASE_TEXTS, "ab" * 30_000, " " * 999, prose(1, 30_000), prose(2, 9), "end"]
)


def generate_random_texts(count):
    rng = Random(0)
    parts = [
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        *" \n.,!" * 7,
        "'s",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(queries.vocabulary_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def ids_of(ranks):
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def sample(sample_folder):
    return to_multiset(
        pq.read_table(f"{sample_folder}/documents.parquet", columns=["doc_id", "text"])
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, ids_of):
    rows = [*ROWS, *enumerate(generate_random_texts(2000))]
    result = byte_bpe.decode(
        byte_bpe.encode(documents(spark, rows), ranks), ranks
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result
    ) == Counter(
        (doc_id, tuple(ids_of(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_encode_does_not_shuffle_positions(spark, ranks, capsys):
    byte_bpe.encode(documents(spark, ROWS[:4]), ranks).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 2


def test_null_and_unknown_ids_decode_to_null(spark, ranks):
    valid_id = ranks[b"a"]
    rows = enumerate(
        [None, [], [valid_id, None], [valid_id, -1], [10**6], [valid_id] * 2]
    )
    decoded_df = byte_bpe.decode(
        documents(spark, rows, "doc_id long, ids array<int>"), ranks
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"aa",
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_splitting_on_whitespace_preserves_token_counts(name):
    path = queries.vocabulary_path(name)
    texts = generate_random_texts(5000)
    counter = TokenCounter(Path(path).read_text("utf-8"), cache_size=100)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert counter.count(pa.array(texts)).tolist() == list(map(len, expected))
    assert len(counter.recent) + len(counter.older) <= 100


@pytest.mark.parametrize("table_size", [0, 50])
def test_counts_match_tokenizer_regardless_of_lookup_table_size(spark, table_size):
    path = queries.vocabulary_path(queries.TOKENIZER_FILE)
    encode = Tokenizer.from_file(path).encode
    assert to_multiset(
        count_tokens(documents(spark, ROWS), path, table_size)
    ) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in ROWS
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_plain_word_counts_match_full_tokenizer(name):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(name))
    rng = Random(0)
    letters = [
        chr(code) for code in (*range(128), *range(192, 256)) if chr(code).isalpha()
    ]
    plain_words = [
        rng.choice(["", " "]) + "".join(rng.choices(letters, k=rng.randint(1, 12)))
        for _ in range(5000)
    ]
    unsupported = [
        "",
        " ",
        "  two",
        "\nline",
        "end\n",
        "it's",
        "a1",
        "a×b",
        "e\u0301",
        "ΟΔΟΣ",
    ]
    lengths = PlainWordCounter(tokenizer).lengths(pa.array(plain_words + unsupported))
    assert lengths.tolist() == [
        *map(len, tokenizer.encode_batch(plain_words)),
        *[-1] * len(unsupported),
    ]


def test_plain_word_fast_path_is_disabled_by_multi_character_rules():
    path = queries.vocabulary_path(queries.TOKENIZER_FILE)
    with_added_token = Tokenizer.from_file(path)
    with_ligature = Tokenizer.from_file(path)
    with_added_token.add_tokens(["aer"])
    with_ligature.normalizer = normalizers.Replace("ae", "æ")
    for tokenizer in (with_added_token, with_ligature):
        assert PlainWordCounter(tokenizer).lengths(pa.array([" faerie"])).tolist() == [
            -1
        ]
        counts = TokenCounter(tokenizer.to_str(), 10).count(pa.array(["a faerie"]))
        assert counts.tolist() == [len(tokenizer.encode("a faerie"))]


def test_lookup_table_finds_exactly_its_stored_keys():
    keys = pa.array(map(str, range(3000)))
    counts = TokenCountTable(keys[:2000], np.arange(2000)).look_up(keys)
    assert counts.tolist() == [*range(2000), *[-1] * 1000]


def test_frequency_summaries_are_merged_across_partitions(spark):
    texts_df = spark.range(0, 200, 1, 20).selectExpr(
        "concat(id, ' of the of ', id) AS text"
    )
    assert set(frequent_pre_tokens(texts_df, 2).to_pylist()) == {" of", " the"}


def test_rejects_tokenizer_that_merges_across_whitespace(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, "?")).save(str(tmp_path / "whole.json"))
    with pytest.raises(ValueError, match="white space"):
        count_tokens(documents(spark, []), str(tmp_path / "whole.json"))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text_produce_no_tokens(spark, ranks, rows):
    docs_df = documents(spark, rows)
    path = queries.vocabulary_path(queries.TOKENIZER_FILE)
    assert byte_bpe.encode(docs_df, ranks).collect() == [(1, [])] * len(rows)
    assert count_tokens(docs_df, path).collect() == [(1, 0, 0)] * len(rows)


def test_round_trip_query_matches_tiktoken_on_sample(
    spark, sample_folder, sample, ids_of
):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert to_multiset(queries.token_round_trip(spark, sample_folder)) == Counter(
        (
            doc_id,
            len(ids_of(text)),
            digest(",".join(map(str, ids_of(text)))),
            digest(text),
        )
        for doc_id, text in sample
    )


def test_token_counts_query_matches_tokenizer_on_sample(spark, sample_folder, sample):
    encode = Tokenizer.from_file(queries.vocabulary_path(queries.TOKENIZER_FILE)).encode
    assert to_multiset(queries.token_counts(spark, sample_folder)) == Counter(
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 2048)
        for doc_id, text in sample
    )
