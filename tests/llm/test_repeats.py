"""Compare repeated-substring removal with a brute-force sliding-window count."""

import re
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.queries import repeated_passages
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.run_index import RunLengthIndex, suffix_array
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_edge_case_ids


def brute_force_removals(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = [
        [hash(t[i : i + width]) for i in range(len(t) - width + 1)] for _, t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, text), doc_windows in zip(texts, windows, strict=True):
        removal_mask = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + width] = True
        span_count = sum(is_removed for is_removed, _ in groupby(removal_mask))
        yield doc_id, len(text), span_count, np.frombuffer(text, np.uint8)[
            ~removal_mask
        ].tobytes()


def brute_force_passages(rows, width):
    windows = []
    for _, text in rows:
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        words = tuple(match[0] for match in matches)
        windows.append(
            [
                (
                    hash(words[i : i + width]),
                    matches[i].start(),
                    matches[i + width - 1].end(),
                )
                for i in range(len(words) - width + 1)
            ]
        )
    counts = Counter(window for doc_windows in windows for window, _, _ in doc_windows)
    for doc_windows in windows:
        spans = []
        for window, start, stop in doc_windows:
            if counts[window] > 1:
                spans.append(
                    (spans.pop()[0] if spans and start <= spans[-1][1] else start, stop)
                )
        yield tuple(spans)


def assert_passages_match_brute_force(spark, rows, passage_words, width, **options):
    result_df = remove_repeats(
        documents(spark, rows), width, passage_words=passage_words, **options
    )
    actual = Counter(
        (
            row.doc_id,
            row.n_bytes,
            len(row.spans),
            bytes(row.kept),
            tuple(map(tuple, row.passages)),
        )
        for row in result_df.collect()
    )
    expected = zip(
        brute_force_removals(rows, width),
        brute_force_passages(rows, passage_words),
        strict=True,
    )
    assert actual == Counter((*removal, passages) for removal, passages in expected)


def assert_removals_match_brute_force(spark, rows, width, **options):
    result_df = remove_repeats(documents(spark, rows), width, **options)
    actual = to_multiset(
        result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    )
    assert actual == Counter(brute_force_removals(rows, width))


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", max_size=25).map(str.encode), min_size=1, max_size=5))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    expected = [
        max(
            [
                0,
                *(
                    len(commonprefix([suffix, other]))
                    for other in suffixes[:i] + suffixes[i + 1 :]
                ),
            ]
        )
        for i, suffix in enumerate(suffixes)
    ]
    actual = np.maximum(*RunLengthIndex(texts).matching_statistics(limit=9))
    assert actual.tolist() == [min(length, 9) for length in expected]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"a" * 40, b"ab" * 30, prose(1, 20).encode()])
    )
)
def test_suffix_array_fully_sorts_long_repeats(parts):
    text = b"".join(parts) + b"\x00"
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_duplicates_add_few_runs_to_index():
    text = prose(1, 200).encode()
    assert (
        RunLengthIndex([text] * 50).run_count <= RunLengthIndex([text]).run_count + 100
    )


def test_removal_handles_edge_cases_overlaps_and_length_boundary(spark):
    passage = "".join(Random(1).choices("abcdefgh", k=400))
    long_text = prose(2, 9000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"x{passage}y",
        f"p{passage}q",
        f"1{passage[:399]}2",
        passage[:200],
        passage[200:],
        "z" * 400,
        "w" * 401,
        "é" + "ab" * 300 + "ü",
        f"é{prose(3, 90)}é",
        f"ũ{prose(3, 90)}è",
        f"{long_text} {long_text[2900:3500]}",
        prose(4, 100),
        prose(5, 100),
    ]
    assert_removals_match_brute_force(spark, with_edge_case_ids(texts), 400)


@pytest.mark.parametrize("width", [7, 60])
def test_finds_all_matches_when_buckets_exceed_index_size(spark, as_if_large, width):
    rng, base_text = Random(width), prose(6, 50)
    texts = [base_text] * 20
    for _ in range(60):
        pos = rng.randrange(len(base_text))
        texts.append(
            base_text[:pos]
            + rng.choice("XY")
            + base_text[pos:]
            + rng.choice("123456789")
        )
    assert_removals_match_brute_force(
        spark, with_edge_case_ids(texts), width, index_bytes=3000
    )


def test_passage_below_byte_threshold_is_reported_but_not_removed(spark, tmp_path):
    words = [f"w{i}" for i in range(51)]
    passage = " ".join(words)
    texts = [
        f"{prose(1, 80)} {passage} x",
        f"{passage}\ny",
        " ".join(words[1:]),
        prose(2, 900),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = repeated_passages(spark, str(tmp_path))
    assert to_multiset(
        result_df.select("doc_id", "n_removed", "n_passage_bytes")
    ) == Counter([(0, 0, 193), (1, 0, 193), (2, 0, 0), (3, 0, 0)])


def test_passage_detection_handles_edge_cases_and_whitespace_variants(spark):
    passage = prose(1, 51)
    long_text = prose(2, 3000).split()
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        "\t" + passage.replace(" ", " \r\n") + "\x0c",
        f"x{passage}",
        f"{passage}\x00",
        passage.upper(),
        " ".join(passage.split()[:25]),
        " ".join(passage.split()[25:]),
        "y " * 51,
        "z " * 52,
        "a b " * 900,
        " ".join(long_text + long_text[490:541]),
        " ".join(long_text[1000:2100]),
        prose(4, 60),
        prose(5, 60),
    ]
    assert_passages_match_brute_force(spark, with_edge_case_ids(texts), 51, 400)


def test_finds_passages_too_frequent_or_too_long_to_index(spark, as_if_large):
    rng, base_words = Random(1), prose(6, 50).split()
    texts = [" ".join(base_words)] * 20
    for i in range(40):
        pos = rng.randrange(len(base_words))
        texts.append(" ".join([*base_words[:pos], str(i), *base_words[pos:]]))
    texts += [" ".join(prose(seed, 90).replace(" ", "") for seed in range(9))] * 12
    assert_passages_match_brute_force(
        spark, with_edge_case_ids(texts), 9, 400, index_bytes=3000
    )


@pytest.mark.parametrize("texts", [[], [None, " " * 60]])
def test_input_without_words_has_no_passages(spark, texts):
    assert_passages_match_brute_force(spark, list(enumerate(texts)), 51, 400)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force_on_sample(spark, sample_folder):
    rows = to_multiset(
        pq.read_table(f"{sample_folder}/documents.parquet", columns=["doc_id", "text"])
    )
    passages = brute_force_passages(rows, 51)
    passage_bytes = (sum(stop - start for start, stop in spans) for spans in passages)
    expected = zip(brute_force_removals(rows, 400), passage_bytes, strict=True)
    assert to_multiset(repeated_passages(spark, sample_folder)) == Counter(
        (
            doc_id,
            size,
            size - len(retained),
            span_count,
            sha256(retained).hexdigest(),
            n_passage_bytes,
        )
        for (doc_id, size, span_count, retained), n_passage_bytes in expected
    )
