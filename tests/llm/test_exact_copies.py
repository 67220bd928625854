"""Tests for the extendible hash index: duplicate groups against a dict reference, and file layout."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from ledgerflow.llm.exact_copies import ExactDedupIndex
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_edge_case_ids

VARIED_TEXTS = [prose(seed % 200, 10) for seed in range(300)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ONE",
    "one ",
    "É",
    "é",
    "Éa",
    "ÉA",
    "K",
    "K",
    *["Hot"] * 200,
    *VARIED_TEXTS,
]


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0))):
        groups[(text or "").encode().lower()].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    ("page_bytes", "key_bits"), [(2**26, 64), (8000, 64), (8000, 2)]
)
def test_groups_match_brute_force_with_splits_overflows_and_collisions(
    spark, tmp_path, page_bytes, key_bits
):
    rows = with_edge_case_ids([prose(1, 9000) + "a", prose(1, 9000) + "b", *TEXTS])
    df = documents(spark, rows)
    ExactDedupIndex.build(df, str(tmp_path), page_bytes, key_bits)

    reopened = ExactDedupIndex(spark, str(tmp_path))
    expected = brute_force_duplicate_groups(rows)
    assert to_multiset(reopened.groups()) == expected
    deduplicated = to_multiset(reopened.survivors())
    assert deduplicated <= to_multiset(df)
    assert Counter(row[0] for row in deduplicated.elements()) == Counter(
        doc_id for doc_id, _, _, is_canonical, _ in expected if is_canonical
    )


def test_only_overfull_buckets_split_and_duplicates_use_overflow_pages(spark, tmp_path):
    index = ExactDedupIndex.build(
        documents(spark, enumerate(TEXTS)), str(tmp_path), page_bytes=6000
    )
    slots = index.directory.orderBy("slot").collect()
    global_depth = max(slot.depth for slot in slots)
    assert [slot.slot for slot in slots] == list(range(2**global_depth))
    assert all(slot.prefix == slot.slot >> global_depth - slot.depth for slot in slots)
    assert min(slot.depth for slot in slots) < global_depth
    assert [slot.depth for slot in slots if slot.pages > 1] == [global_depth]
    assert max(to_multiset(index.entries.select("page")).values()) < 80


@pytest.mark.parametrize("key_bits", [64, 2])
def test_incremental_inserts_match_brute_force_over_all_rows(spark, tmp_path, key_bits):
    rows = with_edge_case_ids(TEXTS)
    initial_rows = rows[10::2]
    large_batch = rows[11::2]
    small_batch = rows[:10]
    initial_index = ExactDedupIndex.build(
        documents(spark, initial_rows), str(tmp_path / "0"), 16_000, key_bits
    )
    expanded_index = initial_index.insert(
        documents(spark, large_batch), str(tmp_path / "1")
    )
    final_index = expanded_index.insert(
        documents(spark, small_batch + small_batch), str(tmp_path / "2")
    )

    expected = brute_force_duplicate_groups(rows + small_batch)
    assert to_multiset(final_index.groups()) == expected
    deduplicated = to_multiset(final_index.survivors())
    assert deduplicated <= to_multiset(documents(spark, rows))
    assert deduplicated.total() == sum(
        is_canonical for _, _, _, is_canonical, _ in expected
    )
    assert expanded_index.directory.count() > initial_index.directory.count()
    assert spark.read.parquet(f"{tmp_path}/2/pages").count() == len(
        small_batch + small_batch
    )
    assert to_multiset(
        ExactDedupIndex(spark, *initial_index.folders).groups()
    ) == brute_force_duplicate_groups(initial_rows)


def test_builds_empty_index_and_accepts_inserts(spark, tmp_path):
    index = ExactDedupIndex.build(documents(spark, []), str(tmp_path))
    assert index.groups().isEmpty() and index.survivors().isEmpty()
    updated_index = index.insert(
        documents(spark, [(1, None), (2, "")]), str(tmp_path / "more")
    )
    assert to_multiset(updated_index.groups()) == brute_force_duplicate_groups(
        [(1, None), (2, "")]
    )
