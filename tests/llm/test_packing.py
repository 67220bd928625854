"""Tests for sequence packing: worked examples and checks that every token is packed exactly once."""

from collections import Counter, defaultdict
from itertools import accumulate

from ledgerflow.llm import queries
from ledgerflow.llm.packing import SEQUENCE_LENGTHS, best_fit, pack
from tests.helpers import to_multiset
from tests.llm.corpus import documents

SCHEMA = "doc_id long, n_tokens long"
COSTS = {4: 6, 8: 9, 16: 20}


def validate_bins(rows, capacities):
    bins = defaultdict(list)
    for row in sorted(
        (row for row in rows if row.n_tokens), key=lambda row: row.bin_offset
    ):
        bins[row.bin_id, row.bin_tokens, row.bin_capacity].append(row)
    assert len({bin_id for bin_id, _, _ in bins}) == len(bins)
    for (_, bin_tokens, capacity), chunks in bins.items():
        end_offsets = accumulate(chunk.n_tokens for chunk in chunks)
        assert [0, *end_offsets] == [
            *(chunk.bin_offset for chunk in chunks),
            bin_tokens,
        ]
        assert capacity == min(size for size in capacities if size >= bin_tokens)
    return bins


def test_best_fit_opens_cheapest_bin_size_and_fills_tightest_bin():
    sizes = [13, 6, 5, 3, 2, 2, 2]
    packed = [
        (b.capacity, [sizes[index] for index in b.pieces])
        for b in best_fit(sizes, COSTS)
    ]
    assert packed == [(16, [13, 3]), (8, [6, 2]), (8, [5, 2]), (4, [2])]


def test_bins_are_downsized_to_fit_contents():
    assert [b.capacity for b in best_fit([6, 6, 6], {6: 7, 10: 10})] == [6, 6, 6]


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -5), (4, 32), (5, 35), (None, 7), (6, 7), (6, 7)]
    packed = pack(documents(spark, rows, SCHEMA), COSTS, shard_pieces=4).collect()
    validate_bins(packed, COSTS)
    assert {row.doc_id for row in packed if row.bin_id is None} == {1, 2, 3}
    assert Counter(row[:4] for row in packed if row.n_tokens) == Counter(
        [(4, 0, 0, 16), (4, 1, 16, 16), (5, 0, 0, 16), (5, 1, 16, 16), (5, 2, 32, 3)]
        + [(None, 0, 0, 7), (6, 0, 0, 7), (6, 0, 0, 7)]
    )
    assert pack(documents(spark, [], SCHEMA)).isEmpty()


def test_result_is_independent_of_partitioning(spark):
    lengths = spark.range(500).selectExpr("id AS doc_id", "id % 19 AS n_tokens")
    assert to_multiset(pack(lengths, COSTS, 100)) == to_multiset(
        pack(lengths.repartition(3), COSTS, 100)
    )


def test_skewed_ids_are_distributed_across_shards(spark, as_if_large):
    lengths = spark.range(2000).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS doc_id", "3 AS n_tokens"
    )
    shard_sizes = Counter(
        row.bin_id >> 32 for row in pack(lengths, COSTS, 100).collect()
    )
    assert max(shard_sizes.values()) < 150


def test_query_packs_all_tokens_with_low_padding(spark, larger_folder):
    bins = validate_bins(
        queries.packed_sequences(spark, larger_folder).collect(), SEQUENCE_LENGTHS
    )
    (total_tokens,) = (
        queries.token_counts(spark, larger_folder).selectExpr("sum(n_tokens)").first()
    )
    assert sum(bin_tokens for _, bin_tokens, _ in bins) == total_tokens
    assert sum(capacity for _, _, capacity in bins) < 1.01 * total_tokens
