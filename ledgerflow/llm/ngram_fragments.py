"""Vertical partitioning of document n-gram sets.

N-grams are globally ordered by their 64-bit hashes. The hash space is range-partitioned into a few
*fragments*, and each fragment into *slices* small enough for a single task. A slice receives every
document containing one of its n-grams, so it can drop n-grams that occur in only one document,
which cannot contribute to an overlap, and rank the rest by document frequency.

N-grams that occur in the same documents are interchangeable and share a *token*, which encodes
their document frequency in the high bits and a hash of those documents in the low bits. A shared
passage therefore collapses to a single token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from ledgerflow.llm import arrays
from ledgerflow.llm.runtime import store, materialize_with_metric
from ledgerflow.llm.words import TokenizedTexts, mix64
from ledgerflow.operators.skew import get_shuffle_partitions

# Size of a set's parity bitmap in 64-bit words. The bitmap has one bit per hash residue.
PARITY_WORDS = 16

# An n-gram below the minimum document frequency in every block is too rare to overload a slice.
# So is one outside the top _MAX_HOT_NGRAMS, a limit that also bounds the broadcast size.
_MIN_BLOCK_FREQUENCY = 8
_MAX_HOT_NGRAMS = 2**18

_SIGNATURE_BITS = 54

_PROFILE_SCHEMA = """
    sets array<struct<
        row_key: long, doc_id: long, size: long, digest: binary, parity: array<long>>>,
    frequent array<struct<ngram: long, frequency: long, signature: long>>,
    n_entries long"""
_SLICE_SCHEMA = pa.schema(
    {
        "slice": pa.int32(),
        "row_keys": pa.binary(),
        "counts": pa.binary(),
        "ngrams": pa.binary(),
    }
)
_SHARED_NGRAM_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "fragment": pa.int32()}
    | dict.fromkeys(["row_keys", "numbers", "tokens"], pa.binary())
)
_SEGMENT_SCHEMA = """
    row_key long, fragment int, ngrams array<long>,
    tokens array<struct<token: long, weight: long>>"""


def partition_vertically(
    texts: DataFrame, width: int, fragments: int, entries_per_slice: int
) -> tuple[DataFrame, DataFrame]:
    """Build two materialized tables from rows of ``row_key``, ``doc_id`` and non-null ``text``.

    The first holds the ``size``, ``digest`` and ``parity`` of each row's n-gram set. The second has
    one segment per row key and ``fragment`` with shared n-grams: their ids in ``ngrams``, and their
    ``tokens``, each weighted by its n-gram count. Both shuffles, first by slice and then back by
    document, move packed arrays instead of individual n-grams.
    """
    spark = texts.sparkSession
    profiles, n_entries = materialize_with_metric(
        texts.mapInArrow(partial(_profile_blocks, width=width), _PROFILE_SCHEMA),
        "coalesce(sum(n_entries), 0)",
    )
    slices_per_fragment = ceil(
        max(n_entries / entries_per_slice, get_shuffle_partitions(spark)) / fragments
    )
    n_slices = slices_per_fragment * fragments
    hot_lookup = _find_hot_ngrams(profiles, least_frequency=n_entries / n_slices / 8)
    partitioner = spark.sparkContext.broadcast(
        _NgramPartitioner(width, fragments, slices_per_fragment, *hot_lookup)
    )
    segments = (
        texts.mapInArrow(
            lambda batches: partitioner.value.cut(batches),
            from_arrow_schema(_SLICE_SCHEMA),
        )
        .repartitionById(n_slices, "slice")
        .groupBy("slice")
        .applyInArrow(
            lambda rows: partitioner.value.shared_ngrams(rows),
            from_arrow_schema(_SHARED_NGRAM_SCHEMA),
        )
        .repartitionById(n_slices, "bucket")
        .groupBy("bucket")
        .applyInArrow(_segments, _SEGMENT_SCHEMA)
    )
    return profiles.selectExpr("inline(sets)"), store(segments)


@dataclass(frozen=True)
class _NgramPartitioner:
    """Assigns n-grams to slices, salting hot ones by document across their fragment's slices.

    No single slice sees all documents of a hot n-gram, so its id and token come from the lookup
    arrays held here.
    """

    width: int
    fragments: int
    per_fragment: int
    hot_ngrams: np.ndarray
    hot_tokens: np.ndarray

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition n-grams into slices, emitting one packed row per block of texts and slice."""
        for block, ngrams, offsets in _iter_ngram_sets(batches, self.width):
            row_keys = np.repeat(block["row_key"].to_numpy(), np.diff(offsets))
            slice_ids = self._range_of(ngrams)
            hot_indices = np.flatnonzero(self._hot_places(ngrams) >= 0)
            slice_ids[hot_indices] -= slice_ids[hot_indices] % self.per_fragment
            slice_ids[hot_indices] += mix64(row_keys[hot_indices]) % self.per_fragment
            slice_ids = slice_ids.astype(
                np.min_scalar_type(self.fragments * self.per_fragment)
            )
            order = np.argsort(slice_ids, kind="stable")
            rows = []
            for start, stop in pairwise(
                [*arrays.find_run_starts(slice_ids[order]), len(order)]
            ):
                indices = order[start:stop]
                run_starts = arrays.find_run_starts(row_keys[indices])
                keys = arrays.compress_ints(row_keys[indices[run_starts]], np.int64)
                counts = arrays.compress_ints(np.diff(run_starts, append=len(indices)))
                rows.append(
                    (
                        int(slice_ids[indices[0]]),
                        keys,
                        counts,
                        ngrams[indices].tobytes(),
                    )
                )
            yield arrays.to_record_batch(rows, _SLICE_SCHEMA)

    def shared_ngrams(self, slice_rows: pa.Table) -> pa.Table:
        """Return the shared n-grams of one slice, packed into one row per document bucket."""
        slice_id = slice_rows["slice"][0].as_py()
        row_keys, ngram_ids, _ = entries = self._shared_entries(slice_rows, slice_id)
        order = np.argsort(mix64(row_keys), kind="stable")
        # Duplicate rows share a row key, so deduplicate to count their n-grams only once.
        order = order[arrays.find_run_starts(row_keys[order], ngram_ids[order])]
        buckets = self._range_of(mix64(row_keys[order]))
        rows = []
        for start, stop in pairwise([*arrays.find_run_starts(buckets), len(order)]):
            packed = (
                arrays.compress_ints(column[order[start:stop]], np.int64)
                for column in entries
            )
            rows.append((int(buckets[start]), slice_id // self.per_fragment, *packed))
        return pa.table(arrays.to_record_batch(rows, _SHARED_NGRAM_SCHEMA))

    def _shared_entries(
        self, slice_rows: pa.Table, slice_id: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row key, n-gram id and token for each occurrence of a shared n-gram."""
        row_keys = np.concatenate(
            [
                np.repeat(arrays.unpack(keys, np.int64), arrays.unpack(counts))
                for keys, counts in arrays.iter_tuples(
                    [slice_rows.select(["row_keys", "counts"])]
                )
            ]
        )
        ngrams = np.frombuffer(b"".join(slice_rows["ngrams"].to_pylist()), np.uint64)
        row_keys = row_keys[np.argsort(ngrams)]
        ngrams = np.sort(ngrams)
        duplicate_indices = np.flatnonzero(ngrams[1:] == ngrams[:-1])
        is_shared = self._hot_places(ngrams) >= 0
        is_shared[duplicate_indices] = is_shared[duplicate_indices + 1] = True
        row_keys = row_keys[is_shared]

        ngrams, frequencies, signatures = _summarize_postings(
            ngrams[is_shared], row_keys
        )
        hot_ranks = self._hot_places(ngrams)
        ngram_ids = np.where(
            hot_ranks < 0, (slice_id << 32) + np.arange(len(ngrams)), -1 - hot_ranks
        )
        tokens = _encode_tokens(frequencies, signatures)
        tokens[hot_ranks >= 0] = self.hot_tokens[hot_ranks[hot_ranks >= 0]]
        return (
            row_keys,
            np.repeat(ngram_ids, frequencies),
            np.repeat(tokens, frequencies),
        )

    def _range_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's range index, with one equal-width hash range per slice."""
        return (hashes >> 32) * (self.fragments * self.per_fragment) >> 32

    def _hot_places(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's index in ``hot_ngrams``, or -1 if it is not hot."""
        return pc.index_in(ngrams, pa.array(self.hot_ngrams)).fill_null(-1).to_numpy()


def _segments(shared: pa.Table) -> pa.Table:
    """Merge one document bucket's shared n-grams from all slices into segments."""
    row_keys, ngram_ids, tokens = (
        [arrays.unpack(packed, np.int64) for packed in shared[name].to_pylist()]
        for name in ("row_keys", "numbers", "tokens")
    )
    fragments = np.repeat(shared["fragment"].to_numpy(), list(map(len, row_keys)))
    row_keys, ngram_ids, tokens = map(np.concatenate, (row_keys, ngram_ids, tokens))
    order = np.lexsort((tokens, fragments, row_keys))
    row_keys = row_keys[order]
    fragments = fragments[order]
    tokens = tokens[order]

    token_starts = arrays.find_run_starts(row_keys, fragments, tokens)
    weights = np.diff(token_starts, append=len(row_keys))
    weighted_tokens = pa.StructArray.from_arrays(
        [tokens[token_starts], weights], ["token", "weight"]
    )
    offsets = np.append(arrays.find_run_starts(row_keys, fragments), len(row_keys))
    return pa.table(
        {
            "row_key": row_keys[offsets[:-1]],
            "fragment": fragments[offsets[:-1]],
            "ngrams": arrays.to_list_array(ngram_ids[order], offsets),
            "tokens": arrays.to_list_array(
                weighted_tokens, token_starts.searchsorted(offsets)
            ),
        }
    )


def _find_hot_ngrams(
    profiles: DataFrame, least_frequency: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams frequent enough to overload a slice, along with their tokens."""
    hot_table = (
        profiles.selectExpr("inline(frequent)")
        .groupBy("ngram")
        .agg(
            expr("sum(frequency) AS frequency"), expr("bit_xor(signature) AS signature")
        )
        .where(col("frequency") >= least_frequency)
        .orderBy(desc("frequency"))
        .limit(_MAX_HOT_NGRAMS)
        .toArrow()
    )
    ngrams, frequencies, signatures = (
        column.to_numpy() for column in hot_table.columns
    )
    return ngrams.view(np.uint64), _encode_tokens(
        frequencies, signatures.view(np.uint64)
    )


def _profile_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts, summarizing its n-gram sets and frequent n-grams."""
    for block, ngrams, offsets in _iter_ngram_sets(batches, width):
        sizes = np.diff(offsets)
        n_bits = 64 * PARITY_WORDS
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        residue_counts = np.zeros(len(sizes) * n_bits, np.uint8)
        np.add.at(
            residue_counts,
            row_indices * n_bits + (ngrams % n_bits).view(np.int64),
            np.uint8(1),
        )
        parity = np.packbits(residue_counts & 1).view(np.int64)
        sets = {
            "row_key": block["row_key"],
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": [
                xxh3_128_digest(ngrams[start:stop]) for start, stop in pairwise(offsets)
            ],
            "parity": arrays.to_list_array(
                parity, np.arange(len(offsets)) * PARITY_WORDS
            ),
        }
        order = np.argsort(ngrams)
        postings = _summarize_postings(
            ngrams[order], block["row_key"].to_numpy()[row_indices[order]]
        )
        frequent = {
            name: column[postings[1] >= _MIN_BLOCK_FREQUENCY].view(np.int64)
            for name, column in zip(
                ("ngram", "frequency", "signature"), postings, strict=True
            )
        }
        yield pa.record_batch(
            {
                "sets": _to_single_row_list(sets),
                "frequent": _to_single_row_list(frequent),
                "n_entries": [len(ngrams)],
            }
        )


def _iter_ngram_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for block in arrays.split_batches(batches, "text"):
        yield block, *TokenizedTexts.of(pc.ascii_lower(block["text"])).ngram_sets(width)


def _summarize_postings(
    ngrams: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct n-gram with its frequency and a hash of its row keys.

    ``ngrams`` must be sorted, and ``owners`` holds the row key of each occurrence.
    """
    starts = arrays.find_run_starts(ngrams)
    frequencies = np.diff(starts, append=len(ngrams))
    return ngrams[starts], frequencies, np.add.reduceat(mix64(~owners), starts)


def _encode_tokens(frequencies: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    log_frequencies = (8 * np.log2(frequencies)).astype(np.int64)
    return log_frequencies << _SIGNATURE_BITS | (
        signatures >> 64 - _SIGNATURE_BITS
    ).view(np.int64)


def _to_single_row_list(columns: dict) -> pa.ListArray:
    entries = pa.record_batch(columns).to_struct_array()
    return arrays.to_list_array(entries, np.array([0, len(entries)]))
