"""Map-side token counting with a two-tier lookup, which avoids shuffling the pre-token stream.

Texts are split into pre-tokens where whitespace begins and where punctuation follows a word. The
supported tokenizers never merge across these boundaries, so a text's token count is the sum over
its pre-tokens. The first tier is a broadcast table of token counts for the corpus's most frequent
pre-tokens. The second is a cache in each Python worker. Only pre-tokens that miss both are encoded.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import batched, repeat
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from tokenizers import Tokenizer
from xxhash import xxh32_intdigest

from ledgerflow.llm.arrays import (
    iter_block_bounds,
    to_byte_buffer,
    split_batches,
    to_list_array,
    segment_sums,
)
from ledgerflow.llm.documents import sanitize_utf8
from ledgerflow.llm.plain_words import PlainWordCounter
from ledgerflow.llm.runtime import prepare_workers, materialize_with_metric
from ledgerflow.sources.scratch import release

# Longer pre-tokens are re-encoded instead of cached, which bounds the memory use of both tiers.
MAX_KEY_BYTES = 48

_SUMMARIES_PER_MERGE = 4
_COUNT_BATCHES_PER_MERGE = 3
_MISSES_PER_CALL = 250
_EMPTY_COUNTS = pa.table(
    {"values": pa.array([], pa.string()), "counts": pa.array([], pa.int64())}
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?'))
_PROBE_TEXT = " It's 42 o'clock,  isn't\tit?\n\nYes:  café \n done. "


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    table_size: int = 2**18,
    cache_size: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using a ``tokenizers`` JSON file.

    No special tokens, padding or truncation are applied, and a special token's string in the text
    counts as that token. The broadcast table holds at most ``table_size`` pre-tokens of up to
    ``MAX_KEY_BYTES``, and each worker caches at most ``cache_size``; neither setting affects the
    counts. Raises ``ValueError`` if the tokenizer is found to merge across pre-token boundaries.

    Null or empty texts have 0 bytes and 0 tokens, and long texts are counted in full. Each input
    row produces one output row, including rows with null or duplicate ids, so empty input gives
    empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    driver_counter = TokenCounter(tokenizer_json, cache_size)
    if not driver_counter.respects_cuts():
        raise ValueError(
            f"{tokenizer_file} does not end words at white space and punctuation"
        )

    top_pre_tokens = frequent_pre_tokens(documents, table_size)
    table = TokenCountTable(
        top_pre_tokens, driver_counter.encoded_lengths(top_pre_tokens)
    )
    broadcast_counter = spark.sparkContext.broadcast(
        TokenCounter(tokenizer_json, cache_size, table)
    )

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for start, stop in iter_block_bounds(texts):
            counts[start:stop] = broadcast_counter.value.count(texts[start:stop])
        return pa.array(counts)

    return documents.select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        n_tokens(sanitize_utf8()).alias("n_tokens"),
    )


def frequent_pre_tokens(documents: DataFrame, size: int) -> pa.Array:
    """Return the approximate top ``size`` pre-tokens by frequency, up to ``MAX_KEY_BYTES`` each.

    Each task builds one bounded top-k summary, and the summaries are merged by tree reduction.
    """
    schema = "summary array<struct<values: string, counts: long>>"
    texts = documents.select(sanitize_utf8().alias("text"))
    materialized, n_summaries = materialize_with_metric(
        texts.mapInArrow(partial(_summarize_partition, size=size), schema)
    )
    summaries = materialized
    while n_summaries > 1:
        n_summaries = ceil(n_summaries / _SUMMARIES_PER_MERGE)
        summaries = summaries.repartition(n_summaries).mapInArrow(
            partial(_merge_summaries, size=size), schema
        )
    summary = summaries.toArrow()["summary"].combine_chunks().flatten()
    release(materialized)
    return summary.field("values").cast(pa.string())


class TokenCountTable:
    """Array-backed open-addressing hash table with exact keys and a load factor of at most 0.5."""

    def __init__(self, keys: pa.Array, lengths: np.ndarray) -> None:
        self._keys = keys
        self._lengths = lengths.astype(np.uint16)
        self._slots = np.full(2 * len(keys) + 1, -1, np.int32)
        entries = np.arange(len(keys))
        positions = self._first_places(keys)
        while len(entries):
            is_free = self._slots[positions] < 0
            self._slots[positions[is_free]] = entries[is_free]
            collided = self._slots[positions] != entries
            entries = entries[collided]
            positions = (positions[collided] + 1) % len(self._slots)

    def look_up(self, keys: pa.Array) -> np.ndarray:
        """Return each key's token count, or -1 on a miss, using vectorised linear probing."""
        lengths = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        positions = self._first_places(keys)
        while (occupied := self._slots[positions] >= 0).any():
            pending = pending[occupied]
            positions = positions[occupied]
            entries = self._slots[positions]
            found = np.asarray(pc.equal(self._keys.take(entries), keys.take(pending)))
            lengths[pending[found]] = self._lengths[entries[found]]
            pending = pending[~found]
            positions = (positions[~found] + 1) % len(self._slots)
        return lengths

    def _first_places(self, keys: pa.Array) -> np.ndarray:
        hashes = map(
            xxh32_intdigest, keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.int64, len(keys)) % len(self._slots)


@dataclass
class TokenCounter:
    """Token counter backed by the frequent pre-token table and a per-worker cache.

    Workers reuse broadcast values across tasks, so the cache persists too. It has two generations:
    when ``recent`` fills up it replaces ``older``, and cache hits are promoted to ``recent``.
    """

    definition: str
    cache_size: int
    frequent: TokenCountTable = TokenCountTable(pa.array([], pa.string()), np.zeros(0))
    recent: dict[str, int] = field(default_factory=dict)
    older: dict[str, int] = field(default_factory=dict)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = split_pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        lengths = self.frequent.look_up(encoded.dictionary)
        lengths[lengths < 0] = self._cached_lengths(
            encoded.dictionary.filter(lengths < 0)
        )
        return segment_sums(lengths[encoded.indices.to_numpy()], offsets)

    def respects_cuts(self) -> bool:
        """Check that pre-tokenization preserves the counts of a probe text and all added tokens."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [_PROBE_TEXT, *(f"a {token.content} b" for token in added_tokens)]
        return np.array_equal(
            self.count(pa.array(probes)), self._tokenized_lengths(probes)
        )

    def encoded_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each string, bypassing both lookup tiers."""
        lengths = self._plain_words.lengths(pre_tokens)
        lengths[lengths < 0] = self._tokenized_lengths(
            pre_tokens.filter(lengths < 0).to_pylist()
        )
        return lengths

    def _tokenized_lengths(self, pre_tokens: list[str]) -> np.ndarray:
        lengths = [np.zeros(0, np.int64)]
        for batch in batched(pre_tokens, _MISSES_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(lengths)

    def _cached_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        keys = pre_tokens.to_numpy(zero_copy_only=False)
        cached = map(self.recent.get, keys, map(self.older.get, keys, repeat(-1)))
        lengths = np.fromiter(cached, np.int64, len(keys))
        lengths[lengths < 0] = self.encoded_lengths(pre_tokens.filter(lengths < 0))

        generation_size = self.cache_size // 2
        is_cacheable = pc.binary_length(pre_tokens).to_numpy() <= MAX_KEY_BYTES
        to_cache = np.flatnonzero(is_cacheable)[:generation_size]
        if len(self.recent) + len(to_cache) > generation_size:
            self.recent, self.older = {}, self.recent
        self.recent.update(zip(keys[to_cache], lengths[to_cache].tolist(), strict=True))
        return lengths

    @cached_property
    def _plain_words(self) -> PlainWordCounter:
        return PlainWordCounter(self._tokenizer)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def split_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pre-tokens and return it with the per-text offsets."""
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > 32
    )
    # Don't split after possible non-ASCII whitespace: 2-byte UTF-8 sequences starting with C2, or
    # 3-byte sequences starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    candidates = np.flatnonzero((data[1:] >= ord("!")) & (data[1:] <= ord("?"))) + 1
    is_boundary[
        candidates[_IS_PUNCTUATION[data[candidates]] & _IS_LETTER[data[candidates - 1]]]
    ] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pre_tokens = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pre_tokens, np.searchsorted(boundaries, text_offsets)


def _summarize_partition(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    blocks = split_batches(batches, "text")
    return _top_k_counts(
        (split_pre_tokens(block["text"])[0].value_counts() for block in blocks), size
    )


def _merge_summaries(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return _top_k_counts(
        (row.values for batch in batches for row in batch["summary"]), size
    )


def _top_k_counts(
    value_counts: Iterable[pa.StructArray], size: int
) -> Iterator[pa.RecordBatch]:
    """Merge value counts into one summary row, keeping the top ``size`` after each merge."""
    summary = _EMPTY_COUNTS
    for batch in batched(value_counts, _COUNT_BATCHES_PER_MERGE):
        counts = pa.concat_arrays(batch)
        cacheable = counts.filter(
            pc.less_equal(pc.binary_length(counts.field("values")), MAX_KEY_BYTES)
        )
        new_counts = pa.table(cacheable.flatten(), summary.column_names).cast(
            summary.schema
        )
        grouped = pa.concat_tables([summary, new_counts]).group_by(
            "values", use_threads=False
        )
        sums = grouped.aggregate([("counts", "sum")]).rename_columns(
            {"counts_sum": "counts"}
        )
        summary = sums.take(np.argsort(-sums["counts"].to_numpy())[:size])
    if summary.num_rows:
        entries = summary.to_struct_array().combine_chunks()
        yield pa.record_batch(
            {"summary": to_list_array(entries, np.array([0, len(entries)]))}
        )
