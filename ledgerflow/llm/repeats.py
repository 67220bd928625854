"""Exact substring deduplication of a corpus using run-length indexes.

A *window* is the substring of the minimum match length starting at a given byte. The corpus is too
large to index in one task, so text is partitioned to co-locate identical windows:

1. A window's *anchor* is its minimizer: the minimum hash of the shorter seeds (k-grams) within it.
   Identical windows have the same anchor, so a window whose anchor occurs once is unique and is
   pruned from the search.
2. All windows with the same anchor get the same partition key, ``home``, derived from a text chunk
   containing that anchor. Adjacent windows usually share a key and are shuffled as one segment.
3. Each task builds run-length indexes over all segments of its keys, computes their matching
   statistics, and marks the windows that also occur elsewhere.

A key with too much data for one index is split into shards. Each shard marks its own duplicates and
forwards one copy of every distinct window to the next round. Later rounds use longer seeds, which
are more selective, until a seed spans the whole window. Hashes are only used for partitioning;
matches are always determined by comparing bytes.

Repeated word passages are found the same way, using words instead of bytes as symbols.

The corpus is bucketed once, so extracting segments and removing spans do not shuffle it again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm import arrays
from ledgerflow.llm.documents import KeyedDocuments
from ledgerflow.llm.run_index import RunLengthIndex
from ledgerflow.llm.runtime import (
    prepare_workers,
    store,
    materialize_bucketed,
    materialize_with_metric,
)
from ledgerflow.llm.symbols import ByteSymbols, WordSymbols
from ledgerflow.operators.joins import salted_join, union_all
from ledgerflow.operators.skew import get_shuffle_partitions
from ledgerflow.sources.scratch import release

_WINDOWS_PER_CHUNK = 3072
_WORD_WINDOWS_PER_CHUNK = 512
_HASH_BLOCK_BYTES = 2**16
_WORD_HASH_BLOCK_BYTES = 2**20

# Rolling hash base: 2^64 divided by the golden ratio. It is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15

_ANCHOR_SCHEMA = "key long, piece long, start long, stop long, anchor long, uses long"
_MATCH_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "passed_on": pa.binary(),
    }
)


class _WindowConfig(NamedTuple):
    symbols: type[ByteSymbols | WordSymbols]
    width: int
    per_piece: int
    hashed_bytes: int


class _Segment(NamedTuple):
    home: int
    shard: int | None
    row_key: int
    start: int
    data: bytes


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    index_bytes: int = 2**20,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the input.

    Returns each row's ``doc_id``, its UTF-8 length ``n_bytes``, the maximal removed ``spans`` as
    half-open byte ranges [``start``, ``stop``), and the remaining bytes as ``kept``. ``kept`` is
    binary because a span may end inside a multi-byte character. All occurrences are removed,
    including overlapping ones within a text, and matches never cross document boundaries. Each
    index holds about ``index_bytes`` of text, and at most about twice that.

    If ``passage_words`` is set, an extra ``passages`` column lists the maximal byte spans covered
    by repeated sequences of that many words, regardless of their byte length or the ASCII
    whitespace between words. Passages are only reported; ``min_bytes`` alone controls removal.

    Null text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts
    are searched in full, in overlapping chunks. Returns one row per input row, even for null or
    duplicate ids, and duplicate rows count as repeats. Empty input gives an empty result. Other
    columns are ignored.
    """
    if not 0 < 4 * min_bytes <= index_bytes:
        raise ValueError(
            "min_bytes must be positive and at most a quarter of index_bytes"
        )
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    spark = documents.sparkSession
    prepare_workers(spark)
    texts_df = KeyedDocuments.of(documents).rows.selectExpr(
        "row_key", "doc_id", "binary(coalesce(text, '')) AS data"
    )
    texts_df = materialize_bucketed(
        texts_df.repartition(get_shuffle_partitions(spark), "row_key"), "row_key"
    )
    window_configs = {
        "spans": _WindowConfig(
            ByteSymbols, min_bytes, _WINDOWS_PER_CHUNK, _HASH_BLOCK_BYTES
        )
    }
    if passage_words:
        window_configs["passages"] = _WindowConfig(
            WordSymbols, passage_words, _WORD_WINDOWS_PER_CHUNK, _WORD_HASH_BLOCK_BYTES
        )
    result_df = texts_df
    for col_name, windows in window_configs.items():
        spans_df = _merge_spans(
            _find_repeated_spans(texts_df, windows, index_bytes), "row_key"
        )
        span_lists_df = spans_df.groupBy("row_key").agg(
            expr(f"sort_array(collect_list(struct(start, stop))) AS {col_name}")
        )
        result_df = result_df.join(store(span_lists_df), "row_key", "left")
        result_df = result_df.withColumn(
            col_name, expr(f"coalesce({col_name}, array())")
        )
    # Bind the text to a lambda variable so it is read once per row rather than once per span.
    kept_parts_expr = """transform(array(data), text -> zip_with(
        array_prepend(spans.stop, 0L), array_append(spans.start, bigint(length(text))),
        (start, stop) -> string(substring(text, start + 1, stop - start))))[0]"""
    return result_df.selectExpr(
        "doc_id",
        "bigint(length(data)) AS n_bytes",
        "spans",
        f"binary(array_join({kept_parts_expr}, '')) AS kept",
        *(["passages"] if passage_words else []),
    )


def _find_repeated_spans(
    texts_df: DataFrame, windows: _WindowConfig, index_bytes: int
) -> DataFrame:
    """Return possibly overlapping byte spans that cover exactly the repeated windows."""
    texts_df = texts_df.selectExpr("row_key AS key", "row_key", "0L AS offset", "data")
    span_dfs = []
    for seeds in chain(
        [3 * windows.width // 4 + 1, windows.width // 25 + 1], repeat(1)
    ):
        segments_df = _segments(texts_df, windows, seeds)
        search_df = _search_segments(segments_df, windows, index_bytes)
        matches_df, n_forwarded = materialize_with_metric(
            search_df.withColumn("key", monotonically_increasing_id()),
            "count(passed_on)",
        )
        release(segments_df)
        span_dfs.append(
            matches_df.where("passed_on IS NULL").select("row_key", "start", "stop")
        )
        if not n_forwarded:
            break
        texts_df = matches_df.where("passed_on IS NOT NULL").selectExpr(
            "key", "row_key", "start AS offset", "passed_on AS data"
        )
    return union_all(span_dfs)


def _segments(texts_df: DataFrame, windows: _WindowConfig, seeds: int) -> DataFrame:
    """Materialize segments covering all windows with a repeated anchor, each with its ``home`` key.

    Each row of ``texts_df`` has a ``key`` and starts at ``offset`` in the document ``row_key``.
    """
    anchor_fn = partial(_compute_anchors, windows=windows, seeds=seeds)
    runs_df = store(
        _chunk_texts(texts_df, windows).mapInArrow(anchor_fn, _ANCHOR_SCHEMA)
    )
    # When a seed spans the whole window, partition by anchor so each shard forwards one window.
    partition_key_expr = "min(xxhash64(key, piece))" if seeds > 1 else "min(anchor)"
    partition_keys_df = (
        runs_df.groupBy("anchor")
        .agg(expr(f"{partition_key_expr} AS home"), expr("sum(uses) > 1 AS is_shared"))
        .where("is_shared")
    )
    # Merge runs with overlapping text into one segment if only unique windows lie between them.
    spans_df = _merge_spans(
        salted_join(runs_df, partition_keys_df, ["anchor"]),
        "key",
        1,
        alike=["piece", "home"],
    )
    segments_df = store(
        texts_df.join(spans_df, "key")
        .selectExpr(
            "home",
            "row_key",
            "offset + start AS start",
            "substring(data, start + 1, stop - start) AS data",
        )
        .withColumn("n_bytes", F.length("data"))
    )
    release(runs_df)
    return segments_df


def _chunk_texts(texts_df: DataFrame, windows: _WindowConfig) -> DataFrame:
    """Split texts into overlapping chunks, except in word mode, as word offsets are not yet known."""
    width, step = windows.width, windows.per_piece
    texts_df = texts_df.where(f"length(data) >= {width}")
    if windows.symbols is WordSymbols:
        return texts_df.selectExpr("key", "0L AS offset", "data")
    offsets_expr = f"explode(sequence(0L, length(data) - {width}, {step})) AS offset"
    chunk_expr = f"substring(data, offset + 1, {step + width - 1}) AS data"
    return texts_df.selectExpr("key", "data", offsets_expr).selectExpr(
        "key", "offset", chunk_expr
    )


def _search_segments(
    segments_df: DataFrame, windows: _WindowConfig, index_bytes: int
) -> DataFrame:
    """Index and search segments by ``home`` key. ``shard`` is null for keys that fit one index."""
    # Cap segment weight so duplicate windows can share an index even if their words are very long.
    max_weight = index_bytes // 4
    skewed_keys_df = store(
        segments_df.groupBy("home")
        .agg(expr(f"ceil(sum(least(n_bytes, {max_weight})) / {index_bytes}) AS shards"))
        .where("shards > 1")
    )
    shard_expr = "pmod(xxhash64(row_key, start, shards, spark_partition_id()), shards)"
    search_fn = partial(
        _search_partition,
        windows=windows,
        index_bytes=index_bytes,
        max_weight=max_weight,
    )
    return (
        salted_join(segments_df, skewed_keys_df, ["home"], "left")
        .withColumn("shard", expr(shard_expr))
        .select(*_Segment._fields)
        .repartition("home", "shard")
        .sortWithinPartitions("home", "shard")
        .mapInArrow(search_fn, from_arrow_schema(_MATCH_SCHEMA))
    )


def _merge_spans(
    spans_df: DataFrame, key: str, max_gap: int = 0, alike: Sequence[str] = ()
) -> DataFrame:
    """Merge a key's consecutive spans that are within ``max_gap`` and match on ``alike`` columns."""
    window_spec = Window.partitionBy(key).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_break = col("start") > prev_max_stop + max_gap
    for column in alike:
        is_break |= col(column) != lag(column).over(window_spec)
    return (
        spans_df.withColumn("is_break", is_break)
        .withColumn("breaks", count_if("is_break").over(window_spec))
        .groupBy(key, *alike, "breaks")
        .agg(expr("min(start) AS start"), expr("max(stop) AS stop"))
        .drop("breaks")
    )


def _compute_anchors(
    batches: Iterable[pa.RecordBatch], windows: _WindowConfig, seeds: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte span and anchor occurrence count of each same-anchor window run in a chunk."""
    width, step = windows.width, windows.per_piece
    for block in arrays.split_batches(batches, "data", windows.hashed_bytes):
        symbols = windows.symbols(block["data"])
        text_starts = symbols.bounds[:-1]
        window_counts = np.maximum(np.diff(symbols.bounds) - width + 1, 0)
        if not window_counts.any():
            continue
        hashes = _rolling_hashes(symbols.hashes(), width - seeds + 1)
        anchors = _sliding_minima(hashes, seeds)
        window_ends = text_starts + window_counts
        n_chunks = -(-window_counts // step)
        chunk_starts = text_starts.repeat(n_chunks) + step * arrays.concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        boundaries = np.unique(
            np.concatenate([arrays.find_run_starts(anchors), chunk_starts, window_ends])
        )
        text_ids = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_ends[text_ids]
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds]
        text_ids = text_ids[in_bounds]
        # A run extends past the seed that produced its anchor only if that seed recurs within it.
        last_uses = np.flatnonzero(hashes[: len(anchors)] == anchors)
        local_starts = starts - text_starts[text_ids]
        offsets = block["offset"].to_numpy()[text_ids]
        local_stops = stops - text_starts[text_ids] + width - 1
        byte_starts, byte_stops = symbols.byte_spans(
            text_ids, local_starts, local_stops
        )
        yield pa.record_batch(
            {
                "key": block["key"].take(text_ids),
                "piece": (offsets + local_starts) // step,
                "start": offsets + byte_starts,
                "stop": offsets + byte_stops,
                "anchor": anchors[starts].view(np.int64),
                "uses": 1
                + last_uses.searchsorted(stops - 1)
                - last_uses.searchsorted(starts),
            }
        )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of the ``length`` symbols at each position using prefix sums."""
    powers, inverse_powers = _hash_base_powers(len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(prefix_sums)], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
        : len(prefix_sums) - length
    ]


@lru_cache(4)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases)


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _search_partition(
    batches: Iterable[pa.RecordBatch],
    windows: _WindowConfig,
    index_bytes: int,
    max_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Search a partition one index at a time. Only sharded keys may be split across indexes."""
    segments, buffered_bytes = [], 0
    rows = map(_Segment._make, arrays.iter_tuples(batches))
    for (_, shard), group in groupby(
        rows, lambda segment: (segment.home, segment.shard)
    ):
        for segment_batch in [list(group)] if shard is None else zip(group):
            if buffered_bytes >= index_bytes:
                yield arrays.to_record_batch(
                    _find_matches(segments, windows), _MATCH_SCHEMA
                )
                segments, buffered_bytes = [], 0
            segments += segment_batch
            buffered_bytes += sum(
                min(len(segment.data), max_weight) for segment in segment_batch
            )
    if segments:
        yield arrays.to_record_batch(_find_matches(segments, windows), _MATCH_SCHEMA)


def _find_matches(segments: list[_Segment], windows: _WindowConfig) -> Iterator[tuple]:
    """Yield the spans of repeated windows, then sharded keys' distinct windows with their text."""
    width = windows.width
    symbols = windows.symbols(
        pa.array([segment.data for segment in segments], pa.large_binary())
    )
    index = RunLengthIndex(np.split(symbols.codes, symbols.bounds[1:-1]))
    prev_lcp, next_lcp = index.matching_statistics(width)

    def iter_spans(mask: np.ndarray) -> Iterator[tuple[_Segment, int, int]]:
        edges = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2)
        segment_ids = np.searchsorted(index.offsets, edges[:, 0], "right") - 1
        edges -= index.offsets[segment_ids, None]
        starts, stops = symbols.byte_spans(
            segment_ids, edges[:, 0], edges[:, 1] + width - 1
        )
        for segment_id, start, stop in np.stack(
            [segment_ids, starts, stops], 1
        ).tolist():
            yield segments[segment_id], start, stop

    for segment, start, stop in iter_spans(np.maximum(prev_lcp, next_lcp) == width):
        yield segment.row_key, segment.start + start, segment.start + stop, None

    is_sharded = np.array([segment.shard is not None for segment in segments])
    window_counts = np.maximum(index.lengths - width + 1, 0) * is_sharded
    is_sharded_window = np.zeros(len(prev_lcp), bool)
    is_sharded_window[arrays.concat_ranges(index.offsets[:-1], window_counts)] = True
    for segment, start, stop in iter_spans(is_sharded_window & (prev_lcp < width)):
        yield segment.row_key, segment.start + start, segment.start + stop, segment.data[
            start:stop
        ]
