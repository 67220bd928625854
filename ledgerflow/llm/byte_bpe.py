"""Byte-level BPE tokenization that encodes each distinct word in a corpus once.

1. Texts are pre-tokenized into words (the matches of a split pattern) with their positions. Each
   block of texts is aggregated locally into its distinct words and the word index at each position.
2. The distinct words are hash-partitioned. A word's partition (its ``owner``) encodes it once and
   returns the token ids to every block that requested it. Even the most frequent word is sent only
   once per block.
3. The token ids are shuffled back to their blocks and reassembled by position.

Positions are stored in a bucketed table and never shuffled. Words and ids are shuffled compressed,
one row per (block, owner) pair. Decoding is a broadcast join with the token-byte table.
"""

from __future__ import annotations

import heapq
from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh32_intdigest

from ledgerflow.llm import arrays
from ledgerflow.llm.documents import sanitize_utf8
from ledgerflow.llm.runtime import prepare_workers, materialize_bucketed
from ledgerflow.operators.skew import get_shuffle_partitions

# The split pattern that GPT-2 style rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"

_REQUEST_TYPE = pa.struct({"owner": pa.int32(), "words": pa.binary()})
_BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": pa.binary(),
        "word_at_position": pa.binary(),
        "word_owners": pa.binary(),
        "requests": pa.list_(_REQUEST_TYPE),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "owner": pa.int32(),
        "id_counts": pa.binary(),
        "ids": pa.binary(),
    }
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file as a mapping of token bytes to ids. Lower ids are merged first."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    cache_size: int = 2**20,
) -> DataFrame:
    """Tokenize documents and return each row's ``doc_id`` and ``ids``, without special tokens.

    Each shuffle partition keeps an LRU cache of ``cache_size`` words, so with too few partitions
    rare words are re-encoded instead of exhausting memory.

    Null or empty text produces no ids, and long texts and words are never truncated. Ties in rank
    are resolved by merging the leftmost pair. There is one output row per input row, including rows
    with a null or duplicate ``doc_id``, so empty input gives empty output. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    num_partitions = get_shuffle_partitions(spark)
    texts = documents.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    pre_tokenize = partial(_pre_tokenize_blocks, pattern=pattern, owners=num_partitions)
    blocks = texts.mapInArrow(pre_tokenize, from_arrow_schema(_BLOCK_SCHEMA))
    blocks = materialize_bucketed(
        blocks.withColumn("block", monotonically_increasing_id()), "block"
    )

    encode_partition = partial(
        _encode_requests, ranks=spark.sparkContext.broadcast(ranks), memory=cache_size
    )
    responses = (
        blocks.selectExpr("block", "inline(requests)")
        .repartitionById(num_partitions, "owner")
        .mapInArrow(encode_partition, from_arrow_schema(_RESPONSE_SCHEMA))
    )
    cogrouped = (
        blocks.drop("requests").groupBy("block").cogroup(responses.groupBy("block"))
    )
    return cogrouped.applyInArrow(_reassemble_block, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` to bytes in a ``decoded`` column, replacing any existing column of that name.

    The token-byte table has only one row per vocabulary entry, so it is broadcast and joined
    map-side, preserving token order. A null array, or one containing a null or unknown id, decodes
    to null.
    """
    spark = encoded_df.sparkSession
    prepare_workers(spark)
    columns = {
        "id": pa.array(ranks.values(), pa.int32()),
        "bytes": pa.array(ranks.keys()),
    }
    broadcast_vocab = spark.sparkContext.broadcast(pa.record_batch(columns))

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        vocab = broadcast_vocab.value
        tokens = vocab["bytes"].take(pc.index_in(ids.values, vocab["id"]))
        joined = pc.binary_join(
            arrays.to_list_array(tokens, ids.offsets.to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), joined, None)

    return encoded_df.withColumn("decoded", decode_ids(col("ids").cast("array<int>")))


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging adjacent tokens, lowest rank first, in O(n log n) steps."""
    get_rank, size = ranks.get, len(word)
    if word in ranks:
        return [ranks[word]]
    # Doubly linked list indexed by token start offset: the token's end offset (0 once merged into
    # its predecessor) and the previous token's start offset.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _pre_tokenize_blocks(
    batches: Iterable[pa.RecordBatch], pattern: str, owners: int
) -> Iterator[pa.RecordBatch]:
    splitter = regex.compile(pattern)
    for block in arrays.split_batches(batches, "text"):
        word_to_index: dict[str, int] = defaultdict(count().__next__)
        word_indices, word_counts = array("i"), []
        for text in block["text"].to_pylist():
            matches = splitter.findall(text, concurrent=False)
            word_indices.extend(map(word_to_index.__getitem__, matches))
            word_counts.append(len(matches))
        # Assign small indices to frequent words for better compression.
        frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
        words = np.array([word.encode() for word in word_to_index], object)[
            frequency_order
        ]
        word_owners = (
            np.fromiter(map(xxh32_intdigest, words), np.int64, len(words)) % owners
        )
        row = (
            block["doc_id"].to_pylist(),
            arrays.compress_ints(np.array(word_counts)),
            arrays.compress_ints(np.argsort(frequency_order)[word_indices]),
            arrays.compress_ints(word_owners),
            list(_build_requests(words, word_owners)),
        )
        yield arrays.to_record_batch([row], _BLOCK_SCHEMA)


def _build_requests(
    words: np.ndarray, owners: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(owners, kind="stable")
    words, owners = words[order], owners[order]
    for start, stop in pairwise([*arrays.find_run_starts(owners), len(words)]):
        yield int(owners[start]), zstandard.compress(
            _WORD_SEPARATOR.join(words[start:stop])
        )


def _encode_requests(
    requests: Iterable[pa.RecordBatch], ranks: Broadcast, memory: int
) -> Iterator[pa.RecordBatch]:
    @lru_cache(memory)
    def encode_cached(word: bytes) -> bytes:
        return array("i", encode_word(word, ranks.value)).tobytes()

    for batch in requests:
        responses = []
        for block, owner, words in arrays.iter_tuples([batch]):
            ids = list(
                map(encode_cached, zstandard.decompress(words).split(_WORD_SEPARATOR))
            )
            all_ids = np.frombuffer(b"".join(ids), np.int32)
            id_counts = (
                np.fromiter(map(len, ids), np.int64, len(ids)) // all_ids.itemsize
            )
            responses.append(
                (
                    block,
                    owner,
                    arrays.compress_ints(id_counts),
                    arrays.compress_ints(all_ids),
                )
            )
        yield arrays.to_record_batch(responses, _RESPONSE_SCHEMA)


def _reassemble_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    def decompress_column(column: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate(
            [np.zeros(0, np.int32), *map(arrays.unpack, column.to_pylist())]
        )

    answers = answers.sort_by("owner")
    id_counts = decompress_column(answers["id_counts"])
    response_index_by_word = np.argsort(
        np.argsort(decompress_column(block["word_owners"]), kind="stable")
    )
    response_indices = response_index_by_word[
        decompress_column(block["word_at_position"])
    ]
    lengths = id_counts[response_indices]
    starts = arrays.lengths_to_offsets(id_counts)[response_indices]
    ids = decompress_column(answers["ids"])[arrays.concat_ranges(starts, lengths)]
    offsets = arrays.lengths_to_offsets(lengths)[
        arrays.lengths_to_offsets(decompress_column(block["word_counts"]))
    ]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "ids": arrays.to_list_array(ids, offsets),
        }
    )
