"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

Document pieces are hash-partitioned into shards of bounded size, so each shard is a representative
sample of the length distribution. Within a shard, pieces are packed longest first into the open bin
with the tightest fit. If none has room, a new bin is opened at the capacity with the lowest cost
per token it could still be filled with. Finally, each bin is downsized to the cheapest capacity
that holds its contents (Kang and Park, 2003).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm.arrays import to_record_batch, iter_tuples
from ledgerflow.llm.runtime import prepare_workers, materialize_with_metric
from ledgerflow.operators.skew import HotKeys

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PIECE_COLUMNS = ["doc_id", "piece_no", "token_start", "n_tokens"]
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        [*_PIECE_COLUMNS, "bin_id", "bin_offset", "bin_tokens", "bin_capacity"],
        pa.int64(),
    )
)


@dataclass
class Bin:
    """A training sequence with its capacity, token count and piece indices."""

    capacity: int
    tokens: int = 0
    pieces: list[int] = field(default_factory=list)


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: int = 128,
    attention_parity: int = 32_768,
) -> dict[int, float]:
    """Return the compute cost of each sequence length, in token equivalents.

    The cost is a fixed ``overhead``, plus one unit per position, plus a quadratic attention term
    that equals the linear term at length ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Pack documents, given as ``doc_id`` and ``n_tokens``, into bins of the sizes in ``costs``.

    Returns one row per piece: ``doc_id``, ``piece_no``, its ``token_start`` in the document,
    ``n_tokens``, ``bin_id``, its ``bin_offset``, and the bin's ``bin_tokens`` and ``bin_capacity``.

    Only documents longer than the largest size are split, into full bins plus a remainder, and no
    tokens are dropped. A null, zero or negative length yields a row with 0 tokens and null bin
    columns. Ties are broken by id and piece number. Rows with null or duplicate ids are each
    packed. Empty input yields no rows, and other columns are ignored.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    prepare_workers(lengths.sparkSession)
    max_length = max(costs)
    starts_sql = f"posexplode(sequence(0L, greatest(length - 1, 0), {max_length}))"
    pieces, n_pieces = materialize_with_metric(
        lengths.selectExpr(
            "bigint(doc_id) AS doc_id", "greatest(bigint(n_tokens), 0) AS length"
        )
        .selectExpr("*", f"{starts_sql} AS (piece_no, token_start)")
        .withColumn("n_tokens", expr(f"least(length - token_start, {max_length})"))
        .select(*_PIECE_COLUMNS, monotonically_increasing_id().alias("row_no"))
    )
    # Sharding depends only on ids, so it is deterministic unless a hot key has to be salted.
    hot_keys = HotKeys(pieces, ["doc_id", "piece_no"])
    salt = when(hot_keys.condition, col("row_no")) if hot_keys else lit(None)
    shard = pmod(
        xxhash64("doc_id", "piece_no", salt), max(ceil(n_pieces / shard_pieces), 1)
    )
    return (
        pieces.select(*_PIECE_COLUMNS, shard.alias("shard"))
        .groupBy("shard")
        .applyInArrow(
            lambda rows: _pack_shard(rows, costs), from_arrow_schema(_PLACEMENT_SCHEMA)
        )
    )


def best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> list[Bin]:
    """Pack positive sizes by best fit in the given order, then downsize the bins."""
    capacities = sorted(costs)
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)

    def get_feasible_capacities(n_tokens: int) -> list[int]:
        return capacities[bisect_left(capacities, n_tokens) :]

    for piece_idx, size in enumerate(sizes):
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            cost_per_token = {
                cap: costs[cap] / min(cap, remaining_tokens)
                for cap in get_feasible_capacities(size)
            }
            free_space = min(cost_per_token, key=cost_per_token.get)
            bin_idx = len(bins)
            bins.append(Bin(free_space))
        bins[bin_idx].pieces.append(piece_idx)
        bins[bin_idx].tokens += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    for packed_bin in bins:
        packed_bin.capacity = min(
            get_feasible_capacities(packed_bin.tokens), key=costs.get
        )
    return bins


def _pack_shard(rows: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("piece_no", "ascending"),
    ]
    pieces = list(iter_tuples([rows.sort_by(sort_keys).select(_PIECE_COLUMNS)]))
    sizes = [size for *_, size in pieces if size]
    placements = [(*piece, None, None, None, None) for piece in pieces[len(sizes) :]]
    for bin_id, packed_bin in enumerate(
        best_fit(sizes, costs), rows["shard"][0].as_py() << 32
    ):
        offset = 0
        for piece_idx in packed_bin.pieces:
            placements.append(
                (
                    *pieces[piece_idx],
                    bin_id,
                    offset,
                    packed_bin.tokens,
                    packed_bin.capacity,
                )
            )
            offset += sizes[piece_idx]
    return pa.table(to_record_batch(placements, _PLACEMENT_SCHEMA))
