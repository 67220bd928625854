"""Bloom filter for splitting large tables by a set of keys without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerflow.sources.scratch import materialize


class KeyBloomFilter:
    """A Bloom filter on a DataFrame's keys that can be broadcast regardless of the key count.

    The bitmap has at most ``words`` rows of 64 bits. There are no false negatives, and the false
    positives are the same in every table. Use it for work that is required for the given keys and
    harmless for any others.
    """

    def __init__(self, df: DataFrame, key: str, words: int = 2**18) -> None:
        # Cast the key, because equal values only hash equally if their types match across tables.
        hash_expr = f"xxhash64(try_cast({key} AS {dict(df.dtypes)[key]}))"
        self._word = f"pmod({hash_expr} >> 6, {words})"
        self._bit = f"shiftleft(1L, int({hash_expr} & 63))"
        by_word = df.groupBy(expr(f"{self._word} AS filter_word"))
        self._bitmap = materialize(
            by_word.agg(expr(f"bit_or({self._bit}) AS filter_bits"))
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._where_bit(df, "!= 0")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._where_bit(df, "= 0")

    def _where_bit(self, df: DataFrame, comparison: str) -> DataFrame:
        joined_df = df.join(
            broadcast(self._bitmap), expr(f"filter_word = {self._word}"), "left"
        )
        return joined_df.filter(
            f"(nvl(filter_bits, 0) & {self._bit}) {comparison}"
        ).select(*df.columns)
