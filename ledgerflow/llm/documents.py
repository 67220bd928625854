"""Helpers for document DataFrames, which have ``doc_id``, ``text`` and any other columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, make_valid_utf8

from ledgerflow.llm.runtime import materialize_with_metric
from ledgerflow.operators.joins import salted_join, without_match


def sanitize_utf8(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return make_valid_utf8(coalesce(column, lit("")))


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents with a surrogate ``row_key`` that distinguishes texts even if ``doc_id`` does not.

    The key is normally ``doc_id``. For a null or duplicate id it is a hash of the id and text, so
    rows share a key only if both match. ``rows`` contains ``row_key``, ``doc_id``, ``text`` and the
    original row as the struct ``document``, which prevents name collisions between input columns
    and internal columns.
    """

    rows: DataFrame
    ids_are_keys: bool

    @classmethod
    def of(cls, documents: DataFrame) -> KeyedDocuments:
        """Assign row keys, scanning only ``doc_id`` to detect null and duplicate ids."""
        keyed_df = documents.selectExpr(
            "coalesce(bigint(doc_id), -1) AS row_key",
            "doc_id",
            "text",
            "struct(*) AS document",
        )
        is_invalid = expr("count(*) > 1 OR count(doc_id) = 0 AS unsound")
        invalid_keys, invalid_count = materialize_with_metric(
            keyed_df.groupBy("row_key").agg(is_invalid).filter("unsound")
        )
        if invalid_count:
            # Without the 'row' prefix, all-null input would hash to the seed, a small number that
            # could collide with another document's id.
            surrogate_key = expr("IF(unsound, xxhash64('row', doc_id, text), row_key)")
            flagged_df = salted_join(keyed_df, invalid_keys, ["row_key"], "left")
            keyed_df = flagged_df.withColumn("row_key", surrogate_key).drop("unsound")
        return cls(keyed_df, ids_are_keys=not invalid_count)

    def distinct_without(self, excluded_keys: DataFrame) -> DataFrame:
        """Return one document per ``row_key`` not in ``excluded_keys``, in the original schema."""
        remaining_df = without_match(self.rows, excluded_keys, "row_key")
        if not self.ids_are_keys:
            remaining_df = remaining_df.dropDuplicates(["row_key"])
        return remaining_df.select("document.*")
