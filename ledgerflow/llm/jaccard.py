"""Exact Jaccard self-join of word n-gram sets using vertical partitioning (Rong et al., 2017).

Each set is split into one segment per fragment of the global n-gram order. A pair's overlap is
computed per fragment and then summed, so no task needs to hold complete sets.

Candidate pairs are pruned with filters that produce no false negatives:

- Deduplication: identical sets are joined once, through a representative.
- Prefix and size filters: with n-grams ordered from rarest to most frequent, matching sets share a
  token in their *prefixes*, and the n-grams from that token onward must cover the required overlap.
  This bounds the size of a matching set.
- Bitmap filter: the Hamming distance between two sets' parity bitmaps is a lower bound on the size
  of their symmetric difference.

Connected components need only a spanning subset of the edges. Each component is therefore first
compared with a few *pivots*, in linear-time rounds that repeat while they make enough progress.
All candidate pairs that are still in different components are then verified.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr

from ledgerflow.llm.components import label_components
from ledgerflow.llm.documents import KeyedDocuments, sanitize_utf8
from ledgerflow.llm.ngram_fragments import PARITY_WORDS, partition_vertically
from ledgerflow.llm.runtime import prepare_workers, store, materialize_with_metric
from ledgerflow.operators.joins import broadcast_if_small, salted_join
from ledgerflow.operators.skew import HotKeys
from ledgerflow.sources.scratch import release

_PAIR_COLUMNS = ["row_key", "size", "other_row_key", "other_size"]
_SIZE_FILTER = "size <= other_max_partner AND other_size <= max_partner"
_PARITY_HAMMING_DISTANCE = " + ".join(
    f"bigint(bit_count(parity[{word}] ^ other_parity[{word}]))"
    for word in range(PARITY_WORDS)
)

# Pivot rounds stop paying off once at most this many comparisons remain per prefix token.
_COMPARISONS_PER_TOKEN = 8


class _CandidateTokens(NamedTuple):
    """Materialized tokens that may connect two components, with two estimates of remaining work.

    Both are summed over the token rows: ``comparisons`` counts the sets outside the token's largest
    component, and ``contests`` counts the other components that share the token.
    """

    tokens: DataFrame
    comparisons: float
    contests: float

    def are_well_below(self, previous: _CandidateTokens) -> bool:
        """Return whether either estimate has dropped by more than 25%."""
        return (
            min(
                self.comparisons / previous.comparisons,
                self.contests / previous.contests,
            )
            < 0.75
        )


class JaccardJoin:
    """Matches documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized by lowercasing A-Z and splitting on ASCII whitespace, and n-grams of ``width``
    words are compared by 64-bit hash. Each task holds about ``slice_entries`` n-grams at a time.

    The threshold is inclusive. A text shorter than ``width`` words forms a single n-gram; a null or
    blank text has an empty set and matches nothing. Long texts are not truncated. Rows with a null
    or duplicate id are each compared by their own text, so a repeated row counts as a duplicate.
    Empty input gives empty results, and extra input columns never collide with internal ones.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        fragments: int = 8,
        slice_entries: int = 2_000_000,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        prepare_workers(documents.sparkSession)
        # The threshold as an integer ratio: a match needs intersection / union >= _part / _whole.
        self._part, self._whole = (
            Fraction(threshold).limit_denominator().as_integer_ratio()
        )
        self._documents = KeyedDocuments.of(documents)
        texts = self._documents.rows.select(
            "row_key", col("doc_id").cast("long"), sanitize_utf8().alias("text")
        )
        sets, segments = partition_vertically(texts, width, fragments, slice_entries)
        self._members = store(_with_representatives(sets))
        self._distinct_sets = self._members.filter("row_key = representative")
        if not self._documents.ids_are_keys:
            self._distinct_sets = self._distinct_sets.distinct()
        prefixes, self._token_count = materialize_with_metric(
            self._prefix_tokens(segments)
        )
        self._all_rivals = self._rivals(
            prefixes.selectExpr("*", "row_key AS component")
        )
        self._prefixes = self._all_rivals.tokens.select(prefixes.columns)
        candidate_keys = broadcast_if_small(
            store(self._prefixes.select("row_key").distinct())
        )
        self._segments = store(segments.drop("tokens").join(candidate_keys, "row_key"))
        release(segments, prefixes)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per row.

        Each connected component of the similarity graph is identified by its smallest ``doc_id``,
        or null if it has none. Its size is its row count.
        """
        members = self._labelled_members()
        component_stats = members.groupBy("component").agg(
            expr("min(doc_id) AS component_id"), expr("count(*) AS component_size")
        )
        return salted_join(members, component_stats, ["component"]).selectExpr(
            "doc_id", "size AS n_shingles", "component_id", "component_size"
        )

    def survivors(self) -> DataFrame:
        """Return each component's document with the smallest non-null id, in the input schema."""
        members = self._labelled_members()
        first_key_expr = (
            "min_by(row_key, struct(doc_id IS NULL, doc_id, row_key)) AS first_key"
        )
        first_keys = members.groupBy("component").agg(expr(first_key_expr))
        duplicates = salted_join(
            members, first_keys, ["component"], where="row_key != first_key"
        )
        return self._documents.distinct_without(store(duplicates.select("row_key")))

    def membership(self) -> DataFrame:
        """Map each row's ``doc_id`` to the ``representative_id`` of its set in :meth:`links`."""
        representative_ids = self._distinct_sets.selectExpr(
            "representative", "doc_id AS representative_id"
        )
        members = self._members.select("doc_id", "representative")
        return salted_join(members, representative_ids, ["representative"]).drop(
            "representative"
        )

    def links(self) -> DataFrame:
        """Return ``doc_id``, ``other_doc_id`` and ``similarity`` for all matching representatives.

        The number of pairs can be quadratic in the size of a near-duplicate cluster. Prefer
        :meth:`components`, which skips comparisons between sets already known to be connected.
        """
        matches = self._linked(store(self._all_candidates(self._all_rivals.tokens)))
        doc_ids = self._distinct_sets.select("row_key", "doc_id")
        matches_with_ids = matches.join(doc_ids, "row_key").join(
            _prefix_other_columns(doc_ids), "other_row_key"
        )
        return matches_with_ids.select("doc_id", "other_doc_id", "similarity")

    def _labelled_members(self) -> DataFrame:
        """Label each row with its ``component``.

        Pivot rounds run until few comparisons remain or progress stalls, then the remaining
        candidate pairs are verified.
        """
        labels = self._prefixes.selectExpr("row_key", "row_key AS component").filter(
            "false"
        )
        candidates = self._all_rivals
        comparison_budget = _COMPARISONS_PER_TOKEN * self._token_count
        for round_index in count():
            previous = candidates
            labels = self._connected(
                labels, self._pivot_candidates(candidates.tokens, round_index)
            )
            candidates = self._rivals(
                store(_with_component(self._prefixes, "row_key", labels))
            )
            if (
                candidates.comparisons <= comparison_budget
                or not candidates.are_well_below(previous)
            ):
                break
        labels = self._connected(labels, self._all_candidates(candidates.tokens))
        return store(
            _with_component(self._members.drop("parity"), "representative", labels)
        )

    def _connected(self, labels: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
        """Verify the candidate pairs and return the component labels updated with the matches."""
        pairs, pair_count = materialize_with_metric(candidate_pairs)
        if not pair_count:
            return labels
        return label_components(self._linked(pairs).drop("similarity").union(labels))

    def _prefix_tokens(self, segments: DataFrame) -> DataFrame:
        """Return each set's prefix tokens, with the maximum size of a matching set for each."""
        suffix_window = Window.partitionBy("row_key").orderBy(desc("token"))
        max_partner_expr = (
            f"remaining * {self._whole + self._part} DIV {self._part} - size"
        )
        return (
            segments.repartition("row_key")
            .selectExpr("row_key", "inline(tokens)")
            .groupBy("row_key", "token")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("remaining", F.sum("weight").over(suffix_window))
            .join(self._distinct_sets.select("row_key", "size"), "row_key")
            .filter(f"remaining * {self._whole} >= size * {self._part}")
            .selectExpr(
                "token", "row_key", "size", f"{max_partner_expr} AS max_partner"
            )
        )

    def _rivals(self, prefixes: DataFrame) -> _CandidateTokens:
        """Materialize the prefix tokens that are shared across components and pass the size filter.

        ``is_outside`` flags sets outside the component that has the most sets with that token.
        """
        size_bounds = expr("min(size) AS size"), expr("max(max_partner) AS max_partner")
        shared_tokens = (
            prefixes.groupBy("token", "component")
            .agg(expr("count(*) AS sets"), *size_bounds)
            .groupBy("token")
            .agg(
                expr("max_by(component, struct(sets, component)) AS component"),
                expr("sum(sets) - max(sets) AS outsiders"),
                expr("count(*) - 1 AS contests"),
                *size_bounds,
            )
            .filter("outsiders > 0")
        )
        metric_columns = "outsiders", "contests"
        shared_tokens = _prefix_other_columns(shared_tokens, "token", *metric_columns)
        tokens = (
            salted_join(prefixes, shared_tokens, ["token"], where=_SIZE_FILTER)
            .selectExpr(
                *prefixes.columns,
                *metric_columns,
                "component != other_component AS is_outside",
            )
            .join(self._distinct_sets.select("row_key", "parity"), "row_key")
        )
        sum_exprs = ", ".join(
            f"coalesce(sum(double({name})), 0)" for name in metric_columns
        )
        materialized_tokens, totals = materialize_with_metric(
            tokens, f"array({sum_exprs})"
        )
        return _CandidateTokens(materialized_tokens, *totals)

    def _pivot_candidates(
        self, candidate_tokens: DataFrame, round_index: int
    ) -> DataFrame:
        """Return the best candidate pair for each component and pivot type.

        Each token has two pivots. The central pivot has the fewest n-grams rarer than the token,
        which is typical of the original in a near-duplicate cluster. The random pivot is a fallback
        that most likely belongs to the largest cluster, in case the central one does not.
        """
        score_exprs = ["max_partner / size", f"xxhash64({round_index}, token, row_key)"]
        fields = "row_key, size, max_partner, component, parity"
        pivot_exprs = ", ".join(
            f"max_by(struct({kind} AS kind, {fields}), struct({score_expr}, row_key))"
            for kind, score_expr in enumerate(score_exprs)
        )
        pivots = candidate_tokens.groupBy("token").agg(
            expr(f"array({pivot_exprs}) AS pivots")
        )
        distance_expr = f"struct(({_PARITY_HAMMING_DISTANCE}) / (size + other_size), row_key, other_row_key)"
        best_pairs = (
            self._filtered_pairs(
                candidate_tokens, pivots.selectExpr("token", "inline(pivots)")
            )
            .groupBy("component", "other_kind")
            .agg(
                expr(
                    f"min_by(struct({', '.join(_PAIR_COLUMNS)}), {distance_expr}) AS pair"
                )
            )
        )
        return _deduplicate_pairs(best_pairs.select("pair.*"))

    def _all_candidates(self, candidate_tokens: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs, never self-joining the largest component."""
        pair_filter = "(NOT is_outside OR row_key < other_row_key)"
        return _deduplicate_pairs(
            self._filtered_pairs(
                candidate_tokens, candidate_tokens.filter("is_outside"), pair_filter
            )
        )

    def _filtered_pairs(
        self, left_df: DataFrame, right_df: DataFrame, where: str = "true"
    ) -> DataFrame:
        condition = f"""{where} AND component != other_component AND {_SIZE_FILTER}
            AND ({_PARITY_HAMMING_DISTANCE}) * {self._whole + self._part}
                <= (size + other_size) * {self._whole - self._part}"""
        return salted_join(
            left_df,
            _prefix_other_columns(right_df, "token"),
            ["token"],
            where=condition,
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Return the materialized pairs whose summed per-fragment overlaps meet the threshold.

        Pivots appear in many pairs, so they are hot keys in these joins.
        """
        with_left_segments = salted_join(pairs, self._segments, ["row_key"])
        with_both_segments = salted_join(
            with_left_segments,
            _prefix_other_columns(self._segments, "fragment"),
            ["other_row_key", "fragment"],
            hot=HotKeys(pairs, ["other_row_key"]),
        )
        return (
            with_both_segments.groupBy(_PAIR_COLUMNS)
            .agg(expr("sum(size(array_intersect(ngrams, other_ngrams))) AS overlap"))
            .withColumn("united", expr("size + other_size - overlap"))
            .filter(f"overlap * {self._whole} >= united * {self._part}")
            .selectExpr("row_key", "other_row_key", "overlap / united AS similarity")
        )


def _with_representatives(sets: DataFrame) -> DataFrame:
    """Add ``representative``, the smallest key among identical sets. Empty sets use their own key."""
    duplicate_groups = (
        sets.filter("size > 0")
        .groupBy("digest")
        .agg(expr("min(row_key) AS first_copy"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    return salted_join(sets, duplicate_groups, ["digest"], "left").selectExpr(
        "row_key",
        "doc_id",
        "size",
        "parity",
        "coalesce(first_copy, row_key) AS representative",
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, treating (a, b) and (b, a) as the same pair."""
    endpoints = (
        "struct(row_key, size), struct(other_row_key AS row_key, other_size AS size)"
    )
    ordered_pairs = pairs.selectExpr(
        f"least({endpoints}) AS one", f"greatest({endpoints}) AS other"
    )
    return ordered_pairs.select("one.*", "other.*").toDF(*_PAIR_COLUMNS).distinct()


def _with_component(df: DataFrame, join_key: str, labels: DataFrame) -> DataFrame:
    labelled_df = df.join(labels.toDF(join_key, "component"), join_key, "left")
    return labelled_df.withColumn("component", coalesce("component", join_key))


def _prefix_other_columns(df: DataFrame, *exclude: str) -> DataFrame:
    """Prefix all but the excluded columns with ``other_``, for the right side of a self-join."""
    return df.toDF(
        *(name if name in exclude else f"other_{name}" for name in df.columns)
    )
