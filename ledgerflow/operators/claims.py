"""Greedy, all-or-nothing allocation of items to claimants in priority order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerflow.operators.joins import salted_join, union_all, without_match
from ledgerflow.sources.scratch import materialize_with_metric, release


def resolve_claims_in_order(
    claims: DataFrame, claimant_col: str, item_col: str
) -> DataFrame:
    """Return the claimants accepted when claims are granted in ascending claimant order.

    A claimant is rejected if an earlier accepted claimant holds any of its items; rejected
    claimants do not block others. Conflicts are resolved in parallel: each iteration rejects every
    claimant blocked by one that is itself unblocked, so the number of iterations is bounded by the
    longest conflict chain. Each iteration materialises only the contested claims and the rejected
    claimants.
    """
    min_max_aggs = F.min(claimant_col).alias("ahead"), F.max(claimant_col).alias("last")
    active_claims = claims
    rejected_dfs = []
    to_release = ()
    while True:
        contested_items = (
            active_claims.groupBy(item_col)
            .agg(*min_max_aggs)
            .filter("ahead != last")
            .drop("last")
        )
        state, n_conflicts = materialize_with_metric(
            union_all(
                [salted_join(active_claims, contested_items, [item_col]), *rejected_dfs]
            ),
            count("ahead"),
        )
        release(*to_release)
        contested_claims = state.filter("ahead IS NOT NULL")
        already_rejected = state.filter("ahead IS NULL")
        if not n_conflicts:
            return without_match(
                claims.select(claimant_col).distinct(), already_rejected, claimant_col
            )
        blocked = contested_claims.filter(f"{claimant_col} != ahead")
        newly_rejected = without_match(
            blocked, blocked.selectExpr(f"{claimant_col} AS ahead"), "ahead"
        )
        active_claims = without_match(
            contested_claims, newly_rejected, claimant_col
        ).drop("ahead")
        rejected_dfs = [
            already_rejected,
            newly_rejected.select(claimant_col).distinct(),
        ]
        to_release = (state,)
