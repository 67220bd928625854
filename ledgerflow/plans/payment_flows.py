"""Graph analysis of postings, with edges directed from the debited to the credited account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.operators import graphs
from ledgerflow.operators.joins import without_match
from ledgerflow.operators.keys import count_row_occurrences
from ledgerflow.sources.scratch import materialize

_EDGE_COLUMNS = ("debit_account_rk AS source", "credit_account_rk AS target")


def find_account_components(postings: DataFrame) -> DataFrame:
    """Return each account with the id (lowest account key) and size of its connected component."""
    return graphs.connected_components(postings.selectExpr(*_EDGE_COLUMNS)).selectExpr(
        "node AS account_rk", "component AS component_rk", "size AS component_size"
    )


def compute_account_page_rank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, with edges weighted by posting count."""
    edges = count_row_occurrences(postings.selectExpr(*_EDGE_COLUMNS), "weight")
    return graphs.page_rank(edges, iterations, damping).selectExpr(
        "node AS account_rk", "score"
    )


def trace_unregistered_funds(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find the earliest date and fewest hops from unregistered accounts to each registered one."""
    transfers = postings.filter("credit_amount > 0").selectExpr(
        *_EDGE_COLUMNS, "oper_date AS day"
    )
    transfers = materialize(transfers.filter("source != target").distinct())
    # Materialize, or Spark would push the anti join below the distinct and shuffle every transfer.
    nodes = materialize(
        transfers.selectExpr("explode(array(source, target)) AS node").distinct()
    )
    unregistered_nodes = without_match(
        nodes, accounts.selectExpr("account_rk AS node"), "node"
    )
    return graphs.earliest_arrivals(transfers, unregistered_nodes).selectExpr(
        "node AS account_rk", "day AS first_reached", "hops AS min_hops"
    )
