"""Tests for the payment graph algorithms against brute-force implementations."""

import re
from collections import Counter
from datetime import date
from itertools import count
from random import Random

import pytest

from ledgerflow.operators import graphs
from ledgerflow.operators.graphs import page_rank
from ledgerflow.queries import insights
from ledgerflow.schemas import ACCOUNTS, POSTINGS
from tests.helpers import to_multiset, write_source_folder


def write_transfers_folder(tmp_path, transfers, registered=()):
    """Write a source folder from (payer, payee, day of January, amount) tuples."""
    postings = [
        (date(2018, 1, day), payee, payer, amount, None, "2018-02-01")
        for payer, payee, day, amount in transfers
    ]
    accounts = [
        ("2010-01-01", "2009-01-01", account, "1", "A", 1, "810")
        for account in registered
    ]
    return write_source_folder(tmp_path, {POSTINGS: postings, ACCOUNTS: accounts})


def random_transfers(seed, accounts, num_transfers):
    rng = Random(seed)
    amounts = [1, 1, 1, 1, 0, -1, None]
    return [
        (
            rng.choice(accounts),
            rng.choice(accounts),
            rng.randint(1, 6),
            rng.choice(amounts),
        )
        for _ in range(num_transfers)
    ]


def test_connected_components_handle_long_chains(spark, tmp_path):
    chain = Random(0).sample(range(1000, 2000), 60)
    transfers = random_transfers(0, range(-40, 40), 50)
    transfers += [
        (payer, payee, 1, None) for payer, payee in zip(chain, chain[1:], strict=False)
    ]
    transfers += [(5000, 5000, 1, 1)] * 2
    components = {}
    for payer, payee, _, _ in transfers:
        merged = components.get(payer, {payer}) | components.get(payee, {payee})
        components |= dict.fromkeys(merged, merged)
    result = insights.account_flow_components(
        spark, write_transfers_folder(tmp_path, transfers)
    )
    assert to_multiset(result) == Counter(
        (node, min(members), len(members)) for node, members in components.items()
    )


def brute_force_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = Counter()
        for node in nodes:
            targets = [
                payee for payer, payee in edges if payer == node != payee
            ] or nodes
            for target in targets:
                contributions[target] += scores[node] / len(targets)
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_page_rank_handles_duplicate_edges_self_loops_and_dangling_nodes(
    spark, tmp_path
):
    transfers = random_transfers(1, range(25), 40) * 2 + [(1, 2, 1, 1), (99, 99, 1, 1)]
    scores = dict(
        insights.account_flow_rank(
            spark, write_transfers_folder(tmp_path, transfers)
        ).collect()
    )
    assert scores == pytest.approx(
        brute_force_rank([t[:2] for t in transfers], 20), rel=1e-12
    )


def test_page_rank_is_unchanged_when_hub_is_sharded(spark):
    pairs = [(0, node) for node in range(1, 30)] + [
        (node, node % 5) for node in range(1, 20)
    ]
    edges = spark.createDataFrame(
        [(*pair, 1) for pair in pairs], "source long, target long, weight long"
    )
    scores = dict(page_rank(edges, iterations=3, shard_edges=4).collect())
    assert scores == pytest.approx(brute_force_rank(pairs, 3), rel=1e-12)


def test_funds_trace_follows_only_chronological_paths(spark, tmp_path):
    # The earliest path to 103 has three hops and the shortest has one. 104 is paid before the funds
    # reach 103. 105 is unregistered, so it is an origin even though it has no outgoing transfers.
    origins = {0, 1, 100, 105}
    transfers = [(100, 101, 2, 1), (101, 102, 2, 1), (102, 103, 3, 1), (100, 103, 9, 1)]
    transfers += [(103, 104, 2, 1), (103, 105, 9, 1)]
    transfers += random_transfers(3, range(30), 150)
    arrivals, frontier = {}, {(origin, 0) for origin in origins}
    for hops in count(1):
        frontier = {
            (payee, day)
            for payer, payee, day, amount in transfers
            if amount == 1
            and any(node == payer and arrival <= day for node, arrival in frontier)
        } - arrivals.keys()
        if not frontier:
            break
        arrivals |= dict.fromkeys(frontier, hops)
    expected = Counter(
        (
            node,
            date(2018, 1, min(day for other, day in arrivals if other == node)),
            min(hops for (other, _), hops in arrivals.items() if other == node),
        )
        for node in {node for node, _ in arrivals} - origins
    )
    folder = write_transfers_folder(
        tmp_path, transfers, registered=set(range(200)) - origins
    )
    assert to_multiset(insights.funds_trace(spark, folder)) == expected
    assert (103, date(2018, 1, 3), 1) in expected


def test_earliest_arrivals_never_broadcasts_visited_nodes(spark, monkeypatch, capsys):
    original_materialize = graphs.materialize_counted

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(graphs, "materialize_counted", explain_and_materialize)
    chain = spark.sql(
        "SELECT id source, id + 1 target, DATE'2020-01-01' day FROM range(3)"
    )
    arrivals = graphs.earliest_arrivals(chain, spark.range(1).toDF("node"))
    assert to_multiset(arrivals) == Counter(
        (node, date(2020, 1, 1), node) for node in (1, 2, 3)
    )
    joins = re.findall(r"(\w+Join) .*LeftAnti.*known_day", capsys.readouterr().out)
    assert joins == ["SortMergeJoin"] * 4
