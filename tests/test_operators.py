"""Tests for the generic operators against brute-force implementations on random data."""

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate
from random import Random

import pytest

from ledgerflow.operators.claims import resolve_claims_in_order
from ledgerflow.operators.intervals import explode_to_days
from ledgerflow.operators.joins import not_in
from ledgerflow.operators.sequences import OrderedPartitions
from ledgerflow.operators.versions import build_timeline
from ledgerflow.periods import Period
from ledgerflow.schemas import Versioning
from tests.helpers import to_multiset

GROUP_SIZES = {None: 7, "a": 1, "hot": 30, "z": 3}


def day(offset):
    return date(2018, 1, 1) + timedelta(days=offset)


@pytest.mark.parametrize(
    "period", [None, Period(day(10), day(25)), Period.day(day(20))]
)
def test_timeline_selects_latest_starting_valid_version_per_day(spark, period):
    rng = Random(0)
    versions = [
        (key, day(start), day(rng.randrange(50)) if rng.random() < 0.9 else None, start)
        for key in range(60)
        for start in rng.sample(range(40), key % 12)
    ]
    expected = Counter()
    for key in range(60):
        for as_of in (period or Period(day(0), day(50))).days():
            valid = [
                v
                for k, start, end, v in versions
                if k == key and end and start <= as_of <= end
            ]
            expected.update([(key, max(valid), as_of)] if valid else [])
    df = spark.createDataFrame(versions, "id int, first date, last date, value int")
    intervals = build_timeline(df, Versioning("id", "first", "last"), ["value"], period)
    assert to_multiset(explode_to_days(intervals)) == expected


@pytest.fixture
def sequences(spark, as_if_large):
    """Return multi-block partitions and their values for a skewed key, a null key and rare keys."""
    rng = Random(1)
    values = {
        key: [rng.randrange(-9, 9) for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    }
    rows = [
        (key, position, value)
        for key in values
        for position, value in enumerate(values[key])
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, position int, value int")
    partitions = OrderedPartitions.of(df, ["key"], ["position"])
    assert partitions.long.filter("key = 'hot'").select("block").distinct().count() > 3
    return partitions, values


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_carry_across_blocks(sequences, include_current):
    partitions, values = sequences
    aggregates = {"total": ("sum", "value"), "least": ("min", "value")}
    result = partitions.with_running(aggregates, include_current).rows
    expected = Counter()
    for key, series in values.items():
        running = list(zip(accumulate(series), accumulate(series, min), strict=True))
        running = running if include_current else [(None, None), *running[:-1]]
        expected.update((key, position, *pair) for position, pair in enumerate(running))
    assert to_multiset(result.select("key", "position", "total", "least")) == expected


@pytest.mark.parametrize("count", [1, 3, 12])
def test_preceding_values_span_multiple_blocks(sequences, count):
    partitions, values = sequences
    rows = partitions.with_preceding("before", "value", count).rows.collect()
    assert len(rows) == sum(GROUP_SIZES.values())
    for row in rows:
        assert (
            row.before == values[row.key][max(row.position - count, 0) : row.position]
        )


@pytest.mark.parametrize(
    ("others", "expected"), [([1, 1], [2, 2]), ([1, None], []), ([], [1, 2, 2, None])]
)
def test_not_in_follows_sql_null_semantics(spark, others, expected):
    def make_keys_df(values):
        return spark.createDataFrame([(value,) for value in values], "key int")

    assert to_multiset(
        not_in(make_keys_df([1, 2, 2, None]), make_keys_df(others), "key")
    ) == Counter(zip(expected))


def test_claim_resolution_matches_sequential_greedy_allocation(spark):
    rng = Random(2)
    items_by_owner = {owner: set(rng.sample(range(40), 3)) for owner in range(30)}
    items_by_owner |= {owner: {owner, owner + 1} for owner in range(100, 107)}
    allocated, expected = set(), Counter()
    for owner, items in items_by_owner.items():
        if not items & allocated:
            allocated |= items
            expected[owner,] += 1
    claims = [
        (owner, item) for owner, items in items_by_owner.items() for item in items
    ]
    accepted_df = resolve_claims_in_order(
        spark.createDataFrame(claims, "owner int, item int"), "owner", "item"
    )
    assert to_multiset(accepted_df) == expected
