"""Tests for calendar arithmetic."""

from datetime import date

import pytest

from ledgerflow.periods import Period, group_consecutive_days


@pytest.mark.parametrize(
    ("day", "month"),
    [
        (date(2018, 2, 1), "2018-01-01..2018-01-31"),
        (date(2020, 3, 31), "2020-02-01..2020-02-29"),
        (date(2018, 1, 15), "2017-12-01..2017-12-31"),
    ],
)
def test_month_before(day, month):
    assert str(Period.month_before(day)) == month


def test_period_bounds_are_inclusive():
    period = Period(date(2018, 1, 31), date(2018, 2, 28))
    assert len(period.days()) == 29
    assert period.month_ends() == [period.first, period.last]
    assert period.eve == date(2018, 1, 30)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        Period(date(2018, 1, 2), date(2018, 1, 1))


def test_group_consecutive_days_splits_on_gaps():
    periods = group_consecutive_days({date(2018, 1, day) for day in (5, 1, 2, 3)})
    assert list(map(str, periods)) == [
        "2018-01-01..2018-01-03",
        "2018-01-05..2018-01-05",
    ]
