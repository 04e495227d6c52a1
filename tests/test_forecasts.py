"""Cash-flow forecasts against a plain version, and against repeating last year (postings made up)."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerline.operators.forecasts import cash_flow_forecast
from ledgerline.plans import jobs

START = dt.date(2026, 1, 1)


def plain_forecast(flows: dict, year: int, month: int) -> Decimal:
    opened = min(flows)
    past = [(y, m) for y in range(year - 3, year) for m in range(1, 13) if (y, m) >= opened]
    if not past:
        return Decimal(0)
    usual = lambda months: statistics.median([flows.get(x, Decimal(0)) for x in months])
    level = usual(past)
    same = [x for x in past if x[1] == month]
    return ((level + (usual(same) if same else level)) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_forecasts_equal_a_plain_version(spark):
    postings = [("old", dt.date(2021 + i // 12, i % 12 + 1, 3), Decimal(i * i % 97) - 20) for i in range(60) if i % 7]
    postings += [("old", dt.date(2024, 5, 9), Decimal("0.55")), ("young", dt.date(2025, 3, 1), Decimal(70))]
    postings += [("young", dt.date(2025, 5, 31), Decimal(-9)), ("old", START, Decimal(10**6)), ("new", START, Decimal(1))]
    gl = spark.createDataFrame(postings, "account_code string, date date, net_amount decimal(18,2)")
    got = {(r.account_code, r.month): r for r in cash_flow_forecast(gl, START).collect()}
    assert len(got) == 2 * 24  # an account that opens later has no rows
    flows: dict = {}
    for code, day, amount in postings:
        if day < START:
            months = flows.setdefault(code, {})
            months[day.year, day.month] = months.get((day.year, day.month), Decimal(0)) + amount
    for (code, month), row in got.items():
        y, m = map(int, month.split("-"))
        assert row.forecast == plain_forecast(flows[code], y, m), (code, month)
        assert row.actual == (flows[code].get((y, m), Decimal(0)) if y == 2025 else None)
        assert row.last_year == flows[code].get((y - 1, m), Decimal(0))


def test_no_postings_give_no_forecasts(spark):
    assert cash_flow_forecast(spark.createDataFrame([], "account_code string, date date, net_amount decimal(18,2)"), START).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "data_dir", "odd_dir"])
def test_forecasts_beat_repeating_last_year(spark, request, folder):
    rows = jobs.cash_flow_forecast(spark, request.getfixturevalue(folder)).where("actual is not null").collect()
    error = lambda guess: sum(abs(r[guess] - r.actual) for r in rows)
    assert error("forecast") < 0.95 * float(error("last_year"))
