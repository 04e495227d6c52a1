"""Cash-flow forecasts per account from its own past months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_key
from ledgerline.schemas import MONEY

#: past years that a forecast looks at
PAST_YEARS = 3


def _median(values: Column) -> Column:
    """Median of an array of amounts, the mean of the two middle ones if their count is even; NULL if empty."""
    ordered, size = F.array_sort(values), F.size(values)
    middle = F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))
    return middle / 2


def cash_flow_forecast(gl: DataFrame, start: dt.date, past_years: int = PAST_YEARS) -> DataFrame:
    """account_code, month, forecast, actual, last_year: the year before ``start`` and the year from it on.

    ``start`` is the first day of a year; later postings are left out.  Each
    year is forecast from the ``past_years`` before it alone, so the first one
    shows how good the method is.  A forecast is the mean of two medians, which
    single large postings hardly move: that of all past months, and that of the
    same calendar month.  Months before an account's first posting don't count,
    and an account without a past is forecast at 0.

    Postings are summed per month first.  An account's months then fit in one map.
    """
    monthly = (
        gl.where(F.col("date") < F.lit(start))
        .groupBy("account_code", F.trunc("date", "month").alias("first_day"))
        .agg(F.sum("net_amount").cast(MONEY).alias("flow"))
    )
    accounts = monthly.groupBy("account_code").agg(
        F.min("first_day").alias("opened"), F.map_from_entries(F.collect_list(F.struct("first_day", "flow"))).alias("flows")
    )
    flow = lambda day: F.coalesce(F.try_element_at("flows", day), F.lit(0).cast(MONEY))
    month, year = F.col("first_day"), F.trunc("first_day", "year")
    every_month = F.sequence(F.add_months(F.lit(start), -12), F.add_months(F.lit(start), 11), F.expr("interval 1 month"))

    def usual(days: Column) -> Column:
        return _median(F.transform(F.filter(days, lambda day: day >= F.col("opened")), flow))

    past = F.transform(F.sequence(F.lit(1), F.lit(12 * past_years)), lambda n: F.add_months(year, -n))
    same_month = F.transform(F.sequence(F.lit(1), F.lit(past_years)), lambda n: F.add_months(month, -12 * n))
    level, season = F.col("level"), F.col("season")
    return (
        accounts.select("*", F.explode(every_month).alias("first_day"))
        .select("*", usual(past).alias("level"), usual(same_month).alias("season"))
        .select(
            "account_code",
            month_key("first_day").alias("month"),
            F.coalesce((level + F.coalesce(season, level)) / 2, F.lit(0)).cast(MONEY).alias("forecast"),
            F.when(month < F.lit(start), flow(month)).alias("actual"),
            flow(F.add_months(month, -12)).alias("last_year"),
        )
    )
