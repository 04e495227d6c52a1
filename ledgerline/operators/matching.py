"""Postings that belong together: reversals and what they cancel, repeated and recurring payments.

Postings are first counted per day or month, so the windows that look back in
time see a row for each day of an account and amount, however many postings fall
on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import WHITESPACE
from ledgerline.schemas import DEFAULT_EXPENSE_CODES, DEFAULT_REVENUE_CODES, MONEY
from ledgerline.sources.workspace import keep

#: a payment counts as repeated up to so many days after the one before it
REPEAT_DAYS = 7
#: months in which a recurring payment must have been made
RECURRING_MONTHS = 6


def reversal_matches(gl: DataFrame, revenue_codes: list[str] | None = None, expense_codes: list[str] | None = None) -> DataFrame:
    """account_code, amount, reversal_date, reversal_id, original_date, original_id: each reversal and what it cancels.

    A revenue posting with a negative net amount or an expense posting with a
    positive one is a reversal.  In order of date and id, each takes the latest
    original of the same account and amount that is still free; both original
    columns are NULL if none is left.

    Free originals of an account and amount form a stack: each day puts its
    originals on top and then takes one off for each reversal.  The stack's
    height before a day follows from sums over days, and gives every posting of
    the day its place.  A reversal cancels the last original put in its place.
    """
    revenue = F.col("account_code").isin(DEFAULT_REVENUE_CODES if revenue_codes is None else revenue_codes)
    expense = F.col("account_code").isin(DEFAULT_EXPENSE_CODES if expense_codes is None else expense_codes)
    net = F.col("net_amount")
    reversed_ = (revenue & (net < 0)) | (expense & (net > 0))
    postings = gl.where((revenue | expense) & (net != 0)).select(
        "account_code", F.abs(net).cast(MONEY).alias("amount"), "date", "transaction_id", reversed_.alias("reverses")
    )
    key = ["account_code", "amount"]
    in_day = Window.partitionBy(*key, "date", "reverses").orderBy(F.col("transaction_id").asc_nulls_first())
    postings = keep(postings.withColumn("nth", F.row_number().over(in_day)), "reversals")

    days = postings.groupBy(*key, "date").agg(
        F.count_if(~F.col("reverses")).alias("put"), F.count_if("reverses").alias("taken")
    )
    so_far = Window.partitionBy(*key).orderBy("date")
    # a reversal that finds the stack empty takes nothing off, so the height never falls below the lowest sum
    days = days.withColumn("level", F.sum(F.col("put") - F.col("taken")).over(so_far))
    days = days.withColumn("height", F.col("level") - F.least(F.lit(0), F.min("level").over(so_far)))
    days = days.select(*key, "date", F.col("put").alias("day_put"), F.lag("height", 1, 0).over(so_far).alias("before"))
    place = F.when(F.col("reverses"), F.col("before") + F.col("day_put") - F.col("nth") + 1).otherwise(F.col("before") + F.col("nth"))
    placed = postings.join(days, [*key, "date"]).withColumn("place", place)

    # in one place, originals and reversals take turns
    in_place = Window.partitionBy(*key, "place").orderBy("date", "reverses")
    last = F.lag(F.struct("date", "transaction_id", "reverses")).over(in_place)
    original = F.when(~F.col("last.reverses"), F.col("last"))
    return placed.withColumn("last", last).where("reverses").select(
        *key,
        F.col("date").alias("reversal_date"),
        F.col("transaction_id").alias("reversal_id"),
        original["date"].alias("original_date"),
        original["transaction_id"].alias("original_id"),
    )


def wording(description: Column | str) -> Column:
    """A description without digits and white space, so that reference numbers don't matter."""
    return F.regexp_replace(description, f"[0-9{WHITESPACE}]", "")


def duplicate_payments(expenses: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """account_code, wording, debit, first_date, last_date, postings, possible_excess: expenses probably booked twice.

    Postings with the same account, wording and amount form a group while at
    most ``days`` days lie between neighbours.
    """
    key = ["account_code", "wording", "debit"]
    daily = expenses.groupBy("account_code", wording("description").alias("wording"), "debit", "date").agg(
        F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy(*key).orderBy("date")
    starts = F.coalesce(F.datediff("date", F.lag("date").over(in_order)) > days, F.lit(True))
    return (
        daily.withColumn("starts", starts)
        .withColumn("group", F.count_if("starts").over(in_order))
        .groupBy(*key, "group")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n").alias("postings"))
        .where("postings > 1")
        .select(*key, "first_date", "last_date", "postings", (F.col("debit") * (F.col("postings") - 1)).cast(MONEY).alias("possible_excess"))
    )


def recurring_payments(expenses: DataFrame, at_least: int = RECURRING_MONTHS) -> DataFrame:
    """account_code, wording, debit, first_month, last_month, months_paid, missed_months: expenses that recur every month.

    A series runs on while at most one month is missing between neighbours, and
    counts if ``at_least`` months have a payment.
    """
    key = ["account_code", "wording", "debit"]
    month = F.trunc("date", "month")
    monthly = expenses.select("account_code", wording("description").alias("wording"), "debit", month.alias("month")).distinct()
    in_order = Window.partitionBy(*key).orderBy("month")
    starts = F.coalesce(F.col("month") > F.add_months(F.lag("month").over(in_order), 2), F.lit(True))
    series = (
        monthly.withColumn("starts", starts)
        .withColumn("series", F.count_if("starts").over(in_order))
        .groupBy(*key, "series")
        .agg(F.sort_array(F.collect_list("month")).alias("paid"))
        .where(F.size("paid") >= at_least)
    )
    first, last = F.element_at("paid", 1), F.element_at("paid", -1)
    missed = F.array_except(F.sequence(first, last, F.expr("interval 1 month")), F.col("paid"))
    named = lambda m: F.date_format(m, "yyyy-MM")
    return series.select(
        *key,
        named(first).alias("first_month"),
        named(last).alias("last_month"),
        F.size("paid").cast("long").alias("months_paid"),
        F.transform(missed, named).alias("missed_months"),
    )
