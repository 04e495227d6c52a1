"""Reports over typed ledgers and receivables.

Every report aggregates first and only then applies a window, so windows see
one row per month (a bounded number of rows whatever the data size) rather
than row-level data.  Aggregations use partial (map-side) aggregation, so a
hot account code or customer is combined inside each task before the shuffle.
Top-k reports plan as ``TakeOrderedAndProject``: each task keeps its own k
best rows and only those reach the final merge.

Windows compare *rows*, not calendar months: a month without postings has no
row and is skipped, not treated as zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.aging import aging_bucket, bucket_order, days_outstanding, is_open
from ledgerline.functions.dates import month_key
from ledgerline.functions.variance import variance, variance_pct
from ledgerline.schemas import DEFAULT_EXPENSE_CODES, DEFAULT_REVENUE_CODES, MONEY

#: bucket of open invoices without a due date
NO_DUE_DATE = "No Due Date"

# ---------------------------------------------------------------- postings


def revenue_postings(gl: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Postings on a revenue code with a positive credit (reversals are left out, not netted)."""
    codes = DEFAULT_REVENUE_CODES if codes is None else codes
    return gl.filter(F.col("account_code").isin(codes) & (F.col("credit") > 0))


def expense_postings(gl: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Postings on an expense code with a positive debit."""
    codes = DEFAULT_EXPENSE_CODES if codes is None else codes
    return gl.filter(F.col("account_code").isin(codes) & (F.col("debit") > 0))


def open_invoices(ar: DataFrame) -> DataFrame:
    """Invoices whose cleaned status is Open, Overdue or Partial, whatever the balance."""
    return ar.filter(is_open("status"))


# ---------------------------------------------------------------- monthly series


def monthly_revenue(gl: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """month, total_revenue, transaction_count over revenue postings."""
    return (
        revenue_postings(gl, codes)
        .groupBy(month_key("date").alias("month"))
        .agg(F.sum("credit").cast(MONEY).alias("total_revenue"), F.count(F.lit(1)).alias("transaction_count"))
    )


def revenue_breakdown(gl: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """month, account_code, total_revenue, transaction_count: monthly revenue split by code."""
    return (
        revenue_postings(gl, codes)
        .groupBy(month_key("date").alias("month"), "account_code")
        .agg(F.sum("credit").cast(MONEY).alias("total_revenue"), F.count(F.lit(1)).alias("transaction_count"))
    )


def monthly_net_cash_flow(gl: DataFrame) -> DataFrame:
    """month, net_cash_flow: credit minus debit over every account."""
    return gl.groupBy(month_key("date").alias("month")).agg(F.sum("net_amount").cast(MONEY).alias("net_cash_flow"))


def expense_breakdown(gl: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """month, account_name, total_expense over expense postings; NULL name is its own group."""
    return (
        expense_postings(gl, codes)
        .groupBy(month_key("date").alias("month"), "account_name")
        .agg(F.sum("debit").cast(MONEY).alias("total_expense"))
    )


def department_expense_breakdown(gl: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """month, department, total_expense over expense postings; NULL and empty departments are groups of their own."""
    return (
        expense_postings(gl, codes)
        .groupBy(month_key("date").alias("month"), "department")
        .agg(F.sum("debit").cast(MONEY).alias("total_expense"))
    )


def monthly_expense(gl: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """month, total_expense over expense postings, all account names together."""
    return (
        expense_postings(gl, codes)
        .groupBy(month_key("date").alias("month"))
        .agg(F.sum("debit").cast(MONEY).alias("total_expense"))
    )


def monthly_summary(
    gl: DataFrame, revenue_codes: list[str] | None = None, expense_codes: list[str] | None = None
) -> DataFrame:
    """One pass over the ledger: per month the revenue, its count, the expenses and the net.

    month, total_revenue, transaction_count, total_expense, net_cash_flow.
    Sums are NULL in a month without such postings.  Dashboards derive all
    their ledger figures from this one aggregate instead of rescanning.
    """
    rev = DEFAULT_REVENUE_CODES if revenue_codes is None else revenue_codes
    exp = DEFAULT_EXPENSE_CODES if expense_codes is None else expense_codes
    is_rev = F.col("account_code").isin(rev) & (F.col("credit") > 0)
    is_exp = F.col("account_code").isin(exp) & (F.col("debit") > 0) if exp else F.lit(False)
    return gl.groupBy(month_key("date").alias("month")).agg(
        F.sum(F.when(is_rev, F.col("credit"))).cast(MONEY).alias("total_revenue"),
        F.count(F.when(is_rev, F.lit(1))).alias("transaction_count"),
        F.sum(F.when(is_exp, F.col("debit"))).cast(MONEY).alias("total_expense"),
        F.sum("net_amount").cast(MONEY).alias("net_cash_flow"),
    )


def revenue_rows(summary: DataFrame) -> DataFrame:
    """monthly_revenue's rows taken from a :func:`monthly_summary`."""
    return summary.filter(F.col("transaction_count") > 0).select("month", "total_revenue", "transaction_count")


def monthly_results(summary: DataFrame, *keys: str) -> DataFrame:
    """month, total_revenue, total_expenses, net_cash_flow of a :func:`monthly_summary`; a sum without postings is 0.

    ``keys`` are further columns the summary is grouped by.
    """
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(MONEY)
    return summary.select(
        *keys,
        "month",
        amount("total_revenue").alias("total_revenue"),
        amount("total_expense").alias("total_expenses"),
        amount("net_cash_flow").alias("net_cash_flow"),
    )


# ---------------------------------------------------------------- windows

def _by_month() -> Window:
    return Window.orderBy("month")


def period_variance(
    series: DataFrame,
    value: str,
    previous: str = "prev_month_revenue",
    diff: str = "mom_variance",
    pct: str = "mom_variance_pct",
) -> DataFrame:
    """Compare each row of a monthly series with the previous row.

    The window runs over the aggregated series (one row per month), so it
    holds a bounded number of rows at any data size.
    """
    prev = F.lag(F.col(value)).over(_by_month())
    return (
        series.select("month", value)
        .withColumn(previous, prev)
        .withColumn(diff, variance(F.col(value), F.col(previous)))
        .withColumn(pct, variance_pct(F.col(value), F.col(previous)))
    )


def mom_variance(revenue: DataFrame) -> DataFrame:
    """month, total_revenue, prev_month_revenue, mom_variance, mom_variance_pct."""
    return period_variance(revenue, "total_revenue")


def expense_mom_variance(expense: DataFrame) -> DataFrame:
    """month, total_expense, prev_total_expense, variance, variance_pct."""
    return period_variance(expense, "total_expense", "prev_total_expense", "variance", "variance_pct")


def rolling_cashflow(net: DataFrame, rows: int = 3, strict: bool = False) -> DataFrame:
    """month, net_cash_flow, rolling_3m_avg: mean of this and up to ``rows - 1`` earlier rows.

    The mean is exact and rounded half away from zero to two places.  With
    ``strict`` the mean is NULL until the window holds ``rows`` rows;
    otherwise the first rows average what is available.
    """
    frame = _by_month().rowsBetween(-(rows - 1), 0)
    mean = F.round(F.avg("net_cash_flow").over(frame), 2).cast(MONEY)
    if strict:
        mean = F.when(F.count("net_cash_flow").over(frame) == rows, mean)
    return net.select("month", "net_cash_flow", mean.alias("rolling_3m_avg"))


def variance_direction(mom: DataFrame) -> DataFrame:
    """month, mom_variance, direction ('growth' when >= 0, else 'decline'); first month left out."""
    return mom.filter(F.col("mom_variance").isNotNull()).select(
        "month",
        "mom_variance",
        F.when(F.col("mom_variance") >= 0, F.lit("growth")).otherwise(F.lit("decline")).alias("direction"),
    )


# ---------------------------------------------------------------- ordering and top-k

def expense_report_order() -> list:
    """Month ascending, then largest expense first, then name with NULL first."""
    return [F.col("month").asc(), F.col("total_expense").desc(), F.col("account_name").asc_nulls_first()]


def order_report(report: DataFrame, order: list, limit: int | None = None) -> DataFrame:
    """A report in reading order, optionally only its first ``limit`` rows."""
    ordered = report.orderBy(*order)
    return ordered.limit(limit) if limit is not None else ordered


def expense_breakdown_preview(breakdown: DataFrame, k: int = 20) -> DataFrame:
    """position, month, account_name, total_expense: the first k rows in report order."""
    top = order_report(breakdown, expense_report_order(), k)
    position = F.row_number().over(Window.orderBy(*expense_report_order())).cast("int")
    return top.select(position.alias("position"), "month", "account_name", "total_expense")


# ---------------------------------------------------------------- receivables


def invoice_aging_detail(ar: DataFrame) -> DataFrame:
    """Every invoice with its age, aging bucket and whether it counts as open."""
    return ar.select(
        "invoice_number",
        "customer_name",
        "invoice_date",
        "days_outstanding",
        aging_bucket("days_outstanding").alias("aging_bucket"),
        "balance_outstanding",
        is_open("status").alias("is_open"),
    )


def ar_aging(ar: DataFrame) -> DataFrame:
    """aging_bucket, invoice_count, total_outstanding over open invoices; empty buckets have no row."""
    return (
        open_invoices(ar)
        .groupBy(aging_bucket("days_outstanding").alias("aging_bucket"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum("balance_outstanding").cast(MONEY).alias("total_outstanding"))
    )


def overdue_by_due_date(ar: DataFrame, as_of: dt.date) -> DataFrame:
    """aging_bucket, invoice_count, total_outstanding over open invoices by days past the due date.

    An invoice that isn't due yet is in the youngest bucket; one without a due date
    is in ``No Due Date``.
    """
    late = F.when(F.col("due_date").isNull(), F.lit(NO_DUE_DATE)).otherwise(aging_bucket(days_outstanding("due_date", as_of)))
    return (
        open_invoices(ar)
        .groupBy(late.alias("aging_bucket"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum("balance_outstanding").cast(MONEY).alias("total_outstanding"))
    )


def order_aging_buckets(aging: DataFrame) -> DataFrame:
    """Aging rows sorted by age rather than by label."""
    return aging.orderBy(bucket_order("aging_bucket"))


def customer_aging_matrix(ar: DataFrame) -> DataFrame:
    """customer_name, aging_bucket, invoice_count, total_outstanding over open invoices."""
    return (
        open_invoices(ar)
        .groupBy("customer_name", aging_bucket("days_outstanding").alias("aging_bucket"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum("balance_outstanding").cast(MONEY).alias("total_outstanding"))
    )


def top_customer_order() -> list:
    """Largest balance first, ties by customer name with NULL first."""
    return [F.col("total_outstanding").desc(), F.col("customer_name").asc_nulls_first()]


def top_customers(ar: DataFrame, k: int = 10) -> DataFrame:
    """customer_name, open_invoices, total_outstanding: the k largest open balances.

    Ties are broken by customer name, NULL first.  Spellings that differ after
    cleaning are different customers.
    """
    return (
        open_invoices(ar)
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("open_invoices"), F.sum("balance_outstanding").cast(MONEY).alias("total_outstanding"))
        .orderBy(*top_customer_order())
        .limit(k)
    )


def account_balances(gl: DataFrame) -> DataFrame:
    """A trial balance: per account code its postings, debit and credit totals and net.

    account_code, account_name, postings, total_debit, total_credit,
    net_amount (credit minus debit).  The name shown is the greatest cleaned
    name seen with the code (codes can carry several spellings); NULL when the
    code never has a name.  Partial aggregation keeps a hot code cheap.
    """
    return gl.groupBy("account_code").agg(
        F.max("account_name").alias("account_name"),
        F.count(F.lit(1)).alias("postings"),
        F.sum("debit").cast(MONEY).alias("total_debit"),
        F.sum("credit").cast(MONEY).alias("total_credit"),
        F.sum("net_amount").cast(MONEY).alias("net_amount"),
    )
