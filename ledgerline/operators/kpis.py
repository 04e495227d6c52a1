"""Headline figures: one row of KPIs over a typed ledger and receivables.

The ledger figures come from one monthly aggregate (a single scan and one
small shuffle of at most one row per month per task); the receivables figures
from one global aggregate.  The two one-row results are combined with a
scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.aging import is_open
from ledgerline.functions.variance import variance_pct
from ledgerline.operators.reports import expense_postings, monthly_summary, revenue_postings
from ledgerline.schemas import AR_FOLLOW_UP_THRESHOLD, MONEY, PERCENT

KPI_COLUMNS = [
    "total_revenue",
    "total_expenses",
    "net_cash_flow",
    "outstanding_ar",
    "ar_flag",
    "latest_revenue_mom_pct",
]


def _zero_if_null(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def kpi_total_revenue(gl: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """One row: total_revenue, the credits of revenue postings; 0 when there are none."""
    return revenue_postings(gl, codes).agg(_zero_if_null(F.sum("credit")).alias("total_revenue"))


def kpi_total_expenses(gl: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """One row: total_expenses, the debits of expense postings; 0 when no code is given."""
    if codes is not None and not codes:
        return gl.agg(F.lit(0).cast(MONEY).alias("total_expenses"))
    return expense_postings(gl, codes).agg(_zero_if_null(F.sum("debit")).alias("total_expenses"))


def kpi_net_cash_flow(gl: DataFrame) -> DataFrame:
    """One row: net_cash_flow over every account (not revenue minus expenses)."""
    return gl.agg(_zero_if_null(F.sum("net_amount")).alias("net_cash_flow"))


def kpi_outstanding_ar(ar: DataFrame, threshold: int | float = AR_FOLLOW_UP_THRESHOLD) -> DataFrame:
    """One row: outstanding_ar over open invoices and its follow-up flag."""
    return receivables_totals(ar, threshold)


def receivables_totals(ar: DataFrame, threshold: int | float = AR_FOLLOW_UP_THRESHOLD) -> DataFrame:
    """One row: outstanding_ar over open invoices and its follow-up flag.

    The flag is 'Needs follow-up' strictly above ``threshold``, else 'On
    track', and NULL when the receivables have no rows at all.
    """
    totals = ar.agg(
        _zero_if_null(F.sum(F.when(is_open("status"), F.col("balance_outstanding")))).alias("outstanding_ar"),
        F.count(F.lit(1)).alias("invoices"),
    )
    flag = (
        F.when(F.col("invoices") == 0, F.lit(None).cast("string"))
        .when(F.col("outstanding_ar") > F.lit(threshold), F.lit("Needs follow-up"))
        .otherwise(F.lit("On track"))
    )
    return totals.select("outstanding_ar", flag.alias("ar_flag"))


def ledger_totals(summary: DataFrame) -> DataFrame:
    """One row of ledger figures from a :func:`monthly_summary`, in a single pass.

    The previous *revenue* month of each month is found with ``last(...,
    ignorenulls)`` over the months before it, so months without revenue are
    skipped as in :func:`mom_variance` while every month still counts towards
    the net cash flow.  The window sees one row per month.
    """
    revenue = F.when(F.col("transaction_count") > 0, F.col("total_revenue"))
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(revenue, ignorenulls=True).over(earlier)
    pct = F.when(F.col("transaction_count") > 0, variance_pct(F.col("total_revenue"), prev))
    monthly = summary.select("month", "total_revenue", "total_expense", "net_cash_flow", pct.alias("pct"))
    return monthly.agg(
        _zero_if_null(F.sum("total_revenue")).alias("total_revenue"),
        _zero_if_null(F.sum("total_expense")).alias("total_expenses"),
        _zero_if_null(F.sum("net_cash_flow")).alias("net_cash_flow"),
        F.coalesce(F.max_by("pct", F.when(F.col("pct").isNotNull(), F.col("month"))), F.lit(0))
        .cast(PERCENT)
        .alias("latest_revenue_mom_pct"),
    )


def headline_kpis(
    summary: DataFrame, ar: DataFrame, threshold: int | float = AR_FOLLOW_UP_THRESHOLD
) -> DataFrame:
    """Exactly one row of headline figures.

    ``summary`` is a :func:`monthly_summary` of the ledger.  Net cash flow is
    the sum over all accounts, not revenue minus expenses.  Empty sums and a
    missing percentage give 0.  The receivables figures join as one scalar
    subquery, so each input is read and cleaned once.
    """
    owed = receivables_totals(ar, threshold).select(F.struct("outstanding_ar", "ar_flag").alias("ar")).scalar()
    return ledger_totals(summary).select(
        "total_revenue",
        "total_expenses",
        "net_cash_flow",
        owed.getField("outstanding_ar").alias("outstanding_ar"),
        owed.getField("ar_flag").alias("ar_flag"),
        "latest_revenue_mom_pct",
    )


def ledger_kpis(
    gl: DataFrame,
    ar: DataFrame,
    revenue_codes: list[str] | None = None,
    expense_codes: list[str] | None = None,
    threshold: int | float = AR_FOLLOW_UP_THRESHOLD,
) -> DataFrame:
    """Headline figures straight from a typed ledger and receivables."""
    return headline_kpis(monthly_summary(gl, revenue_codes, expense_codes), ar, threshold)
