"""The executive summary of an uploaded ledger and receivables pair.

Each export is cleaned once and stored below the checkpoint folder for all
outputs: the headline figures and the six dashboard reports.  A missing
receivables export stands in as an empty typed table, so the receivables
reports keep their columns and have no rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.aging import bucket_order
from ledgerline.operators import reports as R
from ledgerline.operators.cleaning import clean_ledger_mapped, clean_receivables_mapped
from ledgerline.operators.kpis import headline_kpis
from ledgerline.schemas import (
    AR_FOLLOW_UP_THRESHOLD,
    DEFAULT_EXPENSE_CODES,
    DEFAULT_REVENUE_CODES,
    MAPPED_RECEIVABLES_SCHEMA,
)
from ledgerline.sources.sinks import write_report
from ledgerline.sources.workspace import keep, release


@dataclass
class Dashboard:
    """Headline figures and the six reports behind them."""

    kpis: DataFrame
    monthly_revenue: DataFrame
    mom_variance: DataFrame
    rolling_cashflow: DataFrame
    expense_breakdown: DataFrame
    ar_aging: DataFrame
    top_customers: DataFrame
    monthly_results: DataFrame
    cleaned: tuple[DataFrame, ...] = ()

    def write(self, folder: str) -> dict[str, str]:
        """Write the six reports as headed CSV files below ``folder``; return their paths."""
        orders = {
            "monthly_revenue": ["month"],
            "mom_variance": ["month"],
            "rolling_cashflow": ["month"],
            "expense_breakdown": R.expense_report_order(),
            "ar_aging": [bucket_order("aging_bucket")],
            "top_customers": R.top_customer_order(),
        }
        paths = {name: f"{folder}/{name}" for name in orders}
        for name, order in orders.items():
            write_report(getattr(self, name), paths[name], order, single_file=name != "expense_breakdown")
        return paths

    def release(self) -> None:
        """Remove the cleaned exports stored for these outputs, which can't be read from then on."""
        for df in self.cleaned:
            release(df)


def empty_receivables(spark: SparkSession) -> DataFrame:
    """A typed receivables table with no rows, standing in for a missing export."""
    return spark.createDataFrame([], MAPPED_RECEIVABLES_SCHEMA)


def executive_summary(
    gl_conformed: DataFrame,
    ar_conformed: DataFrame | None,
    revenue_codes: list[str] | None = None,
    expense_codes: list[str] | None = None,
    as_of: dt.date | None = None,
    threshold: int | float = AR_FOLLOW_UP_THRESHOLD,
    date_formats: list[str] | None = None,
) -> Dashboard:
    """Clean the conformed exports once and derive every dashboard output.

    ``date_formats`` replaces the written date forms that are tried, in their order.

    Fails when no revenue code is given.  With no expense codes the expense
    total is 0 and the breakdown is empty.
    """
    revenue_codes = DEFAULT_REVENUE_CODES if revenue_codes is None else list(revenue_codes)
    expense_codes = DEFAULT_EXPENSE_CODES if expense_codes is None else list(expense_codes)
    if not revenue_codes:
        raise ValueError("at least one revenue account code is needed")
    spark = gl_conformed.sparkSession
    gl = keep(clean_ledger_mapped(gl_conformed, date_formats), "ledger")
    if ar_conformed is None:
        ar = empty_receivables(spark)
    else:
        ar = keep(clean_receivables_mapped(ar_conformed, as_of or dt.date.today(), date_formats), "receivables")
    summary = R.monthly_summary(gl, revenue_codes, expense_codes)
    revenue = R.revenue_rows(summary)
    return Dashboard(
        kpis=headline_kpis(summary, ar, threshold),
        monthly_revenue=revenue,
        mom_variance=R.mom_variance(revenue),
        rolling_cashflow=R.rolling_cashflow(summary.select("month", "net_cash_flow"), strict=True),
        expense_breakdown=R.expense_breakdown(gl, expense_codes),
        ar_aging=R.ar_aging(ar),
        top_customers=R.top_customers(ar),
        monthly_results=R.monthly_results(summary),
        cleaned=(gl, ar),
    )
