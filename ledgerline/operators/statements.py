"""Statements for a close of the books and for following up payments.

Like the other reports, these aggregate first: windows see one row per month,
per customer and day, or per customer name, never single postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_key
from ledgerline.functions.text import WHITESPACE
from ledgerline.operators.reports import open_invoices
from ledgerline.schemas import DEFAULT_EXPENSE_CODES, DEFAULT_REVENUE_CODES, MONEY
from ledgerline.sources.workspace import keep

#: account code of the rows that hold a section's total
ALL_ACCOUNTS = "All"

_SPACE = f"[{WHITESPACE}]"
# the last word or words of a company name that only tell its legal form
_COMPANY_SUFFIX = rf"(?i)([^{WHITESPACE}]){_SPACE}+(?:ltd|inc|llc|llp|partners|&{_SPACE}+co)\.?$"


def income_statement(gl: DataFrame, revenue_codes: list[str] | None = None, expense_codes: list[str] | None = None) -> DataFrame:
    """month, section, account_code, amount, year_to_date: revenue and expense lines, their totals and the profit.

    A month with any counted posting has a total for both sections, 0 if one
    has none, and a profit.  Year-to-date sums the same line from January on.
    """
    revenue_codes = DEFAULT_REVENUE_CODES if revenue_codes is None else revenue_codes
    expense_codes = DEFAULT_EXPENSE_CODES if expense_codes is None else expense_codes
    earned = F.when(F.col("account_code").isin(revenue_codes) & (F.col("credit") > 0), F.col("credit"))
    spent = F.when(F.col("account_code").isin(expense_codes) & (F.col("debit") > 0), F.col("debit"))
    by_code = (
        gl.select(month_key("date").alias("month"), "account_code", earned.alias("earned"), spent.alias("spent"))
        .where("earned is not null or spent is not null")
        .groupBy("month", "account_code")
        .agg(F.sum("earned").alias("earned"), F.sum("spent").alias("spent"))
    )

    def line(section: str, code: Column, amount: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), code.alias("account_code"), amount.cast(MONEY).alias("amount"))

    total, zero = F.lit(ALL_ACCOUNTS), F.lit(0)
    earned, spent = F.coalesce("earned", zero), F.coalesce("spent", zero)
    lines = F.array(
        line("Revenue", F.col("account_code"), F.col("earned")),
        line("Expenses", F.col("account_code"), F.col("spent")),
        line("Revenue", total, earned),
        line("Expenses", total, spent),
        line("Profit", total, earned - spent),
    )
    statement = (
        by_code.select("month", F.inline(lines))
        .where("amount is not null")
        .groupBy("month", "section", "account_code")
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
    )
    so_far = Window.partitionBy("section", "account_code", F.substring("month", 1, 4)).orderBy("month")
    return statement.withColumn("year_to_date", F.sum("amount").over(so_far).cast(MONEY))


def revenue_reconciliation(revenue: DataFrame, ar: DataFrame) -> DataFrame:
    """month, invoice_count, invoiced, booked_revenue, difference: invoices issued against revenue booked.

    ``revenue`` is a monthly revenue report.  Invoices count in full in the
    month of their date, whatever their status.  A side without rows in a month is 0.
    """
    issued = ar.groupBy(month_key("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("amount_due").alias("invoiced")
    )
    invoiced, booked = F.coalesce("invoiced", F.lit(0)), F.coalesce("total_revenue", F.lit(0))
    return issued.join(revenue, "month", "full_outer").select(
        "month",
        F.coalesce("invoice_count", F.lit(0)).alias("invoice_count"),
        invoiced.cast(MONEY).alias("invoiced"),
        booked.cast(MONEY).alias("booked_revenue"),
        (invoiced - booked).cast(MONEY).alias("difference"),
    )


def revenue_decline_runs(mom: DataFrame, at_least: int = 3) -> DataFrame:
    """Every unbroken run of ``at_least`` or more declining rows of a month-over-month report.

    first_month, last_month, months, revenue_before, revenue_after,
    revenue_change.  A month without revenue has no row, so it neither breaks
    nor lengthens a run.
    """
    declines = F.coalesce(F.col("mom_variance") < 0, F.lit(False))
    # rows of one run have equally many other rows before them
    run = F.count_if(~declines).over(Window.orderBy("month"))
    return (
        mom.select("*", run.alias("run"), declines.alias("declines"))
        .where("declines")
        .groupBy("run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("months"),
            F.min_by("prev_month_revenue", "month").alias("revenue_before"),
            F.max_by("total_revenue", "month").alias("revenue_after"),
        )
        .where(F.col("months") >= at_least)
        .withColumn("revenue_change", (F.col("revenue_after") - F.col("revenue_before")).cast(MONEY))
        .drop("run")
    )


def customer_statements(ar: DataFrame) -> DataFrame:
    """Every open invoice with what its customer owed up to and including the invoice's day.

    customer_name, invoice_date, invoice_number, due_date, balance_outstanding,
    running_balance.  Balances are summed per customer and day before the
    running sum, so a customer with very many invoices isn't sorted in one task.
    A missing name is one customer.
    """
    columns = ["customer_name", "invoice_date", "invoice_number", "due_date", "balance_outstanding"]
    owed = keep(open_invoices(ar).select(*columns), "open-invoices")
    days = owed.groupBy(F.col("customer_name").alias("name"), F.col("invoice_date").alias("day")).agg(
        F.sum("balance_outstanding").alias("owed")
    )
    running = F.sum("owed").over(Window.partitionBy("name").orderBy("day")).cast(MONEY)
    balances = days.select("name", "day", running.alias("running_balance"))
    same_day = F.col("customer_name").eqNullSafe(F.col("name")) & (F.col("invoice_date") == F.col("day"))
    return owed.join(balances, same_day).select(*columns, "running_balance")


def company_key(name: Column | str) -> Column:
    """A company name in lower case without spaces and without one legal suffix (``Ltd``, ``Inc.``, ``& Co`` ...)."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, _COMPANY_SUFFIX, "$1"), _SPACE, ""))


def customer_name_groups(ar: DataFrame) -> DataFrame:
    """Customer names of open invoices that seem to be one company, with their balances.

    company, customer_name, open_invoices, total_outstanding, company_outstanding;
    companies written in one way only are left out.
    """
    names = (
        open_invoices(ar)
        .where("customer_name is not null")
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("open_invoices"), F.sum("balance_outstanding").cast(MONEY).alias("total_outstanding"))
        .withColumn("company", company_key("customer_name"))
    )
    company = Window.partitionBy("company")
    return (
        names.withColumn("company_outstanding", F.sum("total_outstanding").over(company).cast(MONEY))
        .withColumn("spellings", F.count(F.lit(1)).over(company))
        .where("spellings > 1")
        .select("company", "customer_name", "open_invoices", "total_outstanding", "company_outstanding")
    )


def repeated_invoice_numbers(ar: DataFrame) -> DataFrame:
    """invoice_number, invoice_count, total_outstanding, possible_excess: numbers on several open invoices.

    The possible excess is what would be counted too much if all but the
    largest were repeats of one invoice.
    """
    total = F.sum("balance_outstanding")
    return (
        open_invoices(ar)
        .where("invoice_number is not null")
        .groupBy("invoice_number")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            total.cast(MONEY).alias("total_outstanding"),
            (total - F.max("balance_outstanding")).cast(MONEY).alias("possible_excess"),
        )
        .where("invoice_count > 1")
    )


def section_totals(gl: DataFrame, revenue_codes: list[str] | None = None, expense_codes: list[str] | None = None) -> DataFrame:
    """level, year, month, section, department, postings, total_debit, total_credit, net_amount at every level.

    ``level`` is All, Year, Month, Section or Department, and columns below a
    row's level are NULL.  Each level adds up to the one above.  A section is
    Revenue, Expenses or Other, by account code.  Postings are summed at the
    finest level first, so the levels are made from few rows.
    """
    revenue_codes = DEFAULT_REVENUE_CODES if revenue_codes is None else revenue_codes
    expense_codes = DEFAULT_EXPENSE_CODES if expense_codes is None else expense_codes
    code = F.col("account_code")
    section = F.when(code.isin(revenue_codes), "Revenue").when(code.isin(expense_codes), "Expenses").otherwise("Other")
    keys = ["year", "month", "section", "department"]
    finest = (
        gl.select("*", F.year("date").alias("year"), month_key("date").alias("month"), section.alias("section"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("postings"), *[F.sum(c).alias(c) for c in ("debit", "credit", "net_amount")])
    )
    # grouping_id sets one bit for each column summed over, the last column's lowest
    level = F.create_map(*[F.lit(x) for x in (0, "Department", 1, "Section", 3, "Month", 7, "Year", 15, "All")])
    money = lambda column, name: F.sum(column).cast(MONEY).alias(name)
    totals = finest.rollup(*keys).agg(
        F.grouping_id().cast("int").alias("summed"), F.sum("postings").alias("postings"),
        money("debit", "total_debit"), money("credit", "total_credit"), money("net_amount", "net_amount"),
    )
    return totals.select(level[F.col("summed")].alias("level"), *keys, "postings", "total_debit", "total_credit", "net_amount")
