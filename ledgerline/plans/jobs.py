"""Ready-to-run jobs over a folder of exports.

Each job takes a session and a folder holding the five exports
(``gl_raw``, ``ar_raw``, ``gl_export``, ``gl_export_min``, ``ar_export``)
and returns a DataFrame.  Jobs that must leave files behind (tables, reports,
quarantine) write them under the output root of
:mod:`ledgerline.sources.workspace` and return what they stored.

Receivables are aged at the reporting date: the session setting
``spark.ledgerline.asOf`` (ISO date) or, by default, 2026-01-01, the first day
after the 2025 books close.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.aging import bucket_order
from ledgerline.operators import anomalies
from ledgerline.operators import audits as A
from ledgerline.operators import forecasts
from ledgerline.operators import matching
from ledgerline.operators import receivables
from ledgerline.operators import reports as R
from ledgerline.operators import statements as S
from ledgerline.operators.cleaning import (
    clean_ledger as clean_ledger_rows,
    clean_ledger_mapped as clean_ledger_mapped_rows,
    clean_receivables as clean_receivables_rows,
    clean_receivables_mapped as clean_receivables_mapped_rows,
    ledger_code,
    ledger_date,
)
from ledgerline.operators.kpis import ledger_kpis
from ledgerline.operators.loading import export_profile as profile_rows, ledger_date_range as date_range_rows
from ledgerline.operators.loading import table_row_counts as row_count_rows
from ledgerline.operators.mapping import (
    KEYWORDS,
    LEDGER,
    RECEIVABLES,
    REQUIRED,
    conform_export,
    detect_columns,
    resolve_mapping,
)
from ledgerline.plans import batch as B
from ledgerline.plans.dashboard import Dashboard, executive_summary as summarise
from ledgerline.plans.portfolio import Client, run_portfolio
from ledgerline.schemas import LEDGER_SCHEMA, RECEIVABLES_SCHEMA
from ledgerline.sources.query import query_tables
from ledgerline.sources.raw import export_headers, export_path, read_export
from ledgerline.sources.sinks import read_clean_csv, read_csv_text, read_table, store_table, write_csv, write_report
from ledgerline.sources.snapshot import reload_receivables
from ledgerline.sources.workspace import output_dir

AS_OF_CONF = "spark.ledgerline.asOf"
DEFAULT_AS_OF = dt.date(2026, 1, 1)
# The later date a dashboard refresh re-ages a stored snapshot at.
REFRESH_AS_OF = dt.date(2026, 6, 30)

LEDGER_EXPORTS = ["gl_raw", "gl_export", "gl_export_min"]
RECEIVABLES_EXPORTS = ["ar_raw", "ar_export"]

# Column mappings of the foreign-header exports (canonical field -> header).
GL_EXPORT_MAPPING = {
    "date": "Posting_Date",
    "account_code": "Nominal_Code",
    "account_name": "Account_Name",
    "debit": "Paid_Out",
    "credit": "Paid_In",
    "department": "Cost_Centre",
}
GL_EXPORT_MIN_MAPPING = {
    "date": "Txn_Date",
    "account_code": "Acct_No",
    "debit": "Debit",
    "credit": "Credit",
    "account_name": None,
    "department": None,
}
AR_EXPORT_MAPPING = {
    "invoice_date": "Issue_Date",
    "customer_name": "Debtor",
    "amount_due": "Gross",
    "amount_paid": "Received",
    "status": "Stage",
    "due_date": None,
}
# The fixed-header ledger read through the mapped profile (no account name).
GL_RAW_AS_MAPPED = {
    "date": "Date",
    "account_code": "Account_Code",
    "debit": "Debit",
    "credit": "Credit",
    "department": "Department",
    "account_name": None,
}

# What each export's headers don't tell, by export.
EXPORT_OVERRIDES = {"gl_export": GL_EXPORT_MAPPING, "gl_export_min": GL_EXPORT_MIN_MAPPING, "ar_export": AR_EXPORT_MAPPING}

# A question a finance team asks of the loaded tables: yearly postings and
# net amount per department, next to the open receivables of the year.
DEFAULT_TABLE_SQL = """
WITH ledger AS (
  SELECT year(date) AS year, department,
         count(*) AS postings, sum(debit) AS total_debit, sum(credit) AS total_credit,
         sum(net_amount) AS net_amount
  FROM general_ledger
  GROUP BY year(date), department
),
owed AS (
  SELECT year(invoice_date) AS year, sum(balance_outstanding) AS open_balance
  FROM accounts_receivable
  WHERE status IN ('Open', 'Overdue', 'Partial')
  GROUP BY year(invoice_date)
)
SELECT l.year, l.department, l.postings, l.total_debit, l.total_credit, l.net_amount,
       o.open_balance AS year_open_receivables
FROM ledger l LEFT JOIN owed o ON l.year = o.year
"""


def reporting_date(spark: SparkSession) -> dt.date:
    """The session's reporting date (``spark.ledgerline.asOf``) or the default."""
    value = spark.conf.get(AS_OF_CONF, None)
    return dt.date.fromisoformat(value) if value else DEFAULT_AS_OF


# ---------------------------------------------------------------- shared inputs


def cleaned_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ledger_rows(read_export(spark, data_dir, "gl_raw"))


def cleaned_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_receivables_rows(read_export(spark, data_dir, "ar_raw"), reporting_date(spark))


def conformed_export(spark: SparkSession, data_dir: str, name: str, kind: str, overrides: dict) -> DataFrame:
    raw = read_export(spark, data_dir, name)
    return conform_export(raw, resolve_mapping(raw.columns, kind, overrides, table=name))


def mapped_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ledger_mapped_rows(conformed_export(spark, data_dir, "gl_export", LEDGER, GL_EXPORT_MAPPING))


def minimal_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ledger_mapped_rows(conformed_export(spark, data_dir, "gl_export_min", LEDGER, GL_EXPORT_MIN_MAPPING))


def mapped_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    conformed = conformed_export(spark, data_dir, "ar_export", RECEIVABLES, AR_EXPORT_MAPPING)
    return clean_receivables_mapped_rows(conformed, reporting_date(spark))


def _stored_report(df: DataFrame, name: str, order: list, single_file: bool = True) -> DataFrame:
    """Write a report CSV (replacing the earlier one) and return the report as stored."""
    path = output_dir(df.sparkSession, "reports", name)
    write_report(df, path, order, single_file)
    return read_clean_csv(df.sparkSession, path, df.schema)


# ---------------------------------------------------------------- batch reports


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credits and their count per month of the batch-cleaned ledger (report CSV written)."""
    return _stored_report(R.monthly_revenue(cleaned_ledger(spark, data_dir)), "monthly_revenue", ["month"])


def mom_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change, previous revenue month as base (report CSV written)."""
    report = R.mom_variance(R.monthly_revenue(cleaned_ledger(spark, data_dir)))
    return _stored_report(report, "mom_variance", ["month"])


def monthly_net_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount per month over every account."""
    return R.monthly_net_cash_flow(cleaned_ledger(spark, data_dir))


def rolling_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net cash flow with a three-row rolling mean (report CSV written)."""
    report = R.rolling_cashflow(R.monthly_net_cash_flow(cleaned_ledger(spark, data_dir)))
    return _stored_report(report, "rolling_cashflow", ["month"])


def expense_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense debits per month and account name (report CSV written)."""
    report = R.expense_breakdown(cleaned_ledger(spark, data_dir))
    return _stored_report(report, "expense_breakdown", R.expense_report_order(), single_file=False)


def expense_breakdown_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty expense breakdown rows in report order."""
    return R.expense_breakdown_preview(R.expense_breakdown(cleaned_ledger(spark, data_dir)))


def expense_mom_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in total expenses."""
    return R.expense_mom_variance(R.monthly_expense(cleaned_ledger(spark, data_dir)))


def department_expense_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense debits per month and department, for cost reviews."""
    return R.department_expense_breakdown(cleaned_ledger(spark, data_dir))


def overdue_by_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open invoices per bucket of days past their due date, for collection follow-up."""
    return R.overdue_by_due_date(cleaned_receivables(spark, data_dir), reporting_date(spark))


def income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and expense lines per month with totals, profit and year-to-date figures."""
    return S.income_statement(cleaned_ledger(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices issued against revenue booked per month, to find months where the two exports disagree."""
    return S.revenue_reconciliation(R.monthly_revenue(cleaned_ledger(spark, data_dir)), cleaned_receivables(spark, data_dir))


def revenue_decline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more declining revenue months, as an early warning."""
    return S.revenue_decline_runs(R.mom_variance(R.monthly_revenue(cleaned_ledger(spark, data_dir))))


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each open invoice with its customer's running balance, for payment reminders."""
    return S.customer_statements(cleaned_receivables(spark, data_dir))


def customer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one company among open invoices, which split it in customer rankings."""
    return S.customer_name_groups(cleaned_receivables(spark, data_dir))


def repeated_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers on several open invoices, whose balance may be counted more than once."""
    return S.repeated_invoice_numbers(cleaned_receivables(spark, data_dir))


def receivables_aging_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open receivables per age bucket at every month end before the reporting date.

    The export has no payment dates, so payments count as received when due.
    """
    until = reporting_date(spark) - dt.timedelta(days=1)
    return receivables.aging_history(cleaned_receivables(spark, data_dir), until)


def cash_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cash flow of each account forecast for the reporting date's year, and for the year before to judge it by."""
    start = reporting_date(spark).replace(month=1, day=1)
    return forecasts.cash_flow_forecast(cleaned_ledger(spark, data_dir), start)


def section_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals per year, month, section and department, and of everything."""
    return S.section_totals(cleaned_ledger(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses that were probably paid or booked twice within days, with the money at stake."""
    return matching.duplicate_payments(R.expense_postings(cleaned_ledger(spark, data_dir)))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings far larger than is usual for their account, such as misplaced decimal points."""
    return anomalies.unusual_amounts(cleaned_ledger(spark, data_dir))


def unusual_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two accounts are booked in one journal, against what chance suggests."""
    return anomalies.unusual_account_pairs(cleaned_ledger(spark, data_dir))


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and revenue account code."""
    return R.revenue_breakdown(cleaned_ledger(spark, data_dir))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial balance per account code of the batch-cleaned ledger."""
    return R.account_balances(cleaned_ledger(spark, data_dir))


def variance_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each revenue month's change labelled growth or decline."""
    return R.variance_direction(R.mom_variance(R.monthly_revenue(cleaned_ledger(spark, data_dir))))


def revenue_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned postings counted as revenue."""
    return R.revenue_postings(cleaned_ledger(spark, data_dir))


def expense_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned postings counted as expenses."""
    return R.expense_postings(cleaned_ledger(spark, data_dir))


def ar_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open receivables per age bucket (report CSV written, buckets in age order)."""
    report = R.ar_aging(cleaned_receivables(spark, data_dir))
    return _stored_report(report, "ar_aging", [bucket_order("aging_bucket")])


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest open balances by customer (report CSV written, largest first)."""
    report = R.top_customers(cleaned_receivables(spark, data_dir))
    return _stored_report(report, "top_customers", R.top_customer_order())


def customer_aging_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open receivables per customer and aging bucket."""
    return R.customer_aging_matrix(cleaned_receivables(spark, data_dir))


def open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned invoices still counted as open."""
    return R.open_invoices(cleaned_receivables(spark, data_dir))


def invoice_aging_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned invoice with its age, bucket and open flag."""
    return R.invoice_aging_detail(cleaned_receivables(spark, data_dir))


def batch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures with the default account codes."""
    return ledger_kpis(cleaned_ledger(spark, data_dir), cleaned_receivables(spark, data_dir))


# ---------------------------------------------------------------- cleaning


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-clean gl_raw and store it as the typed ledger table (replacing the earlier one)."""
    path = output_dir(spark, "tables", "clean_ledger")
    return store_table(cleaned_ledger(spark, data_dir), LEDGER_SCHEMA, path)


def clean_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-clean ar_raw and store it as the typed receivables table."""
    path = output_dir(spark, "tables", "clean_receivables")
    return store_table(cleaned_receivables(spark, data_dir), RECEIVABLES_SCHEMA, path)


def clean_ledger_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean gl_export through its column mapping (mapped profile)."""
    return mapped_ledger(spark, data_dir)


def clean_receivables_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ar_export through its column mapping (mapped profile)."""
    return mapped_receivables(spark, data_dir)


def clean_ledger_minimal_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean gl_export_min, supplying the code as name and 'General' as department."""
    return minimal_ledger(spark, data_dir)


def scan_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """gl_raw as text, with empty cells and missing-value tokens as NULL."""
    return read_export(spark, data_dir, "gl_raw")


# ---------------------------------------------------------------- audits


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger rows batch cleaning removes, with reasons; stored next to the clean ledger."""
    rows = A.ledger_quarantine(read_export(spark, data_dir, "gl_raw"))
    path = output_dir(spark, "tables", "ledger_quarantine")
    rows.write.mode("overwrite").parquet(path)
    return read_table(spark, path)


def receivables_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw receivables rows batch cleaning removes, with reasons; stored as a table."""
    rows = A.receivables_quarantine(read_export(spark, data_dir, "ar_raw"))
    path = output_dir(spark, "tables", "receivables_quarantine")
    rows.write.mode("overwrite").parquet(path)
    return read_table(spark, path)


def ledger_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting of batch ledger cleaning."""
    return A.ledger_cleaning_audit(read_export(spark, data_dir, "gl_raw"))


def receivables_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting of batch receivables cleaning."""
    return A.receivables_cleaning_audit(read_export(spark, data_dir, "ar_raw"))


def raw_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger rows exported more than once, with their copy count."""
    return A.raw_duplicate_groups(read_export(spark, data_dir, "gl_raw"))


def mapped_duplicate_collapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of gl_export postings that mapped cleaning collapses into one."""
    conformed = conformed_export(spark, data_dir, "gl_export", LEDGER, GL_EXPORT_MAPPING)
    return A.mapped_duplicate_collapses(conformed)


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every distinct raw date text of the fixed-header exports reads."""
    gl = read_export(spark, data_dir, "gl_raw")
    ar = read_export(spark, data_dir, "ar_raw")
    return A.date_parse_audit(
        {"gl_raw.Date": (gl, "Date"), "ar_raw.Invoice_Date": (ar, "Invoice_Date"), "ar_raw.Due_Date": (ar, "Due_Date")}
    )


def amount_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every distinct raw amount text of the fixed-header exports reads."""
    gl = read_export(spark, data_dir, "gl_raw")
    ar = read_export(spark, data_dir, "ar_raw")
    return A.amount_parse_audit(
        {
            "gl_raw.Debit": (gl, "Debit"),
            "gl_raw.Credit": (gl, "Credit"),
            "ar_raw.Amount_Due": (ar, "Amount_Due"),
            "ar_raw.Amount_Paid": (ar, "Amount_Paid"),
        }
    )


def currency_amount_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every distinct raw amount text of the foreign-header exports reads."""
    gl = read_export(spark, data_dir, "gl_export")
    ar = read_export(spark, data_dir, "ar_export")
    return A.amount_parse_audit(
        {
            "gl_export.Paid_Out": (gl, "Paid_Out"),
            "gl_export.Paid_In": (gl, "Paid_In"),
            "ar_export.Gross": (ar, "Gross"),
            "ar_export.Received": (ar, "Received"),
        },
        currency=True,
    )


def account_code_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and mapped readings of every distinct raw account code."""
    return A.account_code_normalization(read_export(spark, data_dir, "gl_raw"))


def title_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How names, departments and statuses are trimmed and title-cased."""
    gl = read_export(spark, data_dir, "gl_raw")
    ar = read_export(spark, data_dir, "ar_raw")
    return A.title_case_audit(
        {
            "gl_raw.Account_Name": (gl, "Account_Name"),
            "gl_raw.Department": (gl, "Department"),
            "ar_raw.Customer_Name": (ar, "Customer_Name"),
            "ar_raw.Status": (ar, "Status"),
        }
    )


def profile_revenue_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of gl_raw under batch and under mapped cleaning, side by side."""
    raw = read_export(spark, data_dir, "gl_raw")
    batch = R.monthly_revenue(clean_ledger_rows(raw)).select("month", F.col("total_revenue").alias("batch_revenue"))
    conformed = conform_export(raw, resolve_mapping(raw.columns, LEDGER, GL_RAW_AS_MAPPED, table="gl_raw"))
    mapped = R.monthly_revenue(clean_ledger_mapped_rows(conformed)).select(
        "month", F.col("total_revenue").alias("mapped_revenue")
    )
    both = batch.join(mapped, "month", "full_outer")
    return both.select(
        "month", "batch_revenue", "mapped_revenue",
        (F.col("batch_revenue") - F.col("mapped_revenue")).cast("decimal(18,2)").alias("difference"),
    )


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each export before and after its cleaning."""
    cleaners = {
        "gl_raw": lambda: cleaned_ledger(spark, data_dir),
        "ar_raw": lambda: cleaned_receivables(spark, data_dir),
        "gl_export": lambda: mapped_ledger(spark, data_dir),
        "gl_export_min": lambda: minimal_ledger(spark, data_dir),
        "ar_export": lambda: mapped_receivables(spark, data_dir),
    }
    parts = []
    for name, clean in cleaners.items():
        parts.append(profile_rows(read_export(spark, data_dir, name), name, "raw"))
        parts.append(profile_rows(clean(), name, "clean"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_mapping_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each export and canonical field, the header that supplies it (NULL if none).

    Uses headers only.  Fails, naming the table and the field, when a required
    field has neither a matching header nor an override in ``EXPORT_OVERRIDES``.
    """
    rows = []
    for kind, names in ((LEDGER, LEDGER_EXPORTS), (RECEIVABLES, RECEIVABLES_EXPORTS)):
        for name in names:
            headers = export_headers(spark, data_dir, name)
            resolve_mapping(headers, kind, EXPORT_OVERRIDES.get(name), name)
            found = detect_columns(headers, kind)
            for field in KEYWORDS[kind]:
                rows.append((name, field, found[field], field in REQUIRED[kind]))
    return spark.createDataFrame(rows, "table_name string, field string, source_column string, required boolean")


def account_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned account codes of gl_export with display labels, in code order."""
    raw = read_export(spark, data_dir, "gl_export")
    conformed = conform_export(raw, {"account_code": "Nominal_Code", "account_name": "Account_Name"})
    return A.account_catalog(conformed)


# ---------------------------------------------------------------- tables


def load_typed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned ledger with a dense id as the general_ledger table."""
    return B.load_typed_ledger(cleaned_ledger(spark, data_dir), output_dir(spark, "tables", B.LEDGER_TABLE))


def load_typed_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned receivables with a dense id as the accounts_receivable table."""
    path = output_dir(spark, "tables", B.RECEIVABLES_TABLE)
    return B.load_typed_receivables(cleaned_receivables(spark, data_dir), path)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row count per cleaned table."""
    return row_count_rows(
        {B.LEDGER_TABLE: cleaned_ledger(spark, data_dir), B.RECEIVABLES_TABLE: cleaned_receivables(spark, data_dir)}
    )


def ledger_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest cleaned posting date.

    Repeated rows can't change either, so only dates and codes are read and nothing is shuffled.
    """
    raw = read_export(spark, data_dir, "gl_raw").select(ledger_date().alias("date"), ledger_code().alias("code"))
    return date_range_rows(raw.where("date is not null and code is not null"))


def batch_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run; returns the load check of the stored tables."""
    return B.run_batch(
        spark,
        os.path.join(data_dir, "gl_raw.parquet"),
        os.path.join(data_dir, "ar_raw.parquet"),
        output_dir(spark, "batch"),
        reporting_date(spark),
    )


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned ledger as a headed CSV and return it read back as text."""
    path = output_dir(spark, "exports", "general_ledger_csv")
    write_csv(cleaned_ledger(spark, data_dir), path)
    return read_csv_text(spark, path, LEDGER_SCHEMA.fieldNames())


def sql_query_over_tables(spark: SparkSession, data_dir: str, sql: str = DEFAULT_TABLE_SQL) -> DataFrame:
    """Run SQL text against the cleaned ledger and receivables, named
    ``general_ledger`` and ``accounts_receivable``."""
    tables = {B.LEDGER_TABLE: cleaned_ledger(spark, data_dir), B.RECEIVABLES_TABLE: cleaned_receivables(spark, data_dir)}
    return query_tables(spark, tables, sql)


def reload_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned receivables as a CSV snapshot, then reload it with lower-case
    headers and every invoice re-aged at the refresh date."""
    path = output_dir(spark, "snapshots", "accounts_receivable")
    write_csv(cleaned_receivables(spark, data_dir), path)
    return reload_receivables(spark, path, REFRESH_AS_OF)


# ---------------------------------------------------------------- mapped reports


def mapped_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of gl_export under the mapped profile."""
    return R.monthly_revenue(mapped_ledger(spark, data_dir))


def mapped_mom_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change of gl_export."""
    return R.mom_variance(R.monthly_revenue(mapped_ledger(spark, data_dir)))


def mapped_rolling_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net cash flow of gl_export with a strict three-row mean."""
    return R.rolling_cashflow(R.monthly_net_cash_flow(mapped_ledger(spark, data_dir)), strict=True)


def mapped_expense_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense debits per month and account name of gl_export."""
    return R.expense_breakdown(mapped_ledger(spark, data_dir))


def mapped_ar_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open receivables per age bucket of ar_export."""
    return R.ar_aging(mapped_receivables(spark, data_dir))


def mapped_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest open balances by debtor of ar_export."""
    return R.top_customers(mapped_receivables(spark, data_dir))


def _delivered(spark: SparkSession, board: Dashboard, name: str) -> DataFrame:
    """Write the six reports and the headline row from the exports cleaned once; return the stored row."""
    folder = output_dir(spark, "dashboard", name)
    board.write(folder)
    headline = store_table(board.kpis, board.kpis.schema, f"{folder}/headline")
    board.release()
    return headline


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the gl_export and ar_export pair; leaves the six reports under ``dashboard/``."""
    gl = conformed_export(spark, data_dir, "gl_export", LEDGER, GL_EXPORT_MAPPING)
    ar = conformed_export(spark, data_dir, "ar_export", RECEIVABLES, AR_EXPORT_MAPPING)
    return _delivered(spark, summarise(gl, ar, as_of=reporting_date(spark)), "executive_summary")


def executive_summary_ledger_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of gl_export_min alone; its receivables reports have their columns and no rows."""
    gl = conformed_export(spark, data_dir, "gl_export_min", LEDGER, GL_EXPORT_MIN_MAPPING)
    return _delivered(spark, summarise(gl, None, as_of=reporting_date(spark)), "executive_summary_ledger_only")


def client_portfolio_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly results of every client, each ledger export being one client's."""
    clients = [
        Client("gl_raw", export_path(data_dir, "gl_raw"), fixed_headers=True),
        Client("gl_export", export_path(data_dir, "gl_export"), GL_EXPORT_MAPPING),
        Client("gl_export_min", export_path(data_dir, "gl_export_min"), GL_EXPORT_MIN_MAPPING),
    ]
    return run_portfolio(spark, clients, output_dir(spark, "portfolio"))[0]
