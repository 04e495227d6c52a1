"""The batch run: clean both fixed-header exports, load typed tables, report.

Cleaning happens once per export; the typed tables are stored as Parquet and
every report reads the stored tables, never the raw text again.  Every write
replaces the previous version, so rerunning after a stop part-way leaves the
same tables and reports.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.aging import bucket_order
from ledgerline.operators import reports as R
from ledgerline.operators.cleaning import clean_ledger, clean_receivables
from ledgerline.operators.loading import dense_ids, id_order, ledger_date_range, table_row_counts
from ledgerline.schemas import LEDGER_SCHEMA, RECEIVABLES_SCHEMA, with_id
from ledgerline.sources.raw import scan_export
from ledgerline.sources.sinks import read_table, store_table, write_report

log = logging.getLogger(__name__)

LEDGER_TABLE = "general_ledger"
RECEIVABLES_TABLE = "accounts_receivable"


def load_typed_ledger(gl_clean: DataFrame, path: str) -> DataFrame:
    """Store a cleaned ledger with a dense id in date-then-columns order; return the stored table."""
    with dense_ids(gl_clean, id_order(LEDGER_SCHEMA.fieldNames())) as with_ids:
        return store_table(with_ids, with_id(LEDGER_SCHEMA), path)


def load_typed_receivables(ar_clean: DataFrame, path: str) -> DataFrame:
    """Store cleaned receivables with a dense id in invoice-date-then-columns order."""
    with dense_ids(ar_clean, id_order(RECEIVABLES_SCHEMA.fieldNames())) as with_ids:
        return store_table(with_ids, with_id(RECEIVABLES_SCHEMA), path)


def standard_reports(gl: DataFrame, ar: DataFrame, summary: DataFrame) -> dict[str, tuple[DataFrame, list]]:
    """The six standard reports with their row order; ``summary`` is the ledger's monthly summary."""
    revenue = R.revenue_rows(summary)
    return {
        "monthly_revenue": (revenue, ["month"]),
        "mom_variance": (R.mom_variance(revenue), ["month"]),
        "rolling_cashflow": (R.rolling_cashflow(summary.select("month", "net_cash_flow")), ["month"]),
        "expense_breakdown": (R.expense_breakdown(gl), R.expense_report_order()),
        "ar_aging": (R.ar_aging(ar), [bucket_order("aging_bucket")]),
        "top_customers": (R.top_customers(ar), R.top_customer_order()),
    }


def write_standard_reports(gl: DataFrame, ar: DataFrame, report_dir: str) -> dict[str, str]:
    """Write the six standard reports as headed CSV files; return their paths.

    Revenue, its change and the cash flow come from one summary, which has a row
    per month and is kept while they are written.
    """
    summary = R.monthly_summary(gl).persist()
    paths = {}
    for name, (df, order) in standard_reports(gl, ar, summary).items():
        paths[name] = os.path.join(report_dir, name)
        write_report(df, paths[name], order, single_file=name != "expense_breakdown")
    summary.unpersist()
    return paths


def run_batch(
    spark: SparkSession, gl_path: str, ar_path: str, out_dir: str, as_of: dt.date
) -> DataFrame:
    """Clean, load and report; return the load check (tbl, rows) of the stored tables.

    Writes ``tables/general_ledger`` and ``tables/accounts_receivable`` as
    typed Parquet with ids, the six reports under ``reports/`` and the
    ledger's date range as ``reports/ledger_date_range``.
    """
    tables_dir = os.path.join(out_dir, "tables")
    report_dir = os.path.join(out_dir, "reports")
    gl = load_typed_ledger(clean_ledger(scan_export(spark, gl_path)), os.path.join(tables_dir, LEDGER_TABLE))
    ar = load_typed_receivables(
        clean_receivables(scan_export(spark, ar_path), as_of), os.path.join(tables_dir, RECEIVABLES_TABLE)
    )
    write_standard_reports(gl, ar, report_dir)
    date_range = ledger_date_range(gl)
    write_report(date_range, os.path.join(report_dir, "ledger_date_range"))
    log.info("ledger date range written to %s", os.path.join(report_dir, "ledger_date_range"))
    return table_row_counts(
        {
            LEDGER_TABLE: read_table(spark, os.path.join(tables_dir, LEDGER_TABLE)),
            RECEIVABLES_TABLE: read_table(spark, os.path.join(tables_dir, RECEIVABLES_TABLE)),
        }
    )
