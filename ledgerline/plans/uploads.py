"""The dashboard of exports that a client uploads as CSV files.

The caller says what the files don't: which columns hold which field where the
headers don't tell, which account codes are revenue and expenses, and how dates
are written.  The exports are read and cleaned once; the six reports are
written as headed CSV files, and the monthly results as a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.dates import DATE_FORMATS
from ledgerline.operators.mapping import LEDGER, RECEIVABLES, conform_export, resolve_mapping
from ledgerline.plans.dashboard import executive_summary
from ledgerline.sources.raw import scan_raw_csv
from ledgerline.sources.sinks import store_table


def _conformed(spark: SparkSession, path: str, kind: str, overrides: dict[str, str | None] | None) -> DataFrame:
    raw = scan_raw_csv(spark, path, multi_line=True)  # free text may hold line breaks
    return conform_export(raw, resolve_mapping(raw.columns, kind, overrides, table=path))


def upload_dashboard(
    spark: SparkSession,
    ledger_csv: str,
    receivables_csv: str | None,
    folder: str,
    revenue_codes: list[str],
    expense_codes: list[str],
    ledger_columns: dict[str, str | None] | None = None,
    receivables_columns: dict[str, str | None] | None = None,
    date_formats: list[str] | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Write the six reports of the uploads below ``folder``; return the stored monthly results.

    ``ledger_columns`` and ``receivables_columns`` map fields to headers where
    keywords miss them.  ``date_formats`` are tried before the usual forms.
    Fails when a required field has no column or no revenue code is given.
    """
    board = executive_summary(
        _conformed(spark, ledger_csv, LEDGER, ledger_columns),
        _conformed(spark, receivables_csv, RECEIVABLES, receivables_columns) if receivables_csv else None,
        revenue_codes,
        expense_codes,
        as_of,
        date_formats=[*(date_formats or []), *DATE_FORMATS],
    )
    board.write(folder)
    results = store_table(board.monthly_results, board.monthly_results.schema, f"{folder}/monthly_results")
    board.release()
    return results
