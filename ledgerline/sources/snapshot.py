"""Reloading stored cleaned tables, as a dashboard refresh does."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.aging import days_outstanding
from ledgerline.functions.text import strip
from ledgerline.operators.mapping import select_lowercase
from ledgerline.schemas import LEDGER_SCHEMA, RECEIVABLES_SCHEMA
from ledgerline.sources.sinks import read_clean_csv


def reload_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A stored cleaned ledger CSV with declared types, lower-case headers and trimmed codes."""
    gl = select_lowercase(read_clean_csv(spark, path, LEDGER_SCHEMA))
    return gl.withColumn("account_code", strip(F.col("account_code")))


def reload_receivables(spark: SparkSession, path: str, as_of: dt.date) -> DataFrame:
    """Stored cleaned receivables CSV with declared types and lower-case headers, every
    invoice re-aged at ``as_of``."""
    ar = select_lowercase(read_clean_csv(spark, path, RECEIVABLES_SCHEMA))
    return ar.withColumn("days_outstanding", days_outstanding("invoice_date", as_of))


def load_snapshot(spark: SparkSession, gl_path: str, ar_path: str, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Stored cleaned ledger and receivables CSVs, reloaded for a later reporting date.

    Columns are read with their declared types (codes stay text, so leading
    zeros survive), headers are lower-cased, account codes trimmed, and every
    invoice is re-aged at ``as_of``.
    """
    return reload_ledger(spark, gl_path), reload_receivables(spark, ar_path, as_of)
