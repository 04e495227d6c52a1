"""Cleaning raw exports into typed ledger and receivables tables.

Two profiles exist and differ on purpose:

* **batch** (fixed headers): drop all-NULL and blank rows, remove rows
  repeated in their *raw* text, then parse.  Codes keep only their digits,
  so ``ACC-4000`` and ``4000`` merge; rows without a date or a code digit go.
* **mapped** (any headers, through a column mapping): parse first, allowing
  pound and euro signs and a time of day, keep prefixed codes distinct, and
  remove rows that are equal *after* cleaning (time of day still attached).

Each cleaning is one narrow projection plus one shuffle (the deduplication).
Row-level filters commute with exact-duplicate removal, and Catalyst pushes
them below the deduplicating aggregate, so rejected rows never cross the
network.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.aging import days_outstanding
from ledgerline.functions.amounts import parse_amount, parse_currency_amount
from ledgerline.functions.codes import code_digits, code_upper
from ledgerline.functions.dates import parse_date, parse_date_time
from ledgerline.functions.text import blank_to_null, clean_title, is_blank
from ledgerline.schemas import (
    AR_CRITICAL,
    AR_RAW_COLUMNS,
    DEFAULT_DEPARTMENT,
    DEFAULT_STATUS,
    GL_CRITICAL,
    GL_RAW_COLUMNS,
    LEDGER_SCHEMA,
    MAPPED_LEDGER_SCHEMA,
    MAPPED_RECEIVABLES_SCHEMA,
    MONEY,
    RECEIVABLES_SCHEMA,
)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def all_null(columns: list[str]) -> Column:
    """True when every listed cell is NULL."""
    return reduce(lambda a, b: a & b, [_c(c).isNull() for c in columns])


def all_blank(columns: list[str]) -> Column:
    """True when every listed cell is present and only white space (never NULL)."""
    return reduce(lambda a, b: a & b, [is_blank(_c(c)) for c in columns])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every cell is NULL."""
    return df.filter(~all_null(df.columns))


def drop_blank_critical(df: DataFrame, critical: list[str]) -> DataFrame:
    """Drop rows whose critical cells are all white space; a NULL cell keeps the row."""
    return df.filter(~all_blank(critical))


def dedup_raw(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows identical in every raw cell (NULLs equal)."""
    return df.dropDuplicates()


def dedup_cleaned(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep one row of each set of rows equal in the given cleaned columns (NULLs equal)."""
    return df.dropDuplicates(columns)


def require_fields(df: DataFrame, fields: list[str]) -> DataFrame:
    """Drop rows with a NULL in any of the given parsed fields."""
    return df.na.drop(how="any", subset=fields)


def fill_zero_amounts(df: DataFrame, fields: list[str]) -> DataFrame:
    """A missing amount in the given columns becomes 0."""
    return df.na.fill(0, subset=fields)


def with_net_amount(df: DataFrame) -> DataFrame:
    """net_amount = credit - debit."""
    return df.withColumn("net_amount", (F.col("credit") - F.col("debit")).cast(MONEY))


def with_balance_outstanding(df: DataFrame) -> DataFrame:
    """balance_outstanding = amount_due - amount_paid, possibly negative."""
    return df.withColumn("balance_outstanding", (F.col("amount_due") - F.col("amount_paid")).cast(MONEY))


def with_days_outstanding(df: DataFrame, as_of: dt.date) -> DataFrame:
    """days_outstanding: whole days from invoice_date to ``as_of``, paid invoices included."""
    return df.withColumn("days_outstanding", days_outstanding("invoice_date", as_of))


def default_optional_fields(df: DataFrame, kind: str) -> DataFrame:
    """Supply fields an export did not map.

    Ledger: account_name takes the cleaned account code, department is
    'General'.  Receivables: amount_paid is 0 and status 'Open'.  Mapped
    fields are left as they are.
    """
    present = set(df.columns)
    if kind == "ledger":
        defaults = {"account_name": F.col("account_code"), "department": F.lit(DEFAULT_DEPARTMENT)}
    else:
        defaults = {"amount_paid": F.lit(0).cast(MONEY), "status": F.lit(DEFAULT_STATUS)}
    return df.withColumns({f: v for f, v in defaults.items() if f not in present})


# ---------------------------------------------------------------- batch ledger


def ledger_date(raw_date: Column | None = None) -> Column:
    return parse_date(raw_date if raw_date is not None else _c("Date"))


def ledger_code(raw_code: Column | None = None) -> Column:
    return code_digits(raw_code if raw_code is not None else _c("Account_Code"))


def parse_ledger(raw: DataFrame) -> DataFrame:
    """Typed ledger rows from raw fixed-header cells, one row per raw row, no drops.

    Missing or unreadable amounts are 0; net_amount is credit minus debit.
    """
    typed = raw.select(
        ledger_date().alias("date"),
        blank_to_null(_c("Transaction_ID")).alias("transaction_id"),
        ledger_code().alias("account_code"),
        clean_title(_c("Account_Name")).alias("account_name"),
        clean_title(_c("Description")).alias("description"),
        parse_amount(_c("Debit")).alias("debit"),
        parse_amount(_c("Credit")).alias("credit"),
        clean_title(_c("Department")).alias("department"),
        clean_title(blank_to_null(_c("Notes"))).alias("notes"),
    )
    return with_net_amount(fill_zero_amounts(typed, ["debit", "credit"])).select(*LEDGER_SCHEMA.fieldNames())


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Batch-clean a fixed-header ledger export (missing cells already NULL).

    Steps, in order: drop all-NULL rows; drop rows whose date, code, debit and
    credit are all white space; remove raw repeats; parse; drop rows without
    a readable date or without a digit in the code.
    """
    rows = dedup_raw(drop_blank_critical(drop_empty_rows(raw.select(*GL_RAW_COLUMNS)), GL_CRITICAL))
    return require_fields(parse_ledger(rows), ["date", "account_code"])


# ----------------------------------------------------------- batch receivables


def parse_receivables(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Typed receivables rows from raw fixed-header cells, one row per raw row, no drops."""
    typed = raw.select(
        parse_date(_c("Invoice_Date")).alias("invoice_date"),
        blank_to_null(_c("Invoice_Number")).alias("invoice_number"),
        clean_title(_c("Customer_Name")).alias("customer_name"),
        parse_amount(_c("Amount_Due")).alias("amount_due"),
        parse_amount(_c("Amount_Paid")).alias("amount_paid"),
        parse_date(_c("Due_Date")).alias("due_date"),
        clean_title(_c("Status")).alias("status"),
        clean_title(blank_to_null(_c("Notes"))).alias("notes"),
    )
    typed = with_balance_outstanding(fill_zero_amounts(typed, ["amount_paid"]))
    return with_days_outstanding(typed, as_of).select(*RECEIVABLES_SCHEMA.fieldNames())


def clean_receivables(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Batch-clean a fixed-header receivables export, ageing invoices at ``as_of``.

    Drops all-NULL rows, rows whose invoice date, customer and amount due are
    all white space, raw repeats, and rows without a readable invoice date or
    amount due.
    """
    rows = dedup_raw(drop_blank_critical(drop_empty_rows(raw.select(*AR_RAW_COLUMNS)), AR_CRITICAL))
    return require_fields(parse_receivables(rows, as_of), ["invoice_date", "amount_due"])


# ---------------------------------------------------------------- mapped ledger

LEDGER_DEDUP_KEYS = ["posted_at", "account_code", "debit", "credit", "net_amount", "account_name", "department"]


def parse_ledger_mapped(conformed: DataFrame, date_formats: list[str] | None = None) -> DataFrame:
    """Typed mapped-ledger values, date still carrying its time, before deduplication.

    ``conformed`` holds canonical field names (see ``conform_export``).  An
    unmapped account name takes the cleaned code; an unmapped department is
    ``General``.  Rows without a readable date are dropped.
    """
    fields = set(conformed.columns)
    parsed = {
        "posted_at": parse_date_time(F.col("date"), date_formats),
        "account_code": code_upper(F.col("account_code")),
        "debit": parse_currency_amount(F.col("debit")),
        "credit": parse_currency_amount(F.col("credit")),
    }
    if "account_name" in fields:
        parsed["account_name"] = clean_title(F.col("account_name"))
    if "department" in fields:
        parsed["department"] = clean_title(F.col("department"))
    typed = conformed.select(*[v.alias(k) for k, v in parsed.items()])
    typed = default_optional_fields(with_net_amount(fill_zero_amounts(typed, ["debit", "credit"])), "ledger")
    return require_fields(typed, ["posted_at"]).select(*LEDGER_DEDUP_KEYS)


def clean_ledger_mapped(conformed: DataFrame, date_formats: list[str] | None = None) -> DataFrame:
    """Mapped-clean a ledger export: parse, drop dateless rows, then remove rows
    equal in all seven cleaned values (time of day included), then drop the time.
    ``date_formats`` replaces the written date forms that are tried."""
    typed = dedup_cleaned(parse_ledger_mapped(conformed, date_formats), LEDGER_DEDUP_KEYS)
    return typed.select(
        F.to_date(F.col("posted_at")).alias("date"), *[c for c in MAPPED_LEDGER_SCHEMA.fieldNames() if c != "date"]
    )


# ----------------------------------------------------------- mapped receivables

RECEIVABLES_DEDUP_KEYS = ["invoiced_at", "customer_name", "amount_due", "amount_paid", "status"]


def parse_receivables_mapped(conformed: DataFrame, date_formats: list[str] | None = None) -> DataFrame:
    """Typed mapped-receivables values before deduplication, invoice time still attached.

    Unmapped amount paid is 0 and unmapped status is ``Open``.  Rows without a
    readable invoice date or amount due are dropped.
    """
    fields = set(conformed.columns)
    parsed = {
        "invoiced_at": parse_date_time(F.col("invoice_date"), date_formats),
        "customer_name": clean_title(F.col("customer_name")),
        "amount_due": parse_currency_amount(F.col("amount_due")),
    }
    if "amount_paid" in fields:
        parsed["amount_paid"] = parse_currency_amount(F.col("amount_paid"))
    if "status" in fields:
        parsed["status"] = clean_title(F.col("status"))
    typed = conformed.select(*[v.alias(k) for k, v in parsed.items()])
    typed = default_optional_fields(typed, "receivables")
    typed = fill_zero_amounts(typed, ["amount_paid"])
    return require_fields(typed, ["invoiced_at", "amount_due"]).select(*RECEIVABLES_DEDUP_KEYS)


def clean_receivables_mapped(conformed: DataFrame, as_of: dt.date, date_formats: list[str] | None = None) -> DataFrame:
    """Mapped-clean a receivables export, deduplicating after cleaning, ageing at ``as_of``."""
    typed = dedup_cleaned(parse_receivables_mapped(conformed, date_formats), RECEIVABLES_DEDUP_KEYS)
    dated = with_balance_outstanding(typed.withColumn("invoice_date", F.to_date(F.col("invoiced_at"))))
    return with_days_outstanding(dated, as_of).select(*MAPPED_RECEIVABLES_SCHEMA.fieldNames())
