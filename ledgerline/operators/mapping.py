"""Projecting exports with any headers onto the canonical fields.

Accounting packages name their columns differently (``Posting_Date``,
``Nominal_Code``, ``Paid_Out`` ...).  Each canonical field has a keyword list;
a field is supplied by the first column, in file order, whose lower-cased
header contains any of its keywords.  One column may serve several fields.
Callers fix misses with overrides.  Matching runs on the driver over the
header names only; the data moves in a single aliasing ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER = "ledger"
RECEIVABLES = "receivables"

# Header keywords per canonical field, in field order.  Underscores are not
# spaces: "account name" does not match "Account_Name".
LEDGER_KEYWORDS = {
    "date": ["date", "txn", "trans", "posting", "entry", "period"],
    "account_code": ["code", "acct", "account", "gl", "ledger", "no.", "num"],
    "account_name": ["account name", "acc name", "account description"],
    "debit": ["debit", " dr", "dr.", "charge", "paid out", "amount dr"],
    "credit": ["credit", " cr", "cr.", "receipt", "paid in", "amount cr"],
    "department": ["dept", "department", "division", "cost centre", "branch"],
}
RECEIVABLES_KEYWORDS = {
    "invoice_date": ["invoice date", "inv date", "issue date", "date"],
    "customer_name": ["customer", "client", "debtor", "name", "party"],
    "amount_due": ["amount due", "invoice amount", "total", "gross", "amount"],
    "amount_paid": ["amount paid", "paid", "payment", "received", "settled"],
    "due_date": ["due date", "payment due", "maturity"],
    "status": ["status", "state", "stage", "payment status"],
}
KEYWORDS = {LEDGER: LEDGER_KEYWORDS, RECEIVABLES: RECEIVABLES_KEYWORDS}
REQUIRED = {
    LEDGER: ["date", "account_code", "debit", "credit"],
    RECEIVABLES: ["invoice_date", "customer_name", "amount_due"],
}


class MappingError(ValueError):
    """A required field has no source column."""


def detect_columns(headers: list[str], kind: str) -> dict[str, str | None]:
    """For each canonical field of ``kind``, the first header matching a keyword, or None."""
    found: dict[str, str | None] = {}
    for field, words in KEYWORDS[kind].items():
        found[field] = next((h for h in headers if any(w in h.lower() for w in words)), None)
    return found


def resolve_mapping(
    headers: list[str], kind: str, overrides: dict[str, str | None] | None = None, table: str = "export"
) -> dict[str, str]:
    """Detected mapping with overrides applied; fails on a missing required field.

    An override of ``None`` unmaps a field.  Unmapped optional fields are left
    out of the result.
    """
    mapping = detect_columns(headers, kind)
    for field, source in (overrides or {}).items():
        if field not in mapping:
            raise MappingError(f"{table}: unknown {kind} field {field!r}")
        if source is not None and source not in headers:
            raise MappingError(f"{table}: override for {field!r} names missing column {source!r}")
        mapping[field] = source
    for field in REQUIRED[kind]:
        if mapping.get(field) is None:
            raise MappingError(f"{table}: required {kind} field {field!r} has no source column")
    return {f: s for f, s in mapping.items() if s is not None}


def conform_export(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Project an export onto canonical field names with one aliasing select."""
    return df.select(*[F.col(f"`{src}`").alias(field) for field, src in mapping.items()])


def select_lowercase(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Select columns (all by default) in the given order with lower-cased names."""
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in (columns or df.columns)])
