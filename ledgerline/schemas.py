"""Canonical schemas, default account classes and shared constants.

Every raw export is read as text.  Cleaning turns it into one of the typed
shapes below; every report reads only those typed shapes, so one set of
reports serves both the fixed-header (batch) and the foreign-header (mapped)
cleaning profiles.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(20, 1)

# Headers of the fixed-header exports, in file order.
GL_RAW_COLUMNS = [
    "Date", "Transaction_ID", "Account_Code", "Account_Name", "Description",
    "Debit", "Credit", "Department", "Notes",
]
AR_RAW_COLUMNS = [
    "Invoice_Date", "Invoice_Number", "Customer_Name", "Amount_Due",
    "Amount_Paid", "Due_Date", "Status", "Notes",
]

# Cells that must all be white space for a raw row to count as blank.
GL_CRITICAL = ["Date", "Account_Code", "Debit", "Credit"]
AR_CRITICAL = ["Invoice_Date", "Customer_Name", "Amount_Due"]


def raw_schema(columns: list[str]) -> T.StructType:
    """All-text schema for a raw export with the given headers."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


GL_RAW_SCHEMA = raw_schema(GL_RAW_COLUMNS)
AR_RAW_SCHEMA = raw_schema(AR_RAW_COLUMNS)

LEDGER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("transaction_id", T.StringType(), True),
    T.StructField("account_code", T.StringType(), True),
    T.StructField("account_name", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("debit", MONEY, True),
    T.StructField("credit", MONEY, True),
    T.StructField("net_amount", MONEY, True),
    T.StructField("department", T.StringType(), True),
    T.StructField("notes", T.StringType(), True),
])

RECEIVABLES_SCHEMA = T.StructType([
    T.StructField("invoice_date", T.DateType(), True),
    T.StructField("invoice_number", T.StringType(), True),
    T.StructField("customer_name", T.StringType(), True),
    T.StructField("amount_due", MONEY, True),
    T.StructField("amount_paid", MONEY, True),
    T.StructField("balance_outstanding", MONEY, True),
    T.StructField("due_date", T.DateType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("days_outstanding", T.IntegerType(), True),
    T.StructField("notes", T.StringType(), True),
])

MAPPED_LEDGER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("account_code", T.StringType(), True),
    T.StructField("debit", MONEY, True),
    T.StructField("credit", MONEY, True),
    T.StructField("net_amount", MONEY, True),
    T.StructField("account_name", T.StringType(), True),
    T.StructField("department", T.StringType(), True),
])

MAPPED_RECEIVABLES_SCHEMA = T.StructType([
    T.StructField("invoice_date", T.DateType(), True),
    T.StructField("customer_name", T.StringType(), True),
    T.StructField("amount_due", MONEY, True),
    T.StructField("amount_paid", MONEY, True),
    T.StructField("status", T.StringType(), True),
    T.StructField("balance_outstanding", MONEY, True),
    T.StructField("days_outstanding", T.IntegerType(), True),
])


def with_id(schema: T.StructType) -> T.StructType:
    """The stored form of a typed table: a leading bigint surrogate id."""
    return T.StructType([T.StructField("id", T.LongType(), False)] + list(schema.fields))


# Default account classes of the chart of accounts.
DEFAULT_REVENUE_CODES = ["4000", "4100"]
DEFAULT_EXPENSE_CODES = ["5000", "5100", "5200", "5300", "5400"]

# Cleaned statuses that still count as money owed, whatever the balance.
OPEN_STATUSES = ["Open", "Overdue", "Partial"]

# Aging buckets in age order, with the inclusive upper day bound of each.
AGING_BUCKETS = ["0-30 Days", "31-60 Days", "61-90 Days", "90+ Days"]
AGING_UPPER_BOUNDS = [30, 60, 90]

# Outstanding receivables above this amount need follow-up.
AR_FOLLOW_UP_THRESHOLD = 10000

# Label of the department supplied when an export maps none.
DEFAULT_DEPARTMENT = "General"
# Status supplied when a receivables export maps none.
DEFAULT_STATUS = "Open"
