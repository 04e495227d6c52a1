"""Receivables aging expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import AGING_BUCKETS, AGING_UPPER_BOUNDS, OPEN_STATUSES


def days_outstanding(invoice_date: Column | str, as_of: dt.date | str) -> Column:
    """Whole days from the invoice date to ``as_of``; negative for later invoices."""
    d = F.col(invoice_date) if isinstance(invoice_date, str) else invoice_date
    return F.datediff(F.lit(as_of_date(as_of)), d).cast("int")


def as_of_date(as_of: dt.date | str | None) -> dt.date:
    """The reporting date: a ``date``, an ISO string, or today when None."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(as_of)


def aging_bucket(days: Column | str) -> Column:
    """Bucket label by age: 30 or less (negatives too), 31-60, 61-90, else 90+.

    A NULL age falls into the oldest bucket.
    """
    d = F.col(days) if isinstance(days, str) else days
    expr = F.when(d <= AGING_UPPER_BOUNDS[0], AGING_BUCKETS[0])
    for bound, label in zip(AGING_UPPER_BOUNDS[1:], AGING_BUCKETS[1:]):
        expr = expr.when(d <= bound, label)
    return expr.otherwise(AGING_BUCKETS[-1])


def bucket_order(bucket: Column | str) -> Column:
    """Position of a bucket label in age order, for sorting by age not by text."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.array_position(F.array(*[F.lit(x) for x in AGING_BUCKETS]), b)


def is_open(status: Column | str, open_statuses: list[str] | None = None) -> Column:
    """True when the cleaned status counts as open; NULL status is not open."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.isin(open_statuses or OPEN_STATUSES), F.lit(False))
