"""Exact period-over-period variance.

Percentages are rounded half away from zero from the exact quotient.  Decimal
division in Spark rounds the quotient to a fixed scale first, which can move a
value that is just below a rounding tie onto the tie; so the percentage is
computed in whole cents with an integral division instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY, PERCENT

_CENTS = "decimal(38,0)"


def variance(current: Column, previous: Column) -> Column:
    """current - previous at two places; NULL without a previous value."""
    return (current - previous).cast(MONEY)


def variance_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous x 100 rounded half away from zero to one place.

    NULL when ``previous`` is NULL or zero.
    """
    a = ((current - previous) * 100).cast(_CENTS)  # variance in cents
    b = (previous * 100).cast(_CENTS)  # base in cents
    # tenths of a percent = round(1000 a / b), as floor((2000|a| + |b|) / 2|b|) with the sign of a / b
    num = F.abs(a) * F.lit(2000).cast(_CENTS) + F.abs(b)
    den = F.nullif(F.abs(b) * F.lit(2).cast(_CENTS), F.lit(0).cast(_CENTS))  # NULL, not an error, for a zero base
    tenths = ((num - F.pmod(num, den)) / den).cast(_CENTS) * (F.signum(a) * F.signum(b)).cast(_CENTS)
    pct = (tenths / F.lit(10)).cast(PERCENT)
    return F.when(previous.isNull() | (previous == 0), F.lit(None).cast(PERCENT)).otherwise(pct)
