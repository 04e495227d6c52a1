"""Mixed-format date parsing as native Spark expressions.

Exports carry dates in several written forms.  A cell is read with the first
form that fits, month-first before day-first, so ``03/04/2023`` is 4 March and
``25/04/2023`` (no month 25) falls back to 25 April.  A text no form fits, or a
day that does not exist (``02/30/2023``, ``2023-02-29``), gives NULL instead of
an error, also with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import bind, strip

# The written date forms the fixed-header exports use, in the order they are
# tried (Spark datetime patterns; month names match in any case).
DATE_FORMATS = [
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "d-MMM-yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
]

# A text can only fit a format of its own shape, so each format is tried only
# on texts of that shape.  The check is a cheap compiled pattern; a failed
# datetime parse costs far more, since the parser signals it with an exception.
_SHAPES = {
    "yyyy-M-d": r"^[0-9]+-[0-9]+-[0-9]+$",
    "M/d/yyyy": r"^[0-9]+/[0-9]+/[0-9]+$",
    "d/M/yyyy": r"^[0-9]+/[0-9]+/[0-9]+$",
    "d-MMM-yyyy": r"^[0-9]+-\p{L}+-[0-9]+$",
    "MMMM d, yyyy": r"^\p{L}+ [0-9]+, [0-9]+$",
    "MMM d, yyyy": r"^\p{L}+ [0-9]+, [0-9]+$",
    # two-digit years, which mean 20yy, are read only where a caller asks for them
    "M/d/yy": r"^[0-9]+/[0-9]+/[0-9]{2}$",
    "d/M/yy": r"^[0-9]+/[0-9]+/[0-9]{2}$",
}

# An ISO date, a space and a time of day, as some packages export postings.
_DATE_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):([0-5]?\d)$"


def _parse_trimmed(s: Column, formats: list[str]) -> Column:
    tries = []
    for fmt in formats:
        attempt = F.try_to_date(s, fmt)
        shape = _SHAPES.get(fmt)
        tries.append(F.when(s.rlike(shape), attempt) if shape else attempt)
    return F.coalesce(*tries)


def parse_date(c: Column | str, formats: list[str] | None = None) -> Column:
    """Trimmed text read as a date with the first fitting format, else NULL."""
    fmts = formats or DATE_FORMATS
    return bind(strip(F.col(c) if isinstance(c, str) else c), lambda s: _parse_trimmed(s, fmts))


def parse_date_time(c: Column | str, formats: list[str] | None = None) -> Column:
    """Trimmed text read as a local timestamp (``timestamp_ntz``).

    Date-only forms give midnight; ``yyyy-M-d H:m:s`` keeps its time of day.
    The time is kept so that rows differing only in time stay distinct until
    the caller drops it.
    """
    fmts = formats or DATE_FORMATS

    def read(s: Column) -> Column:
        as_date = _parse_trimmed(s, fmts).cast("timestamp_ntz")
        part = [F.regexp_extract(s, _DATE_TIME, i).cast("int") for i in range(1, 7)]
        with_time = F.when(
            s.rlike(_DATE_TIME),
            F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5]),
        )
        return F.coalesce(as_date, with_time)

    return bind(strip(F.col(c) if isinstance(c, str) else c), read)


def month_key(c: Column | str) -> Column:
    """The ``yyyy-MM`` month of a date."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")
