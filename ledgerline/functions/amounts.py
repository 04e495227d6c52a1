"""Money parsing as native Spark expressions.

Amounts arrive as ``1234.50``, ``$1,234.50``, ``1,234.50``, ``-$40.00``,
``1e3`` or junk such as ``(5.00)`` and ``1500 USD``.  They are read into
``decimal(18,2)``, rounded half-up at two places.  A cell that is exactly
``0`` counts as missing (an export's placeholder), while ``0.00`` and ``$0``
are real zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import WHITESPACE, bind, strip
from ledgerline.schemas import MONEY

# Symbols removed before reading: dollar and thousands separators.
DOLLAR_SYMBOLS = "[$,]"


def _whitespace_class() -> str:
    escaped = "".join("\\x{%x}" % ord(ch) for ch in WHITESPACE)
    return escaped


# Pound and euro signs, separators and every white-space character, for
# packages that write ``£1 200.50`` or ``€1,200.50`` (no currency conversion).
CURRENCY_SYMBOLS = "[$£€," + _whitespace_class() + "]"


def parse_amount(c: Column | str, symbols: str = DOLLAR_SYMBOLS) -> Column:
    """Decimal amount, or NULL when the cell is NULL, empty, exactly '0' or unreadable.

    After trimming and removing ``symbols`` the text must be a signed decimal
    number (an exponent is allowed).  ``try_cast`` gives NULL for anything
    else, including values beyond ``decimal(18,2)``.
    """

    def read(s: Column) -> Column:
        number = F.regexp_replace(s, symbols, "").try_cast(MONEY)
        missing = s.isNull() | (s == F.lit("")) | (s == F.lit("0"))
        return F.when(missing, F.lit(None).cast(MONEY)).otherwise(number)

    return bind(strip(F.col(c) if isinstance(c, str) else c), read)


def parse_amount_or_zero(c: Column | str, symbols: str = DOLLAR_SYMBOLS) -> Column:
    """As :func:`parse_amount`, but a missing or unreadable amount is 0."""
    return F.coalesce(parse_amount(c, symbols), F.lit(0).cast(MONEY))


def parse_currency_amount(c: Column | str) -> Column:
    """As :func:`parse_amount`, also allowing pound and euro signs and inner spaces."""
    return parse_amount(c, CURRENCY_SYMBOLS)


def money(c: Column) -> Column:
    """Cast an exact decimal expression back to ``decimal(18,2)``."""
    return c.cast(MONEY)
