"""Account code normalisation.

The two cleaning profiles read codes differently: the batch profile keeps
only the digits, so ``ACC-4000`` and `` 4000 `` merge into ``4000``, while the
mapped profile only trims and upper-cases, so ``ACC-4000`` stays its own
account.  Codes are always text, so ``0150`` keeps its leading zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip


def code_digits(c: Column | str) -> Column:
    """The ASCII digits of the code in order; NULL when there are none."""
    return F.nullif(F.regexp_replace(F.col(c) if isinstance(c, str) else c, "[^0-9]", ""), F.lit(""))


def code_upper(c: Column | str) -> Column:
    """The code trimmed and upper-cased, prefixes kept; NULL stays NULL."""
    return F.upper(strip(F.col(c) if isinstance(c, str) else c))
