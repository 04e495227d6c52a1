"""Text cleaning expressions: missing-value tokens, trimming and title case.

All functions build native Spark column expressions, so they run inside
whole-stage code generation, without any Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet and dataframe tools read as "missing".  The
# empty string is handled separately.  Matching is exact and case-sensitive.
MISSING_TOKENS = [
    "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
    "1.#IND", "1.#QNAN", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None",
]

# Every character Python's ``str.isspace`` accepts: ASCII controls 9-13 and
# 28-31, space, NEL, no-break space, ogham space, the U+2000 block spaces,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and the ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# One character that is not a cased letter (upper, lower or title case).
_NOT_CASED = r"([^\p{Lu}\p{Ll}\p{Lt}])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body) -> Column:
    """``body(v)`` with ``v`` computed once from ``value``.

    A parser reads its trimmed input several times (one test per accepted
    form).  Written directly, every read repeats the whole input expression,
    and when Catalyst moves the test below a shuffle the generated method can
    outgrow the size HotSpot compiles (8000 bytes of bytecode), leaving the
    hottest loop interpreted.  Binding the value as the single element of a
    one-element ``transform`` evaluates it once and keeps the generated code
    small.
    """
    return F.transform(F.array(value), body)[0]


def missing_to_null(c: Column | str) -> Column:
    """NULL for an empty cell or a standard missing-value token; else the exact text."""
    c = _col(c)
    return F.when((c == F.lit("")) | c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the cell is present but holds only white space (never NULL)."""
    c = _col(c)
    return c.isNotNull() & (strip(c) == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with text that is empty after trimming turned into NULL."""
    return F.nullif(strip(c), F.lit(""))


def title_case(c: Column | str) -> Column:
    """Title case: a cased letter at the start or after a non-cased character is
    title-cased, every other cased letter lower-cased.

    Unlike plain ``initcap`` (which starts words only after spaces) this
    capitalises after apostrophes, hyphens, digits and symbols:
    ``o'brien-SMITH 3m`` becomes ``O'Brien-Smith 3M``.  A space is inserted
    after every non-cased character, so each such character ends a "word" for
    ``initcap``; then exactly those inserted spaces are removed again (every
    non-cased character is followed by its own inserted space, so the pairs
    never overlap).  Inner white space is kept.  All three steps are native,
    code-generated expressions.
    """
    spaced = F.regexp_replace(_col(c), _NOT_CASED, "$1 ")
    return F.regexp_replace(F.initcap(spaced), _NOT_CASED + " ", "$1")


def clean_title(c: Column | str) -> Column:
    """Trim, then title-case; NULL stays NULL."""
    return title_case(strip(c))
