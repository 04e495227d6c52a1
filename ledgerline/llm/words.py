"""Word expressions shared by the corpus operators.

A word is a run of characters other than space and the control characters tab
to carriage return, which is what ``\\S`` and ``\\s`` mean in Spark's patterns.
Null texts have no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words_of(text: Column) -> Column:
    """All words of a text in order, as an array; empty for a null text."""
    parts = F.split(F.coalesce(text, F.lit("")), r"\s+")
    # only white space at an end of the text, or no text at all, leaves an empty part
    ends = F.concat(F.substring(text, 1, 1), F.substring(text, -1, 1))
    return F.when(ends.rlike(r"^\S"), F.when(ends.rlike(r"\S\z"), parts).otherwise(F.array_remove(parts, ""))).otherwise(
        F.array_remove(parts, "")
    )


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    marked = F.regexp_replace(text, r"\s*+\S++\s*+", "x")
    return F.when(text.rlike(r"\S"), F.length(marked)).otherwise(0).cast("long")
