"""Secret scans with corpus-wide ownership frequency.

Patterns find text that looks like a credential: assignments to names such as
``password``, access keys, long hexadecimal runs, and other long tokens that
mix upper case, lower case and digits.  Whether a candidate is a live secret
cannot be told from its form alone.  Documentation examples are copied by many
owners; a real credential stays with one.  So the hashes of all candidates are
counted by distinct repositories and owners over the whole corpus, and each
candidate is called ``live`` or ``example``: an example stands in many
repositories, even if one owner has them all or none is known, or with several owners.

Candidates of the three fixed patterns are always reported; the other long
tokens only where the counts call them live, and never over a fixed pattern's
candidate.

All steps are DataFrame expressions.  Only candidates are shuffled, as hashes,
and a candidate that a third of all documents share is counted in many tasks
first.

Defined results: null and empty texts have no candidates; a null owner or
repository isn't counted; repeated rows repeat their candidates; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage

#: kinds in report order: pattern, group that holds the value, least length of the value
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
MIXED = r"[A-Za-z0-9+/_-]{24,}"
_NONE = "array<struct<start:int,end:int,value:string>>"


def _located(text: Column, pattern: str, group: int) -> Column:
    """Start, end (code points, end exclusive) and value of each match, left to right."""
    between = F.split(text, pattern)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.aggregate(
        F.arrays_zip(F.slice(between, F.lit(1), F.size(whole)).alias("before"), whole.alias("match"), value.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast(_NONE).alias("out")),
        lambda acc, m: F.struct(
            (acc["at"] + F.length(m["before"]) + F.length(m["match"])).alias("at"),
            F.concat(
                acc["out"],
                F.array(
                    F.struct(
                        (acc["at"] + F.length(m["before"])).alias("start"),
                        (acc["at"] + F.length(m["before"]) + F.length(m["match"])).alias("end"),
                        m["value"].alias("value"),
                    )
                ),
            ).alias("out"),
        ),
        lambda acc: acc["out"],
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_NONE))


def _of_kind(spans: Column, order: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("kind_order"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), F.xxhash64(s["value"]).alias("value_hash"),
        ),
    )


def _long_enough(spans: str, least: int) -> Column:
    return F.filter(spans, lambda s: F.length(s["value"]) >= least)


def candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``: every candidate of each whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumns({f"__{kind}": _located(text, p, g) for kind, (p, g, _) in PATTERNS.items()} | {"__mixed": _located(text, MIXED, 0)})
    fixed = [
        _of_kind(_long_enough(f"__{kind}", least), i, kind)
        for i, (kind, (_, _, least)) in enumerate(PATTERNS.items())
    ]
    found = found.withColumn("__fixed", F.concat(*fixed))
    mixed = F.filter(
        "__mixed",
        lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[0-9]")
        & ~F.exists("__fixed", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"])),
    )
    spans = F.concat("__fixed", _of_kind(mixed, len(PATTERNS), "mixed"))
    return found.withColumn("spans", spans).drop("__fixed", "__mixed", *[f"__{kind}" for kind in PATTERNS])


def find_credentials(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = 2,
    max_repositories: int = 20,
) -> DataFrame:
    """One row per reported candidate.

    Columns: the id, kind, start, end, value_hash, repositories and owners (how
    many hold the value) and verdict: ``live`` up to ``max_owners`` owners, else
    ``example``.
    """
    narrow = docs.select(
        F.col(id_col).alias("__id"), F.col(repository_col).alias("__repository"), F.col(owner_col).alias("__owner"),
        F.col(text_col).alias("__text"),
    )
    # stored, so that each text is searched once
    rows = stage(candidates(narrow, "__text").select("__id", "__repository", "__owner", F.inline("spans")), "credentials")
    holders = rows.groupBy("value_hash").agg(
        F.count_distinct("__repository").alias("repositories"), F.count_distinct("__owner").alias("owners")
    )
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    return (
        rows.join(holders, "value_hash")
        .where((F.col("kind") != "mixed") | live)
        .select(
            F.col("__id").alias(id_col), "kind", "kind_order", "start", "end", "value_hash", "repositories", "owners",
            F.when(live, "live").otherwise("example").alias("verdict"),
        )
    )
