"""Audits of the cleaning rules: what each rule removes and how each raw text reads.

Cleaning drops rows silently; these jobs make every drop visible.  They share
one plan shape: row-level tests first, then one aggregation on the full raw
row (partial aggregation combines repeats inside each task, so even a row
repeated a billion times moves as one row with a count).  Parse audits read
each *distinct* raw text once, so the parse cost follows the number of
distinct texts, not the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import CURRENCY_SYMBOLS, DOLLAR_SYMBOLS, parse_amount
from ledgerline.functions.codes import code_digits, code_upper
from ledgerline.functions.dates import parse_date
from ledgerline.functions.text import clean_title
from ledgerline.operators.cleaning import (
    LEDGER_DEDUP_KEYS,
    all_blank,
    all_null,
    ledger_code,
    ledger_date,
    parse_ledger_mapped,
)
from ledgerline.schemas import AR_CRITICAL, AR_RAW_COLUMNS, GL_CRITICAL, GL_RAW_COLUMNS

# Rows are emitted in chunks of at most this many when one raw row stands for
# many removed copies, so a hot repeated row is spread over many tasks.
_REPEAT_CHUNK = 100_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = _REPEAT_CHUNK) -> DataFrame:
    """Each row ``count_col`` times (count column dropped), spreading large counts over tasks.

    A count is first cut into chunks of at most ``chunk`` rows; the chunks are
    redistributed round-robin before each is expanded, so no task expands a
    whole hot group.
    """
    cols = [c for c in df.columns if c != count_col]
    chunks = df.filter(F.col(count_col) > 0).select(
        *cols,
        F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("int"))).alias("_chunk"),
        F.col(count_col).alias("_n"),
    )
    sized = chunks.select(
        *cols, "_chunk", F.least(F.lit(chunk), F.col("_n") - F.col("_chunk") * chunk).cast("int").alias("_k")
    )
    # chunks of one hot row differ in _chunk, so hashing on it sends them to different tasks
    spread = sized.repartition(F.col("_chunk"), *[F.col(f"`{c}`") for c in cols])
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_i")).drop("_i")


# ---------------------------------------------------------------- quarantine

LEDGER_REASONS = ["all_null", "blank_critical", "duplicate", "bad_date", "no_code"]
RECEIVABLES_REASONS = ["all_null", "blank_critical", "duplicate", "bad_date", "no_amount"]


def _row_rule(columns: list[str], critical: list[str]) -> Column:
    """Reason decided by the row alone: all_null, blank_critical or NULL."""
    return F.when(all_null(columns), F.lit("all_null")).when(all_blank(critical), F.lit("blank_critical"))


def _ledger_parse_rule() -> Column:
    return F.when(ledger_date().isNull(), F.lit("bad_date")).when(ledger_code().isNull(), F.lit("no_code"))


def _receivables_parse_rule() -> Column:
    bad_amount = parse_amount(_c("Amount_Due")).isNull()
    return F.when(parse_date(_c("Invoice_Date")).isNull(), F.lit("bad_date")).when(bad_amount, F.lit("no_amount"))


def _row_groups(raw: DataFrame, columns: list[str], critical: list[str], parse_rule: Column) -> DataFrame:
    """Sets of identical raw rows with copies, rule and reason.

    One grouping of all rows serves every reason.  ``rule`` is the row rule that
    rejects the whole set, if any; otherwise one row goes on, and ``reason`` is
    the parse rule it fails, or NULL when it survives.
    """
    groups = raw.groupBy(*[_c(c) for c in columns]).agg(F.count(F.lit(1)).alias("copies"))
    ruled = groups.withColumn("rule", _row_rule(columns, critical))
    return ruled.withColumn("reason", F.when(F.col("rule").isNull(), parse_rule))


def _quarantine(groups: DataFrame, columns: list[str]) -> DataFrame:
    """One row per removed raw row with its cells and first failing reason.

    A set that a row rule rejects yields all its copies.  Another set yields
    ``copies - 1`` duplicates, and its kept row if that fails a later test.
    """
    cells = [_c(c) for c in columns]
    rule, reason, copies = F.col("rule"), F.col("reason"), F.col("copies")
    first = F.struct(F.coalesce(rule, reason).alias("reason"), F.when(rule.isNotNull(), copies).otherwise(1).alias("n"))
    repeats = F.struct(F.lit("duplicate").alias("reason"), F.when(rule.isNull(), copies - 1).otherwise(0).alias("n"))
    removed = F.filter(F.array(first, repeats), lambda r: r["reason"].isNotNull() & (r["n"] > 0))
    return repeat_rows(groups.select(*cells, F.inline(removed)).withColumnRenamed("n", "_n_rows"), "_n_rows")


def ledger_quarantine(raw: DataFrame) -> DataFrame:
    """Every raw ledger row batch cleaning removes, with the first reason it fails.

    Reasons in test order: all_null, blank_critical, duplicate, bad_date,
    no_code.  Of each set of identical rows one goes on to the later tests and
    the rest are duplicates.
    """
    groups = _row_groups(raw, GL_RAW_COLUMNS, GL_CRITICAL, _ledger_parse_rule())
    return _quarantine(groups, GL_RAW_COLUMNS)


def receivables_quarantine(raw: DataFrame) -> DataFrame:
    """Every raw receivables row batch cleaning removes, with the first reason it fails."""
    groups = _row_groups(raw, AR_RAW_COLUMNS, AR_CRITICAL, _receivables_parse_rule())
    return _quarantine(groups, AR_RAW_COLUMNS)


def _cleaning_audit(groups: DataFrame, reasons: list[str]) -> DataFrame:
    """One row of counts per reason plus raw and clean totals."""
    copies = F.col("copies")
    rule, reason = F.col("rule"), F.col("reason")
    counts = {
        "all_null": F.sum(F.when(rule == "all_null", copies)),
        "blank_critical": F.sum(F.when(rule == "blank_critical", copies)),
        "duplicate": F.sum(F.when(rule.isNull(), copies - 1)),
    }
    for r in reasons[3:]:
        counts[r] = F.count(F.when(reason == r, F.lit(1)))
    aggs = [F.sum(copies).alias("raw_rows")]
    aggs += [F.coalesce(counts[r], F.lit(0)).cast("long").alias(f"{r}_rows") for r in reasons]
    aggs.append(F.count(F.when(rule.isNull() & reason.isNull(), F.lit(1))).alias("clean_rows"))
    out = groups.agg(*aggs)
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in out.columns])


def ledger_cleaning_audit(raw: DataFrame) -> DataFrame:
    """raw_rows, all_null_rows, blank_critical_rows, duplicate_rows, bad_date_rows,
    no_code_rows, clean_rows; the raw count equals the sum of the other six."""
    return _cleaning_audit(_row_groups(raw, GL_RAW_COLUMNS, GL_CRITICAL, _ledger_parse_rule()), LEDGER_REASONS)


def receivables_cleaning_audit(raw: DataFrame) -> DataFrame:
    """Row accounting for receivables cleaning, as :func:`ledger_cleaning_audit`."""
    return _cleaning_audit(
        _row_groups(raw, AR_RAW_COLUMNS, AR_CRITICAL, _receivables_parse_rule()), RECEIVABLES_REASONS
    )


# ---------------------------------------------------------------- duplicates


def raw_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Raw ledger rows occurring more than once, exactly as exported, with ``copies``.

    All-NULL and blank-critical rows are left out.  Text compares exactly, so
    ``$5.00`` and ``5.00`` differ.
    """
    rows = raw.select(*GL_RAW_COLUMNS).filter(~all_null(GL_RAW_COLUMNS) & ~all_blank(GL_CRITICAL))
    return (
        rows.groupBy(*[_c(c) for c in GL_RAW_COLUMNS])
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def mapped_duplicate_collapses(conformed: DataFrame) -> DataFrame:
    """Sets of postings equal after mapped cleaning (time still attached), with ``copies``."""
    typed = parse_ledger_mapped(conformed)
    return (
        typed.groupBy(*LEDGER_DEDUP_KEYS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


# ---------------------------------------------------------------- parse audits


def distinct_texts(sources: dict[str, tuple[DataFrame, str]], keep_null: bool = True) -> DataFrame:
    """source, raw_text, occurrences for each labelled column, NULL counting as one text."""
    parts = [
        df.select(F.lit(label).alias("source"), F.col(f"`{column}`").alias("raw_text"))
        for label, (df, column) in sources.items()
    ]
    texts = reduce(DataFrame.unionByName, parts)
    if not keep_null:
        texts = texts.filter(F.col("raw_text").isNotNull())
    return texts.groupBy("source", "raw_text").agg(F.count(F.lit(1)).alias("occurrences"))


def date_parse_audit(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """source, raw_text, parsed_date, occurrences under the batch date rule."""
    texts = distinct_texts(sources)
    return texts.select("source", "raw_text", parse_date(F.col("raw_text")).alias("parsed_date"), "occurrences")


def amount_parse_audit(sources: dict[str, tuple[DataFrame, str]], currency: bool = False) -> DataFrame:
    """source, raw_text, parsed, occurrences: how each amount text reads before zero-filling."""
    symbols = CURRENCY_SYMBOLS if currency else DOLLAR_SYMBOLS
    texts = distinct_texts(sources)
    return texts.select("source", "raw_text", parse_amount(F.col("raw_text"), symbols).alias("parsed"), "occurrences")


def account_code_normalization(raw: DataFrame, column: str = "Account_Code") -> DataFrame:
    """raw_code, batch_code, mapped_code, occurrences for each distinct raw code."""
    texts = raw.groupBy(F.col(f"`{column}`").alias("raw_code")).agg(F.count(F.lit(1)).alias("occurrences"))
    return texts.select(
        "raw_code",
        code_digits(F.col("raw_code")).alias("batch_code"),
        code_upper(F.col("raw_code")).alias("mapped_code"),
        "occurrences",
    )


def title_case_audit(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """source, raw_text, cleaned, occurrences for each distinct non-NULL text."""
    texts = distinct_texts(sources, keep_null=False)
    return texts.select("source", "raw_text", clean_title(F.col("raw_text")).alias("cleaned"), "occurrences")


# ---------------------------------------------------------------- account catalog

EM_DASH_SEPARATOR = " — "


def account_catalog(conformed: DataFrame) -> DataFrame:
    """account_code, label for each distinct cleaned code of an export, in code order.

    The name shown is the greatest cleaned name seen with the code; a code
    without any name is labelled with the code alone.  Rows without a code
    are left out.
    """
    code = code_upper(F.col("account_code"))
    name = clean_title(F.col("account_name")) if "account_name" in conformed.columns else F.lit(None).cast("string")
    named = (
        conformed.select(code.alias("account_code"), name.alias("name"))
        .filter(F.col("account_code").isNotNull())
        .groupBy("account_code")
        .agg(F.max("name").alias("name"))
    )
    label = F.when(F.col("name").isNull(), F.col("account_code")).otherwise(
        F.concat(F.col("account_code"), F.lit(EM_DASH_SEPARATOR), F.col("name"))
    )
    return named.select("account_code", label.alias("label")).orderBy("account_code")

