"""Quality rules from the frequency of lines across documents.

Navigation bars, licence notices and other boilerplate show up as lines that
many documents of one host share.  Lines are normalised and hashed, and the
distinct documents that carry each are counted per host.  Passages, which are
lines of at least 20 words, don't recur by chance: they are counted over all
hosts, and few copies are enough.  A line above the limits is removed from every
document but the first one that carries it and passes the base rules, so that a
copy of it stays.  A document that loses more than
half of its characters this way is depleted and rejected, as is one that fails
the base rules: fewer than 50 words, or more than half of its words inside
repeated three-word windows.

All steps are DataFrame expressions.  Only line hashes are shuffled for the
counts, distinct documents are counted in two steps (so a line that a third of
all documents share is summed in many tasks first), and exact copies of a text
count as one document.

Defined results: a null text counts as an empty one, has no words and is
rejected; a null host is a host of its own; rows that repeat an id are judged
one by one; an empty table gives an empty result; an input column that bears
the name of a result column is replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.llm.words import words_of

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT_COLUMNS = [*STATISTICS, "removed_chars", "base_failed", "kept", "clean_text"]
MIN_WORDS = 50
PASSAGE_WORDS = 20
#: shorter lines may recur by chance in a large host, so they must also reach a share of its documents
GENERIC_CHARS = 40


def _windows(words: Column) -> Column:
    """One hash for each window of three words."""
    last = F.size(words) - 3
    return F.when(
        last >= 0,
        F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"\S"))
    split = docs.withColumns({"__words": words_of(F.col(text_col)), "__lines": lines})
    counted = split.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "__windows": _windows(F.col("__words")),
        }
    )
    # windows in the order of their hash, so that equal ones are neighbours; only for texts that repeat any
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    located = F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = counted.withColumn("__sorted", F.when(repeats, F.sort_array(located)))
    near = lambda x, j, step: F.coalesce(F.get(F.col("__sorted"), j + step)["h"] == x["h"], F.lit(False))
    repeated = F.filter("__sorted", lambda x, j: near(x, j, -1) | near(x, j, 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "__words", "__lines", "__windows", "__sorted"
    )


def _normal_lines(text: Column) -> Column:
    """The text's lines in lower case, with each number as 0 and without spaces at their ends."""
    flat = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\d+", "0")
    return F.transform(F.split(flat, "\n"), lambda x: F.trim(x))


def _line_keys(text: Column) -> Column:
    """Hash and length of each normalised line that isn't empty, and whether it is a passage."""
    passage = rf"^\s*+(?:\S++\s++){{{PASSAGE_WORDS - 1}}}\S"
    return F.transform(
        F.array_remove(_normal_lines(text), ""),
        lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars"), x.rlike(passage).alias("passage")),
    )


def _scope(line: Column) -> Column:
    """Where a line's documents are counted: its host, or null for a passage, which is counted over all hosts."""
    return F.when(~line["passage"], F.col("__host"))


def frequent_lines(lines: DataFrame, max_documents: int, max_share: float, max_passage_documents: int) -> DataFrame:
    """Lines above the limits, with their __scope and the first document that carries them.

    A passage is in more than ``max_passage_documents`` distinct texts of the
    corpus, another line in more than ``max_documents`` distinct texts of its
    host and, if it is short, in more than ``max_share`` of the host's documents.
    ``lines`` has __host, __text, __id, __failed and __lines of each document.
    """
    hosts = lines.groupBy(F.col("__host").alias("__scope")).agg(F.count(F.lit(1)).alias("__host_docs"))
    passage = F.col("__scope").isNull()
    first = F.coalesce(F.min(F.when(~F.col("__failed"), F.col("__id"))), F.min("__id"))
    counts = (
        lines.select("__host", "__text", "__id", "__failed", F.explode("__lines").alias("__l"))
        .groupBy(_scope(F.col("__l")).alias("__scope"), F.col("__l.line").alias("__line"))
        .agg(F.count_distinct("__text").alias("__docs"), first.alias("__first"), F.max("__l.chars").alias("__chars"))
        .where(F.col("__docs") > F.when(passage, max_passage_documents).otherwise(max_documents))
    )
    by_count = passage | (F.col("__chars") >= GENERIC_CHARS)
    return counts.join(hosts, "__scope", "left").where(by_count | (F.col("__docs") > max_share * F.col("__host_docs")))


def screen_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = 20,
    max_share: float = 0.001,
    max_passage_documents: int = 6,
) -> DataFrame:
    """Judge every document by the base rules, the lines it shares with its host and the passages it shares with any.

    Returns the input columns with the statistics, ``removed_chars``,
    ``base_failed``, ``kept`` and ``clean_text`` (the text without the lines
    above the limits).
    """
    docs = docs.drop(*RESULT_COLUMNS)
    # a hash of the cells alone would skip nulls, and so not tell which cell a value stands in
    columns = [id_col, host_col, text_col]
    key = F.xxhash64(*[F.col(c).isNull() for c in columns], *columns)
    texts = docs.select(F.col(id_col).alias("__id"), F.col(host_col).alias("__host"), F.col(text_col).alias("__text"), key.alias("__of"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stage(
        with_text_statistics(texts, "__text").select(
            F.monotonically_increasing_id().alias("__number"),
            "__of",
            "__id",
            F.xxhash64("__host").alias("__host"),
            F.xxhash64("__text").alias("__text"),
            _line_keys(F.col("__text")).alias("__lines"),
            *STATISTICS,
        ),
        "text-statistics",
    )
    judged = measured.withColumn("__failed", base_failed)
    frequent = frequent_lines(judged, max_documents, max_share, max_passage_documents).select(
        F.coalesce("__scope", F.lit(0)).alias("__scope"), "__line", "__first"
    )
    removed = (
        measured.select("__number", "__id", "__host", F.explode("__lines").alias("__l"))
        .select(
            "__number", "__id", F.coalesce(_scope(F.col("__l")), F.lit(0)).alias("__scope"),
            F.col("__l.line").alias("__line"), F.col("__l.chars").alias("__chars"),
        )
        .join(frequent, ["__scope", "__line"])
        .where(~F.col("__id").eqNullSafe(F.col("__first")))
        .groupBy("__number")
        .agg(F.collect_set("__line").alias("__removed"), F.sum("__chars").alias("removed_chars"))
    )
    gone = F.coalesce("removed_chars", F.lit(0)).cast("long")
    verdicts = (
        measured.join(removed, "__number", "left")
        .select(
            "__of", "__removed", *STATISTICS, gone.alias("removed_chars"), base_failed.alias("base_failed"),
            (~base_failed & (2 * gone <= _total("__lines"))).alias("kept"),
        )
        .dropDuplicates(["__of"])
    )
    pairs = F.arrays_zip(F.split(text_col, "\n").alias("raw"), _normal_lines(F.col(text_col)).alias("normal"))
    stays = F.filter(pairs, lambda x: ~F.array_contains("__removed", F.xxhash64(x["normal"])))["raw"]
    clean = F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(F.array_join(stays, "\n"))
    return (
        docs.withColumn("__key", key)
        .join(verdicts, F.col("__key") == F.col("__of"))
        .withColumn("clean_text", clean)
        .drop("__key", "__of", "__removed")
    )


def _total(lines: str) -> Column:
    return F.aggregate(lines, F.lit(0), lambda acc, x: acc + x["chars"])
