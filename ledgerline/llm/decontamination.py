"""Benchmark decontamination by spaced-seed hashing.

A text that leaked from a benchmark often differs from it in a few words.  A
spaced seed is a mask over a window of neighbouring words that ignores some
positions: two windows that differ only there have equal hashes.  Every window
of the benchmark and of the corpus is hashed under each mask and the hashes are
joined.  Each hit is then verified: corpus and benchmark words are compared at
every position of the window.  Added or missing words shift the rest of an item,
so positions that agree are gathered over neighbouring alignments.  A document is
contaminated by an item if these positions make up enough of the item's words, or
if they hold a long excerpt of it, however small a part of the item that is.

All steps are DataFrame expressions.  A bitmap of fixed size, made from the first
and last words of the benchmark's windows, rules out most windows of the corpus
where they are read.  The benchmark's seeds are broadcast after a check of their
number, so only hits are shuffled; a larger benchmark is joined by shuffling the
windows that are left.

Words are compared in lower case and without punctuation.
An item shorter than the window is matched only word for word.
Defined results: null and empty texts have no words and match nothing; an item
of fewer than 6 words is too short to tell a leak from chance and is never
matched; repeated rows are reported once per id and rows without an id
not at all; empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import words_of

#: 1: the word counts for the hash, 0: it is ignored; every mask begins and ends with 1
MASKS = ("1101100101", "1011001101", "1110010011")
SPAN = len(MASKS[0])
#: seeds of a benchmark that are broadcast at most; each takes about 150 bytes
MAX_BROADCAST_SEEDS = 500_000
#: rows of 64 bits in the bitmap of window ends, a power of 2; it is broadcast, about 40 MB if every row is in use
BITMAP_ROWS = 1 << 20
#: words of the shortest item that is matched
MIN_ITEM_WORDS = 6
#: words in a row that may differ inside an excerpt; no mask ignores more
MAX_GAP = 2
_AT = [f"__w{k}" for k in range(SPAN)]


def _word_hashes(text: Column) -> Column:
    bare = F.regexp_replace(F.lower(text), r"\p{Punct}++", "")
    return F.transform(words_of(bare), lambda w: F.xxhash64(w))


def _windows(docs: DataFrame, id_col: str, text_col: str, padding: int = 0) -> DataFrame:
    """__id, __pos and the window's word hashes, one row for each full window; nulls pad the end of the text."""
    nulls = F.array_repeat(F.lit(None).cast("long"), padding)
    words = _word_hashes(F.col(text_col))
    hashed = docs.select(F.col(id_col).alias("__id"), (F.concat(words, nulls) if padding else words).alias("__h"))
    full = hashed.where(F.size("__h") >= SPAN).withColumn("__n", F.size("__h") - SPAN + 1)
    shifted = [F.slice("__h", F.lit(k + 1), F.col("__n")).alias(name) for k, name in enumerate(_AT)]
    positions = F.sequence(F.lit(0), F.col("__n") - 1).alias("__pos")
    return full.select("__id", positions, *shifted).select("__id", F.inline(F.arrays_zip("__pos", *_AT)))


def _seeds() -> Column:
    """The window's hash under each mask; the mask's number is part of it."""
    return F.array(
        *[F.xxhash64(F.lit(m), *[c for c, bit in zip(_AT, mask) if bit == "1"]) for m, mask in enumerate(MASKS)]
    )


def _ends() -> Column:
    """Hash of a window's first and last word, which every mask counts."""
    return F.xxhash64(_AT[0], _AT[-1])


def _likely(windows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Windows whose ends may be those of a benchmark window: all that are, and few others."""
    row, bit = (F.col("__ends").bitwiseAND(BITMAP_ROWS - 1)).alias("__row"), F.expr("cast(shiftrightunsigned(__ends, 58) as int)")
    bitmap = seeds.select(row, bit.alias("__bit")).groupBy("__row").agg(F.expr("bit_or(shiftleft(1L, __bit))").alias("__bits"))
    found = windows.withColumn("__ends", _ends()).withColumn("__row", row).join(F.broadcast(bitmap), "__row")
    return found.where(F.getbit("__bits", bit) == 1).drop("__ends", "__row", "__bits")


def _short_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_id_col: str, item_text_col: str) -> DataFrame | None:
    """Places of items shorter than the window that documents hold word for word; None if there are no such items."""
    begin = lambda words: F.xxhash64(*words[:MIN_ITEM_WORDS])
    items = (
        benchmark.select(F.col(item_id_col).alias("__of"), _word_hashes(F.col(item_text_col)).alias("__words"))
        .where(F.size("__words").between(MIN_ITEM_WORDS, SPAN - 1))
        .withColumn("__begin", begin([F.get("__words", F.lit(k)) for k in range(SPAN)]))
    )
    if items.isEmpty():
        return None
    windows = _windows(docs, id_col, text_col, padding=SPAN - MIN_ITEM_WORDS).where(F.col("__id").isNotNull())
    n = F.size("__words")
    return (
        windows.withColumn("__begin", begin(_AT)).join(items, "__begin")
        .where(F.slice(F.array(*_AT), F.lit(1), n) == F.col("__words"))
        .select(
            "__id", "__of", F.col("__pos").alias("first_word"), n.cast("long").alias("matched_words"),
            n.alias("__item_words"), F.lit(1.0).alias("overlap"),
        )
    )


def _longest_excerpt(positions: Column) -> Column:
    """Most positions, out of sorted ones, that follow each other with small gaps."""
    state = lambda last, run, best: F.struct(last.alias("last"), run.alias("run"), best.alias("best"))

    def extend(acc: Column, at: Column) -> Column:
        run = F.when(at - acc["last"] <= MAX_GAP + 1, acc["run"] + 1).otherwise(1)
        return state(at, run, F.greatest(acc["best"], run))

    return F.aggregate(positions, state(F.lit(-SPAN), F.lit(0), F.lit(0)), extend, lambda acc: acc["best"])


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_overlap: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_excerpt: int = 20,
) -> DataFrame:
    """Pairs of a document and a benchmark item whose text, or a long excerpt of it, it holds.

    Columns: the two ids, first_word (where the item would begin in the
    document, by words), matched_words, item_words and overlap (their
    quotient, at least ``min_overlap`` unless the document holds an excerpt of
    ``min_excerpt`` matching words).
    """
    items = benchmark.select(
        F.col(item_id_col).alias("__item"), F.size(_word_hashes(F.col(item_text_col))).alias("__item_words")
    ).dropDuplicates(["__item"])
    seeds = (
        _windows(benchmark, item_id_col, item_text_col)
        .select(
            F.col("__id").alias("__item"), F.col("__pos").alias("__item_pos"),
            F.array(*_AT).alias("__item_window"), F.explode(_seeds()).alias("__seed"), _ends().alias("__ends"),
        )
    )
    windows = _likely(_windows(docs, id_col, text_col), seeds)
    if seeds.count() <= MAX_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    windows = windows.select("*", F.explode(_seeds()).alias("__seed"))
    same = [
        F.when(F.col(name) == F.get("__item_window", F.lit(k)), F.col("__item_pos") + k) for k, name in enumerate(_AT)
    ]
    hits = windows.join(seeds, "__seed").select(
        "__id", "__item", (F.col("__pos") - F.col("__item_pos")).alias("first_word"), F.array_compact(F.array(*same)).alias("__same")
    )
    verified = hits.select("__id", "__item", "first_word", F.explode("__same").alias("__at")).distinct()
    # alignments no farther apart than the item is long belong to one copy of it
    along = Window.partitionBy("__id", "__of").orderBy("first_word")
    apart = F.col("first_word") - F.lag("first_word").over(along) > F.col("__item_words")
    copies = (
        verified.join(items, F.col("__id").isNotNull() & verified["__item"].eqNullSafe(items["__item"]))
        .select("__id", verified["__item"].alias("__of"), "first_word", "__at", "__item_words")
        .withColumn("__apart", F.when(apart, 1).otherwise(0))
        .withColumn("__copy", F.sum("__apart").over(along))
        .groupBy("__id", "__of", "__copy", "__item_words")
        .agg(F.sort_array(F.collect_set("__at")).alias("__matched"), F.mode("first_word", True).alias("first_word"))
        .withColumn("matched_words", F.size("__matched").cast("long"))
    )
    overlap = F.col("matched_words") / F.col("__item_words")
    leaks = copies.where((overlap >= min_overlap) | (_longest_excerpt(F.col("__matched")) >= min_excerpt)).select(
        "__id", "__of", "first_word", "matched_words", "__item_words", overlap.alias("overlap")
    )
    short = _short_leaks(docs, benchmark, id_col, text_col, item_id_col, item_text_col)
    best = (
        (leaks if short is None else leaks.unionByName(short))
        .groupBy("__id", "__of")
        .agg(F.max(F.struct("overlap", (-F.col("first_word")).alias("before"), "matched_words", "__item_words")).alias("b"))
    )
    return best.select(
        F.col("__id").alias(id_col),
        F.col("__of").alias(item_id_col),
        (-F.col("b.before")).cast("long").alias("first_word"),
        F.col("b.matched_words").alias("matched_words"),
        F.col("b.__item_words").cast("long").alias("item_words"),
        F.col("b.overlap").alias("overlap"),
    )
