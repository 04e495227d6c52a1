"""Mixing sources to target weights by Sainte-Lague apportionment.

A mix takes a set number of tokens from each source.  Documents of a source are
laid out in seeded random order and the line is cut into blocks of equal token
count.  Blocks are allocated to the sources by highest quotient (target over 1,
3, 5, ...), which gives each source a whole number of blocks; a source whose
target is below one block gives just its target.  The seed then picks where to
begin: a run of neighbours on the line, which is a random sample of documents as
the order is random, and which cuts at most the two documents at its ends.  A
source that is asked for more than it holds is gone through again.

A large source is cut into shards by a hash of the id, so that it doesn't have to
be laid out in one task.  Each shard gives its share of the source's tokens, and
the shares add up to the whole.  Only token sums per source go through a single
task.

Defined results: a null text has no tokens and is never taken; a null source is
a source of its own, last in order; repeated rows are separate documents; an
empty table gives an empty result; an input column that bears the name of a
result column is replaced.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import word_count

RESULT_COLUMNS = ["size", "source_size", "target", "taken", "repeats", "first_word", "words_taken"]
DOCUMENTS_PER_SHARD = 2_000


def cycled(*weights: float) -> Callable[[Sequence[str | None]], list[float]]:
    """Weights given in turn to the sources in code point order, the null source last."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float, max_repeats: float) -> np.ndarray:
    """Share ``total`` by weight; what exceeds ``max_repeats`` times a source's size is shared again among the rest."""
    caps = sizes * max_repeats
    targets = np.zeros(len(sizes))
    open_ = weights > 0
    while open_.any():
        rest = max(total - targets[~open_].sum(), 0.0)
        targets[open_] = rest * weights[open_] / weights[open_].sum()
        over = open_ & (targets > caps)
        if not over.any():
            break
        targets[over] = caps[over]
        open_ &= ~over
    return targets


def sainte_lague(targets: Sequence[float], seats: int) -> list[int]:
    """Whole seats for each target by highest quotients target / (2 * seats + 1); ties go to the earlier one."""
    total = sum(targets)
    if total <= 0:
        return [0] * len(targets)
    # one seat below the rounded share is never too many by more than a few, so few steps are left
    given = [max(0, round(t * seats / total) - 1) for t in targets]
    while sum(given) > seats:
        least = min((t / (2 * g - 1), -i) for i, (t, g) in enumerate(zip(targets, given)) if g)
        given[-least[1]] -= 1
    queue = [(-t / (2 * g + 1), i) for i, (t, g) in enumerate(zip(targets, given)) if t > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        _, i = queue[0]
        given[i] += 1
        heapq.heapreplace(queue, (-targets[i] / (2 * given[i] + 1), i))
    return given


def granted_tokens(targets: np.ndarray, block_tokens: int) -> np.ndarray:
    """Tokens that each source gives: whole blocks, or the target itself where it is below one block."""
    small = targets < block_tokens
    shared = np.where(small, 0.0, targets)
    blocks = sainte_lague(shared.tolist(), round(shared.sum() / block_tokens))
    return np.where(small, np.round(targets), np.array(blocks) * block_tokens)


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[Sequence[str | None]], list[float]],
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    block_tokens: int = 128,
    seed: int = 0,
    shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add what the mix takes of each document.

    ``weigh`` gives the weight of each source; the mix has ``total_share`` times
    the corpus's tokens.  Result columns: size (words), source_size, target (the
    source's), taken (words taken, repeats counted), repeats (times the whole
    text is taken), first_word and words_taken (a part taken besides, as a run
    of words that may go around the end of the text).  ``shards`` is the number
    of shards of every source; by default it follows from the source's size.
    """
    measured = docs.drop(*RESULT_COLUMNS).withColumns(
        {
            "size": word_count(F.col(text_col)),
            "__source": F.col(source_col),
            "__order": F.xxhash64(F.col(id_col), F.lit(seed)),
        }
    )
    if shards is None:
        # only sources of several shards are listed, so the list stays short
        large = (
            measured.groupBy(F.col("__source").alias("__large")).agg(F.count(F.lit(1)).alias("__docs"))
            .where(F.col("__docs") > DOCUMENTS_PER_SHARD)
            .select("__large", F.ceil(F.col("__docs") / DOCUMENTS_PER_SHARD).alias("__shards"))
        )
        measured = measured.join(F.broadcast(large), F.col("__source").eqNullSafe(F.col("__large")), "left").drop("__large")
    else:
        measured = measured.withColumn("__shards", F.lit(shards))
    of_source = F.coalesce("__shards", F.lit(1))
    measured = measured.withColumn("__shard", F.pmod("__order", of_source).cast("int")).drop("__shards")
    cells = measured.groupBy("__source", "__shard").agg(F.sum("size").alias("cell"))

    def set_targets(sources: pd.DataFrame) -> pd.DataFrame:
        order = sorted(range(len(sources)), key=lambda i: (sources["s"][i] is None, sources["s"][i] or ""))
        sources = sources.iloc[order].reset_index(drop=True)
        sizes = sources["source_size"].to_numpy(dtype=float)
        weights = np.array(weigh(sources["s"].tolist()), dtype=float)
        targets = capped_targets(sizes, weights, total_share * sizes.sum(), max_repeats)
        granted = np.minimum(granted_tokens(targets, block_tokens), np.floor(sizes * max_repeats))
        return sources.assign(target=targets, granted=granted.astype("int64"))

    targets = (
        cells.groupBy(F.col("__source").alias("s")).agg(F.sum("cell").alias("source_size"))
        .groupBy().applyInPandas(set_targets, "s string, source_size long, target double, granted long")
    )
    # rounding the running total, not each share, makes the shares add up; decimals, as the product may exceed a long
    so_far = F.sum("cell").over(Window.partitionBy("s").orderBy("of"))
    given = lambda tokens: F.expr(f"cast(granted as decimal(19, 0)) * ({tokens}) div greatest(source_size, 1)")
    quotas = (
        cells.join(targets, F.col("__source").eqNullSafe(F.col("s")))
        .select("s", F.col("__shard").alias("of"), "cell", "source_size", "target", "granted")
        .withColumn("so_far", so_far)
        .select("s", "of", "cell", "source_size", "target", (given("so_far") - given("so_far - cell")).alias("__run"))
    )
    line = Window.partitionBy("__source", "__shard").orderBy("__order", "size")
    laid = measured.withColumn("__end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    joined = laid.join(quotas, F.col("__source").eqNullSafe(F.col("s")) & (F.col("__shard") == F.col("of")))

    blocks_on_line = F.greatest(F.floor(F.col("cell") / block_tokens), F.lit(1))
    start = F.pmod(F.xxhash64("s", "of", F.lit(seed)), blocks_on_line) * block_tokens
    placed = joined.withColumn("__from", start).withColumns(
        {
            "repeats": F.when(F.col("cell") > 0, F.floor(F.col("__run") / F.col("cell"))).otherwise(0).cast("long"),
            "__rest": F.when(F.col("cell") > 0, F.col("__run") % F.col("cell")).otherwise(0),
            "__begin": F.col("__end") - F.col("size"),
        }
    )
    # the rest of the run covers [from, from + rest), and goes on at the start of the line
    stop = F.col("__from") + F.col("__rest")
    overlap = lambda a, b: F.greatest(F.least(F.col("__end"), b) - F.greatest(F.col("__begin"), a), F.lit(0))
    ahead = overlap(F.col("__from"), stop)
    around = overlap(F.lit(0), stop - F.col("cell"))
    first = F.when(ahead > 0, F.greatest(F.col("__from") - F.col("__begin"), F.lit(0))).otherwise(0)
    return placed.withColumns(
        {
            "words_taken": (ahead + around).cast("long"),
            "first_word": first.cast("long"),
            "taken": (F.col("repeats") * F.col("size") + ahead + around).cast("long"),
        }
    ).drop("__source", "__order", "__shard", "__end", "s", "of", "cell", "__run", "__from", "__rest", "__begin")


def taken_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each whole or partial text that :func:`mix_sources` takes, with the text cut to the words taken."""
    text = F.col(text_col)
    whole = F.transform(F.sequence(F.lit(1), F.col("repeats").cast("int")), lambda _: text)
    # each piece is a word with the white space before it
    pieces = F.split(text, r"(?<=\S)(?=\s+\S)")
    start = F.col("first_word").cast("int")
    count = F.col("words_taken").cast("int")
    ahead = F.slice(pieces, start + 1, count)
    around = F.slice(pieces, F.lit(1), F.greatest(start + count - F.size(pieces), F.lit(0)))
    part = (
        F.when(count <= 0, F.array().cast("array<string>"))
        .when(count >= F.col("size"), F.array(text))
        .otherwise(F.array(F.array_join(F.concat(ahead, around), "")))
    )
    all_ = F.concat(F.when(F.col("repeats") > 0, whole).otherwise(F.array().cast("array<string>")), part)
    return mixed.withColumn("__taken", F.explode(all_)).withColumn(text_col, F.col("__taken")).drop("__taken")
