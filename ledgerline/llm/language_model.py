"""Text quality by an interpolated modified Kneser-Ney model of neighbouring word pieces.

The model learns from trusted text which pieces follow each other, and a
document's perplexity says how unusual its text is.  Pieces come from a public
vocabulary, so what a piece contributes fits a small table, while the counts of
pairs grow with the trusted text and stay in tables that are sharded by key.

A pair's log probability is a sum: what its two pieces contribute on their own
(probability of the second, weight for falling back from the first), and a
correction if the pair was seen in training.  The first part is added where the
text is read.  A filter of fixed size then drops most pairs that training never
saw, as these have no correction.  The corrections are joined with an index of the other pairs,
which names the documents of each pair once for a chunk of documents
(:mod:`ledgerline.llm.pair_index`), and travel back along it.

A fifth of the trusted texts, by hash, is held out of the counts.  A language's
threshold is a quantile of their perplexities, as texts that were counted look
more usual than new ones.

Defined results: null and empty texts have no perplexity and aren't kept; a
null language is a language of its own; a language without held-out texts takes
the threshold over all of them; repeated rows are scored alike; without trusted
text nothing is above a threshold; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.llm.pair_index import index_pairs, sum_back, weight
from ledgerline.llm.staging import stage

PIECE_MODEL = "piece_bpe_32k.model"
#: trusted ids that are broadcast at most; more are joined by shuffling
MAX_BROADCAST_IDS = 2_000_000
#: corrections that are broadcast at most; more are joined by shuffling them and the index by pair
MAX_BROADCAST_PAIRS = 1_000_000
#: texts whose pairs are counted together before they are shuffled
COUNTED_TEXTS = 5_000
#: bits of the filter of known pairs
FILTER_BITS = 2**26


@lru_cache(maxsize=1)
def _pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def neighbours(texts: list[str | None], path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of its text, first and second piece of every pair; a mark above all pieces stands at both ends of a text."""
    pieces = _pieces(path)
    edge = pieces.get_piece_size()
    found = pieces.encode([(t or "").lower() for t in texts], num_threads=1) if texts else []
    second = np.fromiter((i for ids in found for i in (*ids, edge)), dtype=np.int64)
    return np.repeat(np.arange(len(texts)), [len(ids) + 1 for ids in found]), np.roll(second, 1), second


def count_pairs(texts: DataFrame, path: str) -> DataFrame:
    """a, b, n: how often piece b follows piece a in the column ``text``."""
    n_units = _pieces(path).get_piece_size() + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), COUNTED_TEXTS):
                _, a, b = neighbours(batch["text"].slice(at, COUNTED_TEXTS).to_pylist(), path)
                pairs, n = np.unique(a * n_units + b, return_counts=True)
                yield pa.RecordBatch.from_pydict({"a": (pairs // n_units).astype(np.int32), "b": (pairs % n_units).astype(np.int32), "n": n})

    return texts.select("text").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def discounts(counts: Row) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(counts[f"n{k}"] or 0, 1) for k in range(1, 5))
    base = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * base * n2 / n1, 2 - 3 * base * n3 / n2, 3 - 4 * base * n4 / n3]
    return [float(np.clip(d, 0.05, k - 0.05)) for k, d in enumerate(raw, 1)]


def _taken(n: str, amounts: list[float]) -> Column:
    return F.when(F.col(n) == 1, amounts[0]).when(F.col(n) == 2, amounts[1]).otherwise(amounts[2])


def train(texts: DataFrame, path: str) -> tuple[DataFrame, np.ndarray, float]:
    """What each known pair (a, b, value) and each piece adds to a text's log probability, and what every piece adds.

    The probability of b after a is that of the pair, discounted, plus the
    fallback weight of a times the probability of b by how many different pieces
    it follows; the latter falls back to an equal chance for every piece.
    """
    how_many = lambda n: [F.count_if(F.col(n) == k).alias(f"n{k}") for k in range(1, 5)]
    pairs = stage(count_pairs(texts, path), "piece-pairs")
    off = discounts(pairs.agg(*how_many("n")).first())
    first = pairs.groupBy(F.col("a").alias("piece")).agg(F.sum("n").alias("total"), F.sum(_taken("n", off)).alias("off"))
    second = pairs.groupBy(F.col("b").alias("piece")).agg(F.count(F.lit(1)).alias("follows"))
    pieces = stage(first.join(second, "piece"), "pieces")

    seen = pieces.agg(*how_many("follows"), F.count(F.lit(1)).alias("pieces"), F.sum("follows").alias("pairs")).first()
    off_piece, n_pairs = discounts(seen), max(seen["pairs"] or 0, 1)
    passed_on = pieces.agg(F.sum(_taken("follows", off_piece))).first()[0] or n_pairs
    unknown = passed_on / n_pairs / (seen["pieces"] + 1)
    known = pieces.select(
        "piece", "total", (F.col("off") / F.col("total")).alias("fallback"),
        ((F.col("follows") - _taken("follows", off_piece)) / n_pairs + unknown).alias("chance"),
    )
    # these tables have one row for each piece of the vocabulary at most
    after = F.broadcast(known.select(F.col("piece").alias("a"), "total", "fallback"))
    before = F.broadcast(known.select(F.col("piece").alias("b"), "chance"))
    correction = F.log1p((F.col("n") - _taken("n", off)) / F.col("total") / (F.col("fallback") * F.col("chance")))
    # stored, so that its size is known when it is joined
    values = stage(pairs.join(after, "a").join(before, "b").select("a", "b", correction.alias("value")), "corrections")
    alone = np.zeros(_pieces(path).get_piece_size() + 1)
    for row in known.select("piece", F.log(F.col("fallback") * F.col("chance") / unknown).alias("value")).collect():
        alone[row.piece] = row.value
    return values, alone, float(np.log(unknown))


def known_pairs(values: DataFrame, n_units: int) -> np.ndarray:
    """Bits that are set for every pair of ``values``, and for few others: FILTER_BITS, whatever the number of pairs."""
    slot = F.pmod(F.col("a").cast("long") * n_units + F.col("b"), F.lit(FILTER_BITS))
    words = values.select(F.floor(slot / 32).alias("word"), F.pow(F.lit(2), slot % 32).cast("long").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 32, dtype="<u4")
    bits[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return bits


def perplexities(docs: DataFrame, values: DataFrame, alone: np.ndarray, every_piece: float, path: str) -> DataFrame:
    """The columns of ``docs`` besides ``text``, and each document's perplexity."""

    sent = docs.sparkSession.sparkContext.broadcast((alone, known_pairs(values, len(alone))))

    def describe(texts: list[str | None]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        alone, known = sent.value
        text, a, b = neighbours(texts, path)
        counted = lambda weights=None: np.bincount(text, weights, minlength=len(texts))
        about = {"units": counted(), "alone": counted(alone[b]).astype(float)}
        slots = (a * len(alone) + b) % FILTER_BITS
        seen = (known[slots >> 5] >> (slots & 31).astype(np.uint32) & 1).astype(bool)
        return about, text[seen], a[seen], b[seen]

    index = stage(index_pairs(docs, describe, {"units": pa.int64(), "alone": pa.float64()}, len(alone)), "piece-index")
    if values.count() <= MAX_BROADCAST_PAIRS:
        values = F.broadcast(values)
    known = index.where("about is null").join(values, ["a", "b"])
    summed = sum_back(index, known.withColumn("corrections", F.col("value") * weight()), ["corrections"])
    perplexity = F.exp(-(F.col("alone") + F.col("corrections")) / F.col("units") - every_piece)
    return summed.withColumn("perplexity", F.when(F.col("units") > 1, perplexity)).drop("units", "alone", "corrections")


def judge_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.995,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Id, language, perplexity, threshold and ``kept`` of every document.

    ``trusted_ids`` has the ids of documents whose text is known to be good.
    ``tokenizer_dir``, or the environment variable TOKENIZER_DIR, names the
    folder of the piece vocabulary on every worker.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    ids = trusted_ids.select(F.col(id_col).alias("__trusted")).where("__trusted is not null").distinct()
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    held_out = (F.pmod(F.xxhash64(text_col), F.lit(5)) == 0).alias("held_out")
    narrow = docs.select(F.col(id_col).alias("id"), F.col(language_col).alias("lang"), held_out, F.col(text_col).alias("text"))
    trusted = lambda rows: rows.join(ids, F.col("id") == F.col("__trusted"), "left_semi")
    scored = stage(perplexities(narrow, *train(trusted(narrow.where("not held_out")), path), path), "perplexities")
    at = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    fresh = trusted(scored.where("held_out"))
    by_language = fresh.groupBy(F.col("lang").alias("__lang")).agg(at.alias("__own"))
    judged = scored.join(by_language, F.col("lang").eqNullSafe(F.col("__lang")), "left").join(F.broadcast(fresh.agg(at.alias("__all"))))
    threshold = F.coalesce("__own", "__all", F.lit(float("inf")))
    return judged.select(
        F.col("id").alias(id_col), F.col("lang").alias(language_col), "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
    )
