"""From raw documents to training shards.

Stages, in order: line-frequency quality rules, near-duplicate removal,
benchmark decontamination, mixing sources to target weights, and sharding.
Each stage takes (spark, docs, folder), where ``folder`` holds the benchmark
table, and returns a DataFrame with the columns of the documents; the last one
adds the shard and the place in it.  :func:`run` stores every stage's result
before the next one reads it, so a stopped run has whole stages on disk.

Rows may hold nulls in any column, repeat, or carry further columns of any
name; further columns pass through unchanged.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, line_frequency, mixing, sharding, simhash
from ledgerline.llm.staging import stage

_FIELDS = ["doc_id", "text", "source"]


def _packed(docs: DataFrame) -> DataFrame:
    """The fields the operators read, with the whole row beside them, so that other columns cannot clash."""
    return docs.select(*_FIELDS, F.struct(*docs.columns).alias("__row"))


def _restored(packed: DataFrame, docs: DataFrame, text: str = "text", extra: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``docs`` again, with the text (and its length, where kept) as the operator left it."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    columns = [new.get(c, F.col("__row")[c]).alias(c) for c in docs.columns]
    return packed.select(*columns, *[c for c in extra if c not in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; cut boilerplate lines from the others."""
    judged = line_frequency.screen_documents(_packed(docs)).where("kept")
    return _restored(judged, docs, "clean_text")


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    keyed = docs.select(simhash.row_key("doc_id", "text").alias("__key"), F.struct(*docs.columns).alias("__row"), "text")
    leaks = decontamination.contaminated(keyed, benchmark, id_col="__key").select("__key")
    return keyed.join(leaks, "__key", "left_anti").select("__row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, cut or drop documents so that each source has its target share."""
    mixed = mixing.mix_sources(_packed(docs), mixing.cycled(5, 2, 1), total_share=1.5)
    return _restored(mixing.taken_texts(mixed), docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in one of 16 balanced shards."""
    packed = sharding.pack_shards(_packed(docs), n_shards=16)
    return _restored(packed, docs, extra=("shard", "slot"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("mixing sources", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the sharded training set."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
