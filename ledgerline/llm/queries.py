"""Ready-made jobs of the corpus operators over a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``
and the tables beside it, and covers every row and every whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat_format,
    credentials,
    decontamination,
    language_model,
    line_frequency,
    mixing,
    page_text,
    sharding,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def line_frequency_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the base rules and the line-frequency rule."""
    judged = line_frequency.screen_documents(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of near-equal bytes, tokens and rows."""
    packed = sharding.pack_shards(_table(spark, folder, "documents"), n_shards=16)
    return packed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold the text of a benchmark item, up to substituted words."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document in a mix of one and a half times the corpus, sources weighted 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), mixing.cycled(5, 2, 1), total_share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the least id of its group of near copies."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by hash, is held out from training."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels")
    # a row without an id is no held-out one
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    reader, weights = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score(docs, reader, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the fixed patterns' spans, and all spans."""
    docs = _table(spark, folder, "documents").withColumn("row", simhash.row_key("doc_id", "text"))
    found = credentials.find_credentials(docs, id_col="row")
    span = F.struct("start", "kind_order", F.concat_ws(":", "kind", "start", "end").alias("span"), "kind", "verdict")
    # a set, since repeated rows report the same spans
    per_row = found.groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: s["span"]), ",")
    count = lambda field, value: F.size(F.filter("found", lambda s: s[field] == value)).cast("long")
    return docs.select("doc_id", "row").join(per_row, "row", "left").withColumn(
        "found", F.coalesce("found", F.array().cast(per_row.schema["found"].dataType))
    ).select(
        "doc_id",
        *[count("kind", kind).alias(f"n_{kind}") for kind in credentials.PATTERNS],
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "mixed")), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        count("verdict", "live").alias("n_live"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read its turns and loss text back from the output."""
    return chat_format.read_back(chat_format.format_conversations(conversations))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled as good, and whether it is usual for its language."""
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return language_model.judge_quality(_table(spark, folder, "documents"), good)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = page_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return token_alignment.align_tokenizers(_table(spark, folder, "documents"))
