"""Cleaning and reporting on ledger export rows as they arrive.

Export files land in a folder over time.  Structured Streaming picks them up
in micro-batches and gives the same result as cleaning the whole export at
once:

* a raw row repeating one from any earlier batch is removed, through the
  native stateful ``dropDuplicates``, whose state is kept on disk by the
  RocksDB state store and in the checkpoint;
* back-dated postings are never dropped as late: there is no watermark on
  the posting date, and monthly totals are kept for every month;
* each micro-batch writes its output to a folder named after the batch id,
  replacing that folder, so a batch replayed after a restart overwrites its
  own earlier attempt instead of doubling rows.

The stream carries two branches of the same rows: every arrival, tagged if a
row-level rule rejects it, and the first occurrence of every other raw row
(stateful).  Per batch, arrivals minus first occurrences are
the duplicates, which go to the quarantine with the other rejects.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerline.operators import reports as R
from ledgerline.operators.audits import repeat_rows
from ledgerline.operators.cleaning import all_blank, all_null, ledger_code, ledger_date, parse_ledger
from ledgerline.schemas import GL_CRITICAL, GL_RAW_COLUMNS, GL_RAW_SCHEMA, LEDGER_SCHEMA
from ledgerline.sources.raw import normalise_missing

_FIRST = "first"
_ARRIVAL = "arrival"
_RULE = "rule"
FILES_PER_BATCH = 200
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_stored_state(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state lies on disk; a checkpoint made with another state store keeps it."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def read_ledger_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw ledger export files of ``source_dir`` as a stream of text rows, missing cells NULL.

    A micro-batch takes at most ``files_per_batch`` files, so a backlog is worked off in steps.
    """
    reader = spark.readStream.schema(GL_RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return normalise_missing(reader.parquet(source_dir).select(*GL_RAW_COLUMNS))


def _row_rule() -> Column:
    return F.when(all_null(GL_RAW_COLUMNS), F.lit("all_null")).when(all_blank(GL_CRITICAL), F.lit("blank_critical"))


def tagged_rows(raw: DataFrame) -> DataFrame:
    """Union of all arrivals, rule rejects among them, and first occurrences (stateful), with a tag."""
    ruled = raw.withColumn("_reason", _row_rule())
    arrivals = ruled.withColumn("_tag", F.when(F.col("_reason").isNull(), _ARRIVAL).otherwise(_RULE))
    firsts = ruled.filter(F.col("_reason").isNull()).dropDuplicates(GL_RAW_COLUMNS).withColumn("_tag", F.lit(_FIRST))
    return arrivals.unionByName(firsts)


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows and quarantined rows (raw cells and reason) of one tagged micro-batch."""
    cells = [F.col(c) for c in GL_RAW_COLUMNS]
    firsts = batch.filter(F.col("_tag") == _FIRST)
    parse_reason = F.when(ledger_date().isNull(), F.lit("bad_date")).when(ledger_code().isNull(), F.lit("no_code"))
    judged = firsts.withColumn("_reason", parse_reason)
    clean = parse_ledger(judged.filter(F.col("_reason").isNull()))
    failed = judged.filter(F.col("_reason").isNotNull()).select(*cells, F.col("_reason").alias("reason"))
    rule = batch.filter(F.col("_tag") == _RULE).select(*cells, F.col("_reason").alias("reason"))
    counts = (
        batch.filter(F.col("_tag").isin(_FIRST, _ARRIVAL))
        .groupBy(*cells)
        .agg((F.count(F.when(F.col("_tag") == _ARRIVAL, 1)) - F.count(F.when(F.col("_tag") == _FIRST, 1))).alias("_dups"))
    )
    duplicates = repeat_rows(counts, "_dups").withColumn("reason", F.lit("duplicate"))
    return clean, rule.unionByName(failed).unionByName(duplicates)


def clean_ledger_stream(
    raw: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start cleaning a raw ledger stream into ``table_dir``, rejects into ``quarantine_dir``.

    Both tables are Parquet folders with one ``batch=<id>`` sub-folder per
    micro-batch.  Progress and dedup state live in ``checkpoint``; restarting
    with the same checkpoint resumes without loss or doubling.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        clean, rejected = split_batch(kept)
        clean.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id}"))
        rejected.write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch={batch_id}"))
        kept.unpersist()

    writer = tagged_rows(raw).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_stored_state(writer, raw.sparkSession)


def read_stream_table(spark: SparkSession, table_dir: str, schema=LEDGER_SCHEMA) -> DataFrame:
    """All rows a stream has written to ``table_dir`` (batch folders merged, batch id dropped)."""
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())


def monthly_revenue_stream(
    raw: DataFrame, published_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start keeping monthly revenue current as raw ledger rows arrive.

    Rows are cleaned as in batch (repeats removed across all batches by the
    stateful deduplication); revenue is aggregated per month in a stateful
    aggregation without a watermark, so a back-dated posting updates its own
    month however late it arrives.  The aggregation state holds one row per
    month.  After each batch the full monthly table is republished to
    ``published_dir``.
    """
    ruled = raw.filter(~all_null(GL_RAW_COLUMNS) & ~all_blank(GL_CRITICAL))
    first = ruled.dropDuplicates(GL_RAW_COLUMNS)
    clean = parse_ledger(first).filter(F.col("date").isNotNull() & F.col("account_code").isNotNull())
    monthly = R.monthly_revenue(clean)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(published_dir)

    writer = (
        monthly.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_stored_state(writer, raw.sparkSession)
