"""Alerts for invoices as they become overdue, while receivables rows keep arriving.

Time passes as a second stream: the days that have begun.  Each open invoice
waits for the day after its due date, and the two meet in a stream-stream join,
whichever comes first.  So a day that begins raises its alerts without any new
invoice, and an invoice that arrives late is reported at once.  Both sides wait
in the join's state, which is part of the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.cleaning import clean_receivables
from ledgerline.operators.reports import open_invoices
from ledgerline.schemas import AR_RAW_COLUMNS, AR_RAW_SCHEMA, RECEIVABLES_SCHEMA
from ledgerline.sources.raw import normalise_missing
from ledgerline.streaming.ledger import FILES_PER_BATCH, start_with_stored_state

DAY_SCHEMA = T.StructType([T.StructField("day", T.DateType(), True)])
ALERT_SCHEMA = T.StructType(
    [RECEIVABLES_SCHEMA[c] for c in ("invoice_number", "customer_name", "due_date", "balance_outstanding")]
    + [T.StructField("alert_date", T.DateType(), True)]
)


def read_receivables_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw receivables export files of ``source_dir`` as a stream of text rows, missing cells NULL."""
    reader = spark.readStream.schema(AR_RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return normalise_missing(reader.parquet(source_dir).select(*AR_RAW_COLUMNS))


def begin_days(spark: SparkSession, days_dir: str, first: dt.date, last: dt.date) -> None:
    """Tell streams that read ``days_dir`` that the days from ``first`` to ``last`` have begun; repeats do no harm."""
    days = F.sequence(F.lit(first), F.lit(last))
    spark.range(1).select(F.explode(days).alias("day")).coalesce(1).write.mode("append").parquet(days_dir)


def read_days(spark: SparkSession, days_dir: str) -> DataFrame:
    """The days that :func:`begin_days` has written to ``days_dir``, as a stream."""
    return spark.readStream.schema(DAY_SCHEMA).parquet(days_dir)


def wall_clock_days(spark: SparkSession) -> DataFrame:
    """The days of the wall clock, for a query that runs all the time; after a stop it catches up on missed days."""
    return spark.readStream.format("rate").load().select(F.to_date("timestamp").alias("day"))


def overdue_alert_stream(
    raw: DataFrame, days: DataFrame, first_day: dt.date, alerts_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start writing one alert per open invoice of ``raw`` to ``alerts_dir`` once the day after its due date is in ``days``.

    ``first_day`` is the first day that ``days`` holds: invoices overdue by then
    are reported with it.  Rows are cleaned as a whole export is, repeats of any
    earlier batch removed.  Alerts lie in one ``batch=<id>`` folder per
    micro-batch, so a batch that is run again after a stop replaces its own.
    Restart with the same ``first_day`` and ``checkpoint``.
    """
    invoices = open_invoices(clean_receivables(raw, first_day)).where("due_date is not null")
    waiting = invoices.withColumn("alert_date", F.date_add("due_date", 1)).select(
        *ALERT_SCHEMA.fieldNames(), F.greatest("alert_date", F.lit(first_day)).alias("day")
    )
    alerts = waiting.join(days.dropDuplicates(["day"]), "day").select(*ALERT_SCHEMA.fieldNames())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(alerts_dir, f"batch={batch_id}"))

    writer = alerts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_stored_state(writer, raw.sparkSession)
