"""Streaming cleaning over small export files the tests write (rows made up)."""

from __future__ import annotations

from decimal import Decimal

from compare import rows
from ledgerline.operators.cleaning import clean_ledger
from ledgerline.operators.reports import monthly_revenue
from ledgerline.schemas import GL_RAW_SCHEMA
from ledgerline.sources.raw import normalise_missing
from ledgerline.streaming.ledger import (
    clean_ledger_stream,
    monthly_revenue_stream,
    read_ledger_stream,
    read_stream_table,
)


def posting(tid, date="2024-03-05", code="4000", credit="100.00"):
    return (date, tid, code, "Fees", "x", None, credit, "Sales", None)


BATCHES = [
    [posting("T1"), posting("T2"), posting("T2"), (None,) * 9],
    [posting("T1"), posting("T3", date="TBC"), posting("T4", code="misc")],
    # back-dated posting for a month long closed, and a repeat from two batches ago
    [posting("T5", date="2021-01-31", credit="7.00"), posting("T2")],
]


def land(spark, folder, batch_index):
    spark.createDataFrame(BATCHES[batch_index], GL_RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def all_rows(spark):
    data = [r for b in BATCHES for r in b]
    return normalise_missing(spark.createDataFrame(data, GL_RAW_SCHEMA))


def test_stream_equals_batch_and_survives_restart(spark, tmp_path):
    source, table, quarantine, ckpt = (str(tmp_path / n) for n in ("src", "gl", "q", "ckpt"))
    land(spark, source, 0)
    clean_ledger_stream(read_ledger_stream(spark, source, 1), table, quarantine, ckpt).awaitTermination()
    # the job stops; more rows arrive; a restart with the same checkpoint resumes
    land(spark, source, 1)
    land(spark, source, 2)
    clean_ledger_stream(read_ledger_stream(spark, source, 1), table, quarantine, ckpt).awaitTermination()
    clean_ledger_stream(read_ledger_stream(spark, source, 1), table, quarantine, ckpt).awaitTermination()
    got = sorted(rows(read_stream_table(spark, table)), key=repr)
    assert got == sorted(rows(clean_ledger(all_rows(spark))), key=repr)
    assert sorted(r[1] for r in got) == ["T1", "T2", "T5"]
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["all_null", "bad_date", "duplicate", "duplicate", "duplicate", "no_code"]


def test_monthly_revenue_stream_updates_closed_months(spark, tmp_path):
    source, published, ckpt = (str(tmp_path / n) for n in ("src", "pub", "ckpt"))
    for i in range(len(BATCHES)):
        land(spark, source, i)
    monthly_revenue_stream(read_ledger_stream(spark, source, 1), published, ckpt).awaitTermination()
    got = sorted(rows(spark.read.parquet(published)))
    assert got == [("2021-01", Decimal("7.00"), 1), ("2024-03", Decimal("200.00"), 2)]
    assert got == sorted(rows(monthly_revenue(clean_ledger(all_rows(spark)))))


def test_monthly_revenue_stream_resumes_from_its_checkpoint(spark, tmp_path):
    source, published, ckpt = (str(tmp_path / n) for n in ("src", "pub", "ckpt"))
    for i in range(len(BATCHES)):  # the job stops after each arrival
        land(spark, source, i)
        monthly_revenue_stream(read_ledger_stream(spark, source), published, ckpt).awaitTermination()
    assert sorted(rows(spark.read.parquet(published))) == [("2021-01", Decimal("7.00"), 1), ("2024-03", Decimal("200.00"), 2)]
