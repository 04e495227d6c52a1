"""Overdue alerts over small export files that the tests write (invoices made up)."""

from __future__ import annotations

import datetime as dt

from ledgerline.schemas import AR_RAW_SCHEMA
from ledgerline.streaming.ledger import read_stream_table
from ledgerline.streaming.receivables import ALERT_SCHEMA, begin_days, overdue_alert_stream, read_days, read_receivables_stream


def invoice(number, due, status="Open", notes=None):
    return ("2024-01-05", number, "Acme Ltd", "100.00", None, due, status, notes)


def test_each_invoice_is_reported_once_when_its_day_begins(spark, tmp_path):
    source, days, alerts, checkpoint = (str(tmp_path / n) for n in ("in", "days", "alerts", "checkpoint"))
    first = dt.date(2024, 3, 1)

    def land(*invoices):
        spark.createDataFrame(invoices, AR_RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def reported():
        stream = read_receivables_stream(spark, source, 1), read_days(spark, days)
        overdue_alert_stream(*stream, first, alerts, checkpoint).awaitTermination()
        return sorted((r.invoice_number, str(r.alert_date)) for r in read_stream_table(spark, alerts, ALERT_SCHEMA).collect())

    land(invoice("A", "2024-02-01"), invoice("B", "2024-03-02"), invoice("paid", "2024-02-01", "Paid"), invoice("no date", None))
    begin_days(spark, days, first, first)
    seen = [("A", "2024-02-02")]
    assert reported() == seen  # overdue on arrival
    begin_days(spark, days, first, dt.date(2024, 3, 2))
    assert reported() == seen  # due today; a day told twice does no harm
    begin_days(spark, days, dt.date(2024, 3, 3), dt.date(2024, 3, 3))
    seen.append(("B", "2024-03-03"))
    assert reported() == seen  # the day begins and no row arrives
    # a repeated row, another invoice of the same number and values, and one that arrives late
    land(invoice("B", "2024-03-02"), invoice("B", "2024-03-02", notes="second"), invoice("C", "2024-03-01"))
    seen += [("B", "2024-03-03"), ("C", "2024-03-02")]
    assert reported() == sorted(seen)
    assert reported() == sorted(seen)
