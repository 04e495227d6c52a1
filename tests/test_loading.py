"""Typed tables, ids, CSV round trips, snapshots and the batch run."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from compare import multiset, rows
from ledgerline.operators.loading import assign_dense_ids, id_order
from ledgerline.plans import jobs
from ledgerline.plans.batch import run_batch
from ledgerline.schemas import LEDGER_SCHEMA
from ledgerline.sources.raw import scan_raw_csv
from ledgerline.sources.sinks import read_clean_csv, read_csv_text, write_csv
from ledgerline.sources.snapshot import load_snapshot


def test_dense_ids_follow_total_order_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g")).repartition(7)
    got = rows(assign_dense_ids(df, id_order(["k", "g"])).orderBy("id"))
    assert [r[0] for r in got] == list(range(1, 5001))
    assert [r[1] for r in got] == sorted(r[1] for r in got)


def test_dense_ids_with_nulls_first_and_ties(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("a",)], "s string")
    assert rows(assign_dense_ids(df, id_order(["s"])).orderBy("id")) == [(1, None), (2, "a"), (3, "a"), (4, "b")]


def test_load_typed_ledger_is_dense_and_rerunnable(spark, small_dir):
    first = rows(jobs.load_typed_ledger(spark, small_dir))
    second = rows(jobs.load_typed_ledger(spark, small_dir))
    assert sorted(r[0] for r in first) == list(range(1, len(first) + 1))
    assert sorted(first) == sorted(second)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # made-up cells: a quoted comma, a doubled quote, a leading-zero code and non-ASCII letters
    data = [(dt.date(2024, 1, 5), None, "0150", 'A "Q", B', "Müller, Søn", Decimal("-5.00"), Decimal("0.00"), Decimal("5.00"), "R&D", None)]
    df = spark.createDataFrame(data, LEDGER_SCHEMA)
    path = str(tmp_path / "gl")
    write_csv(df, path)
    assert rows(read_clean_csv(spark, path, LEDGER_SCHEMA)) == data
    text = rows(read_csv_text(spark, path, LEDGER_SCHEMA.fieldNames()))
    assert text == [("2024-01-05", None, "0150", 'A "Q", B', "Müller, Søn", "-5.00", "0.00", "5.00", "R&D", None)]


def test_raw_csv_scan_missing_tokens_and_quotes(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text('a,b,c\nN/A,  ,"a ""q"", b"\n,x,NULL\n', encoding="utf-8")
    assert rows(scan_raw_csv(spark, str(path))) == [(None, "  ", 'a "q", b'), (None, "x", None)]


def test_export_clean_csv_matches_clean_ledger(spark, small_dir):
    text = jobs.export_clean_csv(spark, small_dir)
    typed = jobs.cleaned_ledger(spark, small_dir)
    as_text = typed.select(*[F.col(c).cast("string").alias(c) for c in typed.columns])
    assert sorted(rows(text), key=repr) == sorted(rows(as_text), key=repr)


def test_reload_snapshot_adds_180_days(spark, small_dir):
    stored = {r.invoice_number: r.days_outstanding for r in jobs.cleaned_receivables(spark, small_dir).collect() if r.invoice_number}
    reloaded = jobs.reload_snapshot(spark, small_dir)
    assert reloaded.columns == [c.lower() for c in reloaded.columns]
    for r in reloaded.collect():
        if r.invoice_number:
            assert r.days_outstanding == stored[r.invoice_number] + 180


def test_stored_ledger_and_receivables_reload_as_they_were(spark, small_dir, tmp_path):
    gl, ar = jobs.cleaned_ledger(spark, small_dir), jobs.cleaned_receivables(spark, small_dir)
    # a made-up posting: its code has a leading zero, and a space that a hand edit of the file left
    posting = (dt.date(2024, 1, 5), "T1", "0150 ", "Vans", None, Decimal("5.00"), Decimal("0.00"), Decimal("-5.00"), "Delivery", None)
    stored = gl.unionByName(spark.createDataFrame([posting], LEDGER_SCHEMA))
    for df, name in ((stored, "gl"), (ar, "ar")):
        write_csv(df.toDF(*[c.upper() for c in df.columns]), str(tmp_path / name))
    later = jobs.DEFAULT_AS_OF + dt.timedelta(days=30)
    ledger, receivables = load_snapshot(spark, str(tmp_path / "gl"), str(tmp_path / "ar"), later)
    assert ledger.dtypes == gl.dtypes and receivables.dtypes == ar.dtypes
    assert multiset(rows(ledger)) == multiset([*rows(gl), (*posting[:2], "0150", *posting[3:])])
    aged = ar.withColumn("days_outstanding", F.col("days_outstanding") + 30)
    assert multiset(rows(receivables)) == multiset(rows(aged))


def test_batch_run_twice_gives_identical_outputs(spark, small_dir, tmp_path):
    out = str(tmp_path / "batch")
    gl, ar = os.path.join(small_dir, "gl_raw.parquet"), os.path.join(small_dir, "ar_raw.parquet")
    check1 = sorted(rows(run_batch(spark, gl, ar, out, dt.date(2026, 1, 1))))
    reports1 = {n: sorted(rows(spark.read.option("header", True).csv(os.path.join(out, "reports", n))), key=repr) for n in os.listdir(os.path.join(out, "reports"))}
    check2 = sorted(rows(run_batch(spark, gl, ar, out, dt.date(2026, 1, 1))))
    reports2 = {n: sorted(rows(spark.read.option("header", True).csv(os.path.join(out, "reports", n))), key=repr) for n in os.listdir(os.path.join(out, "reports"))}
    assert check1 == check2
    assert reports1 == reports2
    assert set(reports1) == {
        "monthly_revenue", "mom_variance", "rolling_cashflow", "expense_breakdown", "ar_aging", "top_customers", "ledger_date_range",
    }
    assert dict(check1)["general_ledger"] == jobs.cleaned_ledger(spark, small_dir).count()


def test_report_csv_rows_in_report_order(spark, small_dir, tmp_path):
    out = str(tmp_path / "batch")
    run_batch(spark, os.path.join(small_dir, "gl_raw.parquet"), os.path.join(small_dir, "ar_raw.parquet"), out, dt.date(2026, 1, 1))
    lines = open(next(p for p in (os.path.join(out, "reports", "top_customers", f) for f in os.listdir(os.path.join(out, "reports", "top_customers"))) if p.endswith(".csv"))).read().splitlines()
    totals = [Decimal(line.rsplit(",", 1)[1]) for line in lines[1:]]
    assert totals == sorted(totals, reverse=True)
    aging = [f for f in os.listdir(os.path.join(out, "reports", "ar_aging")) if f.endswith(".csv")][0]
    buckets = [line.split(",")[0] for line in open(os.path.join(out, "reports", "ar_aging", aging)).read().splitlines()[1:]]
    order = ["0-30 Days", "31-60 Days", "61-90 Days", "90+ Days"]
    assert buckets == sorted(buckets, key=order.index)
