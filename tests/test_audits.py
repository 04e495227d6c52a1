"""Row accounting laws and invariants of cleaning."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import rows
from ledgerline.operators.audits import repeat_rows
from ledgerline.plans import jobs
from ledgerline.sources.raw import read_export


def test_quarantine_plus_clean_is_raw(spark, data_dir):
    raw = read_export(spark, data_dir, "gl_raw").count()
    assert jobs.ledger_quarantine(spark, data_dir).count() + jobs.cleaned_ledger(spark, data_dir).count() == raw
    ar_raw = read_export(spark, data_dir, "ar_raw").count()
    assert jobs.receivables_quarantine(spark, data_dir).count() + jobs.cleaned_receivables(spark, data_dir).count() == ar_raw


def test_cleaning_audit_law(spark, odd_dir):
    for audit in (jobs.ledger_cleaning_audit(spark, odd_dir), jobs.receivables_cleaning_audit(spark, odd_dir)):
        r = rows(audit)[0]
        assert r[0] == sum(r[1:])


def test_duplicate_groups_match_dedup_removals(spark, data_dir):
    groups = jobs.raw_duplicate_groups(spark, data_dir)
    removed = groups.agg(F.sum(F.col("copies") - 1)).collect()[0][0]
    assert removed == rows(jobs.ledger_cleaning_audit(spark, data_dir))[0][3]


def test_mapped_collapses_match_mapped_dedup(spark, data_dir):
    removed = jobs.mapped_duplicate_collapses(spark, data_dir).agg(F.sum(F.col("copies") - 1)).collect()[0][0]
    conformed = jobs.conformed_export(spark, data_dir, "gl_export", "ledger", jobs.GL_EXPORT_MAPPING)
    from ledgerline.operators.cleaning import parse_ledger_mapped

    before = parse_ledger_mapped(conformed).count()
    assert before - jobs.mapped_ledger(spark, data_dir).count() == removed


def test_repeat_rows_splits_large_counts(spark):
    df = spark.createDataFrame([("hot", 250_003), ("cold", 2), ("none", 0)], "k string, n long")
    got = repeat_rows(df, "n", chunk=1000).groupBy("k").count()
    assert sorted(rows(got)) == [("cold", 2), ("hot", 250_003)]


def test_repeats_and_blank_rows_change_no_report(spark, small_dir):
    raw = read_export(spark, small_dir, "gl_raw")
    # made-up noise: every row once more, plus all-NULL and white-space rows
    noisy = raw.unionByName(raw).unionByName(
        spark.createDataFrame([(None,) * 9, (" ", "x", "\t", "y", "z", " ", "  ", "q", "r")], raw.schema)
    )
    from ledgerline.operators import reports as R
    from ledgerline.operators.cleaning import clean_ledger

    base = sorted(rows(R.monthly_net_cash_flow(clean_ledger(raw))))
    assert sorted(rows(R.monthly_net_cash_flow(clean_ledger(noisy)))) == base
    assert sorted(rows(R.monthly_net_cash_flow(clean_ledger(raw.repartition(13))))) == base


def test_bucket_totals_equal_outstanding_kpi(spark, data_dir):
    aging = jobs.ar_aging(spark, data_dir).agg(F.sum("total_outstanding")).collect()[0][0]
    kpis = rows(jobs.batch_kpis(spark, data_dir))[0]
    assert aging == kpis[3]
    expenses = jobs.expense_breakdown(spark, data_dir).agg(F.sum("total_expense")).collect()[0][0]
    assert expenses == kpis[1]
    matrix = jobs.customer_aging_matrix(spark, data_dir).agg(F.sum("total_outstanding")).collect()[0][0]
    assert matrix == aging
    split = jobs.revenue_breakdown(spark, data_dir).agg(F.sum("total_revenue")).collect()[0][0]
    assert split == kpis[0]
