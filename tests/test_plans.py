"""Plan shape: native expressions only, filters below shuffles, bounded windows, top-k."""

from __future__ import annotations

import pytest

from ledgerline.plans import jobs
from ledgerline.plans.expected_sql import EXPECTED_SQL

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


READ_ONLY_JOBS = sorted(
    n for n in EXPECTED_SQL
    if n not in {"clean_ledger", "clean_receivables", "ledger_quarantine", "receivables_quarantine", "load_typed_ledger",
                 "load_typed_receivables", "batch_load_and_report", "reload_snapshot"}
)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plans(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_revenue_filter_runs_before_the_dedup_shuffle(spark, small_dir):
    from ledgerline.operators.reports import monthly_revenue

    text = plan_text(monthly_revenue(jobs.cleaned_ledger(spark, small_dir)))
    scan_side = text[text.rindex("Exchange hashpartitioning"):]
    assert "4000" in scan_side, "revenue code test should run before rows are shuffled for deduplication"


def test_windows_see_aggregated_months_only(spark, small_dir):
    from ledgerline.operators.reports import mom_variance, monthly_revenue

    text = optimized(mom_variance(monthly_revenue(jobs.cleaned_ledger(spark, small_dir))))
    window_at = text.index("Window [")
    assert "Aggregate [" in text[window_at:]


def test_top_customers_is_distributed_top_k(spark, small_dir):
    text = plan_text(jobs.customer_aging_matrix(spark, small_dir))
    assert "Exchange SinglePartition" not in text
    from ledgerline.operators.reports import top_customers

    assert "TakeOrderedAndProject" in plan_text(top_customers(jobs.cleaned_receivables(spark, small_dir)))


def test_scan_prunes_columns(spark, small_dir):
    text = plan_text(jobs.account_code_normalization(spark, small_dir))
    assert "ReadSchema: struct<Account_Code:string>" in text or "struct<Account_Code:string>" in text


def test_scan_side_code_stays_jit_compilable(spark, small_dir):
    """Generated methods over 8000 bytes of bytecode are not JIT-compiled by HotSpot."""
    import re

    from ledgerline.operators.reports import monthly_revenue

    spark.catalog.clearCache()  # plans served from a cache show the cache's scan code instead
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (monthly_revenue(jobs.cleaned_ledger(spark, small_dir)), jobs.mapped_ledger(spark, small_dir)):
            text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
            sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", text)]
            assert sizes and max(sizes) < 8000, sizes
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
