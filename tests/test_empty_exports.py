"""Every job over exports that have headers but no rows."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from compare import rows
from ledgerline.plans import jobs
from ledgerline.plans.expected_sql import EXPECTED_SQL

EXPORTS = ["gl_raw", "ar_raw", "gl_export", "gl_export_min", "ar_export"]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_exports")
    for name in EXPORTS:
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).limit(0).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(set(EXPECTED_SQL) | {"sql_query_over_tables", "export_clean_csv", "column_mapping_detect"}))
def test_job_runs_on_empty_exports(spark, empty_dir, name):
    got = rows(getattr(jobs, name)(spark, empty_dir))
    if name == "table_row_counts" or name == "batch_load_and_report":
        assert sorted(got) == [("accounts_receivable", 0), ("general_ledger", 0)]
    elif name == "ledger_date_range":
        assert got == [(None, None)]
    elif name in ("batch_kpis", "executive_summary", "executive_summary_ledger_only"):
        zero = Decimal("0.00")
        assert got == [(zero, zero, zero, zero, None, Decimal("0.0"))]
    elif name.endswith("cleaning_audit"):
        assert got == [(0,) * 7]
    elif name == "column_mapping_detect":
        assert len(got) == 30
    elif name == "export_profile":
        assert all(r[2] == 0 for r in got) and len(got) == 10
    else:
        assert got == []
