"""Empty text and NULL stay apart in stored files; dashboards leave their reports; mappings fail when they must."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import multiset, rows
from ledgerline.functions.dates import parse_date_time
from ledgerline.functions.variance import variance_pct
from ledgerline.operators.mapping import MappingError
from ledgerline.plans import jobs
from ledgerline.schemas import AR_RAW_COLUMNS, GL_RAW_COLUMNS
from ledgerline.sources.sinks import read_csv_text
from ledgerline.sources.workspace import checkpoint_dir, output_dir


def _export(spark, folder, name, columns, cells):
    """An export of made-up rows; cells not named are NULL."""
    data = [tuple(row.get(c) for c in columns) for row in cells]
    spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in columns)).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def blank_names(spark, tmp_path_factory):
    """Exports in which one name is white space and one is missing."""
    folder = str(tmp_path_factory.mktemp("blank"))
    posting = {"Date": "2024-01-05", "Account_Code": "5000", "Debit": "10.00"}
    _export(spark, folder, "gl_raw", GL_RAW_COLUMNS, [posting | {"Account_Name": " "}, posting | {"Account_Name": None}])
    invoice = {"Invoice_Date": "2024-01-05", "Amount_Due": "10.00", "Status": "Open"}
    _export(spark, folder, "ar_raw", AR_RAW_COLUMNS, [invoice | {"Customer_Name": " "}, invoice | {"Customer_Name": None}])
    return folder


@pytest.mark.parametrize(
    "job,column", [("expense_breakdown", "account_name"), ("top_customers", "customer_name"), ("reload_snapshot", "customer_name"), ("export_clean_csv", "account_name")]
)
def test_stored_results_keep_empty_text_and_null_apart(spark, blank_names, job, column):
    got = getattr(jobs, job)(spark, blank_names).select(column)
    assert multiset(rows(got)) == multiset([("",), (None,)])


def test_executive_summary_leaves_the_six_reports(spark, small_dir):
    assert jobs.executive_summary(spark, small_dir).count() == 1
    folder = output_dir(spark, "dashboard", "executive_summary")
    for name in ("monthly_revenue", "mom_variance", "rolling_cashflow", "expense_breakdown", "ar_aging", "top_customers"):
        want = getattr(jobs, f"mapped_{name}")(spark, small_dir)
        stored = read_csv_text(spark, f"{folder}/{name}", want.columns)
        typed = stored.select(*[F.col(f.name).cast(f.dataType) for f in want.schema])
        assert multiset(rows(typed)) == multiset(rows(want)), name


def test_ledger_only_summary_leaves_headed_empty_receivables_reports(spark, small_dir):
    jobs.executive_summary_ledger_only(spark, small_dir)
    stored = spark.read.option("header", True).csv(f"{output_dir(spark, 'dashboard', 'executive_summary_ledger_only')}/ar_aging")
    assert stored.columns == ["aging_bucket", "invoice_count", "total_outstanding"] and stored.count() == 0


def test_mapping_detection_fails_on_a_missing_required_column(spark, small_dir, tmp_path):
    for name in ("gl_raw", "gl_export", "gl_export_min", "ar_raw", "ar_export"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert jobs.column_mapping_detect(spark, str(tmp_path)).count() > 0
    os.unlink(tmp_path / "gl_raw.parquet")
    spark.read.parquet(f"{small_dir}/gl_raw.parquet").drop("Debit").write.parquet(str(tmp_path / "gl_raw.parquet"))
    with pytest.raises(MappingError, match="gl_raw.*debit"):
        jobs.column_mapping_detect(spark, str(tmp_path))


def test_date_times_are_strict(spark):
    cells = spark.createDataFrame([("2024-06-15 10:00:59",), ("2024-06-15T10:00:00",), ("2024-06-15 10:00:60",)], "s string")
    got = [r[0] is not None for r in cells.select(parse_date_time("s")).collect()]
    assert got == [True, False, False]


def test_variance_has_the_sign_of_difference_over_base(spark):
    money = [(Decimal("-50.00"), Decimal("-100.00")), (Decimal("-150.00"), Decimal("-100.00")), (Decimal("50.00"), Decimal("-100.00"))]
    got = spark.createDataFrame(money, "a decimal(18,2), b decimal(18,2)").select(variance_pct(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [Decimal("-50.0"), Decimal("50.0"), Decimal("-150.0")]


def test_loading_leaves_no_copy_in_the_checkpoint_folder(spark, small_dir):
    folder = checkpoint_dir(spark).removeprefix("file:")
    held = lambda: set(os.listdir(folder)) if os.path.isdir(folder) else set()
    before = held()
    jobs.load_typed_ledger(spark, small_dir)
    assert held() == before
