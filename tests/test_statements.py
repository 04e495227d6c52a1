"""Statements, client portfolios and uploads on small rows built here (values and names made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from compare import multiset, rows
from ledgerline.operators import statements as S
from ledgerline.operators.mapping import MappingError
from ledgerline.plans.portfolio import Client, run_portfolio
from ledgerline.plans.uploads import upload_dashboard
from ledgerline.schemas import RECEIVABLES_SCHEMA


def invoices(spark, items):
    """items: (number, customer, date, balance), all open."""
    data = [(day, number, name, D(due), D(0), D(due), None, "Open", 1, None) for number, name, day, due in items]
    return spark.createDataFrame(data, RECEIVABLES_SCHEMA)


def test_decline_runs_have_their_full_length_and_may_reach_the_last_month(spark):
    revenue = [9, 8, 7, 6, 6, 5, 4, 9, 8, 7, 6, 5]
    data = [
        (f"2024-{m:02d}", D(now), D(before) if before else None, D(now - before) if before else None)
        for m, (now, before) in enumerate(zip(revenue, [None, *revenue]), 1)
    ]
    money = "decimal(18,2)"
    mom = spark.createDataFrame(data, f"month string, total_revenue {money}, prev_month_revenue {money}, mom_variance {money}")
    assert sorted(rows(S.revenue_decline_runs(mom))) == [
        ("2024-02", "2024-04", 3, D(9), D(6), D(-3)),
        ("2024-09", "2024-12", 4, D(9), D(5), D(-4)),
    ]


def test_company_key_drops_one_suffix_and_spaces(spark):
    names = ["Old Mill  Bakery Ltd.", "OLDMILL BAKERY", "Ash & Co", "Ash Inc Ltd", "Ltd", "& Co", "Corinc", "Ash Partners"]
    got = spark.createDataFrame([(n,) for n in names], "name string").select(S.company_key("name"))
    assert [r[0] for r in got.collect()] == ["oldmillbakery", "oldmillbakery", "ash", "ashinc", "ltd", "&co", "corinc", "ash"]


def test_invoices_of_one_day_share_a_running_balance(spark):
    one, two = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    ar = invoices(spark, [("a", None, one, "5"), ("b", None, one, "-2"), ("b", None, two, "4"), ("c", "Ash", two, "1")])
    got = S.customer_statements(ar).select("invoice_number", "running_balance")
    assert multiset(rows(got)) == multiset([("a", D(3)), ("b", D(3)), ("b", D(7)), ("c", D(1))])
    assert rows(S.repeated_invoice_numbers(ar)) == [("b", 2, D(2), D(-2))]


def test_portfolio_reports_a_client_without_a_required_column_and_finishes_the_others(spark, tmp_path):
    cells = spark.createDataFrame([("2024-01-05", "R1", None, "7.00"), ("2024-01-06", "4000", None, "5.00")], "Date string, Code string, Debit string, Credit string")
    cells.write.parquet(f"{tmp_path}/full")
    cells.drop("Credit").write.parquet(f"{tmp_path}/short")
    clients = [
        Client("007", f"{tmp_path}/full", revenue_codes=("R1",)),
        Client("other", f"{tmp_path}/full"),
        Client("short", f"{tmp_path}/short"),
        Client("fixed", f"{tmp_path}/full", fixed_headers=True),
    ]
    results, problems = run_portfolio(spark, clients, f"{tmp_path}/out")
    assert sorted(rows(results)) == [("007", "2024-01", D(7), D(0), D(12)), ("other", "2024-01", D(5), D(0), D(12))]
    assert set(problems) == {"short", "fixed"} and "credit" in problems["short"]
    assert spark.read.parquet(f"{tmp_path}/out/problems").count() == 2
    results, problems = run_portfolio(spark, clients[2:], f"{tmp_path}/none")
    assert results.count() == 0 and len(problems) == 2


def test_upload_keeps_cells_whole_and_needs_revenue_codes(spark, tmp_path):
    file = tmp_path / "ledger.csv"
    file.write_text('Date,Code,Account Name,Debit,Credit\n06/15/24,0400,"Fees, ""net""\nof tax",,"1,200.50"\n2024-07-01,5000,Rent,3,\n')
    run = lambda revenue, **more: upload_dashboard(spark, str(file), None, f"{tmp_path}/out", revenue, ["5000"], date_formats=["M/d/yy"], **more)
    assert sorted(rows(run(["0400"]))) == [("2024-06", D("1200.50"), D(0), D("1200.50")), ("2024-07", D(0), D(3), D(-3))]
    assert spark.read.option("header", True).csv(f"{tmp_path}/out/monthly_revenue").count() == 1
    with pytest.raises(ValueError, match="revenue"):
        run([])
    with pytest.raises(MappingError, match="debit"):
        run(["0400"], ledger_columns={"debit": None})
