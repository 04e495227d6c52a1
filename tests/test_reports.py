"""Reports and KPIs on small typed tables built in the tests (values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from compare import rows
from ledgerline.operators import reports as R
from ledgerline.operators.kpis import ledger_kpis
from ledgerline.plans.dashboard import empty_receivables
from ledgerline.schemas import LEDGER_SCHEMA, RECEIVABLES_SCHEMA


def ledger(spark, postings):
    """postings: (date, code, name, debit, credit)."""
    data = [
        (d, f"T{i}", code, name, "x", D(debit), D(credit), D(credit) - D(debit), "Ops", None)
        for i, (d, code, name, debit, credit) in enumerate(postings)
    ]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def invoices(spark, items):
    """items: (customer, balance, status, days)."""
    data = [
        (dt.date(2025, 1, 1), f"I{i}", cust, D(bal), D("0"), D(bal), None, status, days, None)
        for i, (cust, bal, status, days) in enumerate(items)
    ]
    return spark.createDataFrame(data, RECEIVABLES_SCHEMA)


def test_mom_skips_months_without_revenue(spark):
    gl = ledger(spark, [(dt.date(2024, 1, 5), "4000", "Fees", "0", "100"), (dt.date(2024, 3, 5), "4100", "Fees", "0", "150")])
    got = sorted(rows(R.mom_variance(R.monthly_revenue(gl))))
    assert got == [("2024-01", D("100.00"), None, None, None), ("2024-03", D("150.00"), D("100.00"), D("50.00"), D("50.0"))]


def test_revenue_excludes_reversals_and_other_codes(spark):
    gl = ledger(
        spark,
        [
            (dt.date(2024, 1, 1), "4000", "Fees", "0", "100"),
            (dt.date(2024, 1, 2), "4000", "Fees", "20", "0"),  # refund on the debit side
            (dt.date(2024, 1, 3), "4000", "Fees", "0", "-5"),
            (dt.date(2024, 1, 4), "4200", "Other", "0", "70"),
        ],
    )
    assert rows(R.monthly_revenue(gl)) == [("2024-01", D("100.00"), 1)]


def test_rolling_mean_two_definitions(spark):
    gl = ledger(
        spark,
        [(dt.date(2024, m, 1), "1000", "Bank", "0", v) for m, v in ((1, "10"), (2, "20"), (4, "60"))],
    )
    net = R.monthly_net_cash_flow(gl)
    assert [r[2] for r in sorted(rows(R.rolling_cashflow(net)))] == [D("10.00"), D("15.00"), D("30.00")]
    assert [r[2] for r in sorted(rows(R.rolling_cashflow(net, strict=True)))] == [None, None, D("30.00")]


def test_rolling_mean_rounds_half_up(spark):
    gl = ledger(spark, [(dt.date(2024, 1, 1), "1000", "B", "0", "0.01"), (dt.date(2024, 2, 1), "1000", "B", "0", "0.02")])
    assert [r[2] for r in sorted(rows(R.rolling_cashflow(R.monthly_net_cash_flow(gl))))] == [D("0.01"), D("0.02")]


def test_kpis_net_is_all_accounts(spark):
    gl = ledger(
        spark,
        [
            (dt.date(2024, 1, 1), "4000", "Fees", "0", "100"),
            (dt.date(2024, 1, 2), "5000", "Rent", "30", "0"),
            (dt.date(2024, 1, 3), "1000", "Bank", "50", "0"),
        ],
    )
    got = rows(ledger_kpis(gl, empty_receivables(spark)))
    assert got == [(D("100.00"), D("30.00"), D("20.00"), D("0.00"), None, D("0.0"))]


def test_ar_flag_threshold(spark):
    gl = ledger(spark, [(dt.date(2024, 1, 1), "4000", "Fees", "0", "100")])
    at = rows(ledger_kpis(gl, invoices(spark, [("A", "10000.00", "Open", 5)])))[0]
    above = rows(ledger_kpis(gl, invoices(spark, [("A", "10000.01", "Overdue", 5), ("B", "99", "Paid", 5)])))[0]
    assert at[3:5] == (D("10000.00"), "On track")
    assert above[3:5] == (D("10000.01"), "Needs follow-up")


def test_latest_pct_uses_latest_month_with_a_value(spark):
    gl = ledger(spark, [(dt.date(2024, 1, 1), "4000", "F", "0", "100"), (dt.date(2024, 2, 1), "4000", "F", "0", "50")])
    assert rows(ledger_kpis(gl, empty_receivables(spark)))[0][5] == D("-50.0")


def test_expense_breakdown_groups_spellings_and_null_names(spark):
    gl = ledger(
        spark,
        [
            (dt.date(2024, 1, 1), "5200", "Software & Subscriptions", "10", "0"),
            (dt.date(2024, 1, 2), "5200", "Software And Subscriptions", "20", "0"),
            (dt.date(2024, 1, 3), "5200", None, "5", "0"),
            (dt.date(2024, 1, 4), "5500", "Legal", "99", "0"),
        ],
    )
    got = sorted(rows(R.expense_breakdown(gl)), key=lambda r: str(r[1]))
    assert got == [("2024-01", None, D("5.00")), ("2024-01", "Software & Subscriptions", D("10.00")), ("2024-01", "Software And Subscriptions", D("20.00"))]


def test_expense_preview_order_and_positions(spark):
    items = [(dt.date(2024, m, 1), "5000", n, str(v), "0") for m in (1, 2) for n, v in (("A", 5), ("B", 7), (None, 7))]
    preview = rows(R.expense_breakdown_preview(R.expense_breakdown(ledger(spark, items)), k=4))
    assert preview == [(1, "2024-01", None, D("7.00")), (2, "2024-01", "B", D("7.00")), (3, "2024-01", "A", D("5.00")), (4, "2024-02", None, D("7.00"))]


def test_top_customers_ties_by_name(spark):
    items = [(f"C{i:02d}", str(100 - i), "Open", 5) for i in range(9)] + [("Zed", "50", "Open", 5), ("Amy", "50", "Open", 5), ("Paid Co", "999", "Paid", 5)]
    got = rows(R.top_customers(invoices(spark, items)))
    assert len(got) == 10
    assert got[-1][0] == "Amy"
    assert "Paid Co" not in [r[0] for r in got]


def test_aging_counts_negative_balances_and_orders_by_age(spark):
    items = [("A", "10", "Open", 95), ("A", "-4", "Partial", 10), ("B", "7", "Overdue", 45), ("C", "1", None, 5)]
    got = rows(R.order_aging_buckets(R.ar_aging(invoices(spark, items))))
    assert got == [("0-30 Days", 1, D("-4.00")), ("31-60 Days", 1, D("7.00")), ("90+ Days", 1, D("10.00"))]


def test_empty_inputs_keep_columns(spark):
    empty = empty_receivables(spark)
    assert R.ar_aging(empty).columns == ["aging_bucket", "invoice_count", "total_outstanding"]
    assert rows(R.top_customers(empty)) == []


def test_single_kpis_agree_with_headline_row(spark, data_dir):
    from ledgerline.operators.kpis import kpi_net_cash_flow, kpi_outstanding_ar, kpi_total_expenses, kpi_total_revenue
    from ledgerline.plans import jobs

    gl, ar = jobs.cleaned_ledger(spark, data_dir), jobs.cleaned_receivables(spark, data_dir)
    row = rows(ledger_kpis(gl, ar))[0]
    assert rows(kpi_total_revenue(gl))[0][0] == row[0]
    assert rows(kpi_total_expenses(gl))[0][0] == row[1]
    assert rows(kpi_total_expenses(gl, []))[0][0] == D("0.00")
    assert rows(kpi_net_cash_flow(gl))[0][0] == row[2]
    assert rows(kpi_outstanding_ar(ar))[0] == row[3:5]


def test_dashboard_needs_a_revenue_code(spark):
    import pytest

    from ledgerline.plans.dashboard import executive_summary

    gl = spark.createDataFrame([("2024-01-01", "4000", "1", None)], "date string, account_code string, debit string, credit string")
    with pytest.raises(ValueError):
        executive_summary(gl, None, revenue_codes=[])
