"""Cleaning profiles on small hand-built exports (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import rows
from ledgerline.operators.cleaning import (
    clean_ledger,
    clean_ledger_mapped,
    clean_receivables,
    clean_receivables_mapped,
    drop_blank_critical,
)
from ledgerline.operators.mapping import (
    LEDGER,
    RECEIVABLES,
    MappingError,
    conform_export,
    detect_columns,
    resolve_mapping,
)
from ledgerline.schemas import AR_RAW_SCHEMA, GL_RAW_SCHEMA
from ledgerline.sources.raw import normalise_missing

AS_OF = dt.date(2026, 1, 1)


def gl(spark, data):
    return normalise_missing(spark.createDataFrame(data, GL_RAW_SCHEMA))


def ar(spark, data):
    return normalise_missing(spark.createDataFrame(data, AR_RAW_SCHEMA))


def posting(date="2024-01-05", tid="TXN-1", code="4000", name="Fees", desc="d", debit=None, credit="100", dept="Sales", notes=None):
    return (date, tid, code, name, desc, debit, credit, dept, notes)


def test_batch_ledger_parses_and_drops(spark):
    data = [
        posting(code=" acc-4000 ", name=" advisory FEE ", notes="  "),
        posting(date="TBC", tid="TXN-2"),
        posting(code="MISC", tid="TXN-3"),
        posting(debit="(5.00)", credit="0", tid="TXN-4"),
        (None,) * 9,
        ("  ", "TXN-5", " ", "x", "x", "\t", " ", "x", "x"),
    ]
    got = rows(clean_ledger(gl(spark, data)))
    assert len(got) == 2
    first = [r for r in got if r[1] == "TXN-1"][0]
    assert first == (
        dt.date(2024, 1, 5), "TXN-1", "4000", "Advisory Fee", "D", Decimal("0.00"), Decimal("100.00"),
        Decimal("100.00"), "Sales", None,
    )
    zero = [r for r in got if r[1] == "TXN-4"][0]
    assert zero[5:8] == (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))


def test_batch_dedup_compares_raw_text(spark):
    # identical raw rows collapse; '$5.00' and '5.00' stay two rows
    data = [posting(credit="5.00"), posting(credit="5.00"), posting(credit="$5.00")]
    assert len(rows(clean_ledger(gl(spark, data)))) == 2


def test_blank_critical_ignores_nulls(spark):
    blank = ("  ", "a", " ", "b", "c", "\t", " ", "d", "e")
    with_null = ("  ", "a", None, "b", "c", "\t", " ", "d", "e")
    kept = rows(drop_blank_critical(gl(spark, [blank, with_null]), ["Date", "Account_Code", "Debit", "Credit"]))
    assert kept == [with_null]


def test_receivables_zero_amount_due_dropped_but_zero_point_zero_kept(spark):
    data = [
        ("2025-12-01", "INV-1", " acme ltd ", "0", None, "2025-12-31", " open ", None),
        ("2025-12-01", "INV-2", " acme ltd ", "0.00", None, "junk", "OVERDUE", "  "),
        ("2025-12-01", "INV-3", "acme ltd", "$1,000.00", "$400.00", "12/31/2025", "Partial", "sent"),
    ]
    got = {r[1]: r for r in rows(clean_receivables(ar(spark, data), AS_OF))}
    assert set(got) == {"INV-2", "INV-3"}
    assert got["INV-2"][2:] == ("Acme Ltd", Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None, "Overdue", 31, None)
    assert got["INV-3"][5] == Decimal("600.00")
    assert got["INV-3"][6] == dt.date(2025, 12, 31)


def test_mapped_profile_keeps_prefixes_and_dedups_after_cleaning(spark):
    raw = spark.createDataFrame(
        [
            ("15/06/2024", "J1", "ACC-4000", "Fees", "£5.00", None, "Sales"),
            ("15/06/2024", "J2", "ACC-4000", "Fees", "5.00", None, "Sales"),  # equal after cleaning
            ("2024-06-15 10:00:00", "J3", "4000", "fees", None, "€1 000", "sales"),
            ("2024-06-15 11:00:00", "J4", "4000", "fees", None, "€1 000", "sales"),  # differs only in time
            (None, "J5", "4000", "fees", None, "1", "sales"),
        ],
        "Posting_Date string, Ref string, Nominal_Code string, Account_Name string, Paid_Out string, Paid_In string, Cost_Centre string",
    )
    mapping = resolve_mapping(
        raw.columns, LEDGER, {"account_name": "Account_Name", "debit": "Paid_Out", "credit": "Paid_In", "department": "Cost_Centre"}
    )
    got = rows(clean_ledger_mapped(conform_export(normalise_missing(raw), mapping)))
    assert len(got) == 3
    assert sorted(r[1] for r in got) == ["4000", "4000", "ACC-4000"]
    assert all(r[0] == dt.date(2024, 6, 15) for r in got)


def test_minimal_export_defaults(spark):
    raw = spark.createDataFrame(
        [("06/15/2024", " 4000 ", None, "10"), ("06/15/2024", None, "3", None)], "Txn_Date string, Acct_No string, Debit string, Credit string"
    )
    mapping = resolve_mapping(raw.columns, LEDGER, {"account_name": None, "department": None})
    got = sorted(rows(clean_ledger_mapped(conform_export(normalise_missing(raw), mapping))), key=lambda r: (r[1] is not None, r[1] or ""))
    assert got[0][1] is None and got[0][5] is None and got[0][6] == "General"
    assert got[1][1] == "4000" and got[1][5] == "4000"


def test_mapped_receivables_minimal_all_open(spark):
    raw = spark.createDataFrame(
        [("15/06/2024", "Acme", "£100.00"), ("15/06/2024", "Acme", "0"), (None, "Acme", "5")],
        "Inv_Date string, Client string, Total string",
    )
    mapping = resolve_mapping(raw.columns, RECEIVABLES)
    got = rows(clean_receivables_mapped(conform_export(normalise_missing(raw), mapping), AS_OF))
    assert got == [(dt.date(2024, 6, 15), "Acme", Decimal("100.00"), Decimal("0.00"), "Open", Decimal("100.00"), 565)]


def test_header_detection_rules():
    found = detect_columns(["Posting Date", "Nominal Code", "Account Name", "Paid Out", "Paid In", "Cost Centre"], LEDGER)
    assert found == {
        "date": "Posting Date", "account_code": "Nominal Code", "account_name": "Account Name",
        "debit": "Paid Out", "credit": "Paid In", "department": "Cost Centre",
    }
    # underscores are not spaces; a name column before the code column is taken as the code
    assert detect_columns(["Date", "Account_Name"], LEDGER)["account_name"] is None
    assert detect_columns(["Date", "Account Name", "Account Code"], LEDGER)["account_code"] == "Account Name"


def test_missing_required_field_fails_naming_it():
    with pytest.raises(MappingError, match="gl_x.*debit"):
        resolve_mapping(["Date", "Code", "Dr", "Cr"], LEDGER, table="gl_x")
    ok = resolve_mapping(["Date", "Code", "Dr", "Cr"], LEDGER, {"debit": "Dr", "credit": "Cr"})
    assert ok["debit"] == "Dr"
