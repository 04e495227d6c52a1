"""Column functions on hand-written cells, including awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.aging import aging_bucket, bucket_order, days_outstanding, is_open
from ledgerline.functions.amounts import parse_amount, parse_amount_or_zero, parse_currency_amount
from ledgerline.functions.codes import code_digits, code_upper
from ledgerline.functions.dates import month_key, parse_date, parse_date_time
from ledgerline.functions.text import WHITESPACE, blank_to_null, clean_title, missing_to_null, strip
from ledgerline.functions.variance import variance, variance_pct
from ledgerline.schemas import AGING_BUCKETS


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, fn, values, ddl="s string"):
    return [r[0] for r in one_col(spark, values, ddl).select(fn(F.col(ddl.split()[0]))).collect()]


def test_dates_month_first_then_day_first(spark):
    got = apply(spark, parse_date, ["03/04/2023", "25/04/2023", "7-MAR-2023", "March 7, 2023", "Mar 7, 2023"])
    assert got == [dt.date(2023, 3, 4), dt.date(2023, 4, 25), dt.date(2023, 3, 7), dt.date(2023, 3, 7), dt.date(2023, 3, 7)]


def test_dates_invalid_give_null_without_error(spark):
    values = ["02/30/2023", "13/13/2023", "junk", "", "  ", None, "0000-00-00", "2023-02-29", "TBC", "Sept 5, 2024"]
    assert apply(spark, parse_date, values) == [None] * len(values)


def test_dates_trim_any_white_space(spark):
    assert apply(spark, parse_date, ["\t2024-06-15　", " 15-jun-2024 "]) == [dt.date(2024, 6, 15)] * 2


def test_date_time_keeps_time_and_midnight_for_dates(spark):
    got = apply(spark, parse_date_time, ["2024-06-15 14:22:10", "15/06/2024", "2024-06-15 25:00:00", "x"])
    assert got == [dt.datetime(2024, 6, 15, 14, 22, 10), dt.datetime(2024, 6, 15), None, None]


def test_month_key(spark):
    assert apply(spark, month_key, [dt.date(2024, 1, 31)], "d date") == ["2024-01"]


def test_amounts_batch_rules(spark):
    values = ["$1,250.75", "-40", "1e3", "0.00", "$0", "0", "(5.00)", "1500 USD", "£12", None, "", "1.005", "-$40.00", "1_000", "inf"]
    expected = [
        Decimal("1250.75"), Decimal("-40.00"), Decimal("1000.00"), Decimal("0.00"), Decimal("0.00"),
        None, None, None, None, None, None, Decimal("1.01"), Decimal("-40.00"), None, None,
    ]
    assert apply(spark, parse_amount, values) == expected


def test_amount_or_zero_fills_missing(spark):
    assert apply(spark, parse_amount_or_zero, ["0", None, "junk", "5"]) == [Decimal("0.00")] * 3 + [Decimal("5.00")]


def test_commas_removed_wherever_they_stand(spark):
    assert apply(spark, parse_amount, ["1.234,56"]) == [Decimal("1.23")]


def test_currency_amounts(spark):
    values = ["£1 200.50", "€1,200.50", "(5.00)", "1500 USD", "0.00", "0", " £5 ", "1 234"]
    expected = [Decimal("1200.50"), Decimal("1200.50"), None, None, Decimal("0.00"), None, Decimal("5.00"), Decimal("1234.00")]
    assert apply(spark, parse_currency_amount, values) == expected
    assert apply(spark, parse_amount, ["£1 200.50"]) == [None]


def test_codes_by_profile(spark):
    values = [" acc-4000 ", "misc", "4000.0", "0150", None, "  "]
    assert apply(spark, code_digits, values) == ["4000", None, "40000", "0150", None, None]
    assert apply(spark, code_upper, values) == ["ACC-4000", "MISC", "4000.0", "0150", None, ""]


def test_title_case_examples(spark):
    values = ["o'brien-SMITH 3m", "\tr&d\t", "MÜLLER & SØN", "Old  Mill", None, "  "]
    assert apply(spark, clean_title, values) == ["O'Brien-Smith 3M", "R&D", "Müller & Søn", "Old  Mill", None, ""]


_TEXT = st.text(
    alphabet=st.sampled_from(list("abcXYZ éÉßøØ'-&.3 \t") + ["　", "中", "ǆ", "Ǆ", "ﬁ", "İ"]),
    max_size=20,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=30))
def test_title_case_matches_python(spark, texts):
    got = apply(spark, clean_title, texts)
    assert got == [t.strip().title() for t in texts]


def test_strip_removes_exactly_python_white_space(spark):
    text = WHITESPACE + "x y" + WHITESPACE
    assert apply(spark, strip, [text]) == [text.strip()]


def test_missing_tokens_exact_match(spark):
    values = ["N/A", "NA", "", "null", "None", " NA", "Null", "  ", 'a "q", b']
    assert apply(spark, missing_to_null, values) == [None, None, None, None, None, " NA", "Null", "  ", 'a "q", b']


def test_blank_to_null(spark):
    assert apply(spark, blank_to_null, ["  ", " x ", None]) == [None, "x", None]


def test_aging_buckets_and_boundaries(spark):
    ages = [-1, 30, 31, 60, 61, 90, 91, None]
    got = apply(spark, aging_bucket, ages, "d int")
    assert got == ["0-30 Days", "0-30 Days", "31-60 Days", "31-60 Days", "61-90 Days", "61-90 Days", "90+ Days", "90+ Days"]
    assert apply(spark, bucket_order, AGING_BUCKETS) == [1, 2, 3, 4]


def test_days_outstanding_counts_from_invoice_date(spark):
    got = apply(spark, lambda c: days_outstanding(c, dt.date(2026, 1, 1)), [dt.date(2025, 12, 1), dt.date(2026, 2, 1)], "d date")
    assert got == [31, -31]


def test_is_open_statuses(spark):
    got = apply(spark, is_open, ["Open", "Overdue", "Partial", "Paid", "Part Paid", None, "open"])
    assert got == [True, True, True, False, False, False, False]


def test_variance_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("150.00"), Decimal("100.00")), (Decimal("100.00"), Decimal("0.00")), (Decimal("1.00"), None),
         (Decimal("100.05"), Decimal("100.00")), (Decimal("99.95"), Decimal("100.00")), (Decimal("2.00"), Decimal("3.00"))],
        "cur decimal(18,2), prev decimal(18,2)",
    )
    got = [tuple(r) for r in df.select(variance(F.col("cur"), F.col("prev")), variance_pct(F.col("cur"), F.col("prev"))).collect()]
    assert got == [
        (Decimal("50.00"), Decimal("50.0")),
        (Decimal("100.00"), None),
        (None, None),
        (Decimal("0.05"), Decimal("0.1")),  # 0.05 exactly: half away from zero
        (Decimal("-0.05"), Decimal("-0.1")),
        (Decimal("-1.00"), Decimal("-33.3")),
    ]
