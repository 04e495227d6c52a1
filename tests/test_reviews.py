"""Reviews of the ledger and of customers against plain versions, over postings made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerline.operators import anomalies, matching, receivables
from ledgerline.schemas import LEDGER_SCHEMA, RECEIVABLES_SCHEMA
from ledgerline.sources.monthly_store import read_months, reload_months

START = dt.date(2024, 1, 1)


def _ledger(spark, postings):
    """Rows of date, transaction id, account code, net amount and description."""
    rows = []
    for date, number, code, net, text in postings:
        net = Decimal(net)
        rows.append((date, number, code, "Name", text, max(-net, Decimal(0)), max(net, Decimal(0)), net, "Sales", None))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _matched_one_by_one(postings):
    """Each reversal in turn takes the latest original that is still free."""
    is_reversal = lambda p: (p[2] == "4000") == (p[3] < 0)
    order = lambda p: (p[0], p[1] is not None, p[1] or "")
    free = [p for p in postings if not is_reversal(p) and p[3]]
    out = []
    for r in sorted((p for p in postings if is_reversal(p) and p[3]), key=order):
        fits = [p for p in free if p[2] == r[2] and p[3] == -r[3] and p[0] <= r[0]]
        best = max(fits, key=order, default=None)
        if best:
            free.remove(best)
        out.append((r[2], Decimal(abs(r[3])), r[0], r[1], best and best[0], best and best[1]))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_reversals_take_the_latest_free_original(spark, seed):
    pick = random.Random(seed)
    postings = [
        (START + dt.timedelta(pick.randrange(12)), pick.choice([None, "a", "B", "é", f"t{i}"]), pick.choice(["4000", "5000"]),
         pick.choice([5, 5, -5, -5, 7, -7, 0]), "x")
        for i in range(250)
    ]
    got = [tuple(r) for r in matching.reversal_matches(_ledger(spark, postings)).collect()]
    key = lambda row: str(row)
    assert sorted(got, key=key) == sorted(_matched_one_by_one(postings), key=key)


def test_repeated_payments_form_chains(spark):
    day = lambda n: START + dt.timedelta(n)
    gl = _ledger(spark, [(day(n), f"t{n}", "5000", -10, text) for n, text in
                         [(0, "Rent 12"), (7, "Rent 13"), (14, " Re nt"), (22, "Rent"), (22, "Rent"), (0, None), (1, None), (3, "Other")]])
    got = sorted((str(r.wording), r.first_date, r.last_date, r.postings, r.possible_excess) for r in matching.duplicate_payments(gl).collect())
    assert got == [("None", day(0), day(1), 2, 10), ("Rent", day(0), day(14), 3, 20), ("Rent", day(22), day(22), 2, 10)]


def test_recurring_payments_name_missed_months(spark):
    months = [1, 2, 3, 5, 6, 7, 10, 11]
    gl = _ledger(spark, [(dt.date(2024, m, 28), "t", "5000", -10, f"Rent {m}") for m in months for _ in range(2)])
    (row,) = matching.recurring_payments(gl).collect()
    assert (row.first_month, row.last_month, row.months_paid, row.missed_months) == ("2024-01", "2024-07", 6, ["2024-04"])


def test_usual_amount_is_the_lower_median(spark):
    gl = _ledger(spark, [(START, str(i), "1", net, None) for i, net in enumerate([1, -1, 2, 3, 50, 0, 21])])
    got = anomalies.unusual_amounts(gl).collect()
    assert [(r.net_amount, r.usual_amount) for r in got] == [(50, 2)]


def test_account_pairs_count_a_journal_once(spark):
    lines = [("j1", "1"), ("j1", "2"), ("j1", "2"), ("j2", "1"), ("j2", "2"), ("j3", "1"), ("j3", "3"), ("j4", "1"), (None, "1"), (None, "2")]
    got = anomalies.unusual_account_pairs(_ledger(spark, [(START, j, code, 1, None) for j, code in lines])).collect()
    assert {(r.account_code, r.other_code, r.journals, r.lift) for r in got} == {("1", "2", 2, 1.0), ("1", "3", 1, 1.0)}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_names_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(5)
    names = {"".join(pick.choices("aab", k=pick.randint(6, 11))) for _ in range(150)} | {"aaaaaaaa", "aaaaaaaaaa", "éèêëàâäôö", "éèêëàâäôx"}
    rows = [(START, "1", n, Decimal(3), Decimal(1), Decimal(2), START, "Open", 0, None) for n in [*names, None, None, ""]]
    got = {(r.company, r.similar_company, r.edits) for r in receivables.misspelt_customers(spark.createDataFrame(rows, RECEIVABLES_SCHEMA)).collect()}
    long = [n for n in names if len(n) >= 8]
    assert got == {(a, b, _edits(a, b)) for a in long for b in long if a < b and _edits(a, b) <= 2}


def test_only_changed_months_are_written(spark, tmp_path):
    root = str(tmp_path / "ledger")
    month = lambda m, net, text="x": (dt.date(2024, m, 3), None, "4000", net, text)
    first = _ledger(spark, [month(1, 1), month(2, 2), month(2, 2), month(3, 3), month(4, 4)])
    assert {r.action for r in reload_months(first, root).collect()} == {"added"}
    files = lambda: {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet") if "months" in str(p)}
    before = files()
    second = _ledger(spark, [month(4, 4), month(2, 2), month(3, 3, None), month(5, 5), month(2, 2)])

    # a run that stops before its catalog is finished changes nothing for readers, and can be repeated
    reload_months(second, root).collect()
    (tmp_path / "ledger" / "catalog" / "1" / "_SUCCESS").unlink()
    assert read_months(spark, root).exceptAll(first).count() == 0 and read_months(spark, root).count() == 5

    got = {r.month: (r.action, r.stored_rows, r.new_rows, r.net_change) for r in reload_months(second, root).collect()}
    assert got == {
        "2024-01": ("removed", 1, 0, -1), "2024-02": ("unchanged", 2, 2, 0), "2024-03": ("changed", 1, 1, 0),
        "2024-04": ("unchanged", 1, 1, 0), "2024-05": ("added", 0, 1, 5),
    }
    assert before.items() <= files().items()
    stored = read_months(spark, root)
    assert stored.exceptAll(second).count() == 0 and stored.count() == 5
    assert read_months(spark, root, ["2024-02"]).count() == 2
    assert {r.action for r in reload_months(second, root).collect()} == {"unchanged"}


def test_no_rows(spark, tmp_path):
    gl, ar = spark.createDataFrame([], LEDGER_SCHEMA), spark.createDataFrame([], RECEIVABLES_SCHEMA)
    for found in (
        matching.reversal_matches(gl), matching.duplicate_payments(gl), matching.recurring_payments(gl), anomalies.unusual_amounts(gl),
        anomalies.unusual_account_pairs(gl), receivables.aging_history(ar, START), receivables.misspelt_customers(ar),
        reload_months(gl, str(tmp_path)), read_months(spark, str(tmp_path)),
    ):
        assert found.count() == 0
