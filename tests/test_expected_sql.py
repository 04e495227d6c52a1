"""Every job against the DuckDB statement of its result, over the same export files."""

from __future__ import annotations

import pytest

from compare import diff, duck_rows, multiset, rows
from ledgerline.plans import jobs
from ledgerline.plans.expected_sql import EXPECTED_SQL

NAMES = sorted(EXPECTED_SQL)


def check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = rows(df)
    cols, want = duck_rows(folder, EXPECTED_SQL[name])
    assert df.columns == cols
    assert multiset(got) == multiset(want), diff(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, name):
    check(spark, data_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
