"""Hard negatives against a search of all rows, over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import hard_negatives
from ledgerline.llm.hard_negatives import bounds, curve_keys, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, low string, anchor string"


def _all_rows_searched(rows, every):
    usable = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and None not in vector and np.all(np.abs(vector) < 4096):
            row = label, np.pad(np.floor(256 * np.float32(vector).astype(float)), (0, 6 - len(vector))).astype(int).tolist()
            usable[i] = min(usable.get(i, row), row)
    out = set()
    for i in usable:
        if i % every:
            continue
        label, vector = usable[i]
        scored = sorted((-int(np.dot(vector, v)), j, other) for j, (other, v) in usable.items() if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, k) for n, k, other in scored if other != label and -30 * p <= -100 * n <= -90 * p][:10]
            out |= {(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fits, 1)}
    return out


def _rows(n, clusters, seed):
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(clusters, 6))
    vectors = centres[pick.integers(clusters, size=n)] + pick.normal(size=(n, 6)) * 0.3
    return [(i, int(pick.integers(4)), v.astype(np.float32).tolist(), "x", "y") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("clusters", [1, 40])
def test_equals_a_search_of_all_rows(spark, monkeypatch, clusters):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", (100, 100))
    rows = _rows(900, clusters, seed=clusters)
    rows += [(2000 + i, i % 2, rows[0][2], "x", "y") for i in range(30)]  # copies, so scores tie
    odd = [
        (None, 1, [1.0] * 6), (3000, None, [1.0] * 6), (3010, 1, None), (3020, 1, [1.0, None]), (3030, 1, [float("nan")] * 6),
        (3040, 1, [float("inf")] * 6), (3050, 1, []), (3060, 1, [1.0]), (3060, 1, [1.0]), (3070, 9, [1.0] * 6), (3080, 1, [5000.0]),
    ]
    rows += [(*r, None, None) for r in odd]
    got = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda i: i % 10 == 0).collect()]
    assert len(got) == len(set(got)) and len(got) > 100
    assert set(got) == _all_rows_searched(rows, 10)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, lambda i: i % 10 == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(10, 1, [1.0], "", "")], SCHEMA), lambda i: i % 10 == 0).count() == 0


def test_curve_visits_each_cell_once_and_moves_to_neighbours():
    cells = np.array(np.meshgrid(*[range(4)] * 3)).reshape(3, -1).T
    order = np.lexsort(curve_keys(cells).T[::-1])
    steps = np.abs(np.diff(cells[order].astype(int), axis=0)).sum(axis=1)
    assert set(steps) == {1}


def test_bounds_hold_for_every_row_of_a_box():
    pick = np.random.default_rng(3)
    rows, queries = pick.integers(-50, 50, (200, 5)), pick.integers(-50, 50, (30, 5))
    least, most = bounds(queries, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = queries @ rows.T
    assert (least <= scores).all() and (scores <= most).all()
