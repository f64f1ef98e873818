"""Hard negatives against brute force over made-up vectors with copies, ties and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from chainlab.llm import hard_negatives as hn

SCHEMA = "id long, label int, vector array<double>"


def expected(rows, anchors) -> set[tuple]:
    rows = [r for r in rows if None not in r and None not in r[2]]
    out = set()
    for a, label, vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != a)
        for s, positive, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [(i, n) for n, i, other in scored if other != label and 80 * -s <= 100 * -n <= 100 * -s][:5]
            out |= {(a, positive, rank, i, -s, -n) for rank, (i, n) in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("rows_each, anchors_each", [(8192, 512), (7, 3)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, rows_each, anchors_each):
    monkeypatch.setattr(hn, "ROWS", rows_each)
    monkeypatch.setattr(hn, "ANCHORS", anchors_each)
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (6, 8))
    rows = [(i, int(rng.integers(0, 3)), (centres[i % 6] + rng.integers(-9, 9, 8)).astype(float).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 2, [5.0] * 8) for i in range(90)]  # a third of some cell are copies
    rows += [(2000, None, [1.0] * 8), (2001, 1, None), (2002, 1, [None] * 8), (None, 1, [1.0] * 8), (2003, 7, [9.0] * 8)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    anchors = {i for i, *_ in rows if i is not None and i % 10 == 0} | {2003}
    found = hn.hard_negatives(table, table.where(table["id"].isin(*anchors)))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, anchors)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, empty).count() == 0


def test_heap_visits_all_cells_by_falling_bound():
    rng = np.random.default_rng(0)
    first, second = rng.normal(size=7), rng.normal(size=5)
    order = list(hn.visiting_order(first, second))
    assert len({(i, j) for _, i, j in order}) == 35
    assert [b for b, *_ in order] == sorted((b for b, *_ in order), reverse=True)
    assert all(b == first[i] + second[j] for b, i, j in order)
