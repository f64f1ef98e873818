"""Ranks of a volatility within its own history."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from chainlab.operators.bars import with_volatility_rank
from chainlab.session import history_partitions


def test_volatility_ranks_equal_brute_force_without_comparing_within_the_query(spark):
    rng = np.random.default_rng(3)
    series = {"AAA": [None] * 4 + [float(v) for v in rng.integers(0, 40, 56)], "BBB": [float(v) for v in rng.normal(size=30)]}
    series["AAA"][40] = None
    start = dt.date(2024, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), v) for symbol, values in series.items() for i, v in enumerate(values)]
    ranked = with_volatility_rank(spark.createDataFrame(rows[::-1], "symbol string, bar_date date, rv_5d double"), (5,), 10)
    found = {(r.symbol, r.bar_date): r.rv_5d_rank for r in ranked.collect()}
    assert len(found) == len(rows)
    for symbol, values in series.items():
        for i, v in enumerate(values):
            past = values[max(0, i - 9):i + 1]
            expected = None
            if len(past) == 10 and None not in past:
                expected = (sum(x < v for x in past) + (past.count(v) + 1) / 2) / 10
            assert found[symbol, start + dt.timedelta(days=i)] == (None if expected is None else pytest.approx(expected))
    # Comparing each value with all of its history within the query takes time in proportion to the history.
    assert "lambda" not in ranked._jdf.queryExecution().optimizedPlan().toString()


def test_histories_are_dealt_to_few_tasks_whatever_the_shuffle_partitions(spark):
    rows = [("AAA", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(5)]
    bars = spark.createDataFrame(rows, "symbol string, bar_date date, rv_5d double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5000")
        few = max(32, 2 * spark.sparkContext.defaultParallelism)
        assert history_partitions(spark) == few
        assert with_volatility_rank(bars, (5,), 3).rdd.getNumPartitions() == few
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert history_partitions(spark) == 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
