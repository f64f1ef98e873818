"""Results on empty inputs, NULL groups and perfectly correlated columns."""

from __future__ import annotations

from chainlab.operators import features, ordered, signals


def test_summary_without_signals_has_one_row(spark):
    none = spark.createDataFrame([], "recommendation string, signal_strength string, symbol string, confidence double")
    assert [tuple(r) for r in signals.signal_summary(none).collect()] == [("all", None, 0, None, 0)]


def test_positions_count_null_groups(spark):
    rows = spark.createDataFrame([("a", 1), (None, 1), (None, 2)], "g string, i int")
    assert {(r.g, r.i, r.position) for r in ordered.with_position(rows, ["g"], ["i"]).collect()} == {("a", 1, 0), (None, 1, 0), (None, 2, 1)}


def test_split_order_is_no_feature(spark):
    table = spark.createDataFrame([(1, 1, 2.0)], "quote_id long, row_index long, moneyness double")
    assert features.feature_columns(table) == ["moneyness"]
