"""Distributed ordering helpers against plain pandas on small hand-made tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlab.operators.features import f_scores
from chainlab.operators.ordered import column_quantiles, exact_medians, exact_quantiles, lagged_pairs, running_sums, with_position


@pytest.fixture()
def rows(spark):
    rng = np.random.default_rng(5)
    n = 700
    # One hot group holding most rows, small groups, repeated values and a NULL value.
    groups = np.where(rng.random(n) < 0.7, "hot", rng.choice(["a", "b", "c"], n))
    values = rng.integers(0, 20, n).astype(float)
    values[3] = np.nan
    pdf = pd.DataFrame({"g": groups, "k": np.arange(n)[::-1].astype(np.int64), "v": values})
    return pdf, spark.createDataFrame(pdf).repartition(7)


def test_running_sums_match_cumsum(rows):
    pdf, df = rows
    got = running_sums(df, ["g"], ["k"], ["v"], partitions=5).toPandas().sort_values(["g", "k"]).reset_index(drop=True)
    want = pdf.sort_values(["g", "k"]).reset_index(drop=True)
    want["v_cum"] = want.groupby("g")["v"].transform(lambda s: s.fillna(0).cumsum())
    assert np.allclose(got["v_cum"], want["v_cum"])


def test_positions_and_lags(rows):
    pdf, df = rows
    pos = with_position(df, ["g"], ["k"])
    got = pos.toPandas().sort_values(["g", "k"]).reset_index(drop=True)
    want = pdf.sort_values(["g", "k"]).reset_index(drop=True)
    assert (got["position"].to_numpy() == want.groupby("g").cumcount().to_numpy()).all()
    pairs = lagged_pairs(pos, ["g"], ["k"], 2).toPandas()
    assert len(pairs) == sum(max(c - k, 0) for c in want.groupby("g").size() for k in (1, 2))
    assert ((pairs["k"] - pairs["k_prev"]) > 0).all()


def test_exact_quantiles_interpolate(rows):
    pdf, df = rows
    got = exact_quantiles(df, ["g"], "v", {"q25": 0.25, "median": 0.5, "q75": 0.75}, "k").toPandas().set_index("g")
    for g, part in pdf.dropna().groupby("g"):
        for name, p in {"q25": 0.25, "median": 0.5, "q75": 0.75}.items():
            assert got.loc[g, name] == pytest.approx(np.percentile(part["v"], p * 100))


def test_exact_medians_equal_numpy(spark):
    rng = np.random.default_rng(8)
    columns = {
        "skewed": np.exp(rng.normal(0, 6, 501)), "even": rng.normal(size=501), "few": rng.integers(0, 3, 501).astype(float),
        "two": np.r_[[1.0, 4.0], [np.nan] * 499], "none": np.full(501, np.nan), "flat": np.full(501, 2.5), "halves": np.r_[[0.0] * 250, [1.0] * 250, np.nan],
    }
    columns["even"][0] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values())]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    for buckets in (4, 256):
        found = exact_medians(table, list(columns), buckets)
        assert found["none"] is None
        assert {c: m for c, m in found.items() if m is not None} == pytest.approx({c: np.nanmedian(v) for c, v in columns.items() if c != "none"})


def test_medians_take_few_passes_however_the_values_are_spread(spark):
    values = [sign * 10.0 ** power for power in range(-300, 301, 3) for sign in (-1, 1)] + [1e-290, 2e-290, 3e-290]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    context = spark.sparkContext
    context.setJobGroup("medians", "medians of widely spread values")
    found = exact_medians(table, ["x"])
    jobs = context.statusTracker().getJobIdsForGroup("medians")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert found["x"] == np.median(values)
    assert len(jobs) <= 15


def test_column_quantiles_compute_their_input_once(spark):
    rng = np.random.default_rng(9)
    columns = {"skewed": np.exp(rng.normal(0, 4, 400)), "few": rng.integers(0, 3, 400).astype(float), "open": rng.normal(size=400)}
    columns["open"][:3] = [-np.inf, np.inf, np.inf]
    table = spark.createDataFrame(pd.DataFrame(columns)).withColumn("none", F.lit(None).cast("double"))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    wanted = {"q1": 0.25, "median": 0.5, "q3": 0.75, "highest": 1.0}
    found = column_quantiles(table.mapInPandas(counted, table.schema), table.columns, wanted)
    assert seen.value == 400
    assert found.pop("none") == dict.fromkeys(wanted)
    for c, values in columns.items():
        assert found[c] == pytest.approx({name: np.sort(values)[-1] if p == 1 else np.quantile(values, p) for name, p in wanted.items()})


def test_feature_scores_compute_their_input_for_the_medians_and_for_the_scores(spark):
    rng = np.random.default_rng(10)
    x, noise = rng.normal(size=300), rng.normal(size=300)
    table = spark.createDataFrame(pd.DataFrame({"x": x, "noise": noise, "y": 3 * x + rng.normal(size=300)}))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    scores = f_scores(table.mapInPandas(counted, table.schema), ["noise", "x"], "y", 1).collect()
    assert seen.value == 300
    assert [(r.feature, r.selected) for r in scores] == [("x", True), ("noise", False)]
