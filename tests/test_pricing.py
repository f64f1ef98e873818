"""Valuation laws and known answers on small contract tables built in the test."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlab.functions.blackscholes import call_put_sign, with_black_scholes
from chainlab.functions.normal import norm_cdf
from chainlab.operators import pricing

CONTRACTS = [
    # (id, spot, strike, years, sigma, type)
    (1, 100.0, 100.0, 0.25, 0.2, "call"),
    (2, 100.0, 100.0, 0.25, 0.2, "put"),
    (3, 450.0, 400.0, 0.05, 0.35, "Call "),
    (4, 450.0, 500.0, 1.5, 0.6, "PUT"),
    (5, 20.0, 30.0, 0.01, 0.9, "call"),
]


@pytest.fixture()
def contracts(spark):
    return spark.createDataFrame(CONTRACTS, "id long, spot double, strike double, years double, sigma double, option_type string")


def _priced(df, floor=True):
    return with_black_scholes(
        df, spot=F.col("spot"), strike=F.col("strike"), years=F.col("years"), sigma=F.col("sigma"),
        sign=call_put_sign(F.col("option_type")), floor=floor,
        greek_cols={g: g for g in ("delta", "gamma", "vega", "theta", "rho")},
    )


def test_a_price_alone_computes_each_of_its_terms_once(contracts):
    priced = with_black_scholes(contracts, spot=F.col("spot"), strike=F.col("strike"), years=F.col("years"), sigma=F.col("sigma"),
                                sign=call_put_sign(F.col("option_type"))).groupBy("option_type").agg(F.sum("bs_price"))
    plan = priced._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("abs(") == 2  # one for each value of the normal distribution
    assert plan.count("ln(") == 1


def test_normal_cdf_matches_erfc(spark):
    xs = [float(x) for x in np.linspace(-12, 12, 97)] + [-38.0, 38.0, 0.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", norm_cdf(F.col("x")).alias("n"))
    for x, n in df.collect():
        assert n == pytest.approx(0.5 * math.erfc(-x / math.sqrt(2.0)), abs=1e-15)


def test_put_call_parity_before_the_floor(contracts):
    rows = {r["id"]: r for r in _priced(contracts, floor=False).collect()}
    call, put = rows[1]["bs_price"], rows[2]["bs_price"]
    assert call - put == pytest.approx(100.0 - 100.0 * math.exp(-0.05 * 0.25), abs=1e-10)


def test_greeks_match_finite_differences(spark, contracts):
    base = {r["id"]: r for r in _priced(contracts, floor=False).collect()}
    h = 1e-4
    bumped = {r["id"]: r["bs_price"] for r in _priced(contracts.withColumn("spot", F.col("spot") + h), floor=False).collect()}
    dropped = {r["id"]: r["bs_price"] for r in _priced(contracts.withColumn("spot", F.col("spot") - h), floor=False).collect()}
    vol_up = {r["id"]: r["bs_price"] for r in _priced(contracts.withColumn("sigma", F.col("sigma") + h), floor=False).collect()}
    g = 1e-2
    delta_up = {r["id"]: r["delta"] for r in _priced(contracts.withColumn("spot", F.col("spot") + g), floor=False).collect()}
    delta_dn = {r["id"]: r["delta"] for r in _priced(contracts.withColumn("spot", F.col("spot") - g), floor=False).collect()}
    for i, row in base.items():
        assert row["delta"] == pytest.approx((bumped[i] - dropped[i]) / (2 * h), rel=1e-5, abs=1e-7)
        assert row["gamma"] == pytest.approx((delta_up[i] - delta_dn[i]) / (2 * g), rel=1e-3, abs=1e-6)
        assert row["vega"] == pytest.approx((vol_up[i] - row["bs_price"]) / h / 100.0, rel=1e-3, abs=1e-7)


def test_unknown_type_or_missing_spot_gives_null(spark):
    df = spark.createDataFrame([(1, None, 100.0, 0.5, 0.2, "call"), (2, 100.0, 100.0, 0.5, 0.2, "straddle")],
                               "id long, spot double, strike double, years double, sigma double, option_type string")
    assert all(r["bs_price"] is None for r in _priced(df).collect())


def test_crr_lattice_known_values():
    values = pricing.crr_american(np.array([100.0, 100.0]), np.array([100.0, 100.0]), np.array([0.25, 0.25]),
                                  np.array([0.2, 0.2]), np.array([1.0, -1.0]), steps=100)
    assert values[0] == pytest.approx(4.605026, abs=1e-6)
    assert values[1] == pytest.approx(3.474578, abs=1e-6)


def test_newton_round_trip():
    spot, strike, years = np.full(4, 100.0), np.array([90.0, 100.0, 110.0, 120.0]), np.full(4, 0.5)
    sign = np.array([1.0, -1.0, 1.0, -1.0])
    sigma_true = np.array([0.15, 0.3, 0.45, 0.6])
    sqrt_t = np.sqrt(years)
    d1 = (np.log(spot / strike) + (0.05 + sigma_true ** 2 / 2) * years) / (sigma_true * sqrt_t)
    d2 = d1 - sigma_true * sqrt_t
    from chainlab.functions.normal import norm_cdf_np

    price = sign * (spot * norm_cdf_np(sign * d1) - strike * np.exp(-0.05 * years) * norm_cdf_np(sign * d2))
    sigma, converged, _ = pricing.newton_implied_vol(price, spot, strike, years, sign)
    assert converged.all()
    assert sigma == pytest.approx(sigma_true, abs=1e-6)


def test_monte_carlo_within_four_standard_errors():
    n = 20_000
    mean, std = pricing.monte_carlo_values(np.array([100.0, 100.0]), np.array([100.0, 95.0]), np.array([0.25, 1.0]),
                                           np.array([0.2, 0.4]), np.array([1.0, -1.0]), n_paths=n, seed=3)
    from chainlab.functions.normal import norm_cdf_np

    s, k, t, v, c = np.array([100.0, 100.0]), np.array([100.0, 95.0]), np.array([0.25, 1.0]), np.array([0.2, 0.4]), np.array([1.0, -1.0])
    d1 = (np.log(s / k) + (0.05 + v * v / 2) * t) / (v * np.sqrt(t))
    d2 = d1 - v * np.sqrt(t)
    exact = c * (s * norm_cdf_np(c * d1) - k * np.exp(-0.05 * t) * norm_cdf_np(c * d2))
    assert np.all(np.abs(mean - exact) <= 4 * std / math.sqrt(n))
    again, _ = pricing.monte_carlo_values(s, k, t, v, c, n_paths=n, seed=3)
    assert np.array_equal(mean, again)


def test_monte_carlo_adds_up_every_path_at_a_cost_that_does_not_grow_with_them():
    rng = np.random.default_rng(1)
    n, rows = 100_000, 40_000
    s, k = np.full(rows, 100.0), rng.uniform(40, 250, rows)
    t, v, c = rng.uniform(0.001, 2, rows), np.exp(rng.uniform(np.log(1e-4), np.log(12), rows)), rng.choice([-1.0, 1.0], rows)
    pricing.monte_carlo_values(s[:1], k[:1], t[:1], v[:1], c[:1], n_paths=n)  # draws the paths
    start = time.process_time()
    mean, std = pricing.monte_carlo_values(s, k, t, v, c, n_paths=n)
    assert time.process_time() - start < 4
    z = pricing.stratified_normals(n, 7)
    for i in range(0, rows, 100):
        pay = np.maximum(c[i] * (s[i] * np.exp((0.05 - v[i] ** 2 / 2) * t[i] + v[i] * math.sqrt(t[i]) * z) - k[i]), 0) * math.exp(-0.05 * t[i])
        assert np.isclose(mean[i], pay.mean(), rtol=1e-9, atol=1e-12)
        assert np.isclose(std[i], pay.std(), rtol=1e-7, atol=1e-10)


def test_pricing_plan_has_no_python(spark, contracts):
    plan = _priced(contracts)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
