"""Book risk and signal outcomes on small made-up books and quotes, computed by hand in plain Python."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from chainlab.operators import risk

QUOTES = ("quote_id bigint, symbol string, as_of timestamp_ntz, expiration date, option_type string, strike double, "
          "bid double, ask double, volume bigint, implied_vol double, spot double")
POSITIONS = ("position_id bigint, portfolio_id bigint, symbol string, expiration date, option_type string, strike double, "
             "quantity bigint")
EXPIRY = dt.date(2024, 12, 20)
MONDAY, TUESDAY = dt.datetime(2024, 11, 4, 15), dt.datetime(2024, 11, 5, 15)


def cdf(x):
    return 0.5 * math.erfc(-x / math.sqrt(2))


def price_and_greeks(spot, strike, as_of, vol, call=True, rate=0.05):
    """Price, delta, gamma, vega per point and theta per day, by the textbook formulas."""
    years = math.floor((dt.datetime(2024, 12, 20) - as_of) / dt.timedelta(days=1)) / 365
    c, root = (1 if call else -1), math.sqrt(years)
    d1 = (math.log(spot / strike) + (rate + vol * vol / 2) * years) / (vol * root)
    d2, pdf, discount = d1 - vol * root, math.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi), math.exp(-rate * years)
    price = c * (spot * cdf(c * d1) - strike * discount * cdf(c * d2))
    theta = (-spot * pdf * vol / (2 * root) - c * rate * strike * discount * cdf(c * d2)) / 365
    return price, c * cdf(c * d1), pdf / (spot * vol * root), spot * pdf * root / 100, theta


@pytest.fixture()
def book(spark):
    quotes = spark.createDataFrame([
        (1, "A", MONDAY, EXPIRY, "call", 100.0, 4.0, 4.2, 10, 0.30, 101.0),
        (2, "A", TUESDAY - dt.timedelta(hours=1), EXPIRY, "call", 100.0, 9.0, 9.2, 10, 0.50, 109.0),
        (3, "A", TUESDAY, EXPIRY, "call", 100.0, 5.0, 5.4, 10, 0.33, 103.0),
        (4, "B", TUESDAY, EXPIRY, "put", 50.0, 2.0, 2.2, 10, 0.40, 50.0),
        (5, "C", TUESDAY, EXPIRY, "put", 50.0, 2.0, 2.2, 10, None, 50.0),
    ], QUOTES)
    positions = spark.createDataFrame([
        (1, 7, "A", EXPIRY, "call", 100.0, 3), (2, 7, "B", EXPIRY, "put", 50.0, -2), (3, 7, "C", EXPIRY, "put", 50.0, 1),
        (4, 8, "B", EXPIRY, "put", 50.0, 1), (5, 9, "C", EXPIRY, "put", 50.0, 1),
    ], POSITIONS)
    return quotes, positions


def test_value_at_risk_reprices_every_past_day(spark, book):
    quotes, positions = book
    days = [dt.date(2024, 10, 1) + dt.timedelta(days=i) for i in range(30)]
    a = {d: math.sin(i) / 20 for i, d in enumerate(days)}
    b = {d: math.cos(i) / 20 for i, d in enumerate(days) if i % 3}
    moves = spark.createDataFrame([("A", d, r) for d, r in a.items()] + [("B", d, r) for d, r in b.items()]
                                  + [("A", dt.date(2024, 9, 30), None)], "symbol string, bar_date date, ret double")
    found = {r["portfolio_id"]: r for r in risk.value_at_risk(
        risk.scenario_pnl(positions, risk.latest_mark_quotes(quotes), moves)).collect()}
    assert sorted(found) == [7, 8]

    def change(spot, strike, vol, call, move):
        return price_and_greeks(spot * (1 + move), strike, TUESDAY, vol, call)[0] - price_and_greeks(spot, strike, TUESDAY, vol, call)[0]

    for portfolio, quantity_a, quantity_b in [(7, 3, -2), (8, 0, 1)]:
        worst = sorted(100 * (quantity_a * change(103.0, 100.0, 0.33, True, a[d]) + quantity_b * change(50.0, 50.0, 0.40, False, b.get(d, 0)))
                       for d in days)[:2]
        row = found[portfolio]
        assert (row["n_scenarios"], row["n_positions"]) == (30, 2 if portfolio == 7 else 1)
        assert row["value_at_risk"] == pytest.approx(-worst[1], abs=1e-4)
        assert row["expected_shortfall"] == pytest.approx(-sum(worst) / 2, abs=1e-4)
        assert row["worst_pnl"] == pytest.approx(worst[0], abs=1e-4)


def test_value_at_risk_without_scenarios_is_null(spark, book):
    quotes, positions = book
    none = spark.createDataFrame([], "symbol string, bar_date date, ret double")
    rows = risk.value_at_risk(risk.scenario_pnl(positions, risk.latest_mark_quotes(quotes), none)).collect()
    assert sorted(r["portfolio_id"] for r in rows) == [7, 8]
    assert all(r["n_scenarios"] == 0 and r["value_at_risk"] is None and r["worst_pnl"] is None for r in rows)


def test_attribution_compares_the_last_quotes_of_two_days(spark, book):
    quotes, positions = book
    (row,) = risk.pnl_attribution(positions, quotes).collect()
    _, delta, gamma, vega, theta = price_and_greeks(101.0, 100.0, MONDAY, 0.30)
    expected = [300 * delta * 2.0, 300 * gamma * 2.0, 300 * 100 * vega * 0.03, 300 * theta]
    assert (row["portfolio_id"], row["n_positions"]) == (7, 1)
    assert row["total_pnl"] == pytest.approx(300 * 1.1)
    assert [row[c] for c in ("delta_pnl", "gamma_pnl", "vega_pnl", "theta_pnl")] == pytest.approx(expected, rel=1e-5)
    assert row["unexplained_pnl"] == pytest.approx(330 - sum(expected), abs=1e-3)


def test_marks_scale_by_quantity_and_contract_size(spark, book):
    quotes, positions = book
    rows = {r["position_id"]: r for r in risk.mark_positions(positions, risk.latest_mark_quotes(quotes)).collect()}
    assert rows[1]["quote_id"] == 3 and rows[1]["position_value"] == pytest.approx(3 * 5.2 * 100)
    assert rows[2]["position_delta"] == pytest.approx(-200 * price_and_greeks(50.0, 50.0, TUESDAY, 0.40, False)[1], rel=1e-5)
    assert rows[3]["position_delta"] is None


def test_signal_outcomes_take_the_next_liquid_quote(spark, small_dir):
    from chainlab.plans import quote_jobs, tables

    outcomes = quote_jobs.signal_outcomes(spark, small_dir).collect()
    contracts = {}
    for r in tables.quotes(spark, small_dir).collect():
        if r["volume"] and r["bid"] > 0 and r["ask"] > 0:
            key = (r["symbol"], r["expiration"], r["option_type"], r["strike"])
            contracts.setdefault(key, []).append((r["as_of"], r["quote_id"], (r["bid"] + r["ask"]) / 2))
    following = {}
    for rows in contracts.values():
        rows.sort()
        following |= {now[1]: later for now, later in zip(rows, [*rows[1:], None])}
    assert outcomes
    for r in outcomes:
        later = following[r["quote_id"]]
        assert r["exit_quote_id"] == (later[1] if later else None)
        if later:
            gain = (later[2] - r["mid_price"]) / r["mid_price"] * (1 if r["deviation"] > 0 else -1)
            assert r["realised_return"] == pytest.approx(gain) and r["profitable"] == (gain > 0)
