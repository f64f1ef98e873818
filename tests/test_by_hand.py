"""Jobs over small made-up markets, against figures worked out here with plain arithmetic."""

from __future__ import annotations

import datetime as dt
import glob
from math import erf, exp, log, log1p, pi, sqrt

import numpy as np
import pytest

from chainlab.plans import feature_jobs, quote_jobs, risk_jobs
from chainlab.sources.readers import TABLES

AS_OF = dt.datetime(2024, 12, 2, 10)
EXPIRATION = dt.date(2025, 1, 1)
DAYS = 29  # whole days from the snapshot to the start of the expiration day
RATE = 0.05


def black_scholes(spot: float, strike: float, sigma: float, sign: int, years: float = DAYS / 365) -> dict[str, float]:
    def below(x: float) -> float:
        return (1 + erf(x / sqrt(2))) / 2

    d1 = (log(spot / strike) + (RATE + sigma**2 / 2) * years) / (sigma * sqrt(years))
    d2, density, paid = d1 - sigma * sqrt(years), exp(-d1 * d1 / 2) / sqrt(2 * pi), strike * exp(-RATE * years)
    return {
        "price": sign * (spot * below(sign * d1) - paid * below(sign * d2)), "delta": sign * below(sign * d1),
        "gamma": density / (spot * sigma * sqrt(years)), "vega": spot * density * sqrt(years) / 100,
        "theta": (-spot * density * sigma / (2 * sqrt(years)) - sign * RATE * paid * below(sign * d2)) / 365,
        "rho": sign * years * paid * below(sign * d2) / 100,
    }


def quote(quote_id: int, option_type: str, strike: float, bid: float, ask: float, **other) -> dict:
    return {"quote_id": quote_id, "symbol": "AAA", "as_of": AS_OF, "expiration": str(EXPIRATION), "option_type": option_type, "strike": strike,
            "bid": bid, "ask": ask, "volume": 10, "open_interest": 5, "implied_vol": 0.3, "spot": 100.0, "last_trade_ts": AS_OF, "received_at": AS_OF, **other}


def land(spark, folder, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        schema = TABLES[name]
        spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


CALL, PUT = black_scholes(100, 100, 0.3, 1), black_scholes(100, 95, 0.3, -1)


@pytest.fixture()
def books(spark, tmp_path) -> str:
    def position(position_id, book, option_type, strike, quantity):
        return {"position_id": position_id, "portfolio_id": book, "symbol": "AAA", "expiration": EXPIRATION, "option_type": option_type,
                "strike": strike, "quantity": quantity, "opened_at": AS_OF}

    return land(
        spark, tmp_path, option_quotes=[quote(1, "call", 100.0, 3.0, 3.4), quote(2, "put", 95.0, 1.0, 1.2)],
        book_positions=[position(1, 1, "call", 100.0, 3), position(2, 1, "put", 95.0, -2), position(3, 1, "call", 100.5, 7), position(4, 2, "call", 100.0, 120)])


def test_net_greeks_of_a_book(spark, books):
    found = {r.portfolio_id: r for r in risk_jobs.portfolio_greeks(spark, books).collect()}
    assert found[1].n_positions == 2 and found[2].n_positions == 1
    for greek in ("delta", "gamma", "theta", "vega", "rho"):
        assert found[1][greek] == pytest.approx(3 * CALL[greek] - 2 * PUT[greek])
        assert found[2][greek] == pytest.approx(120 * CALL[greek])


def test_risk_alerts_by_their_limits(spark, books):
    found = {r.portfolio_id: r for r in risk_jobs.portfolio_risk_alerts(spark, books).collect()}
    assert (found[1].position_count, found[1].unpriced_count, found[2].unpriced_count) == (3, 1, 0)
    assert found[1].total_value == pytest.approx((3 * 3.2 - 2 * 1.1) * 100)
    assert found[1].total_theta == pytest.approx((3 * CALL["theta"] - 2 * PUT["theta"]) * 100)
    assert (found[1].delta_alert, found[1].gamma_alert, found[1].theta_alert) == (False, False, False)
    # 120 calls: delta about 6,400, gamma about 550 and theta about -700 dollars.
    assert (found[2].delta_alert, found[2].gamma_alert, found[2].theta_alert) == (True, 12000 * CALL["gamma"] > 500, True)


def test_stress_reprices_every_scenario(spark, books):
    rows = [r for r in risk_jobs.stress_test(spark, books).collect() if r.portfolio_id == 1]
    assert len(rows) == 35
    for r in rows:
        def gain(strike, sign, base):
            shocked = black_scholes(100 * (1 + r.price_shock), strike, 0.3 * (1 + r.vol_shock), sign)["price"]
            return max(shocked, 0.01) - base["price"]

        assert r.pnl == pytest.approx(3 * gain(100, 1, CALL) - 2 * gain(95, -1, PUT), abs=1e-6)


def test_watched_contracts_with_a_signal(spark, tmp_path):
    fair = CALL["price"]
    quotes = [quote(1, "call", 100.0, fair * 0.9, fair * 0.9), quote(2, "put", 95.0, PUT["price"], PUT["price"]),
              quote(3, "call", 100.0, 9.0, 9.0, as_of=AS_OF - dt.timedelta(hours=1))]

    def watch(watch_id, symbol, strike, option_type, expiration=str(EXPIRATION)):
        return {"watch_id": watch_id, "symbol": symbol, "strike": strike, "option_type": option_type, "expiration": expiration, "added_at": AS_OF, "note": ""}

    root = land(spark, tmp_path, option_quotes=quotes, watchlist=[
        watch(1, " aaa", 100.0, "Call "), watch(2, "AAA", 95.0, "put"), watch(3, "AAA", 101.0, "call"), watch(4, "AAA", 100.0, "call", "2025/01/01")])
    (row,) = risk_jobs.watchlist_signals(spark, root).collect()  # the put is priced fairly, the others match nothing
    assert (row.watch_id, row.quote_id, row.as_of, row.confidence, row.signal_strength, row.recommendation) == (1, 1, AS_OF, 0.5, "strong", "BUY")
    assert row.deviation == pytest.approx(1 / 0.9 - 1)


def test_greek_and_interaction_features(spark, books):
    features = {r.quote_id: r for r in quote_jobs.greek_features(spark, books).collect()}
    products = {r.quote_id: r for r in quote_jobs.interaction_features(spark, books).collect()}
    for quote_id, greeks, strike, mid in ((1, CALL, 100, 3.2), (2, PUT, 95, 1.1)):
        row = features[quote_id]
        assert [row[g] for g in ("delta", "gamma", "vega", "theta", "rho")] == pytest.approx([greeks[g] for g in ("delta", "gamma", "vega", "theta", "rho")])
        assert row.price_deviation == pytest.approx((mid - greeks["price"]) / greeks["price"])
        row = products[quote_id]
        assert [row.delta_moneyness, row.vega_iv, row.theta_time, row.gamma_volume] == pytest.approx(
            [greeks["delta"] * strike / 100, greeks["vega"] * 0.3, greeks["theta"] * DAYS / 365, greeks["gamma"] * log1p(10)])


def test_features_ranked_by_their_f_score(spark, tmp_path):
    rng = np.random.default_rng(3)
    mids = rng.uniform(1, 9, 40)
    strikes, volumes = 100 + mids + rng.normal(0, 0.5, 40), rng.integers(1, 99, 40)
    root = land(spark, tmp_path, option_quotes=[quote(i, "call", float(strikes[i]), float(mids[i]), float(mids[i]), volume=int(volumes[i])) for i in range(40)])
    found = {r.feature: r for r in feature_jobs.select_features(spark, root, k=1).collect()}
    for name, values in (("strike", strikes), ("volume", volumes)):
        square = np.corrcoef(values, mids)[0, 1] ** 2
        assert found[name].f_score == pytest.approx(square / (1 - square) * 38)
    assert found["strike"].f_rank == 1 and [f for f, r in found.items() if r.selected] == ["strike"]
    assert found["spot"].f_score == 0  # the same in all rows


def prediction(i: int, model: str, actual: float, predicted: float | None, bs_price: float, split: str = "test") -> dict:
    return {"pred_id": i, "sample_id": i % 10, "model_name": model, "symbol": "AAA", "option_type": "call", "scored_at": AS_OF, "split": split,
            "actual": actual, "predicted": predicted, "bs_price": bs_price}


def test_feature_row_of_a_quote(spark, tmp_path):
    days = [dt.date(2024, 11, 1) + dt.timedelta(days=i) for i in range(32) if (dt.date(2024, 11, 1) + dt.timedelta(days=i)).weekday() < 5]
    closes = {day: 90.0 + i for i, day in enumerate(days)}  # the last bar is of the snapshot's own day and closes after it
    bars = [{"symbol": "AAA", "bar_date": day, "open": c, "high": c + 1, "low": c - 1, "close": c, "volume": 100, "dividend": 0.0, "loaded_at": AS_OF} for day, c in closes.items()]
    vix = [{"bar_date": day, "open": 20.0, "high": 21.0, "low": 19.0, "close": 20.0} for day in days]
    root = land(spark, tmp_path, daily_bars=bars, vix_daily=vix, option_quotes=[quote(1, "call", 100.0, 3.0, 3.4), quote(2, "call", 105.0, 1.0, 1.2, implied_vol=None)])
    found = {r.quote_id: r for r in feature_jobs.build_feature_table(spark, root).collect()}
    visible = max(day for day in days if day < AS_OF.date())
    recent = [closes[day] for day in days if day <= visible][-5:]
    assert found[1].hist_bar_date == found[2].hist_bar_date == visible
    assert found[1].hist_sma_5 == pytest.approx(sum(recent) / 5)
    # The second quote has no volatility of its own and takes that of the strike before it.
    assert found[2].delta == pytest.approx(black_scholes(100, 105, 0.3, 1)["delta"])
    assert found[1].days_to_expiry == DAYS and found[1].moneyness == 1.0
