"""Exponential averages against pandas' adjusted ewm on the landed bars."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chainlab.operators import bars as b
from chainlab.plans import tables


@pytest.fixture(scope="module")
def indicators(spark, small_dir):
    df = b.with_macd(b.with_ema_set(b.with_ewma_volatility(b.with_returns(tables.bars(spark, small_dir)))))
    cols = ["symbol", "bar_date", "close", "ret", "ewma_vol_30", "macd", "macd_signal"] + [f"ema_{n}" for n in b.MA_WINDOWS]
    return df.select(*cols).toPandas().sort_values(["symbol", "bar_date"])


def test_ema_matches_pandas(indicators):
    for _, part in indicators.groupby("symbol"):
        for n in b.MA_WINDOWS:
            want = part["close"].ewm(span=n, adjust=True).mean().to_numpy()
            assert part[f"ema_{n}"].to_numpy() == pytest.approx(want, rel=1e-10)


def test_macd_and_ewma_volatility_match_pandas(indicators):
    for _, part in indicators.groupby("symbol"):
        close = part["close"]
        macd = close.ewm(span=12, adjust=True).mean() - close.ewm(span=26, adjust=True).mean()
        assert part["macd"].to_numpy() == pytest.approx(macd.to_numpy(), rel=1e-9, abs=1e-9)
        signal = macd.ewm(span=9, adjust=True).mean()
        assert part["macd_signal"].to_numpy() == pytest.approx(signal.to_numpy(), rel=1e-9, abs=1e-9)
        vol = (part["ret"].ewm(span=30, adjust=True).std() * math.sqrt(252)).to_numpy()
        got = part["ewma_vol_30"].to_numpy(dtype=float)
        both = ~np.isnan(vol)
        assert np.isnan(got[~both]).all()
        assert got[both] == pytest.approx(vol[both], rel=1e-8, abs=1e-12)


def test_long_history_crosses_blocks(spark):
    # A made-up random walk longer than the largest block, so carries between blocks are used.
    import datetime

    import pandas as pd

    rng = np.random.default_rng(9)
    n = 9000
    close = 100.0 * np.exp(np.cumsum(rng.normal(0, 0.01, n)))
    start = datetime.date(2000, 1, 3)
    pdf = pd.DataFrame({"symbol": "LONG", "bar_date": [start + datetime.timedelta(days=i) for i in range(n)], "close": close})
    df = b.with_emas(spark.createDataFrame(pdf), "close", {"e5": 5, "e50": 50, "e200": 200})
    got = df.toPandas().sort_values("bar_date")
    for name, span in (("e5", 5), ("e50", 50), ("e200", 200)):
        want = pd.Series(close).ewm(span=span, adjust=True).mean().to_numpy()
        assert got[name].to_numpy() == pytest.approx(want, rel=1e-10)
