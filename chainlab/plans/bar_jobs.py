"""Jobs over the clean daily bars and the volatility index.

Each job takes (spark, root) where root is the folder of landed tables. The SQL constants
state the same results in plain SQL over the landed tables and serve as cross-checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chainlab.operators import bars as b
from chainlab.plans import tables
from chainlab.plans.tables import CLEAN_BARS_CTE, CLEAN_VIX_CTE
from chainlab.session import run_folder
from chainlab.sources import sinks
from chainlab.sources.ingest import BAR_COLUMNS, VIX_COLUMNS, clean_bars, clean_vix, quarantined_bars, quarantined_vix
from chainlab.sources.stores import merge_table

KEY = ["symbol", "bar_date"]


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return tables.bars(spark, root)


def ingest_daily_bars(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge delivered bars into the bar table of ``store``: per (symbol, bar_date) the latest good restatement."""
    store = store or run_folder(spark, "ingest_daily_bars")
    return merge_table(tables.raw(spark, root, "daily_bars"), store, "daily_bars", BAR_COLUMNS, clean_bars, quarantined_bars)


INGEST_DAILY_BARS_SQL = "WITH " + CLEAN_BARS_CTE + "SELECT * FROM clean_bars"


def ingest_vix_daily(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge delivered index days into the index table of ``store``, one valid row per day."""
    store = store or run_folder(spark, "ingest_vix_daily")
    return merge_table(tables.raw(spark, root, "vix_daily"), store, "vix_daily", VIX_COLUMNS, clean_vix, quarantined_vix)


INGEST_VIX_DAILY_SQL = "WITH " + CLEAN_VIX_CTE + "SELECT * FROM clean_vix"


# The symbols followed by default.
DEFAULT_SYMBOLS = ("AAPL", "GOOGL", "MSFT", "TSLA", "SPY")


def scan_bars(spark: SparkSession, root: str, symbols=DEFAULT_SYMBOLS, years: int = 2, months: int = 0, days: int = 0,
              end: dt.date | None = None) -> DataFrame:
    """Clean bars of the chosen symbols over the trailing period up to ``end``, by default the latest clean bar."""
    if end is None:
        end = sinks.latest_bar_date(spark, root)
    return sinks.scan_bars(spark, root, symbols, sinks.period_start(end, years, months, days), end).select(
        *KEY, "open", "high", "low", "close", "volume", "dividend")


SCAN_BARS_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT symbol, bar_date, open, high, low, close, volume, dividend FROM clean_bars
WHERE symbol IN ('AAPL', 'GOOGL', 'MSFT', 'TSLA', 'SPY') AND bar_date >= (SELECT max(bar_date) FROM clean_bars) - INTERVAL 2 YEAR
"""


def returns(spark: SparkSession, root: str) -> DataFrame:
    return b.with_returns(_bars(spark, root)).select(*KEY, "ret", "log_return")


_W = "WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)"
_PREV = "lag(close) OVER w"
RETURNS_SQL = "WITH " + CLEAN_BARS_CTE + f"""
SELECT symbol, bar_date, close / {_PREV} - 1 AS ret, ln(close / {_PREV}) AS log_return FROM clean_bars {_W}
"""

# Clean bars with their simple return, shared by the return-based checks.
_RET_CTE = "WITH " + CLEAN_BARS_CTE + f""",
r AS (SELECT *, close / {_PREV} - 1 AS ret FROM clean_bars {_W})
"""


def _roll(agg: str, col: str, n: int, source: str | None = None) -> str:
    source = source or col
    fr = f"(PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({source}) OVER {fr} >= {n} THEN {agg}({col}) OVER {fr} END"


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    df = b.with_realized_volatility(b.with_returns(_bars(spark, root)))
    return df.select(*KEY, *[f"rv_{n}d" for n in b.RV_WINDOWS])


REALIZED_VOLATILITY_SQL = _RET_CTE + "SELECT symbol, bar_date, " + ", ".join(
    f"{_roll('stddev_samp', 'ret', n)} * sqrt(252) AS rv_{n}d" for n in b.RV_WINDOWS) + " FROM r"


def volatility_rank(spark: SparkSession, root: str) -> DataFrame:
    df = b.with_volatility_rank(b.with_realized_volatility(b.with_returns(_bars(spark, root))))
    return df.select(*KEY, *[f"rv_{n}d_rank" for n in b.RV_WINDOWS])


_RANK_FRAME = "(PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)"
VOLATILITY_RANK_SQL = _RET_CTE + ", v AS (SELECT symbol, bar_date, " + ", ".join(
    f"round({_roll('stddev_samp', 'ret', n)} * sqrt(252), 12) AS rv_{n}d" for n in b.RV_WINDOWS) + " FROM r)\n" + \
    "SELECT symbol, bar_date, " + ", ".join(
    f"""CASE WHEN count(rv_{n}d) OVER {_RANK_FRAME} >= 252 AND rv_{n}d IS NOT NULL THEN
          (len(list_filter(list(rv_{n}d) OVER {_RANK_FRAME}, lambda x: x < rv_{n}d))
           + (len(list_filter(list(rv_{n}d) OVER {_RANK_FRAME}, lambda x: x = rv_{n}d)) + 1) / 2.0) / 252 END AS rv_{n}d_rank"""
    for n in b.RV_WINDOWS) + " FROM v"


def ewma_volatility(spark: SparkSession, root: str, span: int = 30) -> DataFrame:
    df = b.with_ewma_volatility(b.with_returns(_bars(spark, root)), span)
    return df.select(*KEY, f"ewma_vol_{span}")


def garman_klass(spark: SparkSession, root: str) -> DataFrame:
    return b.with_garman_klass(_bars(spark, root)).select(*KEY, "gk_vol")


GARMAN_KLASS_SQL = "WITH " + CLEAN_BARS_CTE + """,
g AS (SELECT symbol, bar_date, 0.5 * ln(high / low) ^ 2 - (2 * ln(2) - 1) * ln(close / open) ^ 2 AS rad FROM clean_bars)
SELECT symbol, bar_date, CASE WHEN rad >= 0 THEN sqrt(rad) * sqrt(252) END AS gk_vol FROM g
"""


def volatility_clustering(spark: SparkSession, root: str) -> DataFrame:
    return b.with_volatility_clustering(b.with_returns(_bars(spark, root))).select(*KEY, "vol_cluster", "vol_clustering")


VOLATILITY_CLUSTERING_SQL = _RET_CTE + f""", a AS (SELECT symbol, bar_date, abs(ret) AS x, {_roll('avg', 'abs(ret)', 20, 'ret')} AS m FROM r)
SELECT symbol, bar_date, CASE WHEN x > m THEN 1 ELSE 0 END AS vol_cluster, CASE WHEN x > 1.5 * m THEN 1 ELSE 0 END AS vol_clustering FROM a
"""


def volatility_regime(spark: SparkSession, root: str) -> DataFrame:
    return b.with_volatility_regime(b.with_returns(_bars(spark, root))).select(*KEY, "vol_regime", "high_vol_regime")


VOLATILITY_REGIME_SQL = _RET_CTE + f""", s AS (SELECT symbol, bar_date, {_roll('stddev_samp', 'ret', 10)} AS s10, {_roll('stddev_samp', 'ret', 60)} AS s60 FROM r)
SELECT symbol, bar_date, CASE WHEN s10 > s60 THEN 1 ELSE 0 END AS vol_regime, CASE WHEN s10 > 1.5 * s60 THEN 1 ELSE 0 END AS high_vol_regime FROM s
"""


def jumps(spark: SparkSession, root: str) -> DataFrame:
    return b.with_jumps(b.with_returns(_bars(spark, root))).select(*KEY, "jump", "jump_intensity")


JUMPS_SQL = _RET_CTE + f""", j AS (SELECT symbol, bar_date, CASE WHEN abs(ret) > 3 * ({_roll('stddev_samp', 'ret', 60)}) THEN 1 ELSE 0 END AS jump FROM r)
SELECT symbol, bar_date, jump, CASE WHEN count(*) OVER f >= 20 THEN CAST(sum(jump) OVER f AS BIGINT) END AS jump_intensity
FROM j WINDOW f AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def momentum(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"momentum_{n}d" for n in b.MOMENTUM_LAGS] + ["roc_10d"]
    return b.with_momentum(_bars(spark, root)).select(*KEY, *cols)


MOMENTUM_SQL = "WITH " + CLEAN_BARS_CTE + "SELECT symbol, bar_date, " + ", ".join(
    f"close / lag(close, {n}) OVER w - 1 AS momentum_{n}d" for n in b.MOMENTUM_LAGS
) + f", 100 * (close / lag(close, 10) OVER w - 1) AS roc_10d FROM clean_bars {_W}"


def sma(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"sma_{n}" for n in b.MA_WINDOWS] + [f"price_to_sma_{n}" for n in b.MA_WINDOWS]
    return b.with_sma(_bars(spark, root)).select(*KEY, *cols)


SMA_SQL = "WITH " + CLEAN_BARS_CTE + ", s AS (SELECT symbol, bar_date, close, " + ", ".join(
    f"{_roll('avg', 'close', n)} AS sma_{n}" for n in b.MA_WINDOWS) + " FROM clean_bars)\nSELECT symbol, bar_date, " + ", ".join(
    f"sma_{n}" for n in b.MA_WINDOWS) + ", " + ", ".join(f"close / sma_{n} AS price_to_sma_{n}" for n in b.MA_WINDOWS) + " FROM s"


def ema(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"ema_{n}" for n in b.MA_WINDOWS] + [f"price_to_ema_{n}" for n in b.MA_WINDOWS]
    return b.with_ema_set(_bars(spark, root)).select(*KEY, *cols)


def macd(spark: SparkSession, root: str) -> DataFrame:
    return b.with_macd(_bars(spark, root)).select(*KEY, "macd", "macd_signal", "macd_histogram")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    return b.with_bollinger_bands(_bars(spark, root)).select(
        *KEY, "bb_middle", "bb_upper", "bb_lower", "bb_position", "bb_squeeze")


BOLLINGER_BANDS_SQL = "WITH " + CLEAN_BARS_CTE + f""",
s AS (SELECT symbol, bar_date, close, {_roll('avg', 'close', 20)} AS m, {_roll('stddev_samp', 'close', 20)} AS sd FROM clean_bars)
SELECT symbol, bar_date, m AS bb_middle, m + 2 * sd AS bb_upper, m - 2 * sd AS bb_lower,
       (close - (m - 2 * sd)) / NULLIF(4 * sd, 0) AS bb_position, (4 * sd) / m AS bb_squeeze FROM s
"""


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return b.with_rsi(_bars(spark, root)).select(*KEY, "rsi", "rsi_oversold", "rsi_overbought")


RSI_SQL = "WITH " + CLEAN_BARS_CTE + f""",
d AS (SELECT symbol, bar_date, coalesce(close - {_PREV}, 0) AS diff FROM clean_bars {_W}),
g AS (SELECT symbol, bar_date, {_roll('avg', 'greatest(diff, 0)', 14, 'diff')} AS g, {_roll('avg', 'greatest(-diff, 0)', 14, 'diff')} AS l FROM d),
x AS (SELECT symbol, bar_date, 100 * g / NULLIF(g + l, 0) AS rsi FROM g)
SELECT symbol, bar_date, rsi, CASE WHEN rsi < 30 THEN 1 ELSE 0 END AS rsi_oversold, CASE WHEN rsi > 70 THEN 1 ELSE 0 END AS rsi_overbought FROM x
"""


def stochastic(spark: SparkSession, root: str) -> DataFrame:
    return b.with_stochastic(_bars(spark, root)).select(*KEY, "stoch_k", "stoch_d")


_HL_CTE = "WITH " + CLEAN_BARS_CTE + f""",
h AS (SELECT symbol, bar_date, close, {_roll('max', 'high', 14, '1')} AS hh, {_roll('min', 'low', 14, '1')} AS ll FROM clean_bars)
"""
STOCHASTIC_SQL = _HL_CTE + f""", k AS (SELECT symbol, bar_date, 100 * (close - ll) / NULLIF(hh - ll, 0) AS stoch_k FROM h)
SELECT symbol, bar_date, stoch_k, {_roll('avg', 'stoch_k', 3)} AS stoch_d FROM k
"""


def williams_r(spark: SparkSession, root: str) -> DataFrame:
    return b.with_williams_r(_bars(spark, root)).select(*KEY, "williams_r")


WILLIAMS_R_SQL = _HL_CTE + "SELECT symbol, bar_date, -100 * (hh - close) / NULLIF(hh - ll, 0) AS williams_r FROM h"


def atr(spark: SparkSession, root: str) -> DataFrame:
    return b.with_atr(_bars(spark, root)).select(*KEY, "true_range", "atr_14")


ATR_SQL = "WITH " + CLEAN_BARS_CTE + f""",
t AS (SELECT symbol, bar_date, CASE WHEN {_PREV} IS NOT NULL THEN greatest(high - low, abs(high - {_PREV}), abs(low - {_PREV})) END AS true_range
      FROM clean_bars {_W})
SELECT symbol, bar_date, true_range, {_roll('avg', 'true_range', 14)} AS atr_14 FROM t
"""


def volume_indicators(spark: SparkSession, root: str) -> DataFrame:
    return b.with_volume_indicators(_bars(spark, root)).select(*KEY, "volume_sma_20", "volume_ratio", "price_volume", "vroc")


VOLUME_INDICATORS_SQL = "WITH " + CLEAN_BARS_CTE + f""",
v AS (SELECT symbol, bar_date, close, CAST(volume AS DOUBLE) AS vol, {_roll('avg', 'CAST(volume AS DOUBLE)', 20, 'volume')} AS vs,
             CAST(lag(volume, 10) OVER w AS DOUBLE) AS v10 FROM clean_bars {_W})
SELECT symbol, bar_date, vs AS volume_sma_20, vol / NULLIF(vs, 0) AS volume_ratio, close * vol AS price_volume,
       vol / NULLIF(v10, 0) - 1 AS vroc FROM v
"""


def obv(spark: SparkSession, root: str) -> DataFrame:
    return b.with_obv(_bars(spark, root)).select(*KEY, "obv")


OBV_SQL = "WITH " + CLEAN_BARS_CTE + f""",
t AS (SELECT symbol, bar_date, volume * CAST(sign(close - {_PREV}) AS BIGINT) AS term FROM clean_bars {_W})
SELECT symbol, bar_date, CASE WHEN term IS NOT NULL THEN CAST(sum(term) OVER (PARTITION BY symbol ORDER BY bar_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS obv FROM t
"""


def trend_regime(spark: SparkSession, root: str) -> DataFrame:
    return b.with_trend_regime(_bars(spark, root)).select(*KEY, "trend_bullish", "trend_strength", "momentum_regime")


TREND_REGIME_SQL = "WITH " + CLEAN_BARS_CTE + f""",
s AS (SELECT symbol, bar_date, {_roll('avg', 'close', 20)} AS s20, {_roll('avg', 'close', 50)} AS s50,
             close / lag(close, 20) OVER w - 1 AS m FROM clean_bars {_W})
SELECT symbol, bar_date, CASE WHEN s20 > s50 THEN 1 ELSE 0 END AS trend_bullish, (s20 - s50) / s50 AS trend_strength,
       CASE WHEN m > 0.05 THEN 1 WHEN m < -0.05 THEN -1 ELSE 0 END AS momentum_regime FROM s
"""


def drawdown_regime(spark: SparkSession, root: str) -> DataFrame:
    return b.with_drawdown_regime(_bars(spark, root)).select(*KEY, "drawdown", "stress_regime")


DRAWDOWN_REGIME_SQL = "WITH " + CLEAN_BARS_CTE + f""",
d AS (SELECT symbol, bar_date, close / ({_roll('max', 'close', 252)}) - 1 AS drawdown FROM clean_bars)
SELECT symbol, bar_date, drawdown, CASE WHEN drawdown < -0.1 THEN 1 ELSE 0 END AS stress_regime FROM d
"""

LAG_COLUMNS = [f"{c}_{s}" for c in ("close", "volume") for s in
               ("lag_1", "lag_2", "lag_3", "lag_5", "lag_10", "rolling_mean_5", "rolling_std_5", "rolling_max_5", "rolling_min_5")]


def lagged_features(spark: SparkSession, root: str, columns=("close", "volume"), lags=(1, 2, 3, 5, 10)) -> DataFrame:
    df = b.with_lagged_features(_bars(spark, root), columns, lags)
    keep = [c for c in df.columns if "_lag_" in c or "_rolling_" in c]
    return df.select(*KEY, *keep)


LAGGED_FEATURES_SQL = "WITH " + CLEAN_BARS_CTE + "SELECT symbol, bar_date, " + ", ".join(
    [f"lag({c}, {k}) OVER w AS {c}_lag_{k}" for c in ("close",) for k in (1, 2, 3, 5, 10)]
    + [f"{_roll(a, 'CAST(close AS DOUBLE)', 5, 'close')} AS close_rolling_{n}_5" for a, n in
       (("avg", "mean"), ("stddev_samp", "std"), ("max", "max"), ("min", "min"))]
    + [f"lag(volume, {k}) OVER w AS volume_lag_{k}" for k in (1, 2, 3, 5, 10)]
    + [f"{_roll(a, 'CAST(volume AS DOUBLE)', 5, 'volume')} AS volume_rolling_{n}_5" for a, n in
       (("avg", "mean"), ("stddev_samp", "std"), ("max", "max"), ("min", "min"))]
) + f" FROM clean_bars {_W}"

CALENDAR_COLUMNS = ["year", "month", "day", "dayofweek", "dayofyear", "quarter", "is_monday", "is_friday",
                    "is_month_start", "is_month_end", "is_quarter_end", "month_sin", "month_cos", "dow_sin", "dow_cos"]


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return b.with_calendar_features(_bars(spark, root)).select(*KEY, *CALENDAR_COLUMNS)


CALENDAR_FEATURES_SQL = "WITH " + CLEAN_BARS_CTE + """,
c AS (SELECT symbol, bar_date, CAST(year(bar_date) AS INTEGER) AS year, CAST(month(bar_date) AS INTEGER) AS month,
             CAST(day(bar_date) AS INTEGER) AS day, CAST(isodow(bar_date) - 1 AS INTEGER) AS dayofweek,
             CAST(dayofyear(bar_date) AS INTEGER) AS dayofyear, CAST(quarter(bar_date) AS INTEGER) AS quarter,
             bar_date = last_day(bar_date) AS me FROM clean_bars)
SELECT symbol, bar_date, year, month, day, dayofweek, dayofyear, quarter,
       CASE WHEN dayofweek = 0 THEN 1 ELSE 0 END AS is_monday, CASE WHEN dayofweek = 4 THEN 1 ELSE 0 END AS is_friday,
       CASE WHEN day = 1 THEN 1 ELSE 0 END AS is_month_start, CASE WHEN me THEN 1 ELSE 0 END AS is_month_end,
       CASE WHEN me AND month IN (3, 6, 9, 12) THEN 1 ELSE 0 END AS is_quarter_end,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(2 * pi() * dayofweek / 7) AS dow_sin, cos(2 * pi() * dayofweek / 7) AS dow_cos
FROM c
"""


def vix_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return b.vix_sentiment(tables.vix(spark, root))


_VIX_SENTIMENT_BODY = """
vs AS (SELECT bar_date, close AS vix_level,
              CASE WHEN count(*) OVER f >= 30 AND max(close) OVER f <> min(close) OVER f
                   THEN (close - min(close) OVER f) / (max(close) OVER f - min(close) OVER f) END AS vix_percentile,
              CASE WHEN close > 25 THEN 'high' WHEN close > 20 THEN 'medium' ELSE 'low' END AS market_fear
       FROM clean_vix WINDOW f AS (ORDER BY bar_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
"""
VIX_SENTIMENT_SQL = "WITH " + CLEAN_VIX_CTE + "," + _VIX_SENTIMENT_BODY + "SELECT * FROM vs"


def stock_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return b.with_stock_sentiment(_bars(spark, root)).select(
        *KEY, "volume_sentiment", "momentum_sentiment", "overall_sentiment")


_STOCK_SENTIMENT_BODY = f"""
ss AS (SELECT symbol, bar_date,
              CASE WHEN volume IS NOT NULL THEN least(greatest(CAST(volume AS DOUBLE) / NULLIF({_roll('avg', 'CAST(volume AS DOUBLE)', 10, 'volume')}, 0) / 2, 0), 1) END AS volume_sentiment,
              least(greatest((close / lag(close, 4) OVER w - 1 + 0.1) / 0.2, 0), 1) AS momentum_sentiment,
              0.5 AS overall_sentiment
       FROM clean_bars {_W})
"""
STOCK_SENTIMENT_SQL = "WITH " + CLEAN_BARS_CTE + "," + _STOCK_SENTIMENT_BODY + "SELECT * FROM ss"


def sentiment_features(spark: SparkSession, root: str) -> DataFrame:
    df = b.with_sentiment_features(_bars(spark, root), b.vix_sentiment(tables.vix(spark, root)))
    return df.select(*KEY, "sentiment_market_fear", "sentiment_composite", "sentiment_extreme")


SENTIMENT_FEATURES_SQL = "WITH " + CLEAN_BARS_CTE + "," + CLEAN_VIX_CTE + "," + _VIX_SENTIMENT_BODY + "," + \
    _STOCK_SENTIMENT_BODY + """,
j AS (SELECT ss.*, CASE WHEN ss.symbol = 'SPY' THEN vs.vix_level END AS vl,
             CASE WHEN ss.symbol = 'SPY' THEN vs.vix_percentile END AS vp,
             CASE WHEN ss.symbol = 'SPY' AND vs.market_fear IS NOT NULL
                  THEN CASE vs.market_fear WHEN 'high' THEN 0.8 WHEN 'medium' THEN 0.5 WHEN 'low' THEN 0.2 ELSE 0.5 END END AS mf
      FROM ss LEFT JOIN vs USING (bar_date)),
c AS (SELECT symbol, bar_date, mf,
             (coalesce(volume_sentiment, 0) + coalesce(momentum_sentiment, 0) + coalesce(overall_sentiment, 0)
              + coalesce(vl, 0) + coalesce(vp, 0) + coalesce(mf, 0))
             / NULLIF((volume_sentiment IS NOT NULL)::INT + (momentum_sentiment IS NOT NULL)::INT + (overall_sentiment IS NOT NULL)::INT
              + (vl IS NOT NULL)::INT + (vp IS NOT NULL)::INT + (mf IS NOT NULL)::INT, 0) AS comp FROM j)
SELECT symbol, bar_date, mf AS sentiment_market_fear, comp AS sentiment_composite,
       CASE WHEN comp > 0.7 OR comp < 0.3 THEN 1 ELSE 0 END AS sentiment_extreme FROM c
"""


def bar_indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """Every indicator of every clean bar: the history half of the quote feature table."""
    return b.indicator_table(_bars(spark, root), b.vix_sentiment(tables.vix(spark, root)))



