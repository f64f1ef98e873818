"""Jobs over books, the volatility surface, history joins and the watchlist.

Each job takes (spark, root) where root is the folder of landed tables. The SQL constants
state the same results in plain SQL over the landed tables and serve as cross-checks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlab.operators import asof, risk, surface
from chainlab.operators.bars import with_returns
from chainlab.operators.pricing import batch_pricing
from chainlab.operators.quotes import mid_price, near_money
from chainlab.operators.signals import classify_deviation, drop_weak
from chainlab.plans import tables
from chainlab.plans.tables import CLEAN_BARS_CTE, CLEAN_QUOTES_CTE
from chainlab.session import run_folder
from chainlab.sources.ingest import normalise_option_type, parse_expiration


def asof_history_join(spark: SparkSession, root: str) -> DataFrame:
    df = asof.asof_history_join(tables.quotes(spark, root), tables.bars(spark, root), ["close"])
    return df.select("quote_id", "hist_bar_date", "hist_close")


ASOF_HISTORY_JOIN_SQL = "WITH " + CLEAN_QUOTES_CTE + "," + CLEAN_BARS_CTE + """
SELECT q.quote_id, b.bar_date AS hist_bar_date, b.close AS hist_close
FROM clean_quotes q ASOF LEFT JOIN clean_bars b
  ON q.symbol = b.symbol AND q.as_of >= CAST(b.bar_date AS TIMESTAMP) + INTERVAL 16 HOUR
"""


def attach_spot(spark: SparkSession, root: str) -> DataFrame:
    return asof.attach_spot(tables.quotes(spark, root), tables.bars(spark, root)).select(
        "quote_id", "spot_used", "spot_source")


ATTACH_SPOT_SQL = "WITH " + CLEAN_QUOTES_CTE + "," + CLEAN_BARS_CTE + """
SELECT q.quote_id, coalesce(q.spot, b.close) AS spot_used,
       CASE WHEN q.spot IS NOT NULL THEN 'quote' WHEN b.close IS NOT NULL THEN 'bar' END AS spot_source
FROM clean_quotes q ASOF LEFT JOIN clean_bars b
  ON q.symbol = b.symbol AND q.as_of >= CAST(b.bar_date AS TIMESTAMP) + INTERVAL 16 HOUR
"""


def _book(spark: SparkSession, root: str, mark_time=None):
    quotes = tables.quotes(spark, root)
    positions = tables.raw(spark, root, "book_positions")
    # Without a mark time every quote is at or before the latest snapshot, so no filter is needed.
    return positions, risk.latest_mark_quotes(quotes, mark_time)


def mark_positions(spark: SparkSession, root: str, mark_time=None) -> DataFrame:
    positions, marks = _book(spark, root, mark_time)
    return risk.mark_positions(positions, marks)


def unpriced_positions(spark: SparkSession, root: str, mark_time=None) -> DataFrame:
    positions, marks = _book(spark, root, mark_time)
    return risk.unpriced_positions(positions, marks)


def portfolio_greeks(spark: SparkSession, root: str, mark_time=None) -> DataFrame:
    positions, marks = _book(spark, root, mark_time)
    return risk.portfolio_greeks(positions, marks)


def portfolio_risk_alerts(spark: SparkSession, root: str, mark_time=None) -> DataFrame:
    positions, marks = _book(spark, root, mark_time)
    return risk.portfolio_risk_alerts(positions, marks)


def stress_test(spark: SparkSession, root: str, mark_time=None) -> DataFrame:
    positions, marks = _book(spark, root, mark_time)
    return risk.stress_test(positions, marks)


def book_value_at_risk(spark: SparkSession, root: str, mark_time=None, out_dir: str | None = None) -> DataFrame:
    """One-day value at risk and expected shortfall of each book under every past day's returns.

    The P&L of each book and scenario date is written under ``out_dir``.
    """
    if mark_time is None:
        mark_time = tables.raw(spark, root, "option_quotes").agg(F.max("as_of")).first()[0]
    positions, marks = _book(spark, root, mark_time)
    moves = with_returns(tables.bars(spark, root)).filter(asof.bar_visible_at() <= F.lit(mark_time).cast("timestamp_ntz"))
    path = os.path.join(out_dir or run_folder(spark, "book_value_at_risk"), "scenario_pnl")
    risk.scenario_pnl(positions, marks, moves).write.mode("overwrite").parquet(path)
    return risk.value_at_risk(spark.read.parquet(path))


def pnl_attribution(spark: SparkSession, root: str, mark_time=None) -> DataFrame:
    """Each book's latest profit or loss explained by moves in spot, volatility and time."""
    return risk.pnl_attribution(tables.raw(spark, root, "book_positions"), tables.quotes(spark, root), mark_time)


# Contract marks in SQL, shared by the book checks: latest near-the-money liquid quote per contract.
_MARKS_CTE = "WITH " + CLEAN_QUOTES_CTE + """,
nm AS (SELECT * FROM clean_quotes WHERE volume > 0 AND bid > 0 AND ask > 0 AND strike / NULLIF(spot, 0) BETWEEN 0.8 AND 1.2
         AND as_of <= (SELECT max(as_of) FROM clean_quotes)),
marks AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, expiration, option_type, strike
                                                      ORDER BY as_of DESC, quote_id) AS rk FROM nm) x WHERE rk = 1)
"""

UNPRICED_POSITIONS_SQL = _MARKS_CTE + """
SELECT p.position_id, p.portfolio_id, p.symbol, p.expiration, p.option_type, p.strike, p.quantity
FROM book_positions p ANTI JOIN marks m USING (symbol, expiration, option_type, strike)
"""


def volatility_smile(spark: SparkSession, root: str) -> DataFrame:
    return surface.volatility_smile(tables.quotes(spark, root))


_SMILE_CTE = "WITH " + CLEAN_QUOTES_CTE + """,
p AS (SELECT symbol, as_of, expiration, strike / spot AS m, strike / spot - 1 AS x, implied_vol AS y FROM clean_quotes
      WHERE implied_vol IS NOT NULL AND spot IS NOT NULL AND spot <> 0 AND implied_vol > 0.05 AND implied_vol < 2
        AND strike / spot > 0.5 AND strike / spot < 2),
s AS (SELECT symbol, as_of, expiration, count(*) AS n, count(DISTINCT m) AS n_m, sum(x) AS sx, sum(x*x) AS sx2, sum(x*x*x) AS sx3,
             sum(x*x*x*x) AS sx4, sum(y) AS sy, sum(x*y) AS sxy, sum(x*x*y) AS sx2y FROM p GROUP BY ALL HAVING count(*) >= 4),
d AS (SELECT *, sx4*(sx2*n - sx*sx) - sx3*(sx3*n - sx*sx2) + sx2*(sx3*sx - sx2*sx2) AS det FROM s),
c AS (SELECT *, CASE WHEN n_m >= 3 AND det <> 0 THEN (sx2y*(sx2*n - sx*sx) - sx3*(sxy*n - sx*sy) + sx2*(sxy*sx - sx2*sy)) / det END AS al,
             CASE WHEN n_m >= 3 AND det <> 0 THEN (sx4*(sxy*n - sx*sy) - sx2y*(sx3*n - sx*sx2) + sx2*(sx3*sy - sxy*sx2)) / det END AS be,
             CASE WHEN n_m >= 3 AND det <> 0 THEN (sx4*(sx2*sy - sxy*sx) - sx3*(sx3*sy - sxy*sx2) + sx2y*(sx3*sx - sx2*sx2)) / det END AS ga
      FROM d),
smile AS (SELECT symbol, as_of, expiration, al AS smile_curvature, be - 2*al AS smile_slope, al - be + ga AS atm_vol,
                 ga AS atm_vol_fitted, n AS data_points FROM c)
"""
VOLATILITY_SMILE_SQL = _SMILE_CTE + "SELECT * FROM smile"


def term_structure(spark: SparkSession, root: str) -> DataFrame:
    return surface.term_structure(surface.volatility_smile(tables.quotes(spark, root)))


TERM_STRUCTURE_SQL = _SMILE_CTE + """,
f AS (SELECT *, lag(atm_vol) OVER (PARTITION BY symbol, as_of ORDER BY expiration) AS prev FROM smile WHERE atm_vol IS NOT NULL)
SELECT symbol, as_of, (max_by(atm_vol, expiration) - min_by(atm_vol, expiration)) / count(*) AS term_slope,
       CAST(count_if(atm_vol < prev) AS INTEGER) AS inversions, CAST(count(*) AS INTEGER) AS n_expirations
FROM f GROUP BY ALL HAVING count(*) >= 2
"""


def watchlist_signals(spark: SparkSession, root: str) -> DataFrame:
    """The current signal, if any, of each watched contract, priced without a model."""
    quotes = tables.quotes(spark, root)
    watch = tables.raw(spark, root, "watchlist").select(
        "watch_id",
        F.upper(F.trim("symbol")).alias("symbol"),
        "strike",
        parse_expiration(F.col("expiration")).alias("expiration"),
        normalise_option_type(F.col("option_type")).alias("option_type"),
    ).filter(F.col("expiration").isNotNull() & F.col("option_type").isin("call", "put"))
    latest = quotes.groupBy("symbol").agg(F.max("as_of").alias("as_of"))
    contracts = ["symbol", "expiration", "option_type", "strike"]
    current = (
        near_money(quotes)
        .join(latest, ["symbol", "as_of"], "left_semi")
        .join(watch.select(*contracts), contracts, "left_semi")
    )
    priced = batch_pricing(current).withColumn("mid_price", mid_price())
    priced = priced.withColumns(
        {
            "predicted_price": F.col("bs_price"),
            "confidence": F.lit(0.5),
            "deviation": F.try_divide(F.col("bs_price") - F.col("mid_price"), F.col("mid_price")),
        }
    )
    signals = drop_weak(classify_deviation(priced))
    return watch.join(signals, ["symbol", "expiration", "option_type", "strike"], "inner").select(
        "watch_id", "quote_id", "as_of", "mid_price", "predicted_price", "confidence", "deviation",
        "signal_strength", "recommendation")
