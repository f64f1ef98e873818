"""Jobs over the clean quote table: ingest, per-quote metrics, pricing and chain features.

Each job takes (spark, root) where root is the folder of landed tables. The SQL constants
state the same results in plain SQL over the landed tables and serve as cross-checks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlab.operators import pricing, quotes as q
from chainlab.operators.signals import classify_deviation, drop_weak, top_by_deviation
from chainlab.plans import tables
from chainlab.plans.tables import CLEAN_QUOTES_CTE
from chainlab.session import run_folder
from chainlab.sources import stores
from chainlab.sources.ingest import CLEAN_QUOTE_COLUMNS, CONTRACT_KEY
from chainlab.sources.sinks import read_snapshots, scan_option_chain, write_snapshots


def ingest_option_quotes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add the raw quotes to the clean quote table of ``store``, by snapshot date, and return that table.

    Bad rows go to the quarantine table with a reason. Running it again adds nothing new.
    """
    store = store or run_folder(spark, "ingest_option_quotes")
    batch_id = max(stores.versions(spark, os.path.join(store, "clean_quotes")), default=-1) + 1
    stores.append_quotes(tables.raw(spark, root, "option_quotes"), store, batch_id)
    return stores.read_quotes(spark, store)


INGEST_OPTION_QUOTES_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT quote_id, symbol, as_of, expiration, option_type, strike, bid, ask, last_price, volume, open_interest,
       implied_vol, spot, last_trade_ts, received_at FROM clean_quotes
"""


def quote_metrics(spark: SparkSession, root: str) -> DataFrame:
    return q.with_quote_metrics(tables.quotes(spark, root)).select("quote_id", "moneyness", "mid_price", "spread", "spread_pct")


QUOTE_METRICS_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT quote_id, strike / NULLIF(spot, 0) AS moneyness, (bid + ask) / 2 AS mid_price, ask - bid AS spread,
       (ask - bid) / NULLIF((bid + ask) / 2, 0) AS spread_pct
FROM clean_quotes
"""


def time_to_expiry(spark: SparkSession, root: str) -> DataFrame:
    return q.with_time_to_expiry(tables.quotes(spark, root)).select("quote_id", "days_to_expiry", "time_to_expiry")


_DAYS_SQL = "CAST(floor((epoch_us(CAST(expiration AS TIMESTAMP)) - epoch_us(as_of)) / 86400000000.0) AS INTEGER)"
TIME_TO_EXPIRY_SQL = "WITH " + CLEAN_QUOTES_CTE + f"""
SELECT quote_id, {_DAYS_SQL} AS days_to_expiry, greatest({_DAYS_SQL} / 365.0, 0.001) AS time_to_expiry
FROM clean_quotes
"""


def liquid_quotes(spark: SparkSession, root: str) -> DataFrame:
    return q.liquid(tables.quotes(spark, root)).select(
        "quote_id", "symbol", "as_of", "expiration", "option_type", "strike", "bid", "ask", "volume")


LIQUID_QUOTES_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT quote_id, symbol, as_of, expiration, option_type, strike, bid, ask, volume
FROM clean_quotes WHERE volume > 0 AND bid > 0 AND ask > 0
"""


def near_money_quotes(spark: SparkSession, root: str) -> DataFrame:
    return q.near_money(tables.quotes(spark, root)).select(
        "quote_id", "symbol", "as_of", "expiration", "option_type", "strike", "moneyness", "bid", "ask", "volume")


NEAR_MONEY_QUOTES_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT quote_id, symbol, as_of, expiration, option_type, strike, strike / NULLIF(spot, 0) AS moneyness, bid, ask, volume
FROM clean_quotes WHERE volume > 0 AND bid > 0 AND ask > 0 AND strike / NULLIF(spot, 0) BETWEEN 0.8 AND 1.2
"""


def nearest_expirations(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    return q.nearest_expirations(tables.quotes(spark, root), n).select(
        "quote_id", "symbol", "as_of", "expiration", "expiration_rank")


NEAREST_EXPIRATIONS_SQL = "WITH " + CLEAN_QUOTES_CTE + """,
r AS (SELECT symbol, as_of, expiration,
             CAST(dense_rank() OVER (PARTITION BY symbol, as_of ORDER BY expiration) AS INTEGER) AS expiration_rank
      FROM (SELECT DISTINCT symbol, as_of, expiration FROM clean_quotes) e)
SELECT c.quote_id, c.symbol, c.as_of, c.expiration, r.expiration_rank
FROM clean_quotes c JOIN r USING (symbol, as_of, expiration) WHERE r.expiration_rank <= 6
"""


def symbol_encoding(spark: SparkSession, root: str) -> DataFrame:
    return q.with_symbol_code(tables.quotes(spark, root).select("symbol").distinct())


SYMBOL_ENCODING_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT symbol, CAST(CAST(('0x' || substr(md5(symbol), 1, 8)) AS BIGINT) % 1000 AS INTEGER) AS symbol_code
FROM (SELECT DISTINCT symbol FROM clean_quotes) s
"""


def chain_iv_features(spark: SparkSession, root: str) -> DataFrame:
    return q.with_chain_iv_features(tables.quotes(spark, root)).select(
        "quote_id", "iv_rank", "iv_zscore", "volume_oi_ratio", "volume_weight")


CHAIN_IV_FEATURES_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT quote_id,
       CASE WHEN implied_vol IS NOT NULL THEN
         (rank() OVER (PARTITION BY symbol, as_of, expiration, option_type ORDER BY implied_vol NULLS LAST) - 1
          + (count(*) OVER (PARTITION BY symbol, as_of, expiration, option_type, implied_vol) + 1) / 2.0)
         / count(implied_vol) OVER ch END AS iv_rank,
       CASE WHEN implied_vol IS NOT NULL AND count(implied_vol) OVER ch >= 2 AND stddev_samp(implied_vol) OVER ch > 0
            THEN (implied_vol - avg(implied_vol) OVER ch) / stddev_samp(implied_vol) OVER ch END AS iv_zscore,
       CAST(volume AS DOUBLE) / (open_interest + 1) AS volume_oi_ratio,
       CAST(volume AS DOUBLE) / NULLIF(sum(volume) OVER ch, 0) AS volume_weight
FROM clean_quotes
WINDOW ch AS (PARTITION BY symbol, as_of, expiration, option_type)
"""


def iv_term_features(spark: SparkSession, root: str) -> DataFrame:
    return q.iv_term_features(tables.quotes(spark, root))


IV_TERM_FEATURES_SQL = "WITH " + CLEAN_QUOTES_CTE + """,
e AS (SELECT symbol, as_of, expiration, sum(implied_vol) AS s, count(implied_vol) AS n
      FROM clean_quotes WHERE implied_vol IS NOT NULL GROUP BY ALL),
e2 AS (SELECT *, s / n AS em, sum(s) OVER sn / sum(n) OVER sn AS cur,
              CAST(row_number() OVER (PARTITION BY symbol, as_of ORDER BY expiration) - 1 AS DOUBLE) AS idx
       FROM e WINDOW sn AS (PARTITION BY symbol, as_of)),
g AS (SELECT symbol, as_of, any_value(cur) AS cur, count_if(em < cur) AS l, count_if(em <= cur) AS r,
             regr_slope(em, idx) AS slope, count(*) AS n FROM e2 GROUP BY ALL)
SELECT symbol, as_of, cur AS iv_current, (l + r + CASE WHEN r > l THEN 1 ELSE 0 END) / (2.0 * n) AS iv_percentile,
       CASE WHEN n > 1 THEN slope END AS iv_term_structure_slope, CAST(n AS INTEGER) AS n_expirations
FROM g
"""


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    df = q.fill_along_chain(tables.quotes(spark, root), ["implied_vol", "volume", "open_interest"])
    return df.select("quote_id", "implied_vol_filled", "volume_filled", "open_interest_filled")


FILL_GAPS_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT quote_id,
  coalesce(implied_vol, last_value(implied_vol IGNORE NULLS) OVER fw, first_value(implied_vol IGNORE NULLS) OVER bw) AS implied_vol_filled,
  coalesce(volume, last_value(volume IGNORE NULLS) OVER fw, first_value(volume IGNORE NULLS) OVER bw) AS volume_filled,
  coalesce(open_interest, last_value(open_interest IGNORE NULLS) OVER fw, first_value(open_interest IGNORE NULLS) OVER bw) AS open_interest_filled
FROM clean_quotes
WINDOW fw AS (PARTITION BY symbol, as_of, expiration, option_type ORDER BY strike, quote_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       bw AS (PARTITION BY symbol, as_of, expiration, option_type ORDER BY strike, quote_id
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


def _global_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    from chainlab.operators.ordered import column_quantiles

    found = column_quantiles(df, columns, {"median": 0.5})
    return {c: found[c]["median"] for c in columns}


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    cols = ["implied_vol", "volume", "open_interest"]
    clean = tables.quotes(spark, root)
    df = q.median_impute(clean, cols, _global_medians(clean, cols))
    return df.select("quote_id", "implied_vol_imputed", "volume_imputed", "open_interest_imputed")


MEDIAN_IMPUTE_SQL = "WITH " + CLEAN_QUOTES_CTE + """,
g AS (SELECT median(implied_vol) AS iv, median(CAST(volume AS DOUBLE)) AS vol, median(CAST(open_interest AS DOUBLE)) AS oi
      FROM clean_quotes)
SELECT quote_id,
  coalesce(implied_vol, median(implied_vol) OVER ch, (SELECT iv FROM g)) AS implied_vol_imputed,
  coalesce(CAST(volume AS DOUBLE), median(CAST(volume AS DOUBLE)) OVER ch, (SELECT vol FROM g)) AS volume_imputed,
  coalesce(CAST(open_interest AS DOUBLE), median(CAST(open_interest AS DOUBLE)) OVER ch, (SELECT oi FROM g)) AS open_interest_imputed
FROM clean_quotes
WINDOW ch AS (PARTITION BY symbol, as_of, expiration, option_type)
"""


def expiry_features(spark: SparkSession, root: str) -> DataFrame:
    return q.with_expiry_features(tables.quotes(spark, root)).select(
        "quote_id", "days_to_expiry", "years_to_expiry", "expiry_week", "expiry_month")


_LT_DAYS_SQL = "CAST(floor((epoch_us(CAST(expiration AS TIMESTAMP)) - epoch_us(last_trade_ts)) / 86400000000.0) AS INTEGER)"
EXPIRY_FEATURES_SQL = "WITH " + CLEAN_QUOTES_CTE + f"""
SELECT quote_id, {_LT_DAYS_SQL} AS days_to_expiry, {_LT_DAYS_SQL} / 365.0 AS years_to_expiry,
       CASE WHEN {_LT_DAYS_SQL} <= 7 THEN 1 ELSE 0 END AS expiry_week,
       CASE WHEN {_LT_DAYS_SQL} <= 30 THEN 1 ELSE 0 END AS expiry_month
FROM clean_quotes
"""


def european_prices(spark: SparkSession, root: str, dividend_yield: float = 0.0) -> DataFrame:
    return pricing.european_prices(tables.quotes(spark, root), dividend_yield).select("quote_id", "bs_price")


def greeks(spark: SparkSession, root: str, dividend_yield: float = 0.0) -> DataFrame:
    return pricing.greeks(tables.quotes(spark, root), dividend_yield).select(
        "quote_id", "delta", "gamma", "vega", "theta", "rho")


BATCH_PRICING_COLUMNS = ["quote_id", "bs_price", "bs_delta", "bs_gamma", "bs_vega", "bs_theta", "bs_rho",
                         "bs_error", "bs_error_pct", "abs_bs_error", "abs_bs_error_pct"]


def batch_pricing(spark: SparkSession, root: str) -> DataFrame:
    return pricing.batch_pricing(tables.quotes(spark, root)).select(*BATCH_PRICING_COLUMNS)


def greek_features(spark: SparkSession, root: str) -> DataFrame:
    return pricing.greek_features(tables.quotes(spark, root)).select(
        "quote_id", "bs_price", "delta", "gamma", "vega", "theta", "rho", "price_deviation", "abs_price_deviation")


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    df = pricing.greek_features(tables.quotes(spark, root)).withColumn("moneyness", q.moneyness())
    return q.with_interaction_features(df).select(
        "quote_id", "delta_moneyness", "vega_iv", "theta_time", "gamma_volume")


def implied_volatility(spark: SparkSession, root: str) -> DataFrame:
    return pricing.implied_volatility(tables.quotes(spark, root)).select("quote_id", "iv", "converged", "iterations")


def american_prices(spark: SparkSession, root: str, steps: int = 100) -> DataFrame:
    return pricing.american_prices(tables.quotes(spark, root), steps).select("quote_id", "american_price")


def monte_carlo_valuation(spark: SparkSession, root: str, n_paths: int = 100_000, seed: int = 7) -> DataFrame:
    return pricing.monte_carlo_valuation(tables.quotes(spark, root), n_paths, seed).select(
        "quote_id", "mc_price", "mc_std", "half_width", "ci_lower", "ci_upper", "bs_price", "abs_gap", "rel_gap")


def mispriced_liquid_options(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Per snapshot, the liquid near-the-money quotes most mispriced against Black-Scholes."""
    df = q.near_money(tables.quotes(spark, root)).filter(F.col("implied_vol").isNotNull())
    df = pricing.batch_pricing(df).withColumn("mid_price", q.mid_price())
    df = df.withColumn("deviation", F.try_divide(F.col("bs_price") - F.col("mid_price"), F.col("mid_price")))
    df = drop_weak(classify_deviation(df, "deviation", "option_type"))
    return top_by_deviation(df, ["symbol", "as_of"], top_n).select(
        "quote_id", "symbol", "as_of", "expiration", "option_type", "strike", "mid_price", "bs_price", "deviation",
        "signal_strength", "recommendation", "rank")


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each mispriced liquid contract followed to its next liquid quote: what the signal really earned.

    Entry and exit come from one pass over a contract's liquid quotes in time order.
    """
    following = Window.partitionBy(*CONTRACT_KEY).orderBy("as_of")
    df = q.liquid(tables.quotes(spark, root)).withColumn("mid_price", q.mid_price())
    df = df.withColumns({
        "exit_quote_id": F.lead("quote_id").over(following),
        "exit_as_of": F.lead("as_of").over(following),
        "exit_mid": F.lead("mid_price").over(following),
    })
    df = pricing.batch_pricing(q.near_money(df).filter(F.col("implied_vol").isNotNull()))
    df = df.withColumn("deviation", F.try_divide(F.col("bs_price") - F.col("mid_price"), F.col("mid_price")))
    df = drop_weak(classify_deviation(df))
    change = F.try_divide(F.col("exit_mid") - F.col("mid_price"), F.col("mid_price"))
    df = df.withColumn("realised_return", F.when(F.col("side") == "long", change).otherwise(-change))
    return df.select("quote_id", "side", "signal_strength", "deviation", "mid_price", "exit_quote_id", "exit_as_of", "exit_mid",
                     "realised_return", (F.col("realised_return") > 0).alias("profitable"))


def option_chain_scan(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Clean quotes of each snapshot's nearest expiration, as the chain scan returns by default."""
    return scan_option_chain(spark, root, symbols).select(*CLEAN_QUOTE_COLUMNS)


OPTION_CHAIN_SCAN_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT quote_id, symbol, as_of, expiration, option_type, strike, bid, ask, last_price, volume, open_interest,
       implied_vol, spot, last_trade_ts, received_at
FROM clean_quotes c
WHERE expiration = (SELECT min(expiration) FROM clean_quotes d WHERE d.symbol = c.symbol AND d.as_of = c.as_of)
"""


def snapshot_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean quotes written as snapshot files partitioned by snapshot date, read back."""
    path = os.path.join(out_dir or run_folder(spark, "snapshot_round_trip"), "quote_snapshots")
    clean = tables.quotes(spark, root).select(*CLEAN_QUOTE_COLUMNS, F.to_date("as_of").alias("snapshot_date"))
    write_snapshots(clean, path, ["snapshot_date"])
    return read_snapshots(spark, path, schema=clean.schema).select(*CLEAN_QUOTE_COLUMNS)
