"""Clean market tables, derived from the landed tables in a folder.

Jobs take the folder of landed tables as an argument; each table is read with its declared
schema and passed through the same validation and de-duplication as the ingest jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlab.sources.ingest import clean_bars, clean_quotes, clean_vix
from chainlab.sources.readers import read_table


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return clean_quotes(read_table(spark, root, "option_quotes"))


def bars(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(read_table(spark, root, "daily_bars"))


def vix(spark: SparkSession, root: str) -> DataFrame:
    return clean_vix(read_table(spark, root, "vix_daily"))


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Shared SQL building blocks for the DuckDB cross-checks: the clean tables as CTEs over the
# landed tables registered as views under their own names.
CLEAN_QUOTES_CTE = r"""
clean_quotes AS (
  SELECT quote_id, symbol, as_of, expiration, option_type, strike, bid, ask, last_price, volume, open_interest,
         CASE WHEN implied_vol >= 1e-4 THEN implied_vol END AS implied_vol, spot, last_trade_ts, received_at,
         contract_symbol, change, percent_change, in_the_money
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, as_of, expiration, option_type, strike
                                 ORDER BY received_at, quote_id) AS rn_
    FROM (
      SELECT * REPLACE (lower(trim(option_type)) AS option_type,
                        CASE WHEN regexp_matches(expiration, '^\d{4}-\d{2}-\d{2}$')
                             THEN TRY_CAST(expiration AS DATE) END AS expiration)
      FROM option_quotes) v
    WHERE option_type IN ('call', 'put') AND expiration IS NOT NULL AND strike > 0
      AND bid IS NOT NULL AND bid >= 0 AND ask IS NOT NULL AND ask >= 0 AND bid <= ask) d
  WHERE rn_ = 1)
"""

CLEAN_BARS_CTE = r"""
clean_bars AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividend, loaded_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                 ORDER BY loaded_at DESC, close DESC, open DESC, high DESC, low DESC,
                                          volume DESC NULLS LAST, dividend DESC) AS rn_
    FROM daily_bars
    WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
      AND high >= greatest(open, close) AND low <= least(open, close)) d
  WHERE rn_ = 1)
"""

CLEAN_VIX_CTE = r"""
clean_vix AS (
  SELECT DISTINCT bar_date, open, high, low, close FROM vix_daily
  WHERE close > 0 AND high >= low AND high >= greatest(open, close) AND low <= least(open, close))
"""
