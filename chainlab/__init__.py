"""chainlab: listed-options analytics on Spark.

Valuation, Greeks, implied volatility, volatility surfaces, bar indicators, book risk, model
evaluation, trading signals and strategy backtests, written as DataFrame, MLlib and Structured
Streaming jobs that scale across symbols, snapshots and accounts.
"""

__version__ = "0.1.0"
