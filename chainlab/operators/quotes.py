"""Per-quote projections, liquidity filters and chain-level window features.

A chain is the set of quotes sharing (symbol, as_of, expiration, option_type). Chain windows
partition on all four keys, so a partition holds one chain's strikes: bounded in size no
matter how much one symbol dominates the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlab.config import CALENDAR_DAYS, MIN_TIME_TO_EXPIRY
from chainlab.sources.ingest import CHAIN_KEY

_DAY_MICROS = 86_400_000_000


def mid_price(bid: Column | str = "bid", ask: Column | str = "ask") -> Column:
    bid, ask = F.col(bid) if isinstance(bid, str) else bid, F.col(ask) if isinstance(ask, str) else ask
    return (bid + ask) / 2.0


def moneyness(strike: Column | str = "strike", spot: Column | str = "spot") -> Column:
    """strike/spot; NULL for a NULL or zero spot."""
    strike, spot = F.col(strike) if isinstance(strike, str) else strike, F.col(spot) if isinstance(spot, str) else spot
    return F.try_divide(strike, spot)


def with_quote_metrics(df: DataFrame) -> DataFrame:
    """moneyness, mid_price, spread and spread_pct (NULL when the mid is 0)."""
    df = df.withColumns({"moneyness": moneyness(), "mid_price": mid_price(), "spread": F.col("ask") - F.col("bid")})
    return df.withColumn("spread_pct", F.try_divide(F.col("spread"), F.col("mid_price")))


def whole_days_between(start: Column, end_date: Column) -> Column:
    """floor((end_date at 00:00 - start) / 24 h) as an int; negative during the last day."""
    micros = F.timestamp_diff("MICROSECOND", start, end_date.cast("timestamp_ntz"))
    return F.floor(micros / F.lit(float(_DAY_MICROS))).cast("int")


def with_time_to_expiry(df: DataFrame, as_of: str = "as_of", expiration: str = "expiration") -> DataFrame:
    """days_to_expiry (whole days from the snapshot) and time_to_expiry (years, floored at 0.001)."""
    days = whole_days_between(F.col(as_of), F.col(expiration))
    df = df.withColumn("days_to_expiry", days)
    return df.withColumn(
        "time_to_expiry",
        F.when(F.col("days_to_expiry").isNotNull(),
               F.greatest(F.col("days_to_expiry") / float(CALENDAR_DAYS), F.lit(MIN_TIME_TO_EXPIRY))),
    )


def liquid(df: DataFrame) -> DataFrame:
    """Quotes that traded (volume > 0) with a two-sided market (bid > 0 and ask > 0)."""
    return df.filter((F.col("volume") > 0) & (F.col("bid") > 0) & (F.col("ask") > 0))


def near_money(df: DataFrame, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """Liquid quotes with low <= strike/spot <= high; NULL or zero spot fails."""
    return liquid(df).withColumn("moneyness", moneyness()).filter(F.col("moneyness").between(low, high))


def with_expiration_rank(df: DataFrame) -> DataFrame:
    """expiration_rank: dense rank of the expiration among a snapshot's expirations, 1 = earliest."""
    w = Window.partitionBy("symbol", "as_of").orderBy("expiration")
    return df.withColumn("expiration_rank", F.dense_rank().over(w))


def nearest_expirations(df: DataFrame, n: int = 6) -> DataFrame:
    """Quotes of each snapshot's n nearest expirations.

    The distinct expirations of a snapshot are ranked on a small aggregate and joined back, so
    the quotes themselves are never sorted inside one huge (symbol, as_of) window.
    """
    exps = df.select("symbol", "as_of", "expiration").distinct()
    ranked = with_expiration_rank(exps).filter(F.col("expiration_rank") <= n)
    return df.join(ranked, ["symbol", "as_of", "expiration"], "inner")


def symbol_code(symbol: Column) -> Column:
    """A stable code in 0..999 from the first 32 bits of the MD5 of the exact symbol text."""
    return (F.conv(F.substring(F.md5(symbol), 1, 8), 16, 10).cast("long") % 1000).cast("int")


def with_symbol_code(df: DataFrame) -> DataFrame:
    return df.withColumn("symbol_code", symbol_code(F.col("symbol")))


def with_chain_iv_features(df: DataFrame) -> DataFrame:
    """iv_rank, iv_zscore, volume_oi_ratio and volume_weight within each chain."""
    chain = Window.partitionBy(*CHAIN_KEY)
    by_iv = chain.orderBy(F.col("implied_vol").asc_nulls_last())
    ties = by_iv.rangeBetween(0, 0)
    iv = F.col("implied_vol")
    df = df.withColumns(
        {
            "__m": F.count(iv).over(chain),
            "__below": F.rank().over(by_iv) - 1,
            "__equal": F.count(iv).over(ties),
            "__mean": F.avg(iv).over(chain),
            "__std": F.stddev_samp(iv).over(chain),
            "__vsum": F.sum("volume").over(chain),
        }
    )
    return df.withColumns(
        {
            "iv_rank": F.when(iv.isNotNull(), (F.col("__below") + (F.col("__equal") + 1) / 2.0) / F.col("__m")),
            "iv_zscore": F.when(iv.isNotNull() & (F.col("__m") >= 2), F.try_divide(iv - F.col("__mean"), F.when(F.col("__std") > 0, F.col("__std")))),
            "volume_oi_ratio": F.try_divide(F.col("volume").cast("double"), (F.col("open_interest") + 1).cast("double")),
            "volume_weight": F.try_divide(F.col("volume").cast("double"), F.col("__vsum").cast("double")),
        }
    ).drop("__m", "__below", "__equal", "__mean", "__std", "__vsum")


def iv_term_features(df: DataFrame) -> DataFrame:
    """Per (symbol, as_of): mean IV, its percentile among expiration means and the term slope.

    Two aggregation levels: quotes -> expiration sums (partial aggregation map-side), then a
    window over one row per expiration, which is small.
    """
    per_exp = (
        df.filter(F.col("implied_vol").isNotNull())
        .groupBy("symbol", "as_of", "expiration")
        .agg(F.sum("implied_vol").alias("iv_sum"), F.count("implied_vol").alias("iv_n"))
    )
    snap = Window.partitionBy("symbol", "as_of")
    per_exp = per_exp.withColumns(
        {
            "exp_mean": F.col("iv_sum") / F.col("iv_n"),
            "iv_current": F.sum("iv_sum").over(snap) / F.sum("iv_n").over(snap),
            "idx": (F.row_number().over(snap.orderBy("expiration")) - 1).cast("double"),
        }
    )
    out = per_exp.groupBy("symbol", "as_of").agg(
        F.first("iv_current").alias("iv_current"),
        F.count_if(F.col("exp_mean") < F.col("iv_current")).alias("L"),
        F.count_if(F.col("exp_mean") <= F.col("iv_current")).alias("R"),
        F.regr_slope(F.col("exp_mean"), F.col("idx")).alias("slope"),
        F.count("*").cast("int").alias("n_expirations"),
    )
    return out.select(
        "symbol", "as_of", "iv_current",
        ((F.col("L") + F.col("R") + F.when(F.col("R") > F.col("L"), 1).otherwise(0)) / (2.0 * F.col("n_expirations"))).alias("iv_percentile"),
        F.when(F.col("n_expirations") > 1, F.col("slope")).alias("iv_term_structure_slope"),
        "n_expirations",
    )


def fill_along_chain(df: DataFrame, columns: list[str], suffix: str = "_filled") -> DataFrame:
    """Forward fill, then backward fill, each column along the chain ordered by (strike, quote_id)."""
    order = Window.partitionBy(*CHAIN_KEY).orderBy("strike", "quote_id")
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    return df.withColumns(
        {
            f"{c}{suffix}": F.coalesce(
                F.col(c), F.last(c, ignorenulls=True).over(before), F.first(c, ignorenulls=True).over(after)
            )
            for c in columns
        }
    )


def median_impute(df: DataFrame, columns: list[str], global_medians: dict[str, float | None], suffix: str = "_imputed") -> DataFrame:
    """Fill NULLs with the chain median, else with the given global median; results are doubles."""
    chain = Window.partitionBy(*CHAIN_KEY)
    return df.withColumns(
        {
            f"{c}{suffix}": F.coalesce(
                F.col(c).cast("double"),
                F.median(F.col(c).cast("double")).over(chain),
                F.lit(global_medians.get(c)).cast("double"),
            )
            for c in columns
        }
    )


def with_expiry_features(df: DataFrame) -> DataFrame:
    """Whole days from the last trade to expiration and near-expiry flags."""
    days = whole_days_between(F.col("last_trade_ts"), F.col("expiration"))
    df = df.withColumn("days_to_expiry", days)
    d = F.col("days_to_expiry")
    return df.withColumns(
        {
            "years_to_expiry": d / float(CALENDAR_DAYS),
            "expiry_week": F.when(d <= 7, 1).otherwise(0),
            "expiry_month": F.when(d <= 30, 1).otherwise(0),
        }
    )


def with_interaction_features(df: DataFrame) -> DataFrame:
    """Greek products; expects delta, gamma, vega, theta, moneyness, implied_vol, time_to_expiry, volume."""
    return df.withColumns(
        {
            "delta_moneyness": F.col("delta") * F.col("moneyness"),
            "vega_iv": F.col("vega") * F.col("implied_vol"),
            "theta_time": F.col("theta") * F.col("time_to_expiry"),
            "gamma_volume": F.col("gamma") * F.log1p(F.col("volume").cast("double")),
        }
    )
