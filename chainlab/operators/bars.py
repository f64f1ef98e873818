"""Technical, volatility and regime indicators of daily bars.

Every indicator is a window over one symbol's bars in date order. All windows partition by
symbol, so a bar table is shuffled once and each symbol's history is sorted once; a symbol's
daily history grows by about 252 rows a year, so a partition stays small even for the busiest
underlying. Rolling values are NULL until their frame holds n non-NULL inputs; a flag compared
against NULL is 0.

Exponential averages use the adjusted form sum(beta^k x) / sum(beta^k) over the whole history.
They are running sums of beta^(-j) x_j, rescaled per block of rows so that the powers never
overflow; a block is long enough that everything older than the previous block weighs under
1e-18 and is dropped (see ``ewm_sums``).
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlab.config import TRADING_DAYS
from chainlab.session import history_partitions



def by_date() -> Window:
    """One symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("bar_date")

SQRT_YEAR = math.sqrt(TRADING_DAYS)

RV_WINDOWS = (5, 10, 20, 30, 60, 90)
MA_WINDOWS = (5, 10, 20, 50, 100, 200)
MOMENTUM_LAGS = (1, 5, 10, 20)


def frame(n: int, w: Window | None = None) -> Window:
    """The current row and the n - 1 before it."""
    return (w or by_date()).rowsBetween(-(n - 1), 0)


def rolling(agg: Column, source: Column, n: int, w: Window | None = None) -> Column:
    """``agg`` over the last n rows, NULL until the frame holds n non-NULL values of ``source``."""
    return F.when(F.count(source).over(frame(n, w)) >= n, agg.over(frame(n, w)))


def flag(condition: Column) -> Column:
    """1 where the condition is true, 0 where false or NULL."""
    return F.when(condition, 1).otherwise(0)


def ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


# ---------------------------------------------------------------------------- returns and volatility

def with_returns(df: DataFrame) -> DataFrame:
    prev = F.lag("close").over(by_date())
    return df.withColumns({"ret": ratio(F.col("close"), prev) - 1.0, "log_return": F.log(ratio(F.col("close"), prev))})


def with_realized_volatility(df: DataFrame, windows=RV_WINDOWS) -> DataFrame:
    ret = F.col("ret")
    return df.withColumns({f"rv_{n}d": rolling(F.stddev_samp(ret), ret, n) * SQRT_YEAR for n in windows})


def with_volatility_rank(df: DataFrame, windows=RV_WINDOWS, history: int = 252) -> DataFrame:
    """Average-tie rank of today's rv among the last ``history`` values, over ``history``.

    Values are compared rounded to 12 decimals, so that equal windows summed in a different
    order (last-bit noise) still count as ties. Each symbol's history is passed once, and its last
    values are kept in order, instead of comparing every value with all of its history.
    """
    df = df.withColumns({f"rv_{n}d_rank": F.round(F.col(f"rv_{n}d"), 12) for n in windows})

    def ranked(bars: pa.Table) -> pa.Table:
        bars = bars.sort_by("bar_date")
        for n in windows:
            at = bars.schema.get_field_index(f"rv_{n}d_rank")
            ranks = bars.column(at).to_pandas().astype(float).rolling(history).rank() / history
            bars = bars.set_column(at, bars.schema.field(at), pa.array(ranks, pa.float64(), from_pandas=True))
        return bars

    # Dealt by symbol again, as the windows that follow need it (see ``clean_bars``).
    return df.groupBy("symbol").applyInArrow(ranked, df.schema).repartition(history_partitions(df.sparkSession), "symbol")


# Row blocks shared by every exponential sum. Block size B suits a decay beta when beta^B is
# below 1e-18 (older blocks are negligible) and beta^-(B - 1) stays far from overflow; spans 5 to
# 30 share the first size and spans 50 to 200 the second, so all averages reuse two block columns.
BLOCK_SIZES = (1024, 8192)


def _block_size(beta: float) -> int:
    decay = -math.log(beta)
    for size in BLOCK_SIZES:
        if 41.5 / decay <= size <= 600.0 / decay:
            return size
    return max(1, math.ceil(41.5 / decay))


def _with_row_blocks(df: DataFrame, size: int) -> DataFrame:
    if "__row" not in df.columns:
        df = df.withColumn("__row", F.row_number().over(by_date()) - 1)
    if f"__blk{size}" not in df.columns:
        df = df.withColumns({
            f"__blk{size}": F.floor(F.col("__row") / size),
            f"__pos{size}": (F.col("__row") % size).cast("double"),
        })
    return df


def ewm_sums(df: DataFrame, specs: list[tuple[str, float, str]]) -> DataFrame:
    """For each (x, beta, out), add ``out`` = sum over rows j <= t with x_j not NULL of beta^(t - j) x_j.

    Rows are cut into blocks of B rows (B from BLOCK_SIZES); inside a block the sum is beta^pos
    times a running sum of beta^(-pos) x, and the previous block's closing value is carried in
    with weight beta^(pos + 1). All sums with the same block size share one window operator, and
    all carries share another. Positions count rows, so inputs are expected to have no gaps
    other than leading NULLs (true of closes, returns and MACD lines).
    """
    sizes = {out: _block_size(beta) for _, beta, out in specs}
    for size in set(sizes.values()):
        df = _with_row_blocks(df, size)
    local = {}
    for x, beta, out in specs:
        size = sizes[out]
        pos = F.col(f"__pos{size}")
        in_block = Window.partitionBy("symbol", f"__blk{size}").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, 0)
        local[f"{out}__local"] = F.pow(F.lit(beta), pos) * F.coalesce(
            F.sum(F.pow(F.lit(beta), -pos) * F.col(x)).over(in_block), F.lit(0.0))
    df = df.withColumns(local)
    before = by_date().rowsBetween(Window.unboundedPreceding, -1)
    carried = {}
    for x, beta, out in specs:
        size = sizes[out]
        closing = F.when(F.col(f"__pos{size}") == size - 1, F.col(f"{out}__local"))
        carry = F.last(closing, ignorenulls=True).over(before)
        carried[out] = F.col(f"{out}__local") + F.pow(F.lit(beta), F.col(f"__pos{size}") + 1.0) * F.coalesce(carry, F.lit(0.0))
    return df.withColumns(carried).drop(*[f"{out}__local" for _, _, out in specs])


def _drop_blocks(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c == "__row" or c.startswith("__blk") or c.startswith("__pos")])


def _count_so_far(x: str) -> Column:
    return F.count(x).over(by_date().rowsBetween(Window.unboundedPreceding, 0)).cast("double")


def _beta(span: int) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def with_emas(df: DataFrame, x: str, spans: dict[str, int]) -> DataFrame:
    """Adjusted exponential means of x, one per output name: sum beta^k x(t-k) / sum beta^k."""
    df = ewm_sums(df, [(x, _beta(span), f"{out}__num") for out, span in spans.items()])
    means = {}
    for out, span in spans.items():
        beta = _beta(span)
        weight = (1.0 - F.pow(F.lit(beta), _count_so_far(x))) / (1.0 - beta)
        means[out] = F.when(F.col(x).isNotNull(), F.col(f"{out}__num") / weight)
    return _drop_blocks(df.withColumns(means).drop(*[f"{out}__num" for out in spans]))


def with_ema(df: DataFrame, x: str, span: int, out: str) -> DataFrame:
    """Adjusted exponential mean of x with span ``span``."""
    return with_emas(df, x, {out: span})


def with_ewma_volatility(df: DataFrame, span: int = 30) -> DataFrame:
    """Bias-corrected exponentially weighted std of returns, annualised."""
    beta = _beta(span)
    df = df.withColumn("__ret_sq", F.col("ret") * F.col("ret"))
    df = ewm_sums(df, [("ret", beta, "__s1"), ("__ret_sq", beta, "__s2")])
    m = _count_so_far("ret")
    w1 = (1.0 - F.pow(F.lit(beta), m)) / (1.0 - beta)
    w2 = (1.0 - F.pow(F.lit(beta * beta), m)) / (1.0 - beta * beta)
    var = ratio(F.col("__s2") * w1 - F.col("__s1") * F.col("__s1"), w1 * w1 - w2)
    vol = F.when((m >= 2) & F.col("ret").isNotNull(), F.sqrt(F.greatest(var, F.lit(0.0))) * SQRT_YEAR)
    return _drop_blocks(df.withColumn(f"ewma_vol_{span}", vol).drop("__ret_sq", "__s1", "__s2"))


def with_garman_klass(df: DataFrame) -> DataFrame:
    hl = F.log(ratio(F.col("high"), F.col("low")))
    co = F.log(ratio(F.col("close"), F.col("open")))
    radicand = 0.5 * hl * hl - (2.0 * math.log(2.0) - 1.0) * co * co
    return df.withColumn("gk_vol", F.when(radicand >= 0, F.sqrt(radicand) * SQRT_YEAR))


def with_volatility_clustering(df: DataFrame) -> DataFrame:
    a = F.abs(F.col("ret"))
    mean20 = rolling(F.avg(a), a, 20)
    return df.withColumns({"vol_cluster": flag(a > mean20), "vol_clustering": flag(a > 1.5 * mean20)})


def with_volatility_regime(df: DataFrame) -> DataFrame:
    ret = F.col("ret")
    s10 = rolling(F.stddev_samp(ret), ret, 10)
    s60 = rolling(F.stddev_samp(ret), ret, 60)
    return df.withColumns({"vol_regime": flag(s10 > s60), "high_vol_regime": flag(s10 > 1.5 * s60)})


def with_jumps(df: DataFrame) -> DataFrame:
    ret = F.col("ret")
    s60 = rolling(F.stddev_samp(ret), ret, 60)
    df = df.withColumn("jump", flag(F.abs(ret) > 3.0 * s60))
    rows = F.count(F.lit(1)).over(frame(20))
    return df.withColumn("jump_intensity", F.when(rows >= 20, F.sum("jump").over(frame(20)).cast("long")))


# ---------------------------------------------------------------------------- technical indicators

def with_momentum(df: DataFrame, lags=MOMENTUM_LAGS) -> DataFrame:
    cols = {f"momentum_{n}d": ratio(F.col("close"), F.lag("close", n).over(by_date())) - 1.0 for n in lags}
    cols["roc_10d"] = 100.0 * (ratio(F.col("close"), F.lag("close", 10).over(by_date())) - 1.0)
    return df.withColumns(cols)


def with_sma(df: DataFrame, windows=MA_WINDOWS) -> DataFrame:
    close = F.col("close")
    df = df.withColumns({f"sma_{n}": rolling(F.avg(close), close, n) for n in windows})
    return df.withColumns({f"price_to_sma_{n}": ratio(close, F.col(f"sma_{n}")) for n in windows})


def with_ema_set(df: DataFrame, windows=MA_WINDOWS) -> DataFrame:
    df = with_emas(df, "close", {f"ema_{n}": n for n in windows})
    return df.withColumns({f"price_to_ema_{n}": ratio(F.col("close"), F.col(f"ema_{n}")) for n in windows})


def with_macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    df = with_emas(df, "close", {"__ema_fast": fast, "__ema_slow": slow})
    df = df.withColumn("macd", F.col("__ema_fast") - F.col("__ema_slow"))
    df = with_ema(df, "macd", signal, "macd_signal")
    return df.withColumn("macd_histogram", F.col("macd") - F.col("macd_signal")).drop("__ema_fast", "__ema_slow")


def with_bollinger_bands(df: DataFrame, n: int = 20) -> DataFrame:
    close = F.col("close")
    mid = rolling(F.avg(close), close, n)
    sd = rolling(F.stddev_samp(close), close, n)
    df = df.withColumns({"bb_middle": mid, "bb_upper": mid + 2.0 * sd, "bb_lower": mid - 2.0 * sd})
    width = F.col("bb_upper") - F.col("bb_lower")
    return df.withColumns(
        {
            "bb_position": ratio(close - F.col("bb_lower"), F.when(width != 0, width)),
            "bb_squeeze": ratio(width, F.col("bb_middle")),
        }
    )


def with_rsi(df: DataFrame, n: int = 14) -> DataFrame:
    diff = F.coalesce(F.col("close") - F.lag("close").over(by_date()), F.lit(0.0))
    df = df.withColumn("__diff", diff)
    gain = F.greatest(F.col("__diff"), F.lit(0.0))
    loss = F.greatest(-F.col("__diff"), F.lit(0.0))
    g = rolling(F.avg(gain), F.col("__diff"), n)
    lo = rolling(F.avg(loss), F.col("__diff"), n)
    df = df.withColumns({"__g": g, "__l": lo})
    rsi = 100.0 * ratio(F.col("__g"), F.col("__g") + F.col("__l"))
    df = df.withColumn("rsi", rsi)
    return df.withColumns({"rsi_oversold": flag(F.col("rsi") < 30), "rsi_overbought": flag(F.col("rsi") > 70)}).drop(
        "__diff", "__g", "__l")


def _high_low(n: int) -> tuple[Column, Column]:
    rows = F.count(F.lit(1)).over(frame(n))
    hh = F.when(rows >= n, F.max("high").over(frame(n)))
    ll = F.when(rows >= n, F.min("low").over(frame(n)))
    return hh, ll


def with_stochastic(df: DataFrame, n: int = 14, d: int = 3) -> DataFrame:
    hh, ll = _high_low(n)
    df = df.withColumns({"__hh": hh, "__ll": ll})
    rng = F.col("__hh") - F.col("__ll")
    df = df.withColumn("stoch_k", 100.0 * ratio(F.col("close") - F.col("__ll"), F.when(rng != 0, rng)))
    return df.withColumn("stoch_d", rolling(F.avg("stoch_k"), F.col("stoch_k"), d)).drop("__hh", "__ll")


def with_williams_r(df: DataFrame, n: int = 14) -> DataFrame:
    hh, ll = _high_low(n)
    df = df.withColumns({"__hh": hh, "__ll": ll})
    rng = F.col("__hh") - F.col("__ll")
    return df.withColumn("williams_r", -100.0 * ratio(F.col("__hh") - F.col("close"), F.when(rng != 0, rng))).drop(
        "__hh", "__ll")


def with_atr(df: DataFrame, n: int = 14) -> DataFrame:
    prev = F.lag("close").over(by_date())
    df = df.withColumn("__prev", prev)
    tr = F.when(
        F.col("__prev").isNotNull(),
        F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - F.col("__prev")), F.abs(F.col("low") - F.col("__prev"))),
    )
    df = df.withColumn("true_range", tr).drop("__prev")
    return df.withColumn("atr_14", rolling(F.avg("true_range"), F.col("true_range"), n))


def with_volume_indicators(df: DataFrame) -> DataFrame:
    vol = F.col("volume").cast("double")
    df = df.withColumn("volume_sma_20", rolling(F.avg(vol), F.col("volume"), 20))
    lag10 = F.lag("volume", 10).over(by_date()).cast("double")
    return df.withColumns(
        {
            "volume_ratio": ratio(vol, F.col("volume_sma_20")),
            "price_volume": F.col("close") * vol,
            "vroc": ratio(vol, F.when(lag10 != 0, lag10)) - 1.0,
        }
    )


def with_obv(df: DataFrame) -> DataFrame:
    term = F.col("volume") * F.signum(F.col("close") - F.lag("close").over(by_date())).cast("long")
    df = df.withColumn("__obv_term", term)
    running = F.sum("__obv_term").over(by_date().rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn("obv", F.when(F.col("__obv_term").isNotNull(), running).cast("long")).drop("__obv_term")


# ---------------------------------------------------------------------------- regimes

def with_trend_regime(df: DataFrame) -> DataFrame:
    close = F.col("close")
    s20 = rolling(F.avg(close), close, 20)
    s50 = rolling(F.avg(close), close, 50)
    df = df.withColumns({"__s20": s20, "__s50": s50, "__m20": ratio(close, F.lag("close", 20).over(by_date())) - 1.0})
    return df.withColumns(
        {
            "trend_bullish": flag(F.col("__s20") > F.col("__s50")),
            "trend_strength": ratio(F.col("__s20") - F.col("__s50"), F.col("__s50")),
            "momentum_regime": F.when(F.col("__m20") > 0.05, 1).when(F.col("__m20") < -0.05, -1).otherwise(0),
        }
    ).drop("__s20", "__s50", "__m20")


def with_drawdown_regime(df: DataFrame, n: int = 252) -> DataFrame:
    close = F.col("close")
    peak = rolling(F.max(close), close, n)
    df = df.withColumn("drawdown", ratio(close, peak) - 1.0)
    return df.withColumn("stress_regime", flag(F.col("drawdown") < -0.1))


def with_lagged_features(df: DataFrame, columns=("close", "volume"), lags=(1, 2, 3, 5, 10)) -> DataFrame:
    """c_lag_k, and with lag 1 also five-row mean, sample std, max and min of the unlagged column."""
    out = {}
    for c in [c for c in columns if c in df.columns]:
        for k in lags:
            out[f"{c}_lag_{k}"] = F.lag(c, k).over(by_date())
        if 1 in lags:
            x = F.col(c).cast("double")
            out[f"{c}_rolling_mean_5"] = rolling(F.avg(x), F.col(c), 5)
            out[f"{c}_rolling_std_5"] = rolling(F.stddev_samp(x), F.col(c), 5)
            out[f"{c}_rolling_max_5"] = rolling(F.max(x), F.col(c), 5)
            out[f"{c}_rolling_min_5"] = rolling(F.min(x), F.col(c), 5)
    return df.withColumns(out)


# ---------------------------------------------------------------------------- calendar

def with_calendar_features(df: DataFrame, date_col: str = "bar_date") -> DataFrame:
    d = F.col(date_col)
    df = df.withColumns(
        {
            "year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d), "dayofweek": F.weekday(d),
            "dayofyear": F.dayofyear(d), "quarter": F.quarter(d),
        }
    )
    month_end = d == F.last_day(d)
    return df.withColumns(
        {
            "is_monday": flag(F.col("dayofweek") == 0),
            "is_friday": flag(F.col("dayofweek") == 4),
            "is_month_start": flag(F.col("day") == 1),
            "is_month_end": flag(month_end),
            "is_quarter_end": flag(month_end & F.col("month").isin(3, 6, 9, 12)),
            "month_sin": F.sin(2.0 * math.pi * F.col("month") / 12.0),
            "month_cos": F.cos(2.0 * math.pi * F.col("month") / 12.0),
            "dow_sin": F.sin(2.0 * math.pi * F.col("dayofweek") / 7.0),
            "dow_cos": F.cos(2.0 * math.pi * F.col("dayofweek") / 7.0),
        }
    )


# ---------------------------------------------------------------------------- sentiment

FEAR_SCORES = {"high": 0.8, "medium": 0.5, "low": 0.2}


def vix_sentiment(vix: DataFrame, n: int = 30) -> DataFrame:
    """Level, position in the trailing n-day range and fear bucket of a volatility index.

    The index has one row per trading day regardless of data volume, so its single ordered
    window is small.
    """
    w = Window.orderBy("bar_date")
    rows = F.count(F.lit(1)).over(w.rowsBetween(-(n - 1), 0))
    lo = F.min("close").over(w.rowsBetween(-(n - 1), 0))
    hi = F.max("close").over(w.rowsBetween(-(n - 1), 0))
    pct = F.when((rows >= n) & (hi != lo), (F.col("close") - lo) / (hi - lo))
    return vix.select(
        "bar_date",
        F.col("close").alias("vix_level"),
        pct.alias("vix_percentile"),
        F.when(F.col("close") > 25, "high").when(F.col("close") > 20, "medium").otherwise("low").alias("market_fear"),
    )


def with_stock_sentiment(df: DataFrame) -> DataFrame:
    vol = F.col("volume").cast("double")
    mean10 = rolling(F.avg(vol), F.col("volume"), 10)
    vs = F.least(F.greatest(ratio(vol, mean10) / 2.0, F.lit(0.0)), F.lit(1.0))
    mom = ratio(F.col("close"), F.lag("close", 4).over(by_date())) - 1.0
    ms = F.least(F.greatest((mom + 0.1) / 0.2, F.lit(0.0)), F.lit(1.0))
    return df.withColumns(
        {"volume_sentiment": F.when(vol.isNotNull(), vs), "momentum_sentiment": ms, "overall_sentiment": F.lit(0.5)}
    )


def with_sentiment_features(bars: DataFrame, vix_view: DataFrame, index_symbols=("SPY",)) -> DataFrame:
    """Numeric sentiment scores, their composite and an extreme flag per bar.

    The index reading joins only onto the index symbols' bars. It holds at most one row per
    trading day (about 250 a year) whatever the number of symbols or quotes, so it is broadcast. The composite averages the raw index level with the 0-to-1 scores, as the
    scoring model expects.
    """
    df = with_stock_sentiment(bars)
    df = df.join(F.broadcast(vix_view.withColumn("__is_index", F.lit(True))), "bar_date", "left")
    on_index = F.col("symbol").isin(*index_symbols) & F.col("__is_index").isNotNull()
    df = df.withColumns(
        {
            "vix_level": F.when(on_index, F.col("vix_level")),
            "vix_percentile": F.when(on_index, F.col("vix_percentile")),
            "market_fear": F.when(on_index, F.col("market_fear")),
        }
    )
    fear = F.when(F.col("market_fear").isNull(), None)
    for label, score in FEAR_SCORES.items():
        fear = fear.when(F.col("market_fear") == label, score)
    df = df.withColumn("sentiment_market_fear", fear.otherwise(0.5))
    scores = ["volume_sentiment", "momentum_sentiment", "overall_sentiment", "vix_level", "vix_percentile", "sentiment_market_fear"]
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in scores[1:]), F.coalesce(F.col(scores[0]), F.lit(0.0)))
    count = sum((F.col(c).isNotNull().cast("int") for c in scores[1:]), F.col(scores[0]).isNotNull().cast("int"))
    df = df.withColumn("sentiment_composite", F.when(count > 0, total / count))
    df = df.withColumn(
        "sentiment_extreme", flag((F.col("sentiment_composite") > 0.7) | (F.col("sentiment_composite") < 0.3))
    )
    return df.drop("__is_index")


# ---------------------------------------------------------------------------- everything at once

def indicator_table(bars: DataFrame, vix_view: DataFrame | None = None) -> DataFrame:
    """All indicators of every bar; one exchange on symbol (see ``clean_bars``) feeds every window."""
    df = with_returns(bars)
    df = with_realized_volatility(df)
    df = with_volatility_rank(df)
    df = with_ewma_volatility(df)
    df = with_garman_klass(df)
    df = with_volatility_clustering(df)
    df = with_volatility_regime(df)
    df = with_jumps(df)
    df = with_momentum(df)
    df = with_sma(df)
    df = with_ema_set(df)
    df = with_macd(df)
    df = with_bollinger_bands(df)
    df = with_rsi(df)
    df = with_stochastic(df)
    df = with_williams_r(df)
    df = with_atr(df)
    df = with_volume_indicators(df)
    df = with_obv(df)
    df = with_trend_regime(df)
    df = with_drawdown_regime(df)
    df = with_lagged_features(df)
    df = with_calendar_features(df)
    if vix_view is not None:
        df = with_sentiment_features(df, vix_view)
    else:
        df = with_stock_sentiment(df)
    return df
