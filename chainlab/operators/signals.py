"""Trading signals from the gap between a trusted price and the market mid.

The same functions serve the batch twin over a signal table and the streaming job over
arriving events: each is a projection or a filter, so it runs per micro-batch unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRONG = 0.05
MODERATE = 0.02

SIGNAL_COLUMNS = [
    "seq", "account", "symbol", "ts", "option_type", "strike", "expiration", "market_price", "predicted_price",
    "bs_price", "confidence", "deviation", "signal_strength", "recommendation", "side",
]


def confidence(ml_price: Column, bs_price: Column) -> Column:
    """Agreement of model and Black-Scholes: max(0, 1 - |ml - bs|/bs); 0 if bs <= 0; 0.5 without a model."""
    return (
        F.when(ml_price.isNull(), F.lit(0.5))
        .when(bs_price > 0, F.greatest(F.lit(0.0), 1.0 - F.abs(ml_price - bs_price) / bs_price))
        .otherwise(F.lit(0.0))
    )


def with_signal_confidence(df: DataFrame) -> DataFrame:
    """predicted_price (model, else Black-Scholes), confidence and has_model."""
    return df.withColumns(
        {
            "predicted_price": F.coalesce(F.col("ml_price"), F.col("bs_price")),
            "confidence": confidence(F.col("ml_price"), F.col("bs_price")),
            "has_model": F.col("ml_price").isNotNull(),
        }
    )


def classify_deviation(df: DataFrame, deviation_col: str = "deviation", type_col: str = "option_type") -> DataFrame:
    """signal_strength, recommendation and side from a relative deviation.

    Strong beyond 5%, moderate beyond 2%, else weak. A positive deviation (the trusted price is
    above the mid) advises BUY for a call and SELL PUT for a put; a negative one SELL or BUY PUT.
    The put labels are kept as the project defines them; ``side`` gives the economic direction.
    """
    dev = F.col(deviation_col)
    is_call = F.lower(F.trim(F.col(type_col))) == "call"
    return df.withColumns(
        {
            "signal_strength": F.when(F.abs(dev) > STRONG, "strong").when(F.abs(dev) > MODERATE, "moderate").otherwise("weak"),
            "recommendation": F.when(dev > MODERATE, F.when(is_call, "BUY").otherwise("SELL PUT"))
            .when(dev < -MODERATE, F.when(is_call, "SELL").otherwise("BUY PUT"))
            .otherwise("HOLD"),
            "side": F.when(dev > 0, "long").otherwise("short"),
        }
    )


def drop_weak(df: DataFrame) -> DataFrame:
    """Rows whose signal strength is moderate or strong.

    When the deviation is computed in the same plan as a Black-Scholes price, Catalyst would
    push this filter below the pricing projection and inline the whole price expression into
    the predicate: the price would be evaluated twice per row and the generated code would
    exceed the JVM method limit. A projection holding a nondeterministic partition id cannot
    have filters pushed through it, so the filter stays above the price; the id test is
    always true and costs one comparison per row.
    """
    fenced = df.withColumn("__partition", F.spark_partition_id())
    keep = (F.col("signal_strength") != "weak") & (F.col("__partition") >= 0)
    return fenced.filter(keep).drop("__partition")


def distinct_events(ticks: DataFrame) -> DataFrame:
    """One row per seq: at-least-once delivery repeats an event as an exact copy."""
    return ticks.dropDuplicates(["seq"])


def trading_signals(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Moderate and strong signals of priced events (market_price > 0); ``extra`` columns are kept."""
    df = with_signal_confidence(events.filter(F.col("market_price") > 0))
    df = df.withColumn("deviation", (F.col("predicted_price") - F.col("market_price")) / F.col("market_price"))
    df = classify_deviation(df)
    return df.filter(F.col("signal_strength") != "weak").select(*SIGNAL_COLUMNS, *extra)


def top_by_deviation(df: DataFrame, group: list[str], n: int, tie: str = "quote_id") -> DataFrame:
    """The n rows of each group with the largest |deviation|, rank 1 first, ties to the smaller ``tie``.

    ``row_number() <= n`` lets Spark insert a partial window group limit before the exchange.
    """
    w = Window.partitionBy(*group).orderBy(F.abs(F.col("deviation")).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def strike_text(strike: Column) -> Column:
    """Shortest decimal text of a strike with at least one fraction digit: 450.0, 452.5, 0.125."""
    raw = strike.cast("string")
    return F.when(raw.contains(".") | raw.contains("E"), raw).otherwise(F.concat(raw, F.lit(".0")))


def signal_triage(signals: DataFrame) -> DataFrame:
    """signal_id, expected_return, risk_score and level, priority 1..10."""
    sid = F.concat_ws(
        "_", F.col("symbol"), strike_text(F.col("strike")), F.date_format(F.col("expiration"), "yyyy-MM-dd"), F.col("option_type")
    )
    has_exp = F.when(F.col("expiration").isNotNull(), 1.0).otherwise(0.0)
    risk = (has_exp + F.abs(F.col("strike") / F.col("market_price") - 1.0) + (1.0 - F.col("confidence"))) / 3.0
    pri = (
        F.lit(5)
        + F.when(F.col("signal_strength") == "strong", 3).when(F.col("signal_strength") == "moderate", 1).otherwise(0)
        + F.when(F.col("confidence") > 0.8, 2).when(F.col("confidence") > 0.6, 1).otherwise(0)
        + F.when(F.abs(F.col("deviation")) > 0.1, 2).when(F.abs(F.col("deviation")) > 0.05, 1).otherwise(0)
    )
    df = signals.withColumns({"signal_id": sid, "expected_return": F.col("deviation"), "risk_score": risk})
    return df.withColumns(
        {
            "risk_level": F.when(F.col("risk_score") > 0.7, "HIGH").when(F.col("risk_score") > 0.4, "MEDIUM").otherwise("LOW"),
            "priority": F.least(F.greatest(pri, F.lit(1)), F.lit(10)).cast("int"),
        }
    )


SUMMARY_DIMENSIONS = ("recommendation", "signal_strength", "symbol")


def signal_summary(signals: DataFrame) -> DataFrame:
    """Counts and mean confidence overall (dimension all) and per recommendation, strength and symbol.

    Partial aggregation runs before the exchange. An empty input still yields the ``all`` row with
    count 0, which is why that row is a global aggregate and not one of the grouping sets.
    """
    measures = [
        F.count("*").alias("signal_count"),
        F.avg("confidence").alias("mean_confidence"),
        F.count_if(F.col("signal_strength") == "strong").alias("strong_count"),
    ]
    overall = signals.agg(*measures).select(
        F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"), "signal_count", "mean_confidence", "strong_count")
    agg = signals.groupingSets(
        [[F.col("recommendation")], [F.col("signal_strength")], [F.col("symbol")]],
        "recommendation", "signal_strength", "symbol",
    ).agg(
        *measures,
        F.grouping_id().alias("__gid"),
    )
    # grouping_id bits: recommendation (4), signal_strength (2), symbol (1); set = rolled up.
    dim = (
        F.when(F.col("__gid") == 3, "recommendation")
        .when(F.col("__gid") == 5, "signal_strength")
        .when(F.col("__gid") == 6, "symbol")
    )
    val = (
        F.when(F.col("__gid") == 3, F.col("recommendation"))
        .when(F.col("__gid") == 5, F.col("signal_strength"))
        .when(F.col("__gid") == 6, F.col("symbol"))
    )
    return overall.union(
        agg.select(dim.alias("dimension"), val.cast("string").alias("value"), "signal_count", "mean_confidence", "strong_count"))


def tradable_signals(signals: DataFrame, start=None, end=None, min_confidence: float = 0.6) -> DataFrame:
    """Signals the backtest trades: confidence >= 0.6, not weak, recommendation exactly BUY or SELL."""
    df = signals.filter(
        (F.col("confidence") >= min_confidence)
        & (F.col("signal_strength") != "weak")
        & F.col("recommendation").isin("BUY", "SELL")
    )
    if start is not None:
        df = df.filter(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    return df


def signal_page(signals: DataFrame, cursor: int = 0, max_signals: int = 10) -> DataFrame:
    """The next page after ``cursor``: the max_signals smallest seq above it, position 1 first."""
    page = signals.filter(F.col("seq") > cursor).orderBy("seq").limit(max_signals)
    return page.withColumn("position", F.row_number().over(Window.orderBy("seq")).cast("int"))
