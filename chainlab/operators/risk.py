"""Book risk: marking positions, unpriced alerts, Greeks, thresholds and stress scenarios.

Positions join quotes on the full contract key (symbol, expiration, option_type, strike).
The quote side is first reduced to one row per contract (its latest liquid near-the-money
quote at the mark time) with ``row_number() = 1``, which Spark pre-limits map-side, so the
join never fans out. The 35 stress scenarios are a literal array exploded per position; every
join is planned by Catalyst and AQE from the actual sizes.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlab.config import CONTRACT_MULTIPLIER, MIN_TIME_TO_EXPIRY, MIN_VOLATILITY
from chainlab.functions.blackscholes import call_put_sign, with_black_scholes
from chainlab.operators.pricing import batch_pricing
from chainlab.operators.quotes import mid_price, near_money, with_time_to_expiry
from chainlab.sources.ingest import CONTRACT_KEY

# Joint shocks of the stress test: relative moves of spot and of volatility.
PRICE_SHOCKS = (-0.2, -0.1, -0.05, 0.0, 0.05, 0.1, 0.2)
VOL_SHOCKS = (-0.5, -0.25, 0.0, 0.25, 0.5)

DELTA_LIMIT = 1000.0
GAMMA_LIMIT = 500.0
THETA_LIMIT = -500.0


def latest_mark_quotes(quotes: DataFrame, mark_time=None) -> DataFrame:
    """Per contract, the near-the-money liquid quote with the latest as_of <= mark_time, priced."""
    df = near_money(quotes)
    if mark_time is not None:
        df = df.filter(F.col("as_of") <= F.lit(mark_time).cast("timestamp_ntz"))
    w = Window.partitionBy(*CONTRACT_KEY).orderBy(F.col("as_of").desc(), F.col("quote_id").asc())
    df = df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
    df = batch_pricing(with_time_to_expiry(df)).withColumn("mid_price", mid_price())
    return df.select(
        *CONTRACT_KEY, "quote_id", "as_of", "spot", "implied_vol", "time_to_expiry", "mid_price",
        "bs_price", "bs_delta", "bs_gamma", "bs_vega", "bs_theta", "bs_rho",
    )


def matched_positions(positions: DataFrame, marks: DataFrame) -> DataFrame:
    return positions.join(marks, CONTRACT_KEY, "inner")


def mark_positions(positions: DataFrame, marks: DataFrame) -> DataFrame:
    """Value and dollar Greeks of each position priced by its contract's mark."""
    m = CONTRACT_MULTIPLIER
    q = F.col("quantity")
    return matched_positions(positions, marks).select(
        "position_id", "portfolio_id", "quote_id", "mid_price",
        (q * F.col("mid_price") * m).alias("position_value"),
        (q * F.col("bs_delta") * m).alias("position_delta"),
        (q * F.col("bs_gamma") * m).alias("position_gamma"),
        (q * F.col("bs_theta") * m).alias("position_theta"),
        (q * F.col("bs_vega") * m).alias("position_vega"),
    )


def unpriced_positions(positions: DataFrame, marks: DataFrame) -> DataFrame:
    """Positions no mark can value."""
    return positions.join(marks.select(*CONTRACT_KEY), CONTRACT_KEY, "left_anti").select(
        "position_id", "portfolio_id", "symbol", "expiration", "option_type", "strike", "quantity")


def portfolio_greeks(positions: DataFrame, marks: DataFrame) -> DataFrame:
    """Net Greeks per book without the contract multiplier, over matched positions."""
    q = F.col("quantity")
    return matched_positions(positions, marks).groupBy("portfolio_id").agg(
        F.sum(q * F.col("bs_delta")).alias("delta"),
        F.sum(q * F.col("bs_gamma")).alias("gamma"),
        F.sum(q * F.col("bs_theta")).alias("theta"),
        F.sum(q * F.col("bs_vega")).alias("vega"),
        F.sum(q * F.col("bs_rho")).alias("rho"),
        F.count("*").alias("n_positions"),
    )


def portfolio_risk_alerts(positions: DataFrame, marks: DataFrame) -> DataFrame:
    """Per book: counts, total value, dollar Greeks and threshold alerts."""
    books = positions.groupBy("portfolio_id").agg(F.count("*").alias("position_count"))
    marked = mark_positions(positions, marks).groupBy("portfolio_id").agg(
        F.count("*").alias("__matched"),
        F.sum("position_value").alias("total_value"),
        F.sum("position_delta").alias("total_delta"),
        F.sum("position_gamma").alias("total_gamma"),
        F.sum("position_theta").alias("total_theta"),
        F.sum("position_vega").alias("total_vega"),
    )
    df = books.join(marked, "portfolio_id", "left")
    totals = ["total_value", "total_delta", "total_gamma", "total_theta", "total_vega"]
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in totals})
    return df.select(
        "portfolio_id", "position_count",
        (F.col("position_count") - F.coalesce(F.col("__matched"), F.lit(0))).alias("unpriced_count"),
        *totals,
        (F.abs("total_delta") > DELTA_LIMIT).alias("delta_alert"),
        (F.abs("total_gamma") > GAMMA_LIMIT).alias("gamma_alert"),
        (F.col("total_theta") < THETA_LIMIT).alias("theta_alert"),
    )


def scenarios(price_shocks=PRICE_SHOCKS, vol_shocks=VOL_SHOCKS) -> Column:
    """The joint shocks as an array of (price_shock, vol_shock) structs, a literal of fixed size."""
    return F.array(*[
        F.struct(F.lit(float(p)).alias("price_shock"), F.lit(float(v)).alias("vol_shock"))
        for p, v in product(price_shocks, vol_shocks)
    ])


def stress_test(positions: DataFrame, marks: DataFrame, price_shocks=PRICE_SHOCKS, vol_shocks=VOL_SHOCKS) -> DataFrame:
    """P&L of each book under each joint spot/volatility shock, repricing every matched position.

    Each matched position is expanded into one row per scenario (a fixed number, 35 by
    default) by ``explode``, repriced by the same staged Black-Scholes projection as batch
    pricing, and summed per (book, scenario) with a partial aggregate before the exchange.
    The base price is the mark's clamped ``bs_price``.
    """
    df = matched_positions(positions, marks).select(
        "portfolio_id", "quantity", "strike", "option_type", "spot", "implied_vol", "time_to_expiry", "bs_price",
        F.explode(scenarios(price_shocks, vol_shocks)).alias("__scenario"),
    )
    df = df.withColumns({
        "price_shock": F.col("__scenario.price_shock"),
        "vol_shock": F.col("__scenario.vol_shock"),
    })
    shocked_sigma = F.col("implied_vol") * (1.0 + F.col("vol_shock"))
    df = with_black_scholes(
        df,
        spot=F.col("spot") * (1.0 + F.col("price_shock")),
        strike=F.col("strike"),
        years=F.greatest(F.col("time_to_expiry"), F.lit(MIN_TIME_TO_EXPIRY)),
        sigma=F.when(shocked_sigma.isNotNull(), F.greatest(shocked_sigma, F.lit(MIN_VOLATILITY))),
        sign=F.coalesce(call_put_sign(F.col("option_type")), F.lit(1.0)),
        price_col="shocked_price",
    )
    return df.groupBy("portfolio_id", "price_shock", "vol_shock").agg(
        F.sum(F.col("quantity") * (F.col("shocked_price") - F.col("bs_price"))).alias("pnl"),
        F.count("*").alias("n_positions"),
    )


def worst_scenario(stress: DataFrame) -> DataFrame:
    """Per book, the scenario with the smallest pnl, ties to the smaller price then volatility shock."""
    key = F.struct(F.col("pnl"), F.col("price_shock"), F.col("vol_shock"))
    return stress.groupBy("portfolio_id").agg(F.min(key).alias("__w")).select(
        "portfolio_id",
        F.col("__w.pnl").alias("worst_pnl"),
        F.col("__w.price_shock").alias("worst_price_shock"),
        F.col("__w.vol_shock").alias("worst_vol_shock"),
    )


def scenario_pnl(positions: DataFrame, marks: DataFrame, moves: DataFrame) -> DataFrame:
    """P&L of each book on every date of ``moves`` (symbol, bar_date, ret), its underlyings moved by that day's returns.

    One row per book and date, with the book's ``n_positions``. An underlying without a return on a
    date stays where it is. The returns travel as one array per symbol, and both it and the list of
    dates are bounded by the calendar. Positions are repriced where their book's sums begin, so only
    sums per book and date are exchanged.
    """
    held = matched_positions(positions, marks.filter(F.col("implied_vol").isNotNull()))
    moves = moves.filter(F.col("ret").isNotNull())
    dates = sorted(r[0] for r in moves.select("bar_date").distinct().collect())
    by_symbol = moves.groupBy("symbol").agg(F.collect_list(F.struct("bar_date", "ret")).alias("__moves"))
    df = held.join(by_symbol, "symbol").select(
        "portfolio_id", "quantity", "strike", "option_type", "spot", "implied_vol", "time_to_expiry", "bs_price",
        F.inline("__moves"))
    df = with_black_scholes(
        df,
        spot=F.col("spot") * (1.0 + F.col("ret")),
        strike=F.col("strike"),
        years=F.greatest(F.col("time_to_expiry"), F.lit(MIN_TIME_TO_EXPIRY)),
        sigma=F.greatest(F.col("implied_vol"), F.lit(MIN_VOLATILITY)),
        sign=F.coalesce(call_put_sign(F.col("option_type")), F.lit(1.0)),
        price_col="moved_price",
    )
    pnl = df.groupBy("portfolio_id", "bar_date").agg(
        F.sum(CONTRACT_MULTIPLIER * F.col("quantity") * (F.col("moved_price") - F.col("bs_price"))).alias("pnl"))
    books = held.groupBy("portfolio_id").agg(F.count("*").alias("n_positions"))
    every = F.lit(dates) if dates else F.array().cast("array<date>")
    grid = books.withColumn("bar_date", F.explode_outer(every))
    # A book without positions that moved on a date neither gains nor loses.
    full = grid.join(pnl, ["portfolio_id", "bar_date"], "left")
    return full.withColumn("pnl", F.when(F.col("bar_date").isNotNull(), F.coalesce("pnl", F.lit(0.0))))


def value_at_risk(pnl: DataFrame, tail: float = 0.05) -> DataFrame:
    """Per book, the loss at the edge of the worst ``tail`` of its scenarios, their mean loss and the worst P&L.

    The tail holds a whole number of scenarios, rounded up. Without scenarios the figures are NULL.
    """
    book = Window.partitionBy("portfolio_id")
    ranked = pnl.withColumns({
        "__rank": F.row_number().over(book.orderBy(F.col("pnl").asc_nulls_last(), "bar_date")),
        "n_scenarios": F.count("bar_date").over(book),
    })
    # Rounded before the ceiling: 0.05 * 100 must give 5 scenarios, not 6.
    in_tail = F.col("__rank") <= F.greatest(F.ceil(F.round(F.col("n_scenarios") * tail, 9)), F.lit(1))
    return ranked.filter(in_tail).groupBy("portfolio_id").agg(
        F.first("n_positions").alias("n_positions"),
        F.first("n_scenarios").alias("n_scenarios"),
        (-F.max("pnl")).alias("value_at_risk"),
        (-F.avg("pnl")).alias("expected_shortfall"),
        F.min("pnl").alias("worst_pnl"),
    )


def pnl_attribution(positions: DataFrame, quotes: DataFrame, mark_time=None) -> DataFrame:
    """Each book's P&L since the last earlier day its contracts were quoted, explained by the Greeks of that day.

    Per contract only the last near-the-money quote of its two latest dates is kept, before positions
    are joined. Positions without both quotes, or without a volatility in either, are left out.
    """
    df = near_money(quotes)
    if mark_time is not None:
        df = df.filter(F.col("as_of") <= F.lit(mark_time).cast("timestamp_ntz"))
    day = F.to_date("as_of")
    last = df.groupBy(*CONTRACT_KEY, day.alias("day")).agg(
        F.max_by(F.struct("as_of", "spot", "implied_vol", "bid", "ask"), "as_of").alias("__q"))
    back = Window.partitionBy(*CONTRACT_KEY).orderBy(F.col("day").desc())
    two = last.withColumns({"__age": F.row_number().over(back), "__now": F.lag("__q").over(back)}).filter("__age = 2")
    then = two.select(*CONTRACT_KEY, "__q.*", "__now", "day").filter(
        F.col("implied_vol").isNotNull() & F.col("__now.implied_vol").isNotNull())
    priced = batch_pricing(then)
    w = CONTRACT_MULTIPLIER * F.col("quantity")
    moved = F.col("__now.spot") - F.col("spot")
    held = positions.select("portfolio_id", "quantity", *CONTRACT_KEY).join(priced, CONTRACT_KEY).withColumns({
        "total_pnl": w * (mid_price(F.col("__now.bid"), F.col("__now.ask")) - mid_price()),
        "delta_pnl": w * F.col("bs_delta") * moved,
        "gamma_pnl": w * F.col("bs_gamma") * moved * moved / 2.0,
        "vega_pnl": 100.0 * w * F.col("bs_vega") * (F.col("__now.implied_vol") - F.col("implied_vol")),
        "theta_pnl": w * F.col("bs_theta") * F.datediff(F.to_date("__now.as_of"), F.col("day")),
    })
    parts = ["total_pnl", "delta_pnl", "gamma_pnl", "vega_pnl", "theta_pnl"]
    books = held.groupBy("portfolio_id").agg(F.count("*").alias("n_positions"), *[F.sum(p).alias(p) for p in parts])
    explained = sum((F.col(p) for p in parts[2:]), F.col(parts[1]))
    return books.withColumn("unexplained_pnl", F.col("total_pnl") - explained)
