"""Valuing whole quote tables: closed form, Greeks, implied volatility, lattice and Monte Carlo.

The closed form and the Greeks are pure Column arithmetic (whole-stage codegen, no Python).
The Newton solver, the binomial lattice and Monte Carlo need loops, so they run as Arrow-
batched pandas UDFs vectorised over all rows of a batch; they never shuffle.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from chainlab.config import MIN_TIME_TO_EXPIRY, MIN_VOLATILITY, PRICE_FLOOR, RISK_FREE_RATE
from chainlab.functions.blackscholes import call_put_sign, with_black_scholes
from chainlab.functions.normal import norm_cdf_np, norm_pdf_np
from chainlab.operators.quotes import mid_price, with_time_to_expiry


def european_prices(quotes: DataFrame, dividend_yield: float = 0.0) -> DataFrame:
    """bs_price at the vendor volatility, floored at one cent."""
    df = with_time_to_expiry(quotes)
    return with_black_scholes(
        df, spot=F.col("spot"), strike=F.col("strike"), years=F.col("time_to_expiry"),
        sigma=F.col("implied_vol"), sign=call_put_sign(F.col("option_type")), dividend_yield=dividend_yield,
    )


def greeks(quotes: DataFrame, dividend_yield: float = 0.0) -> DataFrame:
    """delta, gamma, vega (per point), theta (per day) and rho (per point) at the vendor volatility."""
    df = with_time_to_expiry(quotes)
    return with_black_scholes(
        df, spot=F.col("spot"), strike=F.col("strike"), years=F.col("time_to_expiry"),
        sigma=F.col("implied_vol"), sign=call_put_sign(F.col("option_type")), dividend_yield=dividend_yield,
        price_col="__unused_price", greek_cols={g: g for g in ("delta", "gamma", "vega", "theta", "rho")},
    ).drop("__unused_price")


def batch_pricing(quotes: DataFrame, spot_col: str = "spot", sigma_col: str = "implied_vol") -> DataFrame:
    """Clamped pricing (sigma >= 0.01, T >= 0.001, floor 0.01) with bs_ Greeks and errors against the mid."""
    df = quotes if "time_to_expiry" in quotes.columns else with_time_to_expiry(quotes)
    sigma = F.when(F.col(sigma_col).isNotNull(), F.greatest(F.col(sigma_col), F.lit(MIN_VOLATILITY)))
    years = F.greatest(F.col("time_to_expiry"), F.lit(MIN_TIME_TO_EXPIRY))
    df = with_black_scholes(
        df, spot=F.col(spot_col), strike=F.col("strike"), years=years, sigma=sigma,
        sign=F.coalesce(call_put_sign(F.col("option_type")), F.lit(1.0)),
        greek_cols={g: f"bs_{g}" for g in ("delta", "gamma", "vega", "theta", "rho")},
    )
    df = df.withColumn("__mid", mid_price())
    df = df.withColumns(
        {
            "bs_error": F.col("__mid") - F.col("bs_price"),
            "bs_error_pct": F.try_divide(F.col("__mid") - F.col("bs_price"), F.col("__mid")),
        }
    )
    return df.withColumns(
        {"abs_bs_error": F.abs("bs_error"), "abs_bs_error_pct": F.abs("bs_error_pct")}
    ).drop("__mid")


def greek_features(quotes: DataFrame) -> DataFrame:
    """Unfloored, unclamped price and Greeks plus the mid's relative deviation from the price."""
    df = quotes if "time_to_expiry" in quotes.columns else with_time_to_expiry(quotes)
    df = with_black_scholes(
        df, spot=F.col("spot"), strike=F.col("strike"), years=F.col("time_to_expiry"),
        sigma=F.col("implied_vol"), sign=call_put_sign(F.col("option_type")), floor=False,
        greek_cols={g: g for g in ("delta", "gamma", "vega", "theta", "rho")},
    )
    dev = F.try_divide(mid_price() - F.col("bs_price"), F.col("bs_price"))
    return df.withColumn("price_deviation", dev).withColumn("abs_price_deviation", F.abs("price_deviation"))


# ----------------------------------------------------------------------------- implied volatility

def newton_implied_vol(price, spot, strike, years, sign, rate=RISK_FREE_RATE, start=0.25,
                       max_iterations=100, tolerance=1e-6):
    """Vectorised Newton solve of the floored Black-Scholes price for sigma.

    Returns (sigma, converged, steps). Each row stops at |price - target| < tolerance or at a
    zero vega; sigma is clamped to [0.01, 3] after each step and the last value is returned.
    """
    price, spot, strike, years, sign = (np.asarray(a, dtype=float) for a in (price, spot, strike, years, sign))
    n = price.shape[0]
    sigma = np.full(n, start)
    active = np.ones(n, dtype=bool)
    converged = np.zeros(n, dtype=bool)
    steps = np.zeros(n, dtype=np.int32)
    sqrt_t = np.sqrt(years)
    disc = np.exp(-rate * years)
    with np.errstate(all="ignore"):
        for _ in range(max_iterations):
            if not active.any():
                break
            d1 = (np.log(spot / strike) + (rate + sigma * sigma / 2.0) * years) / (sigma * sqrt_t)
            d2 = d1 - sigma * sqrt_t
            model = np.maximum(sign * (spot * norm_cdf_np(sign * d1) - strike * disc * norm_cdf_np(sign * d2)), PRICE_FLOOR)
            diff = model - price
            hit = active & (np.abs(diff) < tolerance)
            converged |= hit
            active &= ~hit
            vega = spot * norm_pdf_np(d1) * sqrt_t
            flat = active & (vega == 0)
            active &= ~flat
            step = np.where(active, diff / np.where(vega == 0, 1.0, vega), 0.0)
            sigma = np.where(active, np.clip(sigma - step, MIN_VOLATILITY, 3.0), sigma)
            steps += active.astype(np.int32)
    return sigma, converged, steps


_IV_TYPE = StructType([
    StructField("iv", DoubleType()), StructField("converged", BooleanType()), StructField("iterations", IntegerType()),
])


@F.pandas_udf(_IV_TYPE)
def _implied_vol_udf(price: pd.Series, spot: pd.Series, strike: pd.Series, years: pd.Series, sign: pd.Series) -> pd.DataFrame:
    sigma, conv, steps = newton_implied_vol(price.to_numpy(float), spot.to_numpy(float), strike.to_numpy(float),
                                            years.to_numpy(float), sign.to_numpy(float))
    return pd.DataFrame({"iv": sigma, "converged": conv, "iterations": steps})


def implied_volatility(quotes: DataFrame) -> DataFrame:
    """Newton implied volatility of the mid for quotes with mid > 0 and spot > 0."""
    df = quotes if "time_to_expiry" in quotes.columns else with_time_to_expiry(quotes)
    df = df.filter((mid_price() > 0) & (F.col("spot") > 0))
    solved = _implied_vol_udf(mid_price(), F.col("spot"), F.col("strike"), F.col("time_to_expiry"),
                              F.coalesce(call_put_sign(F.col("option_type")), F.lit(1.0)))
    return df.withColumn("__iv", solved).withColumns(
        {"iv": F.col("__iv.iv"), "converged": F.col("__iv.converged"), "iterations": F.col("__iv.iterations")}
    ).drop("__iv")


# ----------------------------------------------------------------------------- binomial lattice

def crr_american(spot, strike, years, sigma, sign, steps=100, rate=RISK_FREE_RATE):
    """Cox-Ross-Rubinstein American values for arrays of contracts (one lattice per row)."""
    spot, strike, years, sigma, sign = (np.asarray(a, dtype=float) for a in (spot, strike, years, sigma, sign))
    dt = years / steps
    u = np.exp(sigma * np.sqrt(dt))
    d = 1.0 / u
    growth = np.exp(rate * dt)
    p = (growth - d) / (u - d)
    disc = 1.0 / growth
    j = np.arange(steps + 1)
    # Node prices at maturity: S u^j d^(steps - j), one row per contract.
    prices = spot[:, None] * u[:, None] ** j[None, :] * d[:, None] ** (steps - j)[None, :]
    values = np.maximum(sign[:, None] * (prices - strike[:, None]), 0.0)
    for level in range(steps - 1, -1, -1):
        prices = prices[:, : level + 1] * u[:, None]
        cont = disc[:, None] * (p[:, None] * values[:, 1 : level + 2] + (1.0 - p[:, None]) * values[:, : level + 1])
        values = np.maximum(cont, sign[:, None] * (prices - strike[:, None]))
    return values[:, 0]


def american_prices(quotes: DataFrame, steps: int = 100) -> DataFrame:
    """American value on a CRR lattice for quotes with spot and implied_vol > 0."""
    df = quotes if "time_to_expiry" in quotes.columns else with_time_to_expiry(quotes)
    df = df.filter((F.col("spot") > 0) & (F.col("implied_vol") > 0))

    @F.pandas_udf(DoubleType())
    def lattice(spot: pd.Series, strike: pd.Series, years: pd.Series, sigma: pd.Series, sign: pd.Series) -> pd.Series:
        out = np.empty(len(spot))
        block = 2048
        for lo in range(0, len(spot), block):
            hi = lo + block
            out[lo:hi] = crr_american(spot.to_numpy(float)[lo:hi], strike.to_numpy(float)[lo:hi],
                                      years.to_numpy(float)[lo:hi], sigma.to_numpy(float)[lo:hi],
                                      sign.to_numpy(float)[lo:hi], steps)
        return pd.Series(out)

    return df.withColumn(
        "american_price",
        lattice(F.col("spot"), F.col("strike"), F.col("time_to_expiry"), F.col("implied_vol"),
                F.coalesce(call_put_sign(F.col("option_type")), F.lit(1.0))),
    )


# ----------------------------------------------------------------------------- Monte Carlo

@lru_cache(maxsize=4)
def stratified_normals(n_paths: int, seed: int) -> np.ndarray:
    """One standard normal draw per path, stratified: path j draws from the j-th of n equal-probability strata.

    Every executor derives the same draws from the seed, so a contract's value does not depend
    on where it runs; stratification keeps the estimator unbiased while cutting its error.
    """
    from statistics import NormalDist

    rng = np.random.Generator(np.random.PCG64(seed))
    u = (np.arange(n_paths) + rng.random(n_paths)) / n_paths
    inv = NormalDist().inv_cdf
    return np.array([inv(min(max(v, 1e-300), 1 - 1e-16)) for v in u])


BINS = 128  # equal bins over the range of the draws
TERMS = 17  # powers that give exp within a bin to double precision


@lru_cache(maxsize=4)
def _binned_draws(n_paths: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]:
    """The sorted draws, each one's bin, the bins' centres, running power sums within each bin, and the bins' width.

    Row i of the power sums covers the draws before the i-th from the start of its bin; the last row of a
    bin, kept separately at the end, covers all of it.
    """
    z = np.sort(stratified_normals(n_paths, seed))
    width = max((z[-1] - z[0]) / BINS, 1e-12)
    bins = np.minimum(((z - z[0]) / width).astype(int), BINS - 1)
    centres = z[0] + (np.arange(BINS) + 0.5) * width
    powers = (z - centres[bins])[:, None] ** np.arange(TERMS)
    starts = np.searchsorted(bins, np.arange(BINS + 1))
    before, whole = np.zeros((n_paths, TERMS)), np.zeros((BINS, TERMS))
    for b, (low, high) in enumerate(zip(starts, starts[1:])):
        if high > low:
            sums = np.cumsum(powers[low:high], axis=0)
            before[low + 1:high], whole[b] = sums[:-1], sums[-1]
    return z, bins, centres, np.vstack([before, whole]), width


def _growth_sums(vol: np.ndarray, first: np.ndarray, above: np.ndarray, n_paths: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of exp(vol z) - 1 and of its square over the draws from the ``first`` on (``above``) or before it."""
    _, bins, centres, sums, _ = _binned_draws(n_paths, seed)
    whole = sums[n_paths:]
    k = np.arange(TERMS)
    factorial = np.array([math.factorial(i) for i in k], dtype=float)
    # exp(x) - 1 and its square as power series in x.
    once = vol[:, None] ** k * np.where(k > 0, 1.0 / factorial, 0.0)
    twice = vol[:, None] ** k * np.where(k > 1, (2.0 ** k - 2.0) / factorial, 0.0)

    def moments(n, first_order, second_order, centre, v):
        base = np.expm1(v * centre)
        scale = base + 1.0
        return n * base + scale * first_order, n * base * base + 2.0 * base * scale * first_order + scale * scale * second_order

    # The bins that count as a whole, and the bin that the break-even draw divides.
    split = np.where(first < n_paths, bins[np.minimum(first, n_paths - 1)], BINS)
    b = np.arange(BINS)
    counted = np.where(above[:, None], b > split[:, None], b < split[:, None])
    q1, q2 = moments(whole[:, 0], once @ whole.T, twice @ whole.T, centres, vol[:, None])
    total1, total2 = (q1 * counted).sum(axis=1), (q2 * counted).sum(axis=1)
    divided = np.flatnonzero(split < BINS)
    part = sums[first[divided]]
    part = np.where(above[divided, None], whole[split[divided]] - part, part)
    p1, p2 = moments(part[:, 0], (once[divided] * part).sum(axis=1), (twice[divided] * part).sum(axis=1),
                     centres[split[divided]], vol[divided])
    total1[divided] += p1
    total2[divided] += p2
    return total1, total2


def monte_carlo_values(spot, strike, years, sigma, sign, n_paths=100_000, seed=7, rate=RISK_FREE_RATE):
    """Mean and population std of discounted terminal payoffs, per contract.

    All contracts share the same sorted normal draws, so each contract's in-the-money paths are
    one contiguous slice (Z above or below the break-even draw), and the others pay exactly zero.
    The payoffs of a slice are summed by bins of draws: within a bin, exp(vol Z) is a power series
    around the bin's centre, whose sums over the draws are the same for all contracts. This adds up every
    path to double precision at a cost that does not depend on their number.
    """
    z, *_, width = _binned_draws(n_paths, seed)
    spot, strike, years, sigma, sign = (np.asarray(a, dtype=float) for a in (spot, strike, years, sigma, sign))
    mean, std = np.full(len(spot), np.nan), np.full(len(spot), np.nan)
    with np.errstate(all="ignore"):
        drift = (rate - sigma * sigma / 2.0) * years
        vol = sigma * np.sqrt(years)
        disc = np.exp(-rate * years)
        breakeven = (np.log(strike / spot) - drift) / vol
    valued = (vol > 0) & np.isfinite(breakeven)
    binned = valued & (vol * width <= 1.0)
    for rows in np.array_split(np.flatnonzero(binned), len(spot) // 1024 + 1):
        above = sign[rows] > 0
        first = np.where(above, np.searchsorted(z, breakeven[rows], side="right"), np.searchsorted(z, breakeven[rows], side="left"))
        paying = np.where(above, n_paths - first, first)
        q1, q2 = _growth_sums(vol[rows], first, above, n_paths, seed)
        n = np.maximum(paying, 1)
        start = spot[rows] * np.exp(drift[rows])
        # Mean and variance among the paying paths, then among all.
        m = np.maximum(sign[rows] * (start * q1 / n + start - strike[rows]) * disc[rows], 0.0)
        var = np.maximum(q2 / n - (q1 / n) ** 2, 0.0) * (start * disc[rows]) ** 2
        share = paying / n_paths
        mean[rows], std[rows] = m * share, np.sqrt(share * var + m * m * share * (1.0 - share))
    # A volatility too high for the series: path by path.
    for i in np.flatnonzero(valued & ~binned):
        paths = z[np.searchsorted(z, breakeven[i], side="right"):] if sign[i] > 0 else z[: np.searchsorted(z, breakeven[i], side="left")]
        payoff = np.maximum(sign[i] * (spot[i] * np.exp(drift[i] + vol[i] * paths) - strike[i]) * disc[i], 0.0)
        m = payoff.sum() / n_paths
        centred = payoff - m
        mean[i], std[i] = m, np.sqrt((np.dot(centred, centred) + (n_paths - len(payoff)) * m * m) / n_paths)
    return mean, std


_MC_TYPE = StructType([StructField("mc_price", DoubleType()), StructField("mc_std", DoubleType())])


def monte_carlo_valuation(quotes: DataFrame, n_paths: int = 100_000, seed: int = 7) -> DataFrame:
    """Monte Carlo value, population std, 95% interval and gap to the closed form per contract."""
    df = quotes if "time_to_expiry" in quotes.columns else with_time_to_expiry(quotes)
    df = df.filter((F.col("spot") > 0) & (F.col("implied_vol") > 0))

    @F.pandas_udf(_MC_TYPE)
    def simulate(spot: pd.Series, strike: pd.Series, years: pd.Series, sigma: pd.Series, sign: pd.Series) -> pd.DataFrame:
        m, s = monte_carlo_values(spot.to_numpy(float), strike.to_numpy(float), years.to_numpy(float),
                                  sigma.to_numpy(float), sign.to_numpy(float), n_paths, seed)
        return pd.DataFrame({"mc_price": m, "mc_std": s})

    sign = F.coalesce(call_put_sign(F.col("option_type")), F.lit(1.0))
    df = df.withColumn("__mc", simulate(F.col("spot"), F.col("strike"), F.col("time_to_expiry"), F.col("implied_vol"), sign))
    df = df.withColumns({"mc_price": F.col("__mc.mc_price"), "mc_std": F.col("__mc.mc_std")}).drop("__mc")
    df = with_black_scholes(df, spot=F.col("spot"), strike=F.col("strike"), years=F.col("time_to_expiry"),
                            sigma=F.col("implied_vol"), sign=call_put_sign(F.col("option_type")))
    half = 1.96 * F.col("mc_std") / math.sqrt(n_paths)
    df = df.withColumns(
        {
            "half_width": half,
            "ci_lower": F.col("mc_price") - half,
            "ci_upper": F.col("mc_price") + half,
            "abs_gap": F.abs(F.col("mc_price") - F.col("bs_price")),
        }
    )
    return df.withColumn("rel_gap", F.try_divide(F.col("abs_gap"), F.col("bs_price")))
