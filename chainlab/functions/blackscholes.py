"""Black-Scholes-Merton price and Greeks as staged DataFrame projections.

All terms are built from d1 and d2, which are added once as hidden columns and shared by the
price and the five Greeks, so the plan stays a single projection (no Python, no shuffle).

Notation: S spot, K strike, T years, sigma volatility, r rate, q dividend yield,
c = +1 for a call and -1 for a put.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlab.config import CALENDAR_DAYS, PRICE_FLOOR, RISK_FREE_RATE
from chainlab.functions.normal import cdf_distance, norm_cdf, norm_pdf

GREEKS = ("delta", "gamma", "vega", "theta", "rho")


def call_put_sign(option_type: Column) -> Column:
    """+1 for a call, -1 for a put, NULL for anything else (case and blanks ignored)."""
    t = F.lower(F.trim(option_type))
    return F.when(t == "call", F.lit(1.0)).when(t == "put", F.lit(-1.0))


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def with_black_scholes(
    df: DataFrame,
    *,
    spot: Column,
    strike: Column,
    years: Column,
    sigma: Column,
    sign: Column,
    rate: float | Column = RISK_FREE_RATE,
    dividend_yield: float | Column = 0.0,
    floor: bool = True,
    price_col: str = "bs_price",
    greek_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Add the price (``price_col``) and the Greeks named in ``greek_cols`` (greek -> column).

    Rows with NULL or non-positive spot, strike, time or volatility, or an unknown type, get
    NULL in every added column. With ``floor`` the price is max(price, 0.01).
    """
    greek_cols = greek_cols or {}
    valid = (spot > 0) & (strike > 0) & (years > 0) & (sigma > 0) & sign.isNotNull()
    staged = df.withColumns(
        {
            "__bs_s": F.when(valid, spot),
            "__bs_k": strike,
            "__bs_t": years,
            "__bs_v": sigma,
            "__bs_c": sign,
            "__bs_r": _lit(rate),
            "__bs_q": _lit(dividend_yield),
        }
    )
    s, k, t, v, c, r, q = (F.col(f"__bs_{n}") for n in "sktvcrq")
    staged = staged.withColumns({"__bs_sqrt_t": F.sqrt(t)})
    sqrt_t = F.col("__bs_sqrt_t")
    staged = staged.withColumns(
        {
            "__bs_d1": F.try_divide(F.log(F.try_divide(s, k)) + (r - q + v * v / 2.0) * t, v * sqrt_t),
            "__bs_dq": F.exp(-q * t),
            "__bs_dr": F.exp(-r * t),
        }
    )
    d1, dq, dr = F.col("__bs_d1"), F.col("__bs_dq"), F.col("__bs_dr")
    staged = staged.withColumns({"__bs_x1": c * d1, "__bs_x2": c * (d1 - v * sqrt_t)})
    x1, x2 = F.col("__bs_x1"), F.col("__bs_x2")
    # Terms that are read many times are columns of their own: inlined, each use would compute them again.
    staged = staged.withColumns({"__bs_z1": cdf_distance(x1), "__bs_z2": cdf_distance(x2)})
    staged = staged.withColumns(
        {
            "__bs_n1": norm_cdf(x1, F.col("__bs_z1")),
            "__bs_n2": norm_cdf(x2, F.col("__bs_z2")),
            "__bs_pdf": norm_pdf(d1),
        }
    )
    n1, n2, pdf = F.col("__bs_n1"), F.col("__bs_n2"), F.col("__bs_pdf")
    raw_price = c * (s * dq * n1 - k * dr * n2)
    outputs = {price_col: F.greatest(raw_price, F.lit(PRICE_FLOOR)) if floor else raw_price}
    formulas = {
        "delta": c * dq * n1,
        "gamma": F.try_divide(dq * pdf, s * v * sqrt_t),
        "vega": s * dq * pdf * sqrt_t / 100.0,
        "theta": (-F.try_divide(s * dq * pdf * v, 2.0 * sqrt_t) - c * r * k * dr * n2 + c * q * s * dq * n1) / float(CALENDAR_DAYS),
        "rho": c * k * t * dr * n2 / 100.0,
    }
    for greek, name in greek_cols.items():
        outputs[name] = formulas[greek]
    # NULL spot propagates through every term; the guard keeps greatest() from turning NULL into the floor.
    outputs = {name: F.when(s.isNotNull(), col) for name, col in outputs.items()}
    hidden = [c_ for c_ in staged.columns if c_.startswith("__bs_")]
    return staged.withColumns(outputs).drop(*hidden)
