"""Volatility smile per expiration and the at-the-money term structure per snapshot.

The quadratic smile fit is a plain grouped aggregate: the normal equations need only power
sums of moneyness and implied volatility, which aggregate partially before the exchange and
are solved per group with Cramer's rule as Column arithmetic. Sums are centred on m = 1 so the
system stays well conditioned; the coefficients are mapped back to powers of m afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _det3(a, b, c, d, e, f, g, h, i):
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def volatility_smile(quotes: DataFrame, iv_col: str = "implied_vol", min_points: int = 4) -> DataFrame:
    """Per (symbol, as_of, expiration): iv = a m^2 + b m + c fitted by least squares.

    Points need iv and spot, 0.05 < iv < 2 and 0.5 < m < 2; groups with fewer than
    ``min_points`` points give no row, and fewer than three distinct m give NULL coefficients.
    """
    pts = quotes.filter(F.col(iv_col).isNotNull() & F.col("spot").isNotNull()).withColumn(
        "__m", F.try_divide(F.col("strike"), F.col("spot")))
    pts = pts.filter((F.col(iv_col) > 0.05) & (F.col(iv_col) < 2.0) & (F.col("__m") > 0.5) & (F.col("__m") < 2.0))
    x = F.col("__m") - 1.0
    y = F.col(iv_col)
    sums = pts.groupBy("symbol", "as_of", "expiration").agg(
        F.count("*").alias("n"),
        F.count_distinct("__m").alias("n_m"),
        F.sum(x).alias("sx"), F.sum(x * x).alias("sx2"), F.sum(x * x * x).alias("sx3"), F.sum(x * x * x * x).alias("sx4"),
        F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"), F.sum(x * x * y).alias("sx2y"),
    ).filter(F.col("n") >= min_points)
    n, sx, sx2, sx3, sx4, sy, sxy, sx2y = (F.col(c).cast("double") for c in ("n", "sx", "sx2", "sx3", "sx4", "sy", "sxy", "sx2y"))
    det = _det3(sx4, sx3, sx2, sx3, sx2, sx, sx2, sx, n)
    ok = (F.col("n_m") >= 3) & (det != 0)
    alpha = F.when(ok, _det3(sx2y, sx3, sx2, sxy, sx2, sx, sy, sx, n) / det)
    beta = F.when(ok, _det3(sx4, sx2y, sx2, sx3, sxy, sx, sx2, sy, n) / det)
    gamma = F.when(ok, _det3(sx4, sx3, sx2y, sx3, sx2, sxy, sx2, sx, sy) / det)
    fit = sums.withColumns({"__al": alpha, "__be": beta, "__ga": gamma})
    a, b_, g = F.col("__al"), F.col("__be"), F.col("__ga")
    return fit.select(
        "symbol", "as_of", "expiration",
        a.alias("smile_curvature"),
        (b_ - 2.0 * a).alias("smile_slope"),
        (a - b_ + g).alias("atm_vol"),
        g.alias("atm_vol_fitted"),
        F.col("n").alias("data_points"),
    )


def term_structure(smile: DataFrame) -> DataFrame:
    """Per (symbol, as_of) with two or more fitted expirations: slope (last - first)/n and inversions."""
    fitted = smile.filter(F.col("atm_vol").isNotNull())
    w = Window.partitionBy("symbol", "as_of").orderBy("expiration")
    fitted = fitted.withColumn("__prev", F.lag("atm_vol").over(w))
    agg = fitted.groupBy("symbol", "as_of").agg(
        F.max_by("atm_vol", "expiration").alias("__last"),
        F.min_by("atm_vol", "expiration").alias("__first"),
        F.count_if(F.col("atm_vol") < F.col("__prev")).cast("int").alias("inversions"),
        F.count("*").cast("int").alias("n_expirations"),
    ).filter(F.col("n_expirations") >= 2)
    return agg.select(
        "symbol", "as_of", ((F.col("__last") - F.col("__first")) / F.col("n_expirations")).alias("term_slope"),
        "inversions", "n_expirations",
    )
