"""Standard normal CDF and density as Spark Columns.

Spark SQL has no ``erf``, so the CDF is built from Hart's double-precision rational
approximation as published by G. West, "Better approximations to cumulative normal
functions" (2005): a rational function of |x| times the Gaussian density below |x| = 7.07,
and a short continued fraction beyond it. Both branches are plain arithmetic, so the
whole expression stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart (1968) coefficients as given by West (2005): numerator A1..A7 and denominator B1..B8,
# both in Horner order (highest power first).
_HART_NUM = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_HART_DEN = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_SQRT_2PI = math.sqrt(2.0 * math.pi)
_SWITCH = 7.07106781186547


def _horner(x: Column, coefficients: tuple[float, ...]) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def cdf_distance(x: Column) -> Column:
    """How far x is from 0, up to where the tail vanishes."""
    return F.least(F.abs(x), F.lit(37.0))


def norm_cdf(x: Column, z: Column | None = None) -> Column:
    """N(x) for a double Column; NULL stays NULL.

    ``z`` is a column that already holds ``cdf_distance(x)``. It is read some twenty times, so over many
    rows it should be computed by an earlier projection.
    """
    z = cdf_distance(x) if z is None else z
    gauss = F.exp(-z * z / 2.0)
    rational = gauss * _horner(z, _HART_NUM) / _horner(z, _HART_DEN)
    build = z + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        build = z + F.lit(k) / build
    fraction = gauss / build / _SQRT_2PI
    tail = F.when(z < _SWITCH, rational).otherwise(fraction)
    return F.when(x > 0, 1.0 - tail).otherwise(tail)


def norm_pdf(x: Column) -> Column:
    """Standard normal density."""
    return F.exp(-x * x / 2.0) / _SQRT_2PI


def norm_cdf_np(x):
    """The same rational approximation over NumPy arrays, for vectorised Python workers."""
    import numpy as np

    x = np.asarray(x, dtype=float)
    z = np.minimum(np.abs(x), 37.0)
    gauss = np.exp(-z * z / 2.0)
    num = np.full_like(z, _HART_NUM[0])
    for c in _HART_NUM[1:]:
        num = num * z + c
    den = np.full_like(z, _HART_DEN[0])
    for c in _HART_DEN[1:]:
        den = den * z + c
    build = z + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        build = z + k / build
    tail = np.where(z < _SWITCH, gauss * num / den, gauss / build / _SQRT_2PI)
    return np.where(x > 0, 1.0 - tail, tail)


def norm_pdf_np(x):
    import numpy as np

    return np.exp(-np.asarray(x, dtype=float) ** 2 / 2.0) / _SQRT_2PI
