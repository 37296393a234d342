"""Statistical helpers that Spark SQL does not provide.

Spark has no Student-t quantile function.  :func:`student_t_quantile` is a
vectorised pandas UDF that inverts the t distribution function numerically;
it is applied to one row per carrier and evaluation point, never to raw
records.
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Above this many degrees of freedom the Cornish-Fisher expansion of the t
# quantile around the normal quantile is accurate to better than 1e-10.
_EXPANSION_DF = 1000.0


def t_cdf(t: float, df: int) -> float:
    """Distribution function of Student's t for whole degrees of freedom: a
    finite series in the angle ``atan(t / sqrt(df))``."""
    angle = math.atan2(t, math.sqrt(df))
    cosine2 = math.cos(angle) ** 2
    odd = df % 2
    term, total = (math.cos(angle) if odd else 1.0), 0.0
    for k in range(df // 2):
        total += term
        term *= cosine2 * (2 * k + 1 + odd) / (2 * k + 2 + odd)
    inside = math.sin(angle) * total
    return 0.5 + (angle + inside) / math.pi if odd else 0.5 + inside / 2


def t_quantile(p: float, df: int) -> float:
    """Quantile of Student's t: the ``t`` with ``t_cdf(t, df) == p``."""
    if p is None or df is None or math.isnan(p) or math.isnan(df) or df <= 0 or not 0 < p < 1:
        return float("nan")
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -t_quantile(1 - p, df)
    z = NormalDist().inv_cdf(p)
    if df > _EXPANSION_DF:
        g1 = (z**3 + z) / 4
        g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
        g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
        g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
        return z + g1 / df + g2 / df**2 + g3 / df**3 + g4 / df**4
    lo, hi = 0.0, max(1.0, z)
    while t_cdf(hi, df) < p:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    return (lo + hi) / 2


# Ship this module's code with the UDF so that executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(DoubleType())
def _t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    out = [t_quantile(float(a), int(b)) if pd.notna(a) and pd.notna(b) else float("nan") for a, b in zip(p, df)]
    return pd.Series(out, dtype="float64")


def student_t_quantile(p: Column, df: Column) -> Column:
    """Column of Student-t quantiles; NULL where ``df`` is NULL or not positive."""
    return F.when(df > 0, F.nanvl(_t_quantile_udf(p, df), F.lit(None).cast("double")))
