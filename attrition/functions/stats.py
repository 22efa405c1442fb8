"""Statistical column functions: adjusted skewness and the chi-square tail."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def adjusted_skewness(value: str | Column) -> Column:
    """Adjusted Fisher-Pearson sample skewness as an aggregate expression.

    Spark's ``skewness`` is the population form m3 / m2^1.5; the sample form
    multiplies it by sqrt(n (n - 1)) / (n - 2). A constant column gives 0 and
    fewer than three values give null.
    """
    value = F.col(value) if isinstance(value, str) else value
    n = F.count(value).cast("double")
    g1 = F.skewness(value)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.var_pop(value) == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def chi2_upper_tail(statistic: float | None, dof: int | None) -> float | None:
    """P(X >= statistic) for a chi-square variable with integer ``dof``.

    With z = statistic / 2 the regularized upper incomplete gamma Q(dof / 2, z)
    follows from Q(1) = exp(-z) or Q(1/2) = erfc(sqrt(z)) and the recurrence
    Q(a + 1) = Q(a) + exp(a ln z - z - lgamma(a + 1)).
    """
    if statistic is None or dof is None or dof < 1 or math.isnan(statistic):
        return None
    if statistic <= 0:
        return 1.0
    z = statistic / 2.0
    if dof % 2 == 0:
        a, q = 1.0, math.exp(-z)
    else:
        a, q = 0.5, math.erfc(math.sqrt(z))
    target = dof / 2.0
    log_z = math.log(z)
    while a < target - 1e-9:
        q += math.exp(a * log_z - z - math.lgamma(a + 1.0))
        a += 1.0
    return min(1.0, q)


@pandas_udf(T.DoubleType())
def chi2_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorized column wrapper of ``chi2_upper_tail`` (one row per tested column)."""
    out = [chi2_upper_tail(None if pd.isna(s) else float(s), None if pd.isna(d) else int(d))
           for s, d in zip(statistic, dof)]
    return pd.Series(out, dtype="float64")
