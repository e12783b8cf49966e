"""Statistics as column expressions: signed chi-squared keyness and its p-value."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from lexigroup.functions.text import col_


def chi2_signed(a, b, c, d) -> Column:
    """Signed 2x2 chi-squared with Yates' correction when needed.

    ``a`` target weight of the feature, ``b`` reference weight, ``c`` and
    ``d`` the rest of each side.  Yates' correction (N/2) applies when an
    expected cell is under 5 and ``|ad - bc| >= N/2``.  The sign is that of
    ``ad - bc``, so under-used features score negative.  NULL when a margin
    is 0.  Everything is computed in doubles.
    """
    a, b, c, d = (col_(x).cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    det = a * d - b * c
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    min_expected = F.least(r1 * c1, r1 * c2, r2 * c1, r2 * c2) / n
    yates = F.when((min_expected < 5) & (F.abs(det) >= n / 2), n / 2).otherwise(F.lit(0.0))
    denom = r1 * r2 * c1 * c2
    value = F.signum(det) * n * F.pow(F.abs(det) - yates, 2) / denom
    return F.when(denom > 0, value)


@pandas_udf(DoubleType())
def _erfc_half_sqrt(x: pd.Series) -> pd.Series:
    return x.map(lambda v: math.erfc(math.sqrt(abs(v) / 2.0)) if pd.notna(v) else None).astype("float64")


def chi2_p_value(chi2) -> Column:
    """Upper-tail probability of a 1-df chi-squared: ``erfc(sqrt(|chi2| / 2))``.

    Spark has no ``erfc``; an Arrow-batched pandas UDF computes it exactly.
    Apply it after a top-k cut where possible.
    """
    return _erfc_half_sqrt(col_(chi2))


def average_rank(rank_col, ties_col) -> Column:
    """Average rank from a standard rank and the size of its tie group."""
    return col_(rank_col).cast("double") + (col_(ties_col).cast("double") - 1.0) / 2.0
