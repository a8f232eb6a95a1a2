"""Phi-K association between mixed-type features (categorical, ordinal and interval).

Method (Baak, Koopman, Snoek and Klous, arXiv:1811.11440, as outlined): interval columns are
cut into equal-width bins; every pair of features forms an r x k contingency table; its
Pearson chi-square is compared with the chi-square that a bivariate normal of correlation
rho produces on an r x k grid, scaled to run from the noise pedestal (r-1)(k-1) to the
maximum N * min(r-1, k-1); phi-K is the rho that reproduces the observed chi-square.

Spark does all the row work: binning, one exploded pass that counts every (pair, cell), and
the chi-square as an aggregate of those cells. Only the last step, inverting the
bivariate-normal curve for one (chi2, N, r, k) summary per feature pair, runs in a
vectorised pandas UDF; it sees one row per pair, never data rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insightframe.session import ship_by_value

ship_by_value(__name__)

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)


def _bvn_cell_probs(rho: float, r: int, k: int) -> np.ndarray:
    """Probabilities of an r x k equal-width grid on [-5, 5]^2 under a standard bivariate
    normal with correlation ``rho`` from 0 to 1.

    The probability below a corner (a, b) is that of independence plus an integral over the
    correlation's angle (Plackett). It is smooth up to a correlation of 1 and only needs
    the corners, so every number of categories is treated alike."""
    a, b = np.linspace(-5, 5, r + 1), np.linspace(-5, 5, k + 1)
    below_a, below_b = (np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in edges]) for edges in (a, b))
    angle = math.asin(min(rho, 1.0))
    t = angle * (_NODES + 1) / 2
    x, y = a[:, None, None], b[None, :, None]
    excess = np.exp(-(x * x + y * y - 2 * x * y * np.sin(t)) / (2 * np.cos(t) ** 2)) @ _WEIGHTS * angle / (4 * np.pi)
    cells = np.diff(np.diff(np.outer(below_a, below_b) + excess, axis=0), axis=1).clip(min=0)
    return cells / cells.sum()


def _bvn_chi2(rho: float, n: float, r: int, k: int) -> float:
    p = _bvn_cell_probs(rho, r, k)
    expected = np.outer(p.sum(axis=1), p.sum(axis=0))
    mask = expected > 0
    return float(n * (((p - expected) ** 2)[mask] / expected[mask]).sum())


def phik_from_chi2(chi2: float, n: float, r: int, k: int) -> float | None:
    """Inverts the scaled bivariate-normal chi-square curve by bisection; 0 at or below the
    noise pedestal, NULL when either side has fewer than 2 categories."""
    if chi2 is None or n is None or r is None or k is None or np.isnan(chi2):
        return None
    r, k = int(r), int(k)
    if r < 2 or k < 2 or n <= 0:
        return None
    pedestal = (r - 1) * (k - 1)
    chi2_max = n * min(r - 1, k - 1)
    if chi2 <= pedestal or chi2_max <= pedestal:
        return 0.0
    top = _bvn_chi2(1.0, n, r, k)
    if top <= 0:
        return None

    def scaled(rho: float) -> float:
        return pedestal + (chi2_max - pedestal) * _bvn_chi2(rho, n, r, k) / top

    if chi2 >= chi2_max:
        return 1.0
    lo, hi = 0.0, 1.0
    for _ in range(40):
        mid = (lo + hi) / 2
        if scaled(mid) < chi2:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


@F.pandas_udf(T.DoubleType())
def _phik_udf(chi2: pd.Series, n: pd.Series, r: pd.Series, k: pd.Series) -> pd.Series:
    return pd.Series([phik_from_chi2(a, b, c, d) for a, b, c, d in zip(chi2, n, r, k)],
                     dtype="float64")


def binned_features(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str],
                    bins: int = 10) -> DataFrame:
    """Each feature as a category label: interval columns cut into ``bins`` equal-width bins
    over their global range. The bounds come from one aggregate whose single row (two numbers
    per interval column) is read back and used as literals, so the many pair expressions
    built on the labels do not each carry a copy of a subquery."""
    interval_cols = [c for c in interval_cols if c in cols]
    labels = {}
    if interval_cols:
        bounds = df.agg(*[F.struct(F.min(c).cast("double").alias("lo"),
                                   F.max(c).cast("double").alias("hi")).alias(c)
                          for c in interval_cols]).first()
        for c in interval_cols:
            lo, hi = bounds[c]["lo"], bounds[c]["hi"]
            v = F.col(c).cast("double")
            if lo is None or hi is None or hi <= lo:
                idx = F.lit(0)
            else:
                idx = F.least(F.floor((v - F.lit(lo)) * bins / F.lit(hi - lo)), F.lit(bins - 1))
            labels[c] = F.when(v.isNotNull(), idx.cast("string"))
    return df.select(*[(labels[c] if c in labels else F.col(c).cast("string")).alias(c) for c in cols])


def pair_chi2(labels: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson chi-square, N and table shape for every unordered pair of label columns,
    over the rows where both labels are present."""
    cols = list(cols)
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                      F.col(a).alias("x"), F.col(b).alias("y"))
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    # The generator feeds a partial aggregate directly, so the pair rows never materialise.
    cells = labels.select(F.explode(F.array(*pairs)).alias("p")).select("p.*") \
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull()) \
        .groupBy("col_a", "col_b", "x", "y").agg(F.count(F.lit(1)).alias("o"))
    key = ["col_a", "col_b"]
    row_tot = cells.groupBy(*key, "x").agg(F.sum("o").alias("rt"))
    col_tot = cells.groupBy(*key, "y").agg(F.sum("o").alias("ct"))
    j = cells.join(row_tot, [*key, "x"]).join(col_tot, [*key, "y"])
    per_pair = j.groupBy(*key).agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o") * F.col("o") / (F.col("rt") * F.col("ct"))).alias("_s"),
        F.count_distinct("x").alias("r"),
        F.count_distinct("y").alias("k"),
    )
    return per_pair.withColumn("chi2", F.col("n") * (F.col("_s") - 1)).drop("_s")


def phik_matrix(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str],
                bins: int = 10) -> DataFrame:
    """Symmetric phi-K matrix over ``cols`` as a long table (col_a, col_b, n, chi2, phik);
    the diagonal is 1."""
    labels = binned_features(df, cols, interval_cols, bins)
    upper = pair_chi2(labels, cols).withColumn(
        "phik", _phik_udf(F.col("chi2"), F.col("n").cast("double"), F.col("r"), F.col("k")))
    upper = upper.select("col_a", "col_b", "n", "chi2", "phik")
    lower = upper.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "chi2", "phik")
    diag = labels.agg(*[F.count(c).alias(c) for c in cols]) \
        .unpivot([], list(cols), "col_a", "n") \
        .select("col_a", F.col("col_a").alias("col_b"), "n", F.lit(None).cast("double").alias("chi2"),
                F.lit(1.0).alias("phik"))
    return upper.unionByName(lower).unionByName(diag)


def strength_band(phik) -> F.Column:
    """Very strong above 0.5, strong above 0.3, moderate above 0.1, otherwise weak."""
    p = F.col(phik) if isinstance(phik, str) else phik
    return (F.when(p > 0.5, "very strong").when(p > 0.3, "strong").when(p > 0.1, "moderate")
            .when(p.isNotNull(), "weak"))


def target_associations(matrix: DataFrame, target: str) -> DataFrame:
    """Other features ranked by their phi-K with ``target``, with strength bands."""
    from pyspark.sql import Window

    rows = matrix.filter((F.col("col_a") == target) & (F.col("col_b") != target)) \
        .select(F.col("col_b").alias("feature"), "phik")
    # One row per feature: the ranking window runs over a handful of rows.
    w = Window.orderBy(F.col("phik").desc_nulls_last(), F.col("feature"))
    return rows.withColumn("band", strength_band("phik")) \
        .withColumn("rank", F.row_number().over(w).cast("int"))
