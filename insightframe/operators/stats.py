"""Statistics computed from one aggregate pass: correlation matrices, t-tests, fitted normals
and least-squares trends.

Spark reduces the rows to a handful of moments per group (count, mean, variance, co-moments);
the special functions (normal and Student t distributions) then run on those few numbers as
JVM expressions. Distribution functions come from Apache Commons Math, which ships with Spark,
through ``try_reflect``; no Python worker is involved.
"""

from __future__ import annotations

import statistics
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightframe.functions import safe_ratio
from insightframe.operators.quantiles import join_on_keys

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- correlation -------------------------------------------------------------------------

def pearson_pairs(df: DataFrame, cols: Sequence[str], with_n: bool = True) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over the rows where both values
    are present, in one aggregate pass. ``r`` is NULL with fewer than 2 such rows or when
    either column is constant there; ``r(a, a)`` is exactly 1 otherwise; r(a, b) = r(b, a)."""
    cols = list(cols)
    structs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = _c(a).cast("double"), _c(b).cast("double")
            n = F.regr_count(y, x)
            sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
            defined = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if a == b else F.try_divide(sxy, F.sqrt(sxx * syy))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    n.alias("n"), F.when(defined, r).alias("r")))
    upper = df.agg(F.array(*structs).alias("_p")).select(F.explode("_p").alias("_p")).select("_p.*")
    lower = upper.filter(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "r")
    out = upper.unionByName(lower)
    return out if with_n else out.drop("n")


# --- distribution functions as column expressions ----------------------------------------

def normal_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal variable."""
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), (z / F.lit(2 ** 0.5)).cast("double")) \
        .cast("double") / 2


def student_t_sf(t: Column, dof: Column) -> Column:
    """P(T > t) for Student's t with ``dof`` degrees of freedom (one-sided, upper tail)."""
    t, dof = t.cast("double"), dof.cast("double")
    x = dof / (dof + t * t)
    two_sided = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, dof / 2,
                              F.lit(0.5)).cast("double")
    return F.when(t > 0, two_sided / 2).otherwise(1 - two_sided / 2)


def normal_z(p: float) -> float:
    """Standard normal quantile, a literal computed once on the Spark driver."""
    return statistics.NormalDist().inv_cdf(p)


# --- tests -------------------------------------------------------------------------------

def _verdict(p: Column, alpha: float) -> Column:
    return p < F.lit(alpha)


def ttest_two_sample(df: DataFrame, value: str, group: str, a, b, alpha: float = 0.05,
                     by: Sequence[str] = ()) -> DataFrame:
    """Student's two-sample t-test with pooled variance, alternative mean(a) > mean(b).

    One aggregate gives each side's count, mean and sample variance; t, dof = n1 + n2 - 2,
    the one-sided p-value and the verdict ``p < alpha`` follow per group of ``by``.
    """
    v, g = F.col(value).cast("double"), F.col(group)
    s = df.groupBy(*by).agg(
        F.count(F.when(g == a, v)).alias("n1"), F.avg(F.when(g == a, v)).alias("mean_a"),
        F.var_samp(F.when(g == a, v)).alias("v1"),
        F.count(F.when(g == b, v)).alias("n2"), F.avg(F.when(g == b, v)).alias("mean_b"),
        F.var_samp(F.when(g == b, v)).alias("v2"),
    )
    dof = F.col("n1") + F.col("n2") - 2
    pooled = safe_ratio((F.col("n1") - 1) * F.col("v1") + (F.col("n2") - 1) * F.col("v2"), dof)
    se = F.sqrt(pooled * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"), se)
    out = s.withColumn("t", t).withColumn("dof", dof.cast("bigint"))
    out = out.withColumn("p_value", student_t_sf(F.col("t"), F.col("dof")))
    return out.withColumn("reject", _verdict(F.col("p_value"), alpha)) \
        .select(*by, "mean_a", "mean_b", "t", "dof", "p_value", "reject")


def ttest_one_sample(df: DataFrame, value: str, mu: float, alpha: float = 0.05,
                     by: Sequence[str] = ()) -> DataFrame:
    """One-sample t-test of mean > ``mu``: t = (mean - mu) / (s / sqrt(n)), dof = n - 1."""
    v = F.col(value).cast("double")
    s = df.groupBy(*by).agg(F.count(v).alias("n"), F.avg(v).alias("mean_a"),
                            F.stddev_samp(v).alias("sd"))
    t = F.try_divide(F.col("mean_a") - F.lit(float(mu)), F.col("sd") / F.sqrt(F.col("n")))
    out = s.withColumn("mean_b", F.lit(float(mu))).withColumn("t", t) \
        .withColumn("dof", (F.col("n") - 1).cast("bigint"))
    out = out.withColumn("p_value", student_t_sf(F.col("t"), F.col("dof")))
    return out.withColumn("reject", _verdict(F.col("p_value"), alpha)) \
        .select(*by, "mean_a", "mean_b", "t", "dof", "p_value", "reject")


def proportion_tests(df: DataFrame, outcome: Column, flags: Sequence[str], alpha: float = 0.05,
                     confidence: float = 0.95) -> DataFrame:
    """Tests for each 0/1 column of ``flags`` whether the share of rows with a true ``outcome`` differs
    between its two values: one row a flag, from one scan.

    ``z`` uses the common share of both groups and ``p_value`` is two-sided; the interval of the
    difference uses each group's own share. What an empty group leaves undefined is NULL, and so
    is the test if all rows have the same outcome."""
    groups = [F.struct(F.lit(f).alias("feature"), *[
        F.count_if((F.col(f) == side) & more).alias(f"{name}{side}")
        for name, more in (("n", F.lit(True)), ("x", outcome)) for side in (1, 0)]) for f in flags]
    s = df.agg(F.array(*groups).alias("_g")).select(F.inline("_g"))
    n1, n0, r1, r0 = (F.col(c) for c in ("n1", "n0", "rate1", "rate0"))
    each = lambda a, b: F.sqrt(safe_ratio(a, n1) + safe_ratio(b, n0))
    pooled = safe_ratio(F.col("x1") + F.col("x0"), n1 + n0)
    margin = F.lit(normal_z((1 + confidence) / 2)) * each(r1 * (1 - r1), r0 * (1 - r0))
    return s.withColumns({"rate1": safe_ratio("x1", "n1"), "rate0": safe_ratio("x0", "n0")}) \
        .withColumn("diff", r1 - r0) \
        .withColumn("z", F.try_divide("diff", each(pooled * (1 - pooled), pooled * (1 - pooled)))) \
        .withColumn("p_value", 2 * normal_sf(F.abs("z"))) \
        .withColumns({"ci_low": F.col("diff") - margin, "ci_high": F.col("diff") + margin,
                      "reject": _verdict(F.col("p_value"), alpha)}) \
        .select("feature", "n1", "n0", "rate1", "rate0", "diff", "z", "p_value", "ci_low", "ci_high", "reject")


def normal_model(df: DataFrame, value: str, threshold: float, p: float = 0.9,
                 by: Sequence[str] = ()) -> DataFrame:
    """Fits a normal to ``value`` (sample mean and std) per group: the probability of
    exceeding ``threshold`` and the ``p`` quantile of the fitted model (not of the data)."""
    v = F.col(value).cast("double")
    s = df.groupBy(*by).agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"))
    z = F.try_divide(F.lit(float(threshold)) - F.col("mean"), F.col("std"))
    return s.withColumn("p_above", normal_sf(z)) \
        .withColumn("q90", F.col("mean") + F.lit(normal_z(p)) * F.col("std"))


# --- trends ------------------------------------------------------------------------------

def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = (),
                 min_points: int = 3) -> DataFrame:
    """Least-squares slope and intercept of ``y`` on ``x`` over complete points per group;
    NULL with fewer than ``min_points`` points."""
    enough = F.regr_count(F.col(y), F.col(x)) >= min_points
    return df.groupBy(*by).agg(
        F.regr_count(F.col(y), F.col(x)).alias("points"),
        F.when(enough, F.regr_slope(F.col(y), F.col(x))).alias("slope"),
        F.when(enough, F.regr_intercept(F.col(y), F.col(x))).alias("intercept"),
    )


def with_trend(df: DataFrame, x: str, y: str, by: Sequence[str], out: str = "trend", min_points: int = 3) -> DataFrame:
    """The rows with a value of ``y`` beside the value at ``x`` of their group's least-squares line; NULL in
    groups with fewer than ``min_points`` such rows."""
    points = df.filter(F.col(y).isNotNull())
    line = linear_trend(points, x, y, by, min_points).select(*by, "slope", "intercept")
    return join_on_keys(points, line, by).withColumn(out, F.col("intercept") + F.col("slope") * F.col(x)).drop("slope", "intercept")


def trend_class(slope, band: float = 0.01) -> Column:
    """'growing' for a slope above ``band``, 'declining' below ``-band``, 'flat' in between;
    NULL without a slope."""
    s = _c(slope)
    return F.when(s > band, "growing").when(s < -band, "declining").when(s.isNotNull(), "flat")


def series_stability(df: DataFrame, by: Sequence[str], period: str, value: str, min_points: int = 3,
                     extra: Sequence[Column] = ()) -> DataFrame:
    """Per series (group of ``by``; one row per period with its NULL cells kept): mean, median,
    sample std, cv = std / mean (NULL for a mean at or below 0), coverage = non-NULL values
    over periods, and the least-squares slope over the period (NULL with fewer than
    ``min_points`` points). ``extra`` aggregates ride along in the same pass. A series has one
    row per period, so its median is a single-buffer ``percentile``."""
    v, x = F.col(value), F.col(period).cast("double")
    enough = F.regr_count(v, x) >= min_points
    out = df.groupBy(*by).agg(
        F.avg(v).alias("mean"), F.percentile(v, F.lit(0.5)).alias("median"), F.stddev_samp(v).alias("std"),
        safe_ratio(F.count(v), F.count(F.lit(1))).alias("coverage"),
        F.when(enough, F.regr_slope(v, x)).alias("slope"), *extra)
    return out.withColumn("cv", F.when(F.col("mean") > 0, F.col("std") / F.col("mean")))
