"""Distribution tables: histograms (equal-width and fixed-width) and kernel densities.

Every histogram is one aggregate of (group, bin) counts plus a spine of all bins generated
from the per-group bounds with ``sequence``/``explode``; counts are left-joined onto the
spine so empty bins appear with 0. Bounds are per-group aggregates joined back; the one
exception, the shared edges of a fixed-width histogram, is a single row of two numbers read
back as literals. No window spans a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightframe.functions import safe_ratio
from insightframe.session import materialize


def equal_width_histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = (),
                          density: bool = False) -> DataFrame:
    """``bins`` equal-width bins from each group's own minimum to maximum. Bin i covers
    [lo, hi), the last also includes the maximum; when min = max bin 0 holds every value.
    With ``density`` adds count / (n * width). Without ``by`` the bounds are one row of three
    numbers, read back and used as literals, so no join is needed."""
    by = list(by)
    v = F.col(value).cast("double")
    vals = df.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull())
    if not by:
        return _whole_table_histogram(vals, bins, density)
    bounds = vals.groupBy(*by).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"),
                                   F.count(F.lit(1)).alias("_n"))
    # Written first, so that Spark knows its size and leaves the values in place in the join.
    bounds = materialize(bounds, "histogram_bounds")
    idx = _bin_index(F.col("_v"), F.col("_min"), F.col("_max"), bins)
    counts = vals.join(bounds, by)
    counts = counts.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = bounds.select(*by, "_min", "_max", "_n",
                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = spine.join(counts, [*by, "bin"], "left")
    return _histogram_rows(out, by, F.col("_min"), F.col("_max"), F.col("_n"), bins, density)


def _bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    span = hi - lo
    return F.when(span > 0, F.least(F.floor((v - lo) * bins / span), F.lit(bins - 1))) \
        .otherwise(0).cast("int")


def _histogram_rows(out: DataFrame, by: list[str], lo: Column, hi: Column, n: Column, bins: int,
                    density: bool) -> DataFrame:
    width = (hi - lo) / bins
    rows = out.select(
        *by, "bin",
        (lo + F.col("bin") * width).alias("lo"),
        (lo + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        n.alias("_n"),
    )
    if density:
        rows = rows.withColumn("density", safe_ratio(F.col("count"), F.col("_n") * (F.col("hi") - F.col("lo"))))
    return rows.drop("_n")


def _whole_table_histogram(vals: DataFrame, bins: int, density: bool) -> DataFrame:
    b = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = F.lit(b["lo"]).cast("double"), F.lit(b["hi"]).cast("double"), F.lit(b["n"]).cast("bigint")
    counts = vals.groupBy(_bin_index(F.col("_v"), lo, hi, bins).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    spark = vals.sparkSession
    # No rows, no bins: an empty input gives an empty histogram.
    spine = spark.range(bins if b["n"] else 0).select(F.col("id").cast("int").alias("bin"))
    return _histogram_rows(spine.join(counts, "bin", "left"), [], lo, hi, n, bins, density)


def fixed_width_histogram(df: DataFrame, value: str, width: float, by: Sequence[str] = ()) -> DataFrame:
    """Histogram on edges shared by all groups: from floor(min) in steps of ``width`` up to
    round(max) (halves to even), over all non-NULL values. Bins are [e, e + width), the last
    closed; values beyond the last edge are dropped. density = count / (n * width) with n the
    group's non-NULL values."""
    by = list(by)
    v = F.col(value).cast("double")
    vals = df.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull())
    # The shared edges are one row of two numbers, read back once and used as literals.
    edges = vals.agg(F.floor(F.min("_v")).cast("double").alias("lo"),
                     F.bround(F.max("_v"), 0).alias("top")).first()
    if edges["lo"] is None:
        lo_value, bins = 0.0, 0
    else:
        lo_value, bins = float(edges["lo"]), int(math.floor((edges["top"] - edges["lo"]) / width))
    lo, nbins = F.lit(lo_value), F.lit(bins)
    last = lo + nbins * F.lit(float(width))
    idx = F.least(F.floor((F.col("_v") - lo) / width), nbins - 1).cast("int")
    counted = vals.filter((F.col("_v") <= last) & (nbins > 0)) \
        .groupBy(*by, idx.alias("_bin")).agg(F.count(F.lit(1)).alias("count"))
    groups = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    spine = groups.select(*by, "_n", F.explode(
        F.when(nbins > 0, F.sequence(F.lit(0), nbins - 1)).otherwise(F.array().cast("array<int>"))
    ).alias("_bin"))
    return spine.join(counted, [*by, "_bin"], "left").select(
        *by,
        (lo + F.col("_bin") * width).alias("lo"),
        (lo + (F.col("_bin") + 1) * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        safe_ratio(F.coalesce("count", F.lit(0)), F.col("_n") * F.lit(float(width))).alias("density"),
    )


# Beyond this many bandwidths exp(-u^2 / 2) is exactly 0.0 in double precision (exp(-760)).
KERNEL_REACH = 39.0


def gaussian_kde(df: DataFrame, value: str, by: Sequence[str] = (), points: int = 1000) -> DataFrame:
    """Gaussian kernel density per group on ``points`` equally spaced points from
    min - r/2 to max + r/2 (r = max - min), bandwidth h = s * n^(-1/5) (Scott's rule).

    The rows are first reduced to (group, distinct value, weight). A value farther than
    ``KERNEL_REACH`` bandwidths from a grid point adds exactly 0.0, so values and grid points
    are bucketed by that reach and each grid point is equi-joined with its own and the two
    neighbouring buckets only: the work is grid points times nearby distinct values, not
    times all of them, and the densities are the same numbers. Every grid point is kept
    (density 0 where no value is near).
    """
    by = list(by) or ["_all"]
    v = F.col(value).cast("double")
    src = df if by != ["_all"] else df.withColumn("_all", F.lit(0))
    vals = src.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull())
    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"),
                                  F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))) \
        .withColumn("_r", F.col("_max") - F.col("_min")) \
        .withColumn("_reach", F.col("_h") * KERNEL_REACH)

    def bucket(x: Column) -> Column:
        # A degenerate group (no positive bandwidth) keeps everything in one bucket.
        return F.when(F.col("_reach") > 0, F.floor(x / F.col("_reach"))).otherwise(F.lit(0)).cast("long")

    # One row per group: a small side of the join, broadcast once measured.
    reach = stats.select(*by, "_reach")
    weights = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_w")) \
        .join(reach, by).withColumn("_bucket", bucket(F.col("_v"))).drop("_reach")
    grid_lo = F.col("_min") - F.col("_r") / 2
    step = (2 * F.col("_r")) / (points - 1)
    grid = stats.select(*by, "_n", "_h", "_reach", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        grid_lo.alias("_lo"), step.alias("_step")) \
        .withColumn("x", F.col("_lo") + F.col("point") * F.col("_step"))
    near = grid.select(*by, "point", "x", "_h", F.explode(F.array(
        bucket(F.col("x")) - 1, bucket(F.col("x")), bucket(F.col("x")) + 1)).alias("_bucket"))
    u = (F.col("x") - F.col("_v")) / F.col("_h")
    kernel = F.col("_w") * F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    sums = near.join(weights, [*by, "_bucket"]).groupBy(*by, "point").agg(F.sum(kernel).alias("_k"))
    out = grid.join(sums, [*by, "point"], "left").select(
        *by, "point", "x", (F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("_n") * F.col("_h"))).alias("density"))
    return out.drop("_all")


def scatter_points(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct complete (x, y) points per group with their weight (rows at that point): the
    table a scatter plot draws, sized by distinct points rather than rows."""
    return df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .groupBy(*by, x, y).agg(F.count(F.lit(1)).alias("count"))
