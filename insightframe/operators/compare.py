"""Comparisons of periods, groups and entities.

* ``period_change``: a measure in two named periods per group, with the change between them.
  Periods are matched by value, so the base need not be the period just before the target
  (``lag`` would compare the wrong rows across a gap).
* ``index_to_base``: a series rebased so that its base period is 100.
* ``one_vs_rest``: one group's rounded mean against the unweighted mean of the other groups'
  rounded means.
* ``median_quadrants``: items strictly above the median of one measure and strictly below
  the median of the other.
* ``top_entity_rows``: every detail row of the entity with the largest total.
* ``count_and_volume_shares``: per group, its share of the rows and of a measure's total.
* ``segment_mix``: category shares inside one segment beside the overall shares.
* ``rate_by_value``: a flag's rate for each value of each feature beside the overall rate.
* ``aligned_ratio``: cell-wise ratio of two wide tables on shared keys and measures.
* ``profile_by_flag``: mean and median of several features for each value of a flag.

Each is an aggregate or a window over an aggregate; the windows run over tables with one row
per group and period, never over detail rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightframe.functions import pct_change, positive_ratio, round_half_even, safe_ratio
from insightframe.operators.quantiles import whole_table_quantiles, with_quantiles


def period_value(period: str, value: str, p) -> Column:
    """Aggregate expression: the value of the row whose ``period`` equals ``p`` (the largest if
    several); NULL when the period is absent. For use inside a wider ``agg``."""
    return F.max(F.when(F.col(period) == p, F.col(value)))


def period_change(df: DataFrame, by: Sequence[str], period: str, value: str, base, target,
                  fill: float | None = None) -> DataFrame:
    """Per group of ``by``: ``base_value`` and ``target_value`` (``fill`` when the period is
    absent), ``change`` = target - base and ``change_pct`` = 100 * change / base (NULL for a
    zero or missing base)."""
    b, t = period_value(period, value, base), period_value(period, value, target)
    if fill is not None:
        b, t = F.coalesce(b, F.lit(fill)), F.coalesce(t, F.lit(fill))
    out = df.groupBy(*by).agg(b.alias("base_value"), t.alias("target_value"))
    return out.withColumn("change", F.col("target_value") - F.col("base_value")) \
        .withColumn("change_pct", pct_change(F.col("target_value"), F.col("base_value")))


def index_to_base(df: DataFrame, by: Sequence[str], period: str, value: str, base,
                  out: str = "index") -> DataFrame:
    """Adds ``out`` = 100 * value / (the group's value in ``base``); NULL unless that base
    value is positive. ``df`` holds one row per group and period."""
    base_value = period_value(period, value, base).over(Window.partitionBy(*by))
    return df.withColumn(out, positive_ratio(F.col(value), base_value, 100.0))


def one_vs_rest(df: DataFrame, by: str, value: str, focus, digits: int = 0) -> DataFrame:
    """One row: the ``focus`` group's mean of ``value`` (rounded half to even to ``digits``),
    the unweighted mean of the other groups' rounded means, their difference and ratio. NULL
    values and NULL groups are left out; the groups' means are one aggregate."""
    rows = df.filter(F.col(value).isNotNull() & F.col(by).isNotNull())
    means = rows.groupBy(by).agg(round_half_even(F.avg(value), digits).alias("_mean"))
    is_focus = F.col(by) == F.lit(focus)
    out = means.agg(F.max(F.when(is_focus, F.col("_mean"))).alias("focus_mean"),
                    F.avg(F.when(~is_focus, F.col("_mean"))).alias("rest_mean"),
                    F.count_if(~is_focus).alias("rest_groups"))
    return out.select(F.lit(focus).alias("focus"), "focus_mean", "rest_mean", "rest_groups",
                      (F.col("focus_mean") - F.col("rest_mean")).alias("difference"),
                      safe_ratio(F.col("focus_mean"), F.col("rest_mean")).alias("ratio"))


def median_quadrants(df: DataFrame, x: str, y: str, high_low: str, low_high: str,
                     out: str = "quadrant") -> DataFrame:
    """Labels rows strictly above the median of ``x`` and strictly below the median of ``y``
    ``high_low``, the reverse ``low_high``, others NULL; a row on a median is in neither.
    The two exact medians (NULLs ignored) come back as two numbers and are used as literals."""
    med = whole_table_quantiles(df, {x: {"mx": 0.5}, y: {"my": 0.5}})
    cx, cy = F.col(x), F.col(y)
    mx, my = F.lit(med["mx"]).cast("double"), F.lit(med["my"]).cast("double")
    label = (F.when((cx > mx) & (cy < my), high_low)
             .when((cx < mx) & (cy > my), low_high))
    return df.withColumn(out, label)


def top_entity_rows(details: DataFrame, totals: DataFrame, entity: str, total: str) -> DataFrame:
    """The rows of ``details`` belonging to the entity with the largest ``total`` in
    ``totals`` (one row per entity; ties go to the smallest entity key)."""
    top = totals.filter(F.col(total).isNotNull()) \
        .orderBy(F.col(total).desc(), F.col(entity).asc()).limit(1).select(entity)
    return details.join(top, entity, "left_semi")


def count_and_volume_shares(df: DataFrame, by: str, value: str) -> DataFrame:
    """Per group of ``by``: rows and their share of all rows, the total of ``value`` and its
    share of the grand total, mean and exact median. The two grand totals are one aggregate
    read as a scalar subquery; the medians stay distributed (``with_quantiles``)."""
    totals = df.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum(value).alias("v"))).scalar()
    per = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total"),
                             F.avg(value).alias("mean"))
    per = with_quantiles(per, df, value, {"median": 0.5}, [by])
    return per.select(by, "rows", safe_ratio(F.col("rows"), totals["n"]).alias("row_share"),
                      "total", safe_ratio(F.col("total"), totals["v"]).alias("volume_share"),
                      "mean", "median")


def top_shares(df: DataFrame, category: str, k: int, share: str) -> DataFrame:
    """The ``k`` largest categories (ties by name) with their share of all rows of ``df``.
    The ordering window runs over the per-category counts, one row per category."""
    counts = df.groupBy(category).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    w = Window.orderBy(F.col("_n").desc(), F.col(category).asc())
    return counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k) \
        .select(category, safe_ratio(F.col("_n"), total).alias(share))


def segment_mix(df: DataFrame, category: str, segment: str, focus, k: int = 5,
                focus_share: str = "segment_share", overall_share: str = "overall_share") -> DataFrame:
    """Category shares inside the ``focus`` segment beside the overall shares, each side cut
    to its ``k`` largest categories and aligned with a full outer join (a category in only
    one top list has NULL on the other side)."""
    inside = top_shares(df.filter(F.col(segment) == F.lit(focus)), category, k, focus_share)
    return inside.join(top_shares(df, category, k, overall_share), category, "full_outer")


def rate_by_value(df: DataFrame, flag: Column, features: Sequence[str], rows: str = "rows",
                  positives: str = "positives") -> DataFrame:
    """For each value of each feature: rows, rows where ``flag`` holds, their rate, the rate
    over all rows and the difference. The features are unpivoted into (feature, value) so
    one aggregate covers them all; the overall rate is a scalar subquery."""
    longer = df.select(flag.alias("_flag"), *[F.col(f).cast("string").alias(f) for f in features]) \
        .unpivot(["_flag"], list(features), "feature", "value")
    per = longer.groupBy("feature", "value").agg(F.count(F.lit(1)).alias(rows),
                                                 F.count_if(F.col("_flag")).alias(positives))
    overall = df.agg(safe_ratio(F.count_if(flag), F.count(F.lit(1)))).scalar()
    return per.withColumn("rate", safe_ratio(positives, rows)) \
        .withColumn("overall_rate", overall) \
        .withColumn("diff", F.col("rate") - F.col("overall_rate"))


def aligned_ratio(num: DataFrame, den: DataFrame, keys: Sequence[str], measures: Sequence[str],
                  scale: float = 1.0, measure: str = "measure", out: str = "ratio") -> DataFrame:
    """Cell-wise ratio of two wide tables: both are turned long on ``keys`` over the
    ``measures`` columns and inner-joined on the keys and the measure name, so only cells
    present in both tables remain. ``out`` = scale * num / den, NULL unless den > 0."""
    a = num.select(*keys, *measures).unpivot(list(keys), list(measures), measure, "_num")
    b = den.select(*keys, *measures).unpivot(list(keys), list(measures), measure, "_den")
    return a.join(b, [*keys, measure]).select(
        *keys, measure, positive_ratio(F.col("_num") * F.lit(float(scale)), F.col("_den")).alias(out))


def profile_by_flag(df: DataFrame, flag: str, features: Sequence[str], rows: str = "rows") -> DataFrame:
    """Per value of ``flag`` and per feature: rows, mean and exact median of the feature. The
    features are unpivoted into (feature, value), so one aggregate covers them all."""
    longer = df.select(flag, *[F.col(f).cast("double").alias(f) for f in features]) \
        .unpivot([flag], list(features), "feature", "_v")
    summary = longer.groupBy(flag, "feature").agg(F.count(F.lit(1)).alias(rows), F.avg("_v").alias("mean"))
    return with_quantiles(summary, longer, "_v", {"median": 0.5}, [flag, "feature"])
