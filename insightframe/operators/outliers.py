"""Outliers and rare categories: IQR fences, flagging, masking, size tiers and frequent groups.

Fences and category sizes have one row per group and are written before they are joined back
to the rows. Spark then knows their size when it plans the join and broadcasts a small table,
so the rows stay where they are and a hot group never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightframe.functions import normalize_text, safe_ratio
from insightframe.operators.quantiles import (
    exact_quantiles, join_on_keys, whole_table_quantiles, with_quantiles,
)
from insightframe.session import materialize


def _by(by) -> list[str]:
    if not by:
        return []
    return [by] if isinstance(by, str) else list(by)


def iqr_fences(df: DataFrame, value: str, by=(), k: float = 1.5, small: bool = False) -> DataFrame:
    """Continuous quartiles, IQR and the fences ``q1 - k*IQR`` and ``q3 + k*IQR`` per group.

    ``small`` says the input is a bounded summary (say one row per year and type); its
    quartiles then come from Spark's ``percentile``, which holds a group in one task."""
    if small:
        v = F.col(value)
        f = df.groupBy(*_by(by)).agg(F.percentile(v, F.lit(0.25)).alias("q1"),
                                     F.percentile(v, F.lit(0.75)).alias("q3"))
    else:
        f = exact_quantiles(df, value, {"q1": 0.25, "q3": 0.75}, _by(by))
    iqr = F.col("q3") - F.col("q1")
    return f.withColumn("iqr", iqr) \
        .withColumn("lower_fence", F.col("q1") - k * F.col("iqr")) \
        .withColumn("upper_fence", F.col("q3") + k * F.col("iqr"))


def _with_fences(df: DataFrame, value: str, by, k: float, small: bool = False) -> DataFrame:
    by = _by(by)
    fences = iqr_fences(df, value, by, k, small).select(*by, "lower_fence", "upper_fence")
    if by:
        return join_on_keys(df, fences, by, "left")
    # A global fence is a single row: read it as a scalar subquery instead of joining.
    s = fences.select(F.struct("lower_fence", "upper_fence")).scalar()
    return df.withColumn("lower_fence", s["lower_fence"]).withColumn("upper_fence", s["upper_fence"])


def outlier_flag(value: str) -> Column:
    """Strictly outside the fences; a NULL value (or fence) is not an outlier."""
    v = F.col(value)
    return F.coalesce((v < F.col("lower_fence")) | (v > F.col("upper_fence")), F.lit(False))


def flag_outliers(df: DataFrame, value: str, by=(), k: float = 1.5,
                  flag: str = "is_outlier") -> DataFrame:
    """Adds ``flag``: whether the value lies strictly outside its own group's fences."""
    return _with_fences(df, value, by, k).withColumn(flag, outlier_flag(value)) \
        .drop("lower_fence", "upper_fence")


def mask_outliers(df: DataFrame, value: str, by=(), k: float = 1.5, out: str | None = None,
                  small: bool = False) -> DataFrame:
    """Replaces values outside their group's fences (inclusive bounds kept) with NULL."""
    v = F.col(value)
    masked = F.when(v.between(F.col("lower_fence"), F.col("upper_fence")), v)
    return _with_fences(df, value, by, k, small).withColumn(out or value, masked) \
        .drop("lower_fence", "upper_fence")


def size_tier(count: Column, mid: int = 35, mass: int = 120) -> Column:
    """'mass' above ``mass`` rows, 'mid' from ``mid`` to ``mass`` inclusive, else 'niche'."""
    return F.when(count > mass, "mass").when(count >= mid, "mid").otherwise("niche")


def category_sizes(df: DataFrame, col: str, label: str = "label") -> DataFrame:
    """Rows per normalised (lower-cased, stripped) category label."""
    return df.groupBy(normalize_text(col, collapse=False).alias(label)) \
        .agg(F.count(F.lit(1)).alias("rows"))


def collapse_rare(df: DataFrame, col: str, out: str, mid: int = 35, mass: int = 120) -> DataFrame:
    """Normalises ``col``; labels with more than ``mass`` rows are kept, the others become
    'mid' or 'niche' by their size. The per-label sizes are a small side table."""
    sizes = category_sizes(df, col, "_label").withColumn("_tier", size_tier(F.col("rows"), mid, mass))
    sizes = materialize(sizes.select("_label", "_tier"), "category_sizes")
    keyed = df.withColumn("_label", normalize_text(col, collapse=False))
    j = keyed.join(sizes, "_label", "left")
    return j.withColumn(out, F.when(F.col("_tier") == "mass", F.col("_label")).otherwise(F.col("_tier"))) \
        .drop("_label", "_tier")


def keep_frequent_groups(df: DataFrame, by: Sequence[str], min_rows: int) -> DataFrame:
    """Rows whose group (NULL keys dropped) has at least ``min_rows`` rows."""
    by = _by(by)
    keyed = df.dropna(subset=by)
    big = keyed.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows).select(*by)
    return keyed.join(big, by, "left_semi")


def outlier_share_by_group(df: DataFrame, value: str, by: str, k: float = 1.5) -> DataFrame:
    """Per group: rows, outliers by the group's own fences, outlier share, exact median and
    maximum of ``value``."""
    flagged = flag_outliers(df, value, by, k)
    summary = flagged.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if("is_outlier").alias("outliers"),
                                      F.max(value).alias("max"))
    summary = with_quantiles(summary, flagged, value, {"median": 0.5}, [by])
    return summary.select(by, "rows", "outliers", safe_ratio("outliers", "rows").alias("outlier_share"),
                          "median", "max")


def inside_percentiles(df: DataFrame, upper: Mapping[str, float], lower: Mapping[str, float] | None = None,
                       keep_null: Sequence[str] = ()) -> Column:
    """Whether a row of ``df`` lies strictly inside discrete percentile limits: below the ``upper`` percentile of each
    column and above its ``lower`` one. A NULL value passes for the columns in ``keep_null``
    and fails elsewhere. The limits are exact discrete percentiles over the whole table from
    one aggregate, applied as literals, so the comparisons push down into the scan."""
    lower = dict(lower or {})
    spec: dict[str, dict[str, float]] = {}
    for c, q in upper.items():
        spec.setdefault(c, {})[f"{c}__hi"] = q
    for c, q in lower.items():
        spec.setdefault(c, {})[f"{c}__lo"] = q
    limits = whole_table_quantiles(df, spec, discrete=True)
    keep = F.lit(True)
    for c in spec:
        v, inside = F.col(c), F.lit(True)
        if c in upper:
            inside = inside & (v < F.lit(limits[f"{c}__hi"]).cast("double"))
        if c in lower:
            inside = inside & (v > F.lit(limits[f"{c}__lo"]).cast("double"))
        keep = keep & ((v.isNull() | inside) if c in keep_null else inside)
    return keep


def percentile_trim(df: DataFrame, upper: Mapping[str, float], lower: Mapping[str, float] | None = None,
                    keep_null: Sequence[str] = ()) -> DataFrame:
    """The rows of ``df`` inside the limits of :func:`inside_percentiles`."""
    return df.filter(inside_percentiles(df, upper, lower, keep_null))
