"""Grouped summaries, shares, frequency tables and wide-to-long reshaping.

All operators here are single ``groupBy().agg()`` passes: Spark combines partial aggregates
on the map side before the shuffle, so a hot group costs one row per map task, not one row
per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightframe.functions import safe_ratio


def _cols(by) -> list:
    if by is None:
        return []
    if isinstance(by, (str, Column)):
        return [by]
    return list(by)


def quantile(value, q: float) -> Column:
    """Exact continuous quantile (linear interpolation between order statistics)."""
    return F.percentile(F.col(value) if isinstance(value, str) else value, F.lit(q))


def quantile_disc(value: str, q: float) -> Column:
    """Exact discrete quantile: the smallest value whose cumulative share reaches ``q``."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{value}`)")


def describe(df: DataFrame, value: str, by=()) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the non-NULL values."""
    from insightframe.operators.quantiles import aggregate_with_quantiles

    by = _cols(by)
    v = F.col(value)
    aggs = [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).cast("double").alias("min"), F.max(v).cast("double").alias("max")]
    out = aggregate_with_quantiles(df, value, aggs, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by)
    return out.select(*by, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def flag_rate(df: DataFrame, flag: str, by=(), positives: str = "positives",
              total: str = "total", rate: str = "rate") -> DataFrame:
    """Positives, total and rate of a 0/1 flag, per group or overall."""
    f = F.col(flag)
    return df.groupBy(*_cols(by)).agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(f == 1).alias(positives),
    ).withColumn(rate, safe_ratio(positives, total))


def value_counts(df: DataFrame, col: str, by=(), count: str = "rows",
                 share: str = "share") -> DataFrame:
    """Frequency of each non-NULL value and its share of the non-NULL rows (per ``by`` group)."""
    from pyspark.sql import Window

    by = _cols(by)
    present = df.filter(F.col(col).isNotNull())
    counts = present.groupBy(*by, col).agg(F.count(F.lit(1)).alias(count))
    if not by:
        return counts.withColumn(share, safe_ratio(F.col(count), counts.agg(F.sum(count)).scalar()))
    # The window runs over the aggregated counts (one row per value), never raw rows.
    return counts.withColumn(share, safe_ratio(F.col(count), F.sum(count).over(Window.partitionBy(*by))))


def share_of_total(df: DataFrame, value: str, total: Column, share: str = "share",
                   scale: float = 1.0) -> DataFrame:
    """Adds ``value / total`` where ``total`` is a scalar subquery (``DataFrame.scalar()``)."""
    return df.withColumn(share, safe_ratio(F.col(value), total, scale))


def crosstab_counts(df: DataFrame, row: str, col: str, values: Sequence,
                    names: Sequence[str]) -> DataFrame:
    """Two-way counts with one column per listed ``col`` value; missing combinations are 0."""
    out = df.groupBy(row).agg(*[F.count_if(F.col(col) == v).alias(n) for v, n in zip(values, names)])
    return out


def unpivot_one_row(df: DataFrame, ids: Sequence[str], names: Sequence[str],
                    key: str, value: str) -> DataFrame:
    """Wide to long for a small aggregated table: one row per (ids, name)."""
    return df.unpivot(list(ids), list(names), key, value)


def measure_totals(df: DataFrame, measures: Sequence[str], key: str = "measure") -> DataFrame:
    """For each measure column: total (0 when no values), rows with a positive value, and the
    mean per positive row, computed in one wide aggregate and returned long."""
    aggs = []
    for m in measures:
        aggs.append(F.struct(
            F.lit(m).alias(key),
            F.coalesce(F.sum(F.col(m)), F.lit(0.0)).cast("double").alias("total"),
            F.count_if(F.col(m) > 0).alias("positive_rows"),
        ).alias(m))
    wide = df.agg(*aggs)
    longer = wide.select(F.explode(F.array(*[F.col(m) for m in measures])).alias("_m"))
    return longer.select("_m.*").withColumn("per_positive", safe_ratio("total", "positive_rows"))


def top_k_with_other(df: DataFrame, label: str, value: str, k: int, other: str = "other",
                     share: str = "share") -> DataFrame:
    """The ``k`` largest rows by ``value`` (ties by label) plus one remainder row labelled
    ``other`` when the remainder is positive; shares are of the grand total.

    Meant for small aggregated inputs such as one row per category.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(label).asc())
    ranked = df.withColumn("_pos", F.row_number().over(w))
    top = ranked.filter(F.col("_pos") <= k).select(label, value)
    rest = ranked.filter(F.col("_pos") > k).agg(F.sum(value).alias(value)) \
        .filter(F.col(value) > 0).select(F.lit(other).alias(label), value)
    both = top.unionByName(rest)
    total = df.agg(F.sum(value)).scalar()
    return both.withColumn(share, safe_ratio(F.col(value), total))
