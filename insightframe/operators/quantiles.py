"""Exact quantiles that stay distributed for groups of any size.

Spark's ``percentile`` is exact but its final buffer holds every distinct value of a group in
one task, which does not survive a group that holds a large share of the data. Here the
input is reduced once to distinct values with their counts, laid out in value order over
slices and written. A running count over the slices (a few rows per group) tells which
slice holds each wanted rank, and only those slices are read again to find the values.

No task sees more than one slice of distinct values, and nothing depends on the size of the
input. Results have one row per group and are written too, so that Spark knows their size
when it plans a join with the detail rows and leaves those in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightframe.session import materialize


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other, as grouping treats them."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def ordered_value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL values (``_v``, as double) per group with their rows (``_c``), written
    in value order; ``_slice`` numbers the consecutive ranges of values."""
    counts = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull()) \
        .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(*by, "_v").withColumn("_slice", F.spark_partition_id())
    return materialize(ranged, "value_counts")


def _ranks(q: float, discrete: bool) -> tuple[Column, Column]:
    """The two ranks (from 0) among ``_n`` ordered rows whose values give the quantile."""
    n = F.col("_n")
    if not discrete:
        p = F.lit(q) * (n - 1)
        return F.floor(p), F.ceil(p)
    # The smallest k with k / n >= q; the product may be off by one in floating point.
    k = F.ceil(F.lit(q) * n)
    k = F.when((k - 1) / n >= q, k - 1).when(k / n < q, k + 1).otherwise(k)
    r = F.greatest(k - 1, F.lit(0))
    return r, r


def quantiles_of_counts(counts: DataFrame, quantiles: Mapping[str, float], by: Sequence[str] = (),
                        discrete: bool = False) -> DataFrame:
    """Quantiles of the rows that ``ordered_value_counts`` summarises, one row per group."""
    by = list(by)
    slices = counts.groupBy(*by, "_slice").agg(F.sum("_c").alias("_rows"))
    # One row per group and slice, however many rows the slices stand for.
    group = Window.partitionBy(*by)
    slices = slices.withColumn("_n", F.sum("_rows").over(group)) \
        .withColumn("_end", F.sum("_rows").over(group.orderBy("_slice")))
    wanted = F.array(*[F.struct(F.lit(2 * i + side).alias("id"), _ranks(q, discrete)[side].cast("bigint").alias("rank"))
                       for i, q in enumerate(quantiles.values()) for side in (0, 1)])
    start = F.col("_end") - F.col("_rows")
    slices = slices.select(*by, "_slice", "_n", start.alias("_start"), F.filter(
        wanted, lambda w: (w["rank"] >= start) & (w["rank"] < F.col("_end"))).alias("_wanted")) \
        .filter(F.size("_wanted") > 0)

    inside = join_on_keys(counts, slices, [*by, "_slice"])
    running = Window.partitionBy(*by, "_slice").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    reached = inside.withColumn("_upto", F.col("_start") + F.sum("_c").over(running))
    hits = reached.select(*by, "_n", "_v", F.explode(F.filter("_wanted", lambda w: (
        w["rank"] < F.col("_upto")) & (w["rank"] >= F.col("_upto") - F.col("_c")))).alias("_hit"))
    ends = hits.groupBy(*by, "_n").agg(*[F.max(F.when(F.col("_hit.id") == i, F.col("_v"))).alias(f"_e{i}")
                                         for i in range(2 * len(quantiles))])

    def between(i: int, q: float) -> Column:
        lo, hi = F.col(f"_e{2 * i}"), F.col(f"_e{2 * i + 1}")
        p = F.lit(q) * (F.col("_n") - 1)
        return F.when(lo == hi, lo).otherwise((F.ceil(p) - p) * lo + (p - F.floor(p)) * hi)

    return ends.select(*by, *[between(i, q).alias(name) for i, (name, q) in enumerate(quantiles.items())])


def exact_quantiles(df: DataFrame, value: str, quantiles: Mapping[str, float], by: Sequence[str] = (),
                    discrete: bool = False) -> DataFrame:
    """One row per group of ``by`` (one row overall without ``by``) with a column per entry of
    ``quantiles`` (name -> q in [0, 1]): the exact continuous quantile of the non-NULL values,
    interpolated linearly between the two closest order statistics; with ``discrete`` the
    smallest value whose cumulative share reaches q. A group without values has no row."""
    counts = ordered_value_counts(df, value, by)
    return materialize(quantiles_of_counts(counts, quantiles, by, discrete), "quantiles")


def with_quantiles(summary: DataFrame, df: DataFrame, value: str, quantiles: Mapping[str, float],
                   by: Sequence[str] = ()) -> DataFrame:
    """Adds exact quantiles of ``value`` (computed from ``df``) to ``summary``, a table with
    one row per group of ``by`` (or a single row without ``by``)."""
    q = exact_quantiles(df, value, quantiles, by)
    if by:
        return join_on_keys(summary, q, by, "left")
    s = q.select(F.struct(*list(quantiles)).alias("q")).scalar()
    return summary.withColumns({n: s[n] for n in quantiles})


def whole_table_quantiles(df: DataFrame, spec: Mapping[str, Mapping[str, float]],
                          discrete: bool = False) -> dict[str, float | None]:
    """Exact whole-table quantiles of several columns (``spec``: column -> {name: q}) as plain
    numbers, for use as literals - a filter on them pushes down into the scan. All columns
    share one plan; one row per column comes back."""
    levels = {f"q{i}": q for i, q in enumerate(sorted({q for qs in spec.values() for q in qs.values()}))}
    names = {q: name for name, q in levels.items()}
    longer = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in spec]) \
        .unpivot([], [f"`{c}`" for c in spec], "_column", "_x")
    found = quantiles_of_counts(ordered_value_counts(longer, "_x", ["_column"]), levels, ["_column"], discrete)
    rows = {r["_column"]: r for r in found.collect()}
    return {name: rows[c][names[q]] if c in rows else None for c, qs in spec.items() for name, q in qs.items()}


def aggregate_with_quantiles(df: DataFrame, value: str, aggs: Sequence, quantiles: Mapping[str, float],
                             by: Sequence[str] = ()) -> DataFrame:
    """``df.groupBy(by).agg(*aggs)`` with the exact continuous quantiles of ``value`` as extra
    columns."""
    return with_quantiles(df.groupBy(*by).agg(*aggs), df, value, quantiles, by)
