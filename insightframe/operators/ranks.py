"""Rank tests over groups of any size, from counts of ordered distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightframe.functions import safe_ratio
from insightframe.operators.stats import normal_sf
from insightframe.session import materialize


def mann_whitney_tests(df: DataFrame, values: Sequence[str], first: Column, alpha: float = 0.05) -> DataFrame:
    """For each column of ``values``: do rows with a true ``first`` (n1) have higher values than the others (n0)?

    ``u`` counts the pairs in which they do, equal values half; ``superiority`` is its share of all
    pairs. ``z`` allows for ties, ``p_value`` is its upper tail. What an empty side or a single
    distinct value leaves undefined is NULL.

    A row's place among all others is never computed. Rows are reduced to distinct values with
    their counts, laid out in value order over slices; each slice starts from the total of those
    before it, so no task sees more than one slice.
    """
    longer = df.select(first.alias("_first"), *[F.col(c).cast("double").alias(c) for c in values]) \
        .unpivot(["_first"], list(values), "measure", "_v").filter(F.col("_v").isNotNull())
    counts = longer.groupBy("measure", "_v").agg(F.count_if("_first").alias("_a"), F.count_if(~F.col("_first")).alias("_b"))
    counts = materialize(counts.repartitionByRange("measure", "_v").withColumn("_slice", F.spark_partition_id()), "rank_counts")

    # One row a measure and slice.
    earlier = Window.partitionBy("measure").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy("measure", "_slice").agg(F.sum("_b").alias("_sum")) \
        .select("measure", "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("measure", "_slice").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("_start") + F.coalesce(F.sum("_b").over(inside), F.lit(0))
    placed = counts.join(starts, ["measure", "_slice"]).withColumn("_lower", lower)
    equal = (F.col("_a") + F.col("_b")).cast("double")
    totals = placed.groupBy("measure").agg(
        F.sum("_a").alias("n1"), F.sum("_b").alias("n0"), F.sum(F.col("_a") * (F.col("_lower") + F.col("_b") / 2)).alias("_u"),
        F.sum(equal * equal * equal - equal).alias("_ties"))

    every = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, values))).alias("measure"))
    n = (F.col("n1") + F.col("n0")).cast("double")
    pairs = F.col("n1").cast("double") * F.col("n0")
    spread = F.sqrt(pairs / 12 * (n + 1 - safe_ratio("_ties", n * (n - 1))))
    return every.join(totals, "measure", "left").fillna(0, ["n1", "n0"]) \
        .withColumn("u", F.when(pairs > 0, F.col("_u"))) \
        .withColumn("superiority", safe_ratio("u", pairs)) \
        .withColumn("z", F.try_divide(F.col("u") - pairs / 2, spread)) \
        .withColumn("p_value", normal_sf(F.col("z"))) \
        .select("measure", "n1", "n0", "u", "superiority", "z", "p_value", (F.col("p_value") < alpha).alias("reject"))
