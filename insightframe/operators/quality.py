"""Data-quality operators: rule counts, missing rates per group and duplicate verdicts.

Each is one aggregate over the table (or over its groups), widened into many measures at
once and turned long with ``unpivot``, so a table is read once however many rules or
columns are checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightframe.functions import normalize_text, safe_ratio
from insightframe.operators.quantiles import join_on_keys


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Per named rule: rows matching it (a NULL condition is no match), all rows and the
    matching share."""
    wide = df.agg(F.count(F.lit(1)).alias("total"),
                  *[F.count_if(cond).alias(name) for name, cond in rules.items()])
    longer = wide.unpivot(["total"], list(rules), "rule", "matched")
    return longer.select("rule", "matched", "total", safe_ratio("matched", "total").alias("share"))


def null_rate_by_group(df: DataFrame, by: str, cols: Sequence[str], rows: str = "rows") -> DataFrame:
    """Per group and column: rows, missing values and their percentage, worst first."""
    wide = df.groupBy(by).agg(F.count(F.lit(1)).alias(rows),
                              *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    longer = wide.unpivot([by, rows], list(cols), "column", "missing")
    return longer.select(by, "column", rows, "missing",
                         safe_ratio("missing", rows, 100.0).alias("missing_pct")) \
        .orderBy(F.col("missing_pct").desc(), by, "column")


def duplicate_verdicts(df: DataFrame, keys: Sequence[str], compare: Mapping[str, str]) -> DataFrame:
    """Groups of rows that share every key after normalisation (lower case, white space
    trimmed and collapsed): ``norm_<key>`` columns, ``copies``, the number of distinct
    non-NULL values of each compared column (named by ``compare``: column -> output name),
    and 'true_duplicate' when each compared column has exactly one value, else 'different'.
    Only groups of two or more rows are returned."""
    keyed = df.select(*[normalize_text(k).alias(f"norm_{k}") for k in keys], *compare)
    groups = keyed.groupBy(*[f"norm_{k}" for k in keys]).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.count_distinct(c).alias(name) for c, name in compare.items()],
    ).filter(F.col("copies") >= 2)
    same = F.lit(True)
    for name in compare.values():
        same = same & (F.col(name) == 1)
    return groups.withColumn("verdict", F.when(same, "true_duplicate").otherwise("different"))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row that shares all keys, normalised as in ``duplicate_verdicts``, with another
    row; the normalised keys come first as ``norm_<key>``."""
    norm = [f"norm_{k}" for k in keys]
    keyed = df.select(*[normalize_text(k).alias(n) for k, n in zip(keys, norm)], "*")
    shared = keyed.groupBy(*norm).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select(*norm)
    return join_on_keys(keyed, shared, norm, "left_semi")
