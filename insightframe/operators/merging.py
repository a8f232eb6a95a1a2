"""Merging records that were entered more than once, with a log of those that were replaced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightframe.functions import normalize_text


def with_survivor(df: DataFrame, key: str, names: Sequence[str], same: Sequence[str]) -> DataFrame:
    """Adds ``survivor``: the key of the record that stands for this one, its own if it isn't merged.

    Records belong together if they share every column of ``names`` apart from letter case and
    white space. Such a group is merged into its member with the smallest key if each column of
    ``same`` has exactly one value in it; otherwise all its members stay. Records without one
    of the names stay too.

    A group is reduced to one row before it meets its members again, so its size doesn't matter.
    """
    norm = {f"_name{i}": normalize_text(name) for i, name in enumerate(names)}
    keyed = df.withColumns(norm)
    agrees = F.lit(True)
    for column in same:
        agrees = agrees & (F.min(column) == F.max(column))
    groups = keyed.groupBy(*norm).agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n"), agrees.alias("_agrees")) \
        .filter((F.col("_n") > 1) & F.col("_agrees")).drop("_n", "_agrees")
    return keyed.join(groups, list(norm), "left").withColumn("survivor", F.coalesce("_first", key)).drop(*norm, "_first")


def merged_records(marked: DataFrame, key: str) -> DataFrame:
    """One record for each ``survivor``, with ``copies``, the records it stands for.

    It is the survivor as stored; a column that is NULL there takes the value of the record with
    the smallest key that has one."""
    columns = [c for c in marked.columns if c not in (key, "survivor")]
    filled = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col(key))).alias(c) for c in columns]
    merged = marked.groupBy("survivor").agg(*filled, F.count(F.lit(1)).alias("copies"))
    return merged.withColumnRenamed("survivor", key).select(*[c for c in marked.columns if c != "survivor"], "copies")


def replaced_records(marked: DataFrame, key: str) -> DataFrame:
    """The records that another one replaced, as stored, with its key as ``replaced_by``."""
    return marked.filter(F.col(key) != F.col("survivor")).withColumnRenamed("survivor", "replaced_by")
