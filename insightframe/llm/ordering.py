"""Global row numbers and running totals that no single task has to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from insightframe.session import materialize

ROW_BITS = 33  # monotonically_increasing_id keeps the row of a partition in the low 33 bits


def ranked(df: DataFrame, order: list[str], totals: dict[str, str] | None = None) -> DataFrame:
    """Adds ``position`` (0-based, gapless) in the order of the columns ``order``.

    ``totals`` maps new column names to numeric columns: each gets the sum of that column
    over all earlier rows. Rows are range-partitioned by ``order``, numbered inside their
    partition, and shifted by the sizes of the partitions before; only one row a partition
    meets in one place. End ``order`` with a unique column, or tied rows come in any order
    and a heavily repeated value stays in one partition. The input must not have columns
    named ``_row``, ``_part``, ``_rows`` or ``_sum_*``.
    """
    totals = totals or {}
    sums = {f"_sum_{name}": column for name, column in totals.items()}
    keys = [F.col(name) for name in order]
    numbered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    if totals:
        schema = StructType([*numbered.schema.fields, *(StructField(name, LongType()) for name in sums)])
        numbered = numbered.mapInArrow(_running_sums(sums), schema)
    numbered = materialize(numbered.withColumn("_row", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_row", ROW_BITS)
    before = _before(
        numbered.groupBy(part.alias("_part")).agg(
            F.count("*").alias("_rows"), *(F.sum(column).alias(name) for name, column in sums.items())
        ),
        ["_rows", *sums],
    )
    joined = numbered.withColumn("_part", part).join(F.broadcast(before), "_part")
    row = F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return joined.select(
        *df.columns,
        (row + F.col("before_rows")).alias("position"),
        *((F.col(f"_sum_{name}") + F.col(f"before_sum_{name}")).alias(name) for name in totals),
    )


def _before(parts: DataFrame, columns: list[str]) -> DataFrame:
    """Totals of all earlier partitions. There is one row a partition, so the window is small."""
    from pyspark.sql import Window

    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias("before" + name)
    return parts.select("_part", *(total(name) for name in columns))


def _running_sums(sums: dict[str, str]):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        seen = dict.fromkeys(sums, 0)
        for batch in batches:
            arrays = list(batch.columns)
            names = list(batch.schema.names)
            for name, column in sums.items():
                values = batch.column(names.index(column)).to_numpy(zero_copy_only=False).astype(np.int64)
                upto = np.cumsum(values) + seen[name]
                arrays.append(pa.array(upto - values))
                seen[name] = int(upto[-1]) if len(upto) else seen[name]
            yield pa.RecordBatch.from_arrays(arrays, names=[*names, *sums])

    return run


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
