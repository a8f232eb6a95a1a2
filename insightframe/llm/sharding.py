"""Cutting documents into contiguous shards whose largest is as small as possible.

Documents are ordered by a digest of their text, so equal texts lie together and form a group
that no cut may split. The smallest shard capacity that still suffices is found by search:
a greedy pass fills one shard after the other and tells whether all groups fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightframe.llm.ordering import ranked
from insightframe.session import materialize

CAPACITIES = 1024  # tried at once in each step of the search


def shard_by_size(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Puts every row into one of ``shards`` contiguous shards of nearly equal bytes.

    Returns the id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot`` (place in
    the shard, gapless from 0). Equal texts share a shard, so a text whose copies exceed an even
    share gets a shard that is larger than the others; NULL counts as an empty text. Fewer
    groups than shards leave shards empty. Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(
        id_column,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("group"),
    )
    ordered = materialize(ranked(rows, ["group", id_column], {"before": "size"}), "shards")
    starts = materialize(
        ordered.groupBy("group").agg(F.min("before").alias("start"), F.sum("size").alias("bytes")).repartitionByRange("start").sortWithinPartitions("start"),
        "shard_groups",
    )
    total, largest = starts.agg(F.sum("bytes"), F.max("bytes")).first()
    cuts = smallest_capacity_cuts(starts, total or 0, largest or 0, shards)
    shard = sum((F.when(F.col("before") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")
    first = {row.shard: row.first for row in ordered.groupBy(shard.alias("shard")).agg(F.min("position").alias("first")).collect()}
    slot = F.col("position") - F.element_at(F.array(*(F.lit(first.get(i, 0)).cast("long") for i in range(shards))), F.col("shard") + 1)
    return ordered.withColumn("shard", shard).select(id_column, "size", "text_crc32", "shard", slot.alias("slot"))


def smallest_capacity_cuts(starts: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """Where to cut so that the largest shard is as small as it can be.

    The best capacity lies within one group of an even share. Each step of the search checks
    ``CAPACITIES`` values of that range side by side and keeps the interval between the last
    that fails and the first that suffices.
    """
    low = max(-(-total // shards), largest)
    high = -(-total // shards) + largest
    cuts = None
    while cuts is None or low < high:
        step = max(1, -(-(high - low) // CAPACITIES))
        tried = sorted({*range(low, high, step), high})
        reached = [[0] for _ in tried]
        for _ in range(shards):
            ends = _last_ends(starts, [at[-1] + capacity for at, capacity in zip(reached, tried, strict=True)], total, largest)
            for at, end in zip(reached, ends, strict=True):
                at.append(end)
        best = next(i for i, at in enumerate(reached) if at[-1] >= total)
        cuts = [end for end in reached[best][1:-1] if end < total]
        low, high = (tried[best - 1] + 1 if best else tried[0]), tried[best]
        if step == 1:
            break
    return cuts


def _last_ends(starts: DataFrame, limits: list[int], total: int, largest: int) -> list[int]:
    """For each limit, the furthest place not beyond it where one group ends and the next starts.

    Each task searches its own range of the sorted groups; the scan skips what lies further
    than one group from every limit."""
    near = starts.where(F.col("start").between(min(limits) - largest, max(limits))).select("start")

    def run(batches):
        import numpy as np
        import pyarrow as pa

        best = np.full(len(limits), -1, np.int64)
        for batch in batches:
            places = np.sort(batch.column(0).to_numpy())
            at = np.searchsorted(places, limits, side="right") - 1
            best = np.maximum(best, np.where(at >= 0, places[at], -1))
        found = np.flatnonzero(best >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(best[found])], names=["limit", "place"])

    found = near.mapInArrow(run, "limit long, place long").groupBy("limit").agg(F.max("place").alias("place")).collect()
    places = {row.limit: row.place for row in found}
    return [total if limit >= total else places[i] for i, limit in enumerate(limits)]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals all documents to eight shards of nearly equal bytes, equal texts together."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shard_by_size(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
