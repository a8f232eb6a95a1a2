"""Corpus-wide totals of counts for every key that a chunk of documents holds.

The table of all keys of a corpus fits into no task, and no task needs it: a chunk only asks for
the keys of its own documents. Keys are 64-bit digests, so equal ranges of them hold equal
shares. Each chunk sends the counts of its keys range by range, one task adds up a range over
all chunks, and each chunk gets back what the others had. Keys travel sorted and packed: a
few bytes each.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightframe.session import materialize, new_output_path

KEYS_A_RANGE = 1_500_000


def packed_integers(values: np.ndarray) -> bytes:
    """Integers compressed with their first bytes together, then their second bytes and so on, most of
    which are zero."""
    return zlib.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked_integers(data: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(width, -1).T).view(dtype).reshape(-1)


def numbered_chunks(rows: DataFrame, job: str) -> DataFrame:
    """Writes one row a chunk with a number of its own, ``chunk``, and reads them back.

    The files are bucketed by that number, so :func:`with_totals` brings the totals to the chunks
    and leaves those where they are. Spark knows about buckets only through its catalog; the
    entry goes once the table is resolved, the files stay."""
    spark = rows.sparkSession
    name = f"{job}_{uuid.uuid4().hex}"
    writer = rows.withColumn("chunk", F.monotonically_increasing_id()).write
    writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk").option("path", new_output_path(spark, job)).saveAsTable(name)
    chunks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return chunks


def corpus_totals(chunks: DataFrame, keyed: Callable[[dict], tuple[np.ndarray, np.ndarray]], most_keys: int, summary: Callable[[np.ndarray, np.ndarray], Iterable[tuple[int, int]]]) -> DataFrame:
    """``chunk``, ``ranges`` (what other chunks have counted for its keys) and ``summary``.

    ``keyed`` makes the sorted distinct keys (unsigned 64-bit digests) and their counts of a row of
    ``chunks``, and :func:`totals` adds the result to those counts. ``most_keys`` bounds the keys
    of all chunks together. Rows without a chunk have what ``summary`` makes of the distinct keys
    of a range and their totals, as pairs of integers.
    """
    bits = max(1, (most_keys // KEYS_A_RANGE).bit_length())

    def send(batches):
        for row in rows_of(batches):
            keys, counts = keyed(row)
            if len(keys):
                part = (keys >> np.uint64(64 - bits)).astype(np.int64)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                slices = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True))
                gaps = [packed_integers(np.diff(keys[a:b], prepend=part[a].astype(np.uint64) << np.uint64(64 - bits))) for a, b in slices]
                columns = [
                    pa.array([row["chunk"]] * len(slices), pa.int64()),
                    pa.array(part[starts], pa.int64()),
                    pa.array(gaps, pa.binary()),
                    pa.array([packed_integers(counts[a:b].astype(np.int64)) for a, b in slices], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "range", "gaps", "counts"])

    def add(table):
        first = np.uint64(table["range"][0].as_py()) << np.uint64(64 - bits)
        keys = [first + np.cumsum(unpacked_integers(x.as_buffer(), np.uint64), dtype=np.uint64) for x in table["gaps"]]
        counts = np.concatenate([unpacked_integers(x.as_buffer(), np.int64) for x in table["counts"]])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, place, counts)
        others = np.split(total[place] - counts, np.cumsum([len(x) for x in keys])[:-1])
        return pa.table({
            "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
            "range": pa.array([table["range"][0].as_py()] * (len(others) + 1), pa.int64()),
            "others": pa.array([*map(packed_integers, others), None], pa.binary()),
            "summary": pa.array([None] * len(others) + [[{"key": k, "value": v} for k, v in summary(distinct, total)]], PAIRS),
        })

    sent = chunks.mapInArrow(send, "chunk long, range long, gaps binary, counts binary")
    added = sent.groupBy("range").applyInArrow(add, "chunk long, range long, others binary, summary array<struct<key: long, value: long>>")
    return materialize(added, "corpus_totals")


PAIRS = pa.list_(pa.struct([("key", pa.int64()), ("value", pa.int64())]))


def with_totals(chunks: DataFrame, added: DataFrame) -> DataFrame:
    """``chunks`` with ``others``, the list of what each of its ranges got back, in order."""
    back = added.where("chunk IS NOT NULL").groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("range", "others"))).alias("back"))
    return chunks.join(back.select("chunk", F.col("back.others").alias("others")), "chunk", "left")


def totals(counts: np.ndarray, others: list[bytes] | None) -> np.ndarray:
    """A chunk's own counts and those of all other chunks together."""
    return counts + np.concatenate([unpacked_integers(x, np.int64) for x in others]) if others else counts


def rows_of(batches) -> Iterator[dict]:
    """The rows of Arrow batches one at a time, as each may be large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
