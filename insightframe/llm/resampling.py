"""Drawing the documents of a corpus that look most like a target, by importance resampling.

A text is its runs of consecutive words, hashed to a fixed number of buckets. How much more
often the target's texts hit a bucket than the corpus does is the bucket's gain. A document's
weight is the mean gain of its runs, and a fixed random share on top turns the highest scores
into a weighted draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightframe.llm.ordering import ranked
from insightframe.llm.pieces import text_batches
from insightframe.session import materialize

WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: lower-cases A to Z and turns every byte that is in no word into a space
TO_WORDS = bytes(byte if byte in WORD_BYTES else 32 for byte in bytes(range(256)).lower())


class GramTable:
    """The distinct byte strings of a list in an open-addressed table, with how often each occurs.

    Strings are placed by their xxhash64 and compared byte by byte before they share a slot;
    one that finds its slot taken by another tries the next. ``slots`` has the slot of every
    string of the list, so what a slot is worth can be gathered for all its occurrences.
    """

    def __init__(self, grams: list[bytes], buckets: int):
        from xxhash import xxh64_intdigest

        size = 1 << (2 * len(grams)).bit_length()
        names = np.array([*grams, None], object)[:-1]  # the None keeps NumPy from looking into the strings
        hashes = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
        place = (hashes & np.uint64(size - 1)).astype(np.int64)
        owner = np.full(size, -1, np.int64)
        self.slots = np.empty(len(grams), np.int64)
        left = np.arange(len(grams))
        while len(left):
            at = place[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]
            same = hashes[owner[at]] == hashes[left]
            same[same] = names[owner[at[same]]] == names[left[same]]
            self.slots[left[same]] = at[same]
            left = left[~same]
            place[left] = (place[left] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [zlib.crc32(gram) % buckets for gram in names[owner[used]]]
        self.count = np.bincount(self.slots, minlength=size)


def gram_batches(texts: Iterator[bytes | None], lengths: tuple[int, int]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Runs of words of many texts, with each run's text and whether it is a single word.

    Long texts come in parts; the last words of a part also start runs that end in the next."""
    least, most = lengths
    row, tail = -1, []
    for parts in text_batches(texts):
        grams, rows, single = [], [], []
        for at, text in parts:
            tail = tail if at == row else []
            row, new = at, text.translate(TO_WORDS).split()
            words = tail + new
            for n in range(least, most + 1):
                first = max(0, len(tail) - n + 1)
                before = len(grams)
                grams.extend(map(b" ".join, zip(*(words[first + k :] for k in range(n)), strict=False)))
                rows.append((at, len(grams) - before))
            single.append((at, len(new)))
            tail = words[max(0, len(words) - most + 1) :] if most > 1 else []
        yield grams, np.repeat(*np.array(rows, np.int64).T), np.array(single, np.int64).T


def bucket_counts(texts: DataFrame, text_column: str, buckets: int, lengths: tuple[int, int]) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket. One number a bucket comes back."""

    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for grams, _, _ in gram_batches((x.as_py() for x in batch.column(0)), lengths):
                table = GramTable(grams, buckets)
                np.add.at(counts, table.bucket, table.count)
        hit = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(counts[hit])], names=["bucket", "n"])

    found = texts.select(F.col(text_column).cast("binary")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    size, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (((b + 1) * (s + size)) / ((a + 1) * (t + size)) for a, b in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def importance_weights(docs: DataFrame, gain: np.ndarray, lengths: tuple[int, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a row of ``docs``: the id, ``n_words``, ``n_features`` (runs) and ``weight``, their mean
    gain rounded down, 0 without any."""

    def run(batches):
        for batch in batches:
            words, features, total = np.zeros((3, batch.num_rows), np.int64)
            for grams, rows, single in gram_batches((x.as_py() for x in batch.column(1)), lengths):
                table = GramTable(grams, len(gain))
                np.add.at(total, rows, gain[table.bucket][table.slots])
                np.add.at(features, rows, 1)
                np.add.at(words, *single)
            weight = total // np.maximum(features, 1)
            columns = [batch.column(0), *map(pa.array, (words, features, weight))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    weighed = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    return weighed.withColumnRenamed("id", id_column)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
    buckets: int = 10_000, lengths: tuple[int, int] = (1, 1), id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Draws ``percent`` of the documents with ``least_words`` or more, in favour of those like ``target``.

    One row a row of ``docs``: the id, ``n_features``, ``weight``, ``score`` (weight plus the random share,
    which ``seed`` and the id fix) and ``rank``, from 1 for the highest score, NULL if not drawn.
    Features are runs of ``lengths`` consecutive words of digits, Latin letters and any characters
    beyond ASCII. Ties go to smaller ids. NULL texts count as empty: weight 0, never drawn if
    ``least_words`` is above 0. A NULL id draws its share like an empty one; rows that share an id
    share it too. Other columns are not read.
    """
    counts = [bucket_counts(table, text_column, buckets, lengths) for table in (docs, target)]
    weighed = importance_weights(docs, gains(*counts), lengths, id_column, text_column)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    scored = weighed.withColumn("score", F.col("weight") + luck)
    scored = materialize(scored.select("*", (F.col("n_words") < least_words).alias("short"), (-F.col("score")).alias("lost")), "importance_scores")
    drawn = scored.where("NOT short").count() * percent // 100
    placed = ranked(scored, ["short", "lost", id_column])
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return placed.select(id_column, "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of the documents in favour of those like the benchmark's texts."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, benchmark)
