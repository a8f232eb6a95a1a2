"""Log-probabilities of texts under an n-gram model of the corpus, read off a backoff automaton.

The n-gram counts of a corpus fit into no task. Documents are scored in chunks, and a chunk's
automaton only needs the n-grams that occur in the chunk, with their counts in the training texts
of the whole corpus. Its states are the n-grams seen in training that can still be continued,
its arcs the words seen after them. A state without an arc for the next word gives way
to the state without its first word, at the price of a weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from insightframe.llm.corpus_totals import corpus_totals, numbered_chunks, packed_integers, rows_of, totals, unpacked_integers, with_totals
from insightframe.llm.shingles import GOLDEN, mix, word_digests

CHUNK_BYTES = 4 << 20
ORDER = 3
#: words that a history seen n times has yet to show, as a power of n; text needs a little less than 1
NOVELTY = 0.9
END = GOLDEN  # the digest of the end of a text, which is also what its first word follows
TAG = np.uint64(7)  # the last bits of an n-gram's key hold its length less 1
#: bits of a key beyond those that number all n-grams: one n-gram in two million shares its key
SPARE_BITS = 24


def token_chunks(docs: DataFrame, held_out: Column, id_column: str, text_column: str) -> DataFrame:
    """The tokens of about ``CHUNK_BYTES`` of texts a row, as places in the row's sorted word digests."""

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).cast("binary"))
    kind = to_arrow_type(rows.schema["id"].dataType)

    def chunk(ids, held, texts):
        digests, lengths = word_digests(texts)
        words, tokens = np.unique(np.insert(digests, np.cumsum(lengths), END), return_inverse=True)
        packed = [packed_integers(x) for x in (lengths + 1, words, tokens.astype(np.uint32))]
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(kind)), pa.array([held]), *(pa.array([x], pa.binary()) for x in packed), pa.array([len(tokens)])],
            names=["ids", "held_out", "lengths", "words", "tokens", "n_tokens"],
        )

    def run(batches):
        ids, held, texts, size = [], [], [], 0
        for batch in batches:
            for key, out, text in zip(*batch.columns, strict=True):
                ids.append(key.as_py())
                held.append(out.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or b"")
                if size >= CHUNK_BYTES:
                    yield chunk(ids, held, texts)
                    ids, held, texts, size = [], [], [], 0
        if ids:
            yield chunk(ids, held, texts)

    fields = [StructField("ids", ArrayType(rows.schema["id"].dataType)), StructField("held_out", ArrayType(BooleanType()))]
    fields += [StructField(name, BinaryType()) for name in ("lengths", "words", "tokens")] + [StructField("n_tokens", LongType())]
    return numbered_chunks(rows.mapInArrow(run, StructType(fields)), "token_chunks")


class Grams:
    """The distinct n-grams of a chunk: ``keys`` (sorted), ``counts`` in training texts, and where they lie.

    ``place[n - 1, i]`` is the n-gram that ends with token ``i``, where token 0 is the end that
    comes before the chunk's first text. N-grams don't reach over the end of a text. Keys end in
    ``unused`` zero bits, which take no room when they travel.
    """

    def __init__(self, row: dict, order: int, unused: int):
        lengths = unpacked_integers(row["lengths"], np.int64)
        self.words = unpacked_integers(row["words"], np.uint64)
        self.end = int(np.searchsorted(self.words, END))
        self.tokens = np.concatenate([[self.end], unpacked_integers(row["tokens"], np.uint32)]).astype(np.int64)
        self.last = np.cumsum(lengths)
        n = len(self.tokens)
        digests, open_ = self.words[self.tokens], np.ones(n, bool)
        inner = self.tokens != self.end
        found = np.zeros((order, n), bool)
        keys = np.zeros((order, n), np.uint64)
        for k in range(order):
            if k:
                digests = np.concatenate([digests[:1], mix(digests[:-1] * GOLDEN + self.words[self.tokens[1:]])])
                open_ = np.concatenate([[False], open_[:-1] & (inner[:-1] | (k == 1))])
            found[k], keys[k] = open_, ((digests >> np.uint64(unused)) & ~TAG | np.uint64(k)) << np.uint64(unused)
        at = np.flatnonzero(found)
        self.keys, places = np.unique(keys.reshape(-1)[at], return_inverse=True)
        self.place = np.full(found.shape, -1, np.int64)
        self.place.reshape(-1)[at] = places
        somewhere = np.empty(len(self.keys), np.int64)
        somewhere[places] = at
        self.length, self.position = np.divmod(somewhere, n)
        learnt = np.concatenate([[False], np.repeat(~np.array(row["held_out"], bool), lengths)])
        self.counts = np.bincount(places, weights=np.tile(learnt, order)[at], minlength=len(self.keys)).astype(np.int64)


class BackoffAutomaton:
    """States, arcs and failure arcs of the n-grams of one chunk, with their log-probabilities.

    A word seen c times after a history seen n times has the probability (c + m p) / (n + m), where
    p is its probability after the history without its first word and m is n to the power
    ``NOVELTY``. Without a history it is (c + 1) / (N + V + 1), for N tokens and V distinct ones, which
    leaves one share to unseen words.

    N-grams seen in training are arcs, and those that can be continued are states too. ``arcs[k][i]``
    is the arc for token ``i`` out of the state of the ``k`` words before it, or -1.
    """

    def __init__(self, grams: Grams, count: np.ndarray, tokens: int, distinct: int):
        order, root = len(grams.place), len(grams.keys)
        everything = tokens + distinct + 1
        seen = count.astype(np.float64)
        novel = seen**NOVELTY
        shorter = np.full(root, root)
        chance = (seen + 1) / everything
        for k in range(1, order):
            its = np.flatnonzero((grams.length == k) & (count > 0))
            history = grams.place[k - 1, grams.position[its] - 1]
            shorter[its] = grams.place[k - 1, grams.position[its]]
            m = novel[history]
            chance[its] = (seen[its] + m * chance[shorter[its]]) / (seen[history] + m)
        ended = grams.place[0, 0] if order > 1 and count[grams.place[0, 0]] else root
        target = np.where(grams.length < order - 1, np.arange(root), shorter)
        target[grams.tokens[grams.position] == grams.end] = ended
        self.start, self.root = int(ended), root
        arcs = np.where((grams.place >= 0) & (count[grams.place] > 0), grams.place, -1)[:, 1:]
        # Views give out single numbers as fast as lists, in a fifth of the memory.
        self.arcs = [memoryview(np.ascontiguousarray(x)) for x in arcs]
        self.log_chance, self.target, self.fail = memoryview(np.log10(chance)), memoryview(target), memoryview(shorter)
        self.words = memoryview(np.append(grams.length + 1, 0))
        self.weight = memoryview(np.log10(np.where(count > 0, novel / np.maximum(seen + novel, 1), 1)))
        self.unseen = float(-np.log10(everything))

    def scores(self, last: list[int]) -> list[float]:
        """The log-probability of each text, in one pass over the tokens of all; ``last`` has their ends."""
        arcs, log_chance, target, fail, words, weight, root = self.arcs, self.log_chance, self.target, self.fail, self.words, self.weight, self.root
        result, start = [], 0
        for end in last:
            total, state = 0.0, self.start
            for i in range(start, end):
                while (arc := arcs[words[state]][i]) < 0:
                    if state == root:
                        total += self.unseen
                        break
                    total += weight[state]
                    state = fail[state]
                else:
                    total += log_chance[arc]
                    state = target[arc]
            result.append(total)
            start = end
        return result


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores every text by a model of ``order``-grams (8 at most) learnt from those that aren't ``held_out``.

    One row a row of ``docs``: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (of all training texts), ``base_score`` (by single words alone) and ``score``, both
    log10 probabilities. Tokens are the words between ASCII white space, with A to Z in lower case,
    and the end of the text; NULL texts are empty and have only that. Rows whose ``held_out`` is NULL
    are learnt from. Repeated rows count as often as they are there. Other columns are not read.
    """
    chunks = token_chunks(docs, held_out, id_column, text_column)

    most = order * (chunks.agg(F.sum("n_tokens")).first()[0] or 0)
    unused = max(0, 64 - most.bit_length() - SPARE_BITS)

    def keyed(row):
        grams = Grams(row, order, unused)
        return grams.keys, grams.counts

    def sizes(keys, total):
        single = (keys >> np.uint64(unused)) & TAG == 0
        return [(0, int(total[single].sum())), (1, int((total[single] > 0).sum()))]

    added = corpus_totals(chunks, keyed, most, sizes)
    known = {row.key: row.value for row in added.select(F.inline("summary")).groupBy("key").agg(F.sum("value").alias("value")).collect()}
    tokens, distinct = known.get(0, 0), known.get(1, 0)

    def run(batches):
        for row in rows_of(batches):
            grams = Grams(row, order, unused)
            count = totals(grams.counts, row["others"])
            automaton = BackoffAutomaton(grams, count, tokens, distinct)
            seen = count[grams.place[0, 1:]]
            first = np.concatenate([[0], grams.last[:-1]])
            columns = {
                "held_out": row["held_out"],
                "n_tokens": np.diff(grams.last, prepend=0),
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), first),
                "train_tokens": np.full(len(first), tokens),
                "base_score": np.add.reduceat(np.log10((seen + 1) / (tokens + distinct + 1)), first),
                "score": automaton.scores(grams.last.tolist()),
            }
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], kind), *map(pa.array, columns.values())], names=["id", *columns])

    id_type = chunks.schema["ids"].dataType.elementType
    kind = to_arrow_type(id_type)
    numbers = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = with_totals(chunks, added).mapInArrow(run, f"id {id_type.simpleString()}, {numbers}")
    return scored.withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents; a seventh, chosen by a checksum of the id, is not learnt from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
