"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Tokens and the bytes they cover form a sparse matrix for each tokenizer. The product of one with
the other's transpose links all tokens that overlap. Where tokens of both end at one byte, the
text falls into groups, and the product of the token-group matrices links all tokens of a group.

Both tokenizers keep words apart, so a text is aligned piece by piece, and equal pieces of a
chunk of documents once. How many documents hold a pair of linked ids is counted over the
whole corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from insightframe.llm.corpus_totals import corpus_totals, numbered_chunks, packed_integers, rows_of, totals, unpacked_integers, with_totals
from insightframe.llm.pieces import ByteLevelEncoder, tokenizer_json
from insightframe.llm.shingles import mix

CHUNK_BYTES = 2 << 20
#: a space that starts a word after visible ASCII: no token of either tokenizer reaches over it
BEFORE_WORD = re.compile(rb"(?<=[!-~])(?= [^ ])")
ID_BITS = np.uint64(20)  # a pair's key: 24 bits of its digest, then the two ids


class Incidence:
    """A sparse matrix of ones in compressed rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, width: int):
        self.starts, self.columns, self.width = starts, columns, width

    def transposed(self) -> Incidence:
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Incidence(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of every entry of the product: each row adds up the rows of ``other`` that
        its columns name."""
        sizes = np.diff(other.starts)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        entries, values = np.unique(rows * other.width + other.columns[spread(other.starts[self.columns], sizes)], return_counts=True)
        return *np.divmod(entries, max(1, other.width)), values

    def product_sizes(self, other: Incidence) -> np.ndarray:
        """How many ones each row would add up in ``times``, without making the product."""
        return np.diff(np.concatenate([[0], np.cumsum(np.diff(other.starts)[self.columns])])[self.starts])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PieceEncoders:
    """Both tokenizers, for pieces that start with a space, and the bytes of their tokens."""

    def __init__(self, a_json: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteLevelEncoder(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("this model has tokens that reach over several words")
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.bytes_b = [bytes.fromhex(m[1]) if (m := byte.fullmatch(name)) else name.replace("▁", " ").encode() for name in names]
        self.size_a = np.array([len(self.a.merger.decode_single_token_bytes(i)) for i in range(self.a.merger.n_vocab)])
        self.size_b = np.array(list(map(len, self.bytes_b)))
        # An id as text with what follows it: a comma inside a group, then a bar after A's ids and a semicolon after B's.
        self.listed = [f"{i}{mark}" for size, end in ((len(self.size_a), "|"), (len(names), ";")) for mark in (",", end) for i in range(size)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both, or None if B doesn't give back the text."""
        b = self.b.encode(text[1:])  # the model adds the space by itself
        if b"".join(map(self.bytes_b.__getitem__, b)) != text.encode():
            return None
        return np.frombuffer(self.a.encode(text), "<u4").astype(np.int64), np.array(b, np.int64)

    def encode_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in a row for both, and the size of each piece in bytes, 0 if it has no ids.

        Pieces that end in visible ASCII don't touch the next one, so those are encoded together."""
        sizes = np.array(list(map(len, pieces)), np.int64)
        apart = [i for i, piece in enumerate(pieces) if not 32 < piece[-1] < 127]
        runs, first = [], 0
        for i in [*apart, len(pieces)]:
            runs += [range(k, min(k + 10_000, i)) for k in range(first, i, 10_000)]
            runs += [range(i, i + 1)] if i < len(pieces) else []
            first = i + 1
        ids = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        while runs:
            run = runs.pop(0)
            try:
                found = self.encode(b"".join(pieces[run.start : run.stop]).decode())
            except UnicodeDecodeError:
                found = None
            if found:
                ids.append(found)
            elif len(run) > 1:
                middle = (run.start + run.stop) // 2
                runs[:0] = [range(run.start, middle), range(middle, run.stop)]
            else:
                sizes[run.start] = 0
        a, b = zip(*ids, strict=True)
        return np.concatenate(a), np.concatenate(b), sizes


class Alignment:
    """The tokens of many pieces under both tokenizers and how they are linked.

    For each piece: ``n_a``, ``n_b``, ``n_groups``, ``n_shared`` (pairs of tokens in one group), ``groups`` (their
    ids as text) and whether it is ``whole``: pieces whose tokens don't give back their bytes have none.
    ``link_piece``, ``link_a`` and ``link_b`` have the piece and the ids of all pairs that overlap.
    """

    def __init__(self, pieces: list[bytes], encoders: PieceEncoders):
        ids_a, ids_b, sizes = encoders.encode_all(pieces)
        self.whole = sizes > 0
        ends = np.cumsum(sizes)
        size = int(sizes.sum())
        ends_a, ends_b = np.cumsum(encoders.size_a[ids_a]), np.cumsum(encoders.size_b[ids_b])
        upto_a, upto_b = (np.searchsorted(x, ends, "right") for x in (ends_a, ends_b))
        self.n_a, self.n_b = (np.diff(x, prepend=0) for x in (upto_a, upto_b))

        bytes_a, bytes_b = (Incidence(np.concatenate([[0], x]), np.arange(size), size) for x in (ends_a, ends_b))
        row, column, _ = bytes_a.times(bytes_b.transposed())
        piece_of = np.repeat(np.arange(len(pieces)), self.n_a)
        self.link_piece, self.link_a, self.link_b = piece_of[row], ids_a[row], ids_b[column]

        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        self.n_groups = np.diff(np.searchsorted(cuts, ends, "right"), prepend=0)
        group_a, group_b = (np.searchsorted(cuts, x) for x in (ends_a, ends_b))
        groups_a, groups_b = (Incidence(np.arange(len(group) + 1), group, len(cuts)) for group in (group_a, group_b))
        self.n_shared = sums(groups_a.product_sizes(groups_b.transposed()), self.n_a)

        last_a, last_b = (np.diff(group, append=-1) != 0 for group in (group_a, group_b))
        listed = np.empty(len(ids_a) + len(ids_b), np.int64)
        listed[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = ids_a + last_a * len(encoders.size_a)
        listed[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = ids_b + last_b * len(encoders.size_b) + 2 * len(encoders.size_a)
        texts = list(map(encoders.listed.__getitem__, listed.tolist()))
        edges = (upto_a + upto_b).tolist()
        self.groups = ["".join(texts[i:j]) for i, j in zip([0, *edges], edges, strict=False)]


def aligned_chunks(docs: DataFrame, a_json: str, b_model: bytes, digest: bool, id_column: str, text_column: str) -> DataFrame:
    """About ``CHUNK_BYTES`` of documents a row: their counts, the pieces each consists of, the linked pairs
    of each piece, and for each pair the chunk's documents that hold it."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary"))
    id_type = rows.schema["id"].dataType
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
    packed = ("pieces", "occurrences", "links", "pairs", "keys", "held")

    def chunk(encoders, ids, texts):
        known = defaultdict()
        known.default_factory = known.__len__
        parts = [[known[piece] for piece in BEFORE_WORD.split(b" " + text)] if text else [] for text in texts]
        found = Alignment(list(known), encoders)
        parts = [part if found.whole[part].all() else part[:0] for part in (np.array(part, np.int64) for part in parts)]
        sizes = np.array([len(part) for part in parts], np.int64)
        occurrences = np.concatenate(parts)

        a, b = found.link_a.astype(np.uint64), found.link_b.astype(np.uint64)
        keys = (mix((a << np.uint64(32)) | b) >> (ID_BITS * np.uint64(2)) << (ID_BITS * np.uint64(2))) | (a << ID_BITS) | b
        keys, pairs = np.unique(keys, return_inverse=True)
        links = np.bincount(found.link_piece, minlength=len(known))
        starts = np.cumsum(links) - links
        doc = np.repeat(np.repeat(np.arange(len(ids)), sizes), links[occurrences])
        held = np.unique(doc * max(1, len(keys)) + pairs[spread(starts[occurrences], links[occurrences])]) % max(1, len(keys))

        numbers = [sums(values[occurrences], sizes) for values in (found.n_a, found.n_b, found.n_groups, links, found.n_shared)]
        groups = ["".join(map(found.groups.__getitem__, part.tolist()))[:-1] for part in parts]
        if digest:
            groups = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
        columns = [sizes, occurrences.astype(np.uint32), links.astype(np.uint32), pairs.astype(np.uint32), keys, np.bincount(held, minlength=len(keys))]
        lists = [pa.array([ids], pa.list_(to_arrow_type(id_type))), *(pa.array([x]) for x in numbers), pa.array([groups])]
        return pa.RecordBatch.from_arrays([*lists, *(pa.array([packed_integers(x)], pa.binary()) for x in columns), pa.array([len(keys)])], names=["ids", *counts, "groups", *packed, "n_keys"])

    def run(batches):
        encoders = PieceEncoders(a_json, b_model)
        ids, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(*batch.columns, strict=True):
                ids.append(key.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or b"")
                if size >= CHUNK_BYTES:
                    yield chunk(encoders, ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield chunk(encoders, ids, texts)

    fields = [f"ids array<{id_type.simpleString()}>", *(f"{name} array<long>" for name in counts), "groups array<string>", *(f"{name} binary" for name in packed), "n_keys long"]
    return numbered_chunks(rows.mapInArrow(run, ", ".join(fields)), "aligned_chunks")


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over runs of the given sizes, which may be 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum(sizes)], prepend=0)


def align_tokens(docs: DataFrame, a_json: str, b_model: bytes, digest: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Aligns the tokens of a byte-level tokenizer (A) with those of a sentencepiece model (B).

    One row a row of ``docs``: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that
    overlap), ``n_shared`` (pairs in one group), ``n_best`` (links whose pair of ids is held by as many
    documents as any pair of its A id), ``count_sum`` (documents that hold the pair, summed over
    links) and ``groups``: ids of A, a bar and ids of B for each group, with semicolons between
    groups, or the SHA-256 of that text with ``digest``. Both tokenizers see the text after one
    space, and no special tokens. Texts that are NULL or empty or that B doesn't give back byte by
    byte have no tokens: zeros and an empty ``groups``. Repeated rows count as often as they are there.
    Other columns are not read. Ids must be below 2**20.
    """
    chunks = aligned_chunks(docs, a_json, b_model, digest, id_column, text_column)
    low = (np.uint64(1) << ID_BITS) - np.uint64(1)
    a_ids = lambda keys: ((keys >> ID_BITS) & low).astype(np.int64)

    def highest(keys, total):
        most = np.zeros(int(low) + 1, np.int64)
        np.maximum.at(most, a_ids(keys), total)
        return [(int(i), int(most[i])) for i in np.flatnonzero(most)]

    keyed = lambda row: (unpacked_integers(row["keys"], np.uint64), unpacked_integers(row["held"], np.int64))
    added = corpus_totals(chunks.select("chunk", "keys", "held"), keyed, chunks.agg(F.sum("n_keys")).first()[0] or 0, highest)
    # One row an id of A's vocabulary.
    best = {row.key: row.most for row in added.select(F.inline("summary")).groupBy("key").agg(F.max("value").alias("most")).collect()}
    most = np.zeros(max(best, default=0) + 1, np.int64)
    most[list(best)] = list(best.values())

    names = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
    id_type = chunks.schema["ids"].dataType.elementType

    def run(batches):
        for row in rows_of(batches):
            keys, held = keyed(row)
            count = totals(held, row["others"])
            sizes, occurrences = unpacked_integers(row["pieces"], np.int64), unpacked_integers(row["occurrences"], np.uint32)
            links, pairs = unpacked_integers(row["links"], np.uint32).astype(np.int64), unpacked_integers(row["pairs"], np.uint32)
            of_piece = [sums(value[pairs], links)[occurrences] for value in ((count == most[a_ids(keys)]).astype(np.int64), count)]
            columns = [*(pa.array(row[name], pa.int64()) for name in names), *(pa.array(sums(x, sizes)) for x in of_piece), pa.array(row["groups"], pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], to_arrow_type(id_type)), *columns], names=["id", *names, "n_best", "count_sum", "groups"])

    numbers = ", ".join(f"{name} long" for name in (*names, "n_best", "count_sum"))
    return with_totals(chunks, added).mapInArrow(run, f"id {id_type.simpleString()}, {numbers}, groups string").withColumnRenamed("id", id_column)


def document_alignment(spark: SparkSession, data_dir: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> DataFrame:
    """Aligns the tokens of all documents; returns counts and a digest of the groups."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], b), "rb") as file:
        model = file.read()
    aligned = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json(a), model, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
