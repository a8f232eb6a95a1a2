"""Byte-pair encoding through a compiled lexicon of frequent words, and decoding.

The frequent words of the corpus are compiled, with their ids, into a minimal acyclic
automaton whose states share prefixes and suffixes. Workers map its file into memory and
look words up there; words it lacks are merged one by one, with exactly the tokenizer's ids.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from insightframe.llm.pieces import WordEncoder, Words, load_tokenizer, text_batches, tokenizer_json
from insightframe.session import work_dir

LEXICON_BYTES = 2_000_000  # bounds what the driver compiles and every worker maps
REMEMBERED_WORDS = 600_000  # words whose ids a worker keeps at hand
ROWS_AT_ONCE = 1_000  # texts whose ids and decoded forms a worker holds at a time
MERGED_AT_ONCE = 10_000  # the tokenizer's results are far larger than the ids taken from them


class Lexicon:
    """A minimal acyclic automaton over bytes in flat arrays.

    ``arcs`` holds ``256 * state + byte`` of every arc in order, ``target`` the state it leads to;
    the last state is the root. ``skip`` holds how many words come before those behind an arc,
    so the sum along a path is the word's rank, and ``ids[start[rank]:start[rank + 1]]`` are its
    token ids.
    """

    FIELDS = ("arcs", "target", "skip", "final", "start", "ids")

    def __init__(self, arrays: dict):
        for name in self.FIELDS:
            setattr(self, name, arrays[name])

    @classmethod
    def compile(cls, words: dict[bytes, list[int]]) -> Lexicon:
        """Adds the words in byte order; a state is frozen once no later word can change it and
        then shared with any equal state."""
        import numpy as np

        order = sorted(words)
        frozen: dict[tuple, int] = {}
        below: list[int] = []  # words accepted from each frozen state
        path: list[tuple[list, list]] = [([], [False])]  # (arcs, [final]) along the latest word

        def freeze(state: tuple[list, list]) -> int:
            key = (state[1][0], tuple(state[0]))
            if key not in frozen:
                frozen[key] = len(frozen)
                below.append(state[1][0] + sum(below[target] for _, target in state[0]))
            return frozen[key]

        latest = b""
        for word in order:
            shared = next((i for i, (a, b) in enumerate(zip(latest, word, strict=False)) if a != b), min(len(latest), len(word)))
            for i in range(len(latest), shared, -1):
                target = freeze(path.pop())
                path[-1][0].append((latest[i - 1], target))
            path.extend(([], [False]) for _ in word[shared:])
            path[-1][1][0] = True
            latest = word
        for i in range(len(latest), 0, -1):
            target = freeze(path.pop())
            path[-1][0].append((latest[i - 1], target))
        freeze(path[0])

        arcs, target, skip, final = [], [], [], []
        for state, (is_final, leaving) in enumerate(frozen):  # in the order of their numbers
            before = int(is_final)
            for byte, to in leaving:
                arcs.append(256 * state + byte)
                target.append(to)
                skip.append(before)
                before += below[to]
            final.append(is_final)
        lengths = [len(words[word]) for word in order]
        return cls(
            {
                "arcs": np.array(arcs, "<u4"),
                "target": np.array(target, np.int32),
                "skip": np.array(skip, np.int32),
                "final": np.array(final, np.bool_),
                "start": np.cumsum([0, *lengths]).astype(np.int32),
                "ids": np.array([i for word in order for i in words[word]], "<u4"),
            }
        )

    def to_bytes(self) -> bytes:
        """One flat integer file, so that a worker can map it: the lengths, then the arrays."""
        import numpy as np

        arrays = [getattr(self, name) for name in self.FIELDS]
        flat = np.concatenate([np.array([len(x) for x in arrays], "<u4"), *(x.astype("<u4") for x in arrays)])
        np.save(file := io.BytesIO(), flat)
        return file.getvalue()

    @classmethod
    def map(cls, path: str) -> Lexicon:
        import numpy as np

        flat = np.load(path, mmap_mode="r")
        ends = np.cumsum(flat[: len(cls.FIELDS)].astype(np.int64)) + len(cls.FIELDS)
        parts = np.split(flat, [len(cls.FIELDS), *ends[:-1]])[1:]
        return cls(dict(zip(cls.FIELDS, parts, strict=True)))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids as little-endian unsigned 32-bit integers, or None if it isn't held.

        All words walk the automaton together, a byte a step; most unknown ones leave it early."""
        import numpy as np

        text = np.frombuffer(b"".join(words), np.uint8)
        length = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(length) - length
        state = np.full(len(words), len(self.final) - 1)
        rank = np.zeros(len(words), np.int64)
        held = np.zeros(len(words), np.bool_)
        walking, step = np.arange(len(words)), 0
        while len(walking):
            ended = length[walking] == step
            held[walking[ended]] = self.final[state[walking[ended]]] != 0
            walking = walking[~ended]
            wanted = (state[walking] * 256 + text[begin[walking] + step]).astype(self.arcs.dtype)
            arc = np.searchsorted(self.arcs, wanted)
            fits = arc < len(self.arcs)
            fits[fits] = self.arcs[arc[fits]] == wanted[fits]
            walking, arc = walking[fits], arc[fits]
            state[walking] = self.target[arc]
            rank[walking] += self.skip[arc]
            step += 1
        ids = [None] * len(words)
        for row in np.flatnonzero(held).tolist():
            ids[row] = self.ids[self.start[rank[row]] : self.start[rank[row] + 1]].tobytes()
        return ids


def build_lexicon(docs: DataFrame, definition: str, text_column: str = "text", size: int = LEXICON_BYTES) -> Lexicon:
    """Compiles the frequent words of all texts with their token ids.

    A word is frequent if it comes twice or more, and at least once in every ``size`` bytes of
    text on average. So all frequent words together have at most ``size`` bytes, however
    large the corpus is.
    """
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    words = docs.select(F.explode(F.split(F.col(text_column), r"[ \t-\r]+")).alias("word")).where("word != ''")
    counts = words.groupBy("word").count().where((F.col("count") > 1) & (F.col("count") * size >= total))
    frequent = [row.word for row in counts.select("word").collect()]
    encoded = load_tokenizer(definition).encode_batch_fast(frequent, add_special_tokens=False)
    return Lexicon.compile({word.encode(): x.ids for word, x in zip(frequent, encoded, strict=True)})


def share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Writes the lexicon to the shared work folder and has every executor fetch it as a file.
    Returns the file's name."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    out.write(bytearray(lexicon.to_bytes()))
    out.close()
    spark.sparkContext.addFile(f"{work_dir(spark)}/{name}")
    return name


def _encoder(definition: str, lexicon_file: str) -> Callable:
    def run(batches):
        import pyarrow as pa
        from pyspark import SparkFiles

        merger = WordEncoder(definition)
        lexicon = Lexicon.map(SparkFiles.get(lexicon_file))

        def ids(words: list[bytes]) -> list[bytes]:
            found = lexicon.find(words)
            unseen = [i for i, x in enumerate(found) if x is None]
            for start in range(0, len(unseen), MERGED_AT_ONCE):
                part = unseen[start : start + MERGED_AT_ONCE]
                for i, x in zip(part, merger.encode([words[i].decode() for i in part]), strict=True):
                    found[i] = x
            return found

        words = Words(ids, REMEMBERED_WORDS)
        for whole in batches:
            for first in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                encoded = [b""] * len(batch)
                for part in text_batches(x.as_py() for x in batch.column(1)):
                    for (row, _), found in zip(part, words.of([text for _, text in part]), strict=True):
                        encoded[row] += b"".join(found)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(encoded, pa.binary())], names=["id", "ids"])

    return run


def _decoder(definition: str, ids_column: str) -> Callable:
    tokenizer = load_tokenizer(definition)
    tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    del tokenizer  # workers need the tokens alone

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids = batch.column(batch.schema.names.index(ids_column))
            texts = [" ".join(map(tokens.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return run


def encode(
    docs: DataFrame, definition: str, lexicon_file: str, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False
) -> DataFrame:
    """One row a row of ``docs``: the id and ``ids``, the whole text's token ids as little-endian
    unsigned 32-bit integers.

    ``definition`` is the JSON of a tokenizer that drops white space. NULL and empty texts give
    no ids. Repeated rows and ids stay repeated. Other columns are not read. With ``decoded``,
    the same workers also add what ``decode`` gives, so that no second set of them is needed.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary"
    run = _encoder(definition, lexicon_file)
    if decoded:
        to_text = _decoder(definition, "ids")
        made = rows.mapInArrow(lambda batches: to_text(run(batches)), f"{schema}, decoded string")
    else:
        made = rows.mapInArrow(run, schema)
    return made.withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, definition: str, ids_column: str = "ids") -> DataFrame:
    """Adds ``decoded``: the text that the tokenizer gives for the ids, special tokens included.

    For tokenizers without a decoder of their own, which put a space between tokens. No ids
    (or NULL) give an empty text.
    """
    return encoded.mapInArrow(_decoder(definition, ids_column), StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def document_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Encodes and decodes every document; returns the number of ids and digests of both."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    definition = tokenizer_json(tokenizer)
    lexicon = share_lexicon(spark, build_lexicon(docs, definition))
    return encode(docs, definition, lexicon, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
