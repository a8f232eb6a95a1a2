"""Packing tokenised documents into training sequences by bulk best fit.

Pieces are range-sorted by length, longest first. In each superstep all pieces of one length
meet all open gaps at once: every piece goes to the smallest gap that holds it, pieces that
want the same gap are told apart by their rank, the gaps shrink, and the next length
follows. Pieces of one length are interchangeable, and so are sequences with equal gaps, so a
superstep handles runs of them: its work depends on the context length, not on the number
of documents. Each task then places its range of the sorted pieces by their global rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from insightframe.llm.ordering import ranked
from insightframe.llm.pieces import ByteLevelEncoder, tokenizer_json
from insightframe.session import materialize

CONTEXT = 2048
PIECE = "piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame,
    definition: str,
    context: int = CONTEXT,
    end_id: int = 0,
    keep_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenises whole texts, ends each with ``end_id`` and cuts those over ``context`` tokens.

    One row a piece: the id, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and, with
    ``keep_ids``, ``ids`` in that form. All pieces of a cut document have ``context`` tokens but
    the first, which may be shorter. NULL and empty texts give one piece, the end token.
    Repeated rows are tokenised each for itself. Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def run(batches):
        import zlib

        import pyarrow as pa

        encoder = ByteLevelEncoder(definition)
        end = end_id.to_bytes(4, "little")
        schema = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            row, out = [], []
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                cuts = [0, *range(n % context or context, n + 1, context)] if n > context else [0, n]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    part = ids[4 * a : 4 * b]
                    row.append(i)
                    out.append((piece, a, b - a, zlib.crc32(part), part if keep_ids else None))
            if out:
                made = pa.table(list(map(list, zip(*out, strict=True))), schema=schema).add_column(0, "id", batch.column(0).take(pa.array(row)))
                yield from (made if keep_ids else made.drop_columns(["ids"])).to_batches()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, {PIECE}" + ", ids binary" * keep_ids).withColumnRenamed("id", id_column)


def best_fit(counts: dict[int, int], context: int) -> list[tuple[int, int, int, int, int]]:
    """Places ``counts[length]`` pieces of each length, longest first, into as few sequences as
    best fit needs.

    Returns runs (first rank, length, pieces a sequence, first sequence, offset in it): the
    run's pieces fill one sequence after the other. Ranks count the pieces from the longest on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {g: [] for g in range(context + 1)}  # (first sequence, how many)
    runs, rank, sequences = [], 0, 0
    for length in range(context, 0, -1):
        left = counts.get(length, 0)
        for gap in range(length, context + 1):
            if not left:
                break
            fit = gap // length
            if gap == context:  # no open gap is left that holds them
                new = -(-left // fit)
                gaps[gap].append((sequences, new))
                sequences += new
            while left and gaps[gap]:
                first, many = gaps[gap].pop()
                placed = min(left, many * fit)
                full, rest = divmod(placed, fit)
                runs.append((rank, length, fit, first, context - gap))
                if full:
                    gaps[gap - fit * length].append((first, full))
                if rest:
                    gaps[gap - rest * length].append((first + full, 1))
                if many > full + bool(rest):
                    gaps[gap].append((first + full + bool(rest), many - full - bool(rest)))
                rank += placed
                left -= placed
    return runs


def pack(pieces: DataFrame, context: int = CONTEXT, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``context``.

    Every sequence is filled from 0 without gaps. ``keys`` tell pieces of one length apart.
    Only the number of pieces of each length, at most ``context`` figures, reaches the driver.
    """
    pieces = materialize(pieces, "token_pieces")  # the range sort reads its input twice
    placed = ranked(pieces.withColumn("_order", -F.col("length")), ["_order", *keys]).drop("_order")
    counts = {row["length"]: row["count"] for row in placed.groupBy("length").count().collect()}
    if any(not 0 < length <= context for length in counts):
        raise ValueError(f"lengths must lie between 1 and {context}")
    runs = best_fit(counts, context)

    def run(batches):
        import numpy as np
        import pyarrow as pa

        ranks, lengths, fits, firsts, offsets = np.array(runs, np.int64).reshape(-1, 5).T
        for batch in batches:
            position = batch.column(batch.schema.names.index("position")).to_numpy()
            at = np.searchsorted(ranks, position, side="right") - 1
            sequence, turn = np.divmod(position - ranks[at], fits[at])
            kept = batch.drop_columns(["position"])
            columns = [*kept.columns, pa.array(firsts[at] + sequence), pa.array(offsets[at] + turn * lengths[at])]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept.schema.names, "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return placed.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Packs all documents into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(token_pieces(docs, tokenizer_json(tokenizer)))
