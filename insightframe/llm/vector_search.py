"""Exact search for the vectors with the largest inner products.

Each vector is described by the means and deviations of its segments, from few long segments
to many short ones. Two vectors are at least as far apart as those figures are, which bounds
their inner product from above: pairs that can't reach a query's current k-th best score drop
out from coarse to fine, and only the survivors are multiplied out. Where the figures hardly tell
vectors apart, which a few queries show, whole blocks are multiplied as matrices instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightframe.session import materialize

BLOCK_ROWS = 16384  # vectors that meet at once in a task
TILE = (1024, 4096)  # queries and vectors whose scores are held at once
SEGMENTS = (2, 8, 16)  # a resolution has to divide the dimension, else it is left out
FEW = 1 / 16  # up to this share of pairs, multiplying them one by one beats a matrix product
QUERY = "query_id long, vec_id long, score long"


def segment_figures(vectors, segments: int):
    """Per segment its mean and standard deviation, both times the root of its length.

    The inner product of two vectors is at most that of their figures."""
    import numpy as np

    parts = vectors.reshape(len(vectors), segments, -1)
    root = float(np.sqrt(parts.shape[2]))  # keeps the precision of the vectors
    return np.concatenate([parts.mean(axis=2) * root, parts.std(axis=2) * root], axis=1)


def near_pairs(queries, vectors, query_figures, vector_figures, reach):
    """(query row, vector row, score) of all pairs that score more than the query's ``reach``."""
    import numpy as np

    some = slice(None, None, -(-len(queries) // 16))
    for level, (of_queries, of_vectors) in enumerate(zip(query_figures, vector_figures, strict=True)):
        if np.mean(of_queries[some] @ of_vectors.T > reach[some, None]) <= FEW:
            row, column = np.nonzero(of_queries @ of_vectors.T > reach[:, None])
            for finer, others in zip(query_figures[level + 1 :], vector_figures[level + 1 :], strict=True):
                left = np.einsum("ij,ij->i", finer[row], others[column]) > reach[row]
                row, column = row[left], column[left]
            scores = np.einsum("ij,ij->i", queries[row], vectors[column])
            left = scores > reach[row]
            return row[left], column[left], scores[left]
    scores = queries @ vectors.T
    found = np.flatnonzero(scores > reach[:, None])
    return *np.divmod(found, len(vectors)), scores.ravel()[found]


def best_in_block(queries, query_ids, vectors, vector_ids, k: int):
    """Query rows, vector rows and scores of each query's k best vectors, itself left out; ties go to
    the smaller id. All inputs are integers held as floating-point or Python integers."""
    import numpy as np

    order = np.argsort(vector_ids, kind="stable")
    vectors, vector_ids = vectors[order], vector_ids[order]
    dimension = queries.shape[1]
    levels = [s for s in SEGMENTS if s < dimension and dimension % s == 0] if vectors.dtype != object else []
    of_queries, of_vectors = ([segment_figures(m, s) for s in levels] for m in (queries, vectors))
    if levels:  # room for the rounding of the figures
        slack = 1000 * np.finfo(vectors.dtype).eps * np.linalg.norm(vectors, axis=1).max()
        of_queries = [np.column_stack([f, slack * np.linalg.norm(queries, axis=1) + slack]) for f in of_queries]
        of_vectors = [np.column_stack([f, np.ones(len(f), f.dtype)]) for f in of_vectors]
    found = []
    for first in range(0, len(queries), TILE[0]):
        rows = slice(first, first + TILE[0])
        reach = np.full(len(queries[rows]), -np.inf, vectors.dtype)
        best = np.empty(0, int), np.empty(0, int), np.empty(0, vectors.dtype)
        start = 0
        while start < len(vectors):
            # Short at first, as every score is new then. Later vectors have larger ids, so they have to score more.
            tile = slice(start, start + min(max(16 * k, 3 * start), TILE[1]))
            row, column, scores = near_pairs(queries[rows], vectors[tile], [f[rows] for f in of_queries], [f[tile] for f in of_vectors], reach)
            other = vector_ids[tile][column] != query_ids[rows][row]
            new = row[other], column[other] + start, scores[other]
            row, column, scores = (np.concatenate(both) for both in zip(best, new, strict=True))
            by_score = np.lexsort((column, np.unique(-scores, return_inverse=True)[1], row))
            row, column, scores = row[by_score], column[by_score], scores[by_score]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            best = row[place < k], column[place < k], scores[place < k]
            reach[row[place == k - 1]] = scores[place == k - 1]
            start = tile.stop
        found.append((best[0] + first, order[best[1]], best[2].astype(np.int64)))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query row.

    Components become ``floor(scale * x)``. ``is_query`` is the condition that picks the queries;
    candidates are all rows but those with the query's own id. Returns ``query_id``, ``rank``
    (from 1), the id and ``score``; ties go to the smaller id. Vectors that are NULL, empty or hold
    NULL or non-finite components take no part, and vectors only meet those of their own
    length. Other columns are not read.

    Vectors are packed into blocks, and each block of queries is sent to every block of
    candidates; each meeting passes on its ``k`` best only.
    """
    value = F.col(vector_column)
    rows = vectors.where(F.size(value) > 0).select(
        F.col(id_column).alias("id"), F.size(value).alias("dimension"), value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    rows = materialize(rows, "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in (total, asked))
    packed = _pack(rows, blocks, scale).withColumnRenamed("ids", "vector_ids")
    queries = _pack(rows.where("is_query"), query_blocks, scale).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
    queries = queries.drop("block").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = queries.join(packed, ["block", "dimension"]).select("dimension", "query_ids", "queries", "vector_ids", "vectors")

    def search(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for dimension, *packed in zip(*batch.columns, strict=True):
                dimension, (query_ids, a, vector_ids, b) = dimension.as_py(), (value.as_buffer() for value in packed)
                query_ids, vector_ids = np.frombuffer(query_ids, np.int64), np.frombuffer(vector_ids, np.int64)
                a, b = (np.frombuffer(m, np.int16 if m.size == 2 * dimension * len(ids) else np.float64).reshape(-1, dimension) for m, ids in ((a, query_ids), (b, vector_ids)))
                largest = dimension * float(np.abs(a).max()) * float(np.abs(b).max())
                if largest < 2**53:  # the narrowest type that holds every sum exactly
                    a, b = (m.astype(np.float32 if largest < 2**24 else np.float64) for m in (a, b))
                else:
                    a, b = (np.array([[int(x) for x in row] for row in m], object) for m in (a, b))
                query, vector, score = best_in_block(a, query_ids, b, vector_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(vector_ids[vector]), pa.array(score)], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.mapInArrow(search, QUERY).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("vec_id").alias(id_column), "score")


def _pack(rows: DataFrame, blocks: int, scale: int) -> DataFrame:
    """Rows of a block and dimension as one row: ids and scaled vectors as flat binary, in 16 bits a
    component if all of them fit, else as doubles. Vectors with NULL or non-finite components are left out."""

    def pack(table):
        import numpy as np
        import pyarrow as pa

        values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        finite = np.isfinite(values).all(axis=1)
        if not finite.any():
            return pa.table({"block": table["block"][:0], "dimension": table["dimension"][:0], "ids": pa.array([], pa.binary()), "vectors": pa.array([], pa.binary())})
        ids, values = table["id"].to_numpy().astype(np.int64)[finite], np.floor(scale * values[finite])
        if np.abs(values).max() < 2**15:
            values = values.astype(np.int16)
        return pa.table(
            {"block": table["block"][:1], "dimension": table["dimension"][:1], "ids": pa.array([ids.tobytes()]), "vectors": pa.array([values.tobytes()])}
        )

    spread = rows.select("id", "dimension", F.col("vector").cast("array<double>").alias("vector"), F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int").alias("block"))
    return spread.groupBy("block", "dimension").applyInArrow(pack, "block int, dimension int, ids binary, vectors binary")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all embeddings."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
