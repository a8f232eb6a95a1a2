"""Search results against multiplying everything out."""

from __future__ import annotations

import math
import random
import time

import numpy as np
from pyspark.sql import functions as F

from insightframe.llm import vector_search


def plain_top(rows, k):
    ints = {
        i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for q, a in ints.items():
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in ints.items() if i != q and len(a) == len(b))
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def search(spark, rows, k=5):
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")
    return vector_search.top_k(frame, F.col("vec_id") % 5 == 0, k)


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    rng = random.Random(6)
    single = lambda x: round(x * 64) / 64  # exact in single precision
    rows = [(i, [single(rng.gauss(0, 0.2)) for _ in range(16)]) for i in range(400)]
    rows += [(1000 + i, rows[5][1]) for i in range(150)]  # many copies: ties
    rows += [(2000, None), (2005, []), (2010, [None] * 16), (2015, [math.nan] + [0.0] * 15), (2020, [math.inf] + [0.0] * 15)]
    rows += [(3000, [0.5, 0.25]), (3001, [0.25, 1.0]), (3005, [1e9, 2e9]), (3006, [-1e3, 4e3]), (4000, [1.0] * 3)]
    got = {tuple(r) for r in search(spark, rows).select("query_id", "rank", "vec_id", "score").collect()}
    assert got == plain_top(rows, 5)


def test_few_or_no_vectors(spark):
    assert search(spark, [(0, None)]).collect() == []
    assert {tuple(r) for r in search(spark, [(0, [1.0]), (1, [0.5])]).collect()} == {(0, 1, 1, 256 * 128)}


def fastest(work):
    """Least CPU seconds of three runs."""
    taken = []
    for _ in range(3):
        start = time.process_time()
        work()
        taken.append(time.process_time() - start)
    return min(taken)


def test_vectors_without_structure_cost_little_more_than_their_products():
    """Segment figures can't tell random directions apart, so nearly all pairs have to be multiplied."""
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * rng.normal(0, 0.125, (16000, 64)))
    queries, ids = vectors[::16], np.arange(len(vectors))
    search = lambda: vector_search.best_in_block(queries, ids[::16], vectors, ids, 5)
    assert fastest(search) < 12 * fastest(lambda: queries @ vectors.T)


def test_clustered_vectors_drop_out_by_their_figures():
    rng = np.random.default_rng(4)
    centres = np.repeat(rng.normal(0, 60, (40, 8)), 8, axis=1)
    vectors = np.floor(centres[rng.integers(0, 40, 6000)] + rng.normal(0, 3, (6000, 64)))
    vectors[100:400] = vectors[7]  # ties
    ids = rng.permutation(6000)
    row, column, score = vector_search.best_in_block(vectors[:200], ids[:200], vectors, ids, 5)
    products = vectors[:200] @ vectors.T
    expected = [
        (q, v, products[q, v]) for q in range(200) for v in [v for v in np.lexsort((ids, -products[q])) if v != q][:5]
    ]
    assert sorted(zip(row, column, score, strict=True)) == sorted(expected)
