"""Importance resampling against a plain computation over all n-grams."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from odd_rows import ODD_TEXTS

from insightframe.llm.resampling import GramTable, resample

TARGET = ["The quick brown fox", "jumps over it's 12345 words", None, "café x y z"]


def features(text, lengths):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(lengths[0], lengths[1] + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least_words, buckets, lengths):
    bucket = lambda gram: zlib.crc32(gram.encode()) % buckets
    s, t = (Counter(bucket(gram) for text in texts for gram in features(text, lengths)[1]) for texts in (docs.values(), target))
    total_s, total_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows = {}
    for key, text in docs.items():
        n_words, grams = features(text, lengths)
        weight = sum(gain(bucket(gram)) for gram in grams) // len(grams) if grams else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = (len(grams), weight, score, n_words)
    order = sorted((k for k in rows if rows[k][3] >= least_words), key=lambda k: (-rows[k][2], k))
    ranks = {k: i + 1 for i, k in enumerate(order[: len(order) * percent // 100])}
    return {k: (*rows[k][:3], ranks.get(k)) for k in rows}


@pytest.mark.parametrize("lengths", [(1, 1), (1, 3), (2, 2)])
def test_equals_plain_computation(spark, odd_docs, lengths):
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    got = resample(odd_docs, target, percent=50, least_words=3, buckets=50, lengths=lengths)
    docs = dict(enumerate(ODD_TEXTS))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == expected(docs, TARGET, 50, 3, 50, lengths)


def test_long_texts_keep_runs_across_their_parts(spark):
    text = " ".join(f"word{i % 1000}" for i in range(300_000))  # more than one batch
    docs = spark.createDataFrame([(1, text), (2, "word999 word0"), (3, text)], "doc_id long, text string")
    got = resample(docs, docs.limit(1), percent=100, least_words=0, buckets=97, lengths=(2, 3))
    assert {r.doc_id: r.n_features for r in got.collect()} == {1: 599_997, 2: 1, 3: 599_997}


def test_documents_like_the_target_are_preferred(spark):
    rows = [(i, ("alpha beta gamma " if i % 2 else "delta epsilon zeta ") * 10) for i in range(400)]
    target = spark.createDataFrame([("gamma alpha beta " * 100,)], "text string")
    drawn = resample(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank IS NOT NULL").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 41))
    assert sum(r.doc_id % 2 for r in drawn) > 36


def test_table_keeps_colliding_strings_apart(monkeypatch):
    import xxhash

    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda gram: len(gram))  # every string of a length collides
    grams = [b"aa", b"bb", b"aa", b"c", b"bb", b"aa", b"dd"]
    table = GramTable(grams, 10)
    assert [table.count[slot] for slot in table.slots] == [3, 2, 3, 1, 2, 3, 1]
    assert [table.bucket[slot] for slot in table.slots] == [zlib.crc32(gram) % 10 for gram in grams]


def test_odd_tables(spark):
    schema = "doc_id long, text string, position int, weight string"
    rows = [(None, "a b c", 1, "x"), (None, "a b c", 2, "y"), (7, "a b c", 3, None), (7, None, None, None)]
    target = spark.createDataFrame([("a",)], "text string")
    got = resample(spark.createDataFrame(rows, schema), target, percent=100, least_words=1)
    assert sorted(r["rank"] or 0 for r in got.collect()) == [0, 1, 2, 3]
    assert resample(spark.createDataFrame([], schema), target).collect() == []
    assert len(resample(spark.createDataFrame(rows, schema), target.limit(0)).collect()) == 4
