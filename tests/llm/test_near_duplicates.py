"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
from odd_rows import ODD_TEXTS

from insightframe.llm import near_duplicates
from insightframe.llm.shingles import mix, signatures


def plain_set(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    sets = {i: plain_set(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    ids = sorted(texts)
    for i in ids:
        for j in ids:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= 75 * len(sets[i] | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in ids}


def test_groups_equal_all_pairs(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 3)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts = dict(enumerate(ODD_TEXTS))
    for family in range(12):  # made-up originals with edited copies, around the limit and beyond
        base = rng.choices(vocabulary, k=rng.randint(8, 250))
        for copy in range(rng.choice((1, 3, 25))):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
            texts[100 + 100 * family + copy] = rng.choice((" ", "\n ")).join(words)
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, id long")
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == plain_groups(texts)
    assert len(rows) == len(texts)
    assert near_duplicates.keep_one_of_each(docs).count() == sum(r.kept for r in rows)


def test_rows_without_id_and_empty_table(spark, odd_docs):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert [r.kept for r in near_duplicates.near_duplicate_groups(docs).collect()] == [True] * 3
    assert near_duplicates.near_duplicate_groups(odd_docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(200)]
    text = lambda start: " ".join(words[start : start + 40])
    rows = [(1, text(0), "x"), (1, text(0), "x"), (None, text(50), "y"), (None, text(50), "y"), (2, text(100), "z"), (3, text(100), "z"), (3, text(150), "z"), (None, text(0), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    got = near_duplicates.keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [rows[0], rows[2], rows[4], rows[6]]))


def test_signatures_estimate_the_similarity():
    elements = mix(np.arange(400, dtype=np.uint64))
    found = signatures([elements, elements[:300], elements[:0], elements[:2]], 128)
    assert abs((found[0] == found[1]).mean() - 0.75) < 0.15
    assert not found[2].any() and len(set(found[3].tolist())) == 128
