"""Removed repeats against counting every 200-byte string."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from odd_rows import ODD_TEXTS

from insightframe.llm import repeats


def plain_removal(texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    strings = Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    result = {}
    for key, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if strings[b[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        result[key] = (len(b), sum(gone), runs, bytes(x for x, y in zip(b, gone, strict=True) if not y))
    return result


def made_up_texts():
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passages = [letters(rng.choice((150, 198, 200, 201, 260, 700))) for _ in range(12)]
    texts = {i: (t or "")[:3000] or t for i, t in enumerate(ODD_TEXTS)}
    for i in range(150):
        texts[100 + i] = letters(rng.randint(0, 300)) + "".join(rng.choice(passages) + letters(rng.choice((0, 1, 90))) for _ in range(rng.randint(0, 3)))
    for i in range(40):  # edited copies of one text
        words = list(texts[101] + texts[102] + passages[5])
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "#"
        texts[1000 + i] = "".join(words)
    texts[2000] = "ab" * 300
    texts[2001] = "x" * 200
    texts[2002] = "y" * 201
    return texts


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1, 8])
def test_removal_equals_counting_all_strings(spark, crowd):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, place long")
    rows = repeats.remove_repeats(docs, crowd=crowd).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in rows}
    wanted = plain_removal(texts)
    assert len(rows) == len(texts)
    assert {i for i in texts if got[i] != wanted[i]} == set()


def test_texts_without_repeats(spark):
    rows = [(1, "é" * 99 + "a" + "é" * 60 + "start", 0, "x"), (2, "é" * 99 + "b" + "é" * 60, 0, "y"), (None, None, 5, "z"), (3, "q" * 200, 0, None), (3, "q" * 200, 0, None), (3, "r", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, row string")
    got = repeats.without_repeats(docs)
    assert got.columns == docs.columns
    wanted = [*rows[:2], (None, "", 0, "z"), (3, "", 0, None), (3, "", 0, None), (3, "r", 1, None)]
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, ((i, t, len(t), x) for i, t, _, x in wanted)))


def test_replacement_characters_of_the_input_stay(spark):
    passage = "".join(random.Random(9).choices("abcdefgh", k=300))
    rows = [(1, "caf\ufffd au lait"), (2, f"\ufffdone é{passage}"), (3, f"two \ufffd{passage}")]  # made-up scraping damage
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()}
    assert got == {1: rows[0][1], 2: "\ufffdone é", 3: "two \ufffd"}


def test_splitting_a_character_removes_all_of_it(spark):
    passage = "".join(random.Random(10).choices("abcdefgh", k=300))
    rows = [(1, f"x{passage}é y"), (2, f"z{passage}è")]  # both letters begin with the same byte
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()} == {1: "x y", 2: "z"}


def test_empty_table(spark, odd_docs):
    assert repeats.remove_repeats(odd_docs.limit(0)).collect() == []


def test_intervals_nest():
    assert sorted(repeats.intervals([0, 2, 5, 5, 2, 0, 3])) == [(0, 4, 2), (1, 3, 5), (5, 6, 3)]
