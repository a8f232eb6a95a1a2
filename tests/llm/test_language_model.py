"""The backoff automaton against a plain recursive model, and what a language model has to keep."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from odd_rows import ODD_TEXTS
from pyspark.sql import functions as F

from insightframe.llm import language_model
from insightframe.llm.language_model import NOVELTY, score_texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


class PlainModel:
    """The same model, from one table of counts: histories start with the None that ends a text."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            words = [None, *tokens(text)]
            for i in range(1, len(words)):
                self.counts.update(tuple(words[max(0, i + 1 - n) : i + 1]) for n in range(1, min(order, i + 1) + 1))
        single = [n for gram, n in self.counts.items() if len(gram) == 1]
        self.total, self.distinct = sum(single), len(single)

    def chance(self, history, word):
        if not history:
            return (self.counts[word,] + 1) / (self.total + self.distinct + 1)
        n, shorter = self.counts[history], self.chance(history[1:], word)
        return (self.counts[*history, word] + n**NOVELTY * shorter) / (n + n**NOVELTY) if n else shorter

    def score(self, text):
        words = [None, *tokens(text)]
        return sum(math.log10(self.chance(tuple(words[max(0, i + 1 - self.order) : i]), words[i])) for i in range(1, len(words)))


TEXTS = [*ODD_TEXTS[:12], "the quick brown dog", "The quick  brown cat", "same text again", "quick brown fox jumps over same text twice"]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_equals_plain_model(spark, order, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 60)  # several chunks, which need each other's counts
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(2)
    model = PlainModel([text for i, text in enumerate(TEXTS) if i % 3], order)
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 == 0, order).collect()}
    assert sorted(got) == list(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        words = tokens(text)
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (i % 3 == 0, len(words), model.total)
        assert got[i].n_known == sum(model.counts[word,] > 0 for word in words)
        assert got[i].base_score == pytest.approx(sum(math.log10(model.chance((), word)) for word in words), rel=1e-12)
        assert got[i].score == pytest.approx(model.score(text), rel=1e-12), text


def test_chances_after_any_history_add_up_to_one():
    texts = ["a b a c", "a b b", "c a b", ""]
    model = PlainModel(texts, 3)
    words = ["a", "b", "c", None, "never seen"]
    for history in [(), ("a",), (None,), ("a", "b"), (None, "a"), ("c", "c"), ("never seen",)]:
        assert sum(model.chance(history, word) for word in words) == pytest.approx(1)


def test_long_and_odd_texts(spark, odd_docs):
    got = {r.doc_id: r for r in score_texts(odd_docs, F.lit(None).cast("boolean")).collect()}
    model = PlainModel(ODD_TEXTS, 3)
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(tokens(text)) for i, text in enumerate(ODD_TEXTS)}
    assert all(got[i].score == pytest.approx(model.score(text), rel=1e-9) for i, text in enumerate(ODD_TEXTS))
    assert all(r.n_known == r.n_tokens and not r.held_out for r in got.values())


def test_held_out_prose_is_likelier_than_by_single_words(spark, sf_dir):
    got = language_model.document_scores(spark, sf_dir).where("held_out").agg(F.sum("base_score").alias("base"), F.sum("score").alias("score")).first()
    assert got.score > 0.9 * got.base  # both are negative


def test_tables_without_texts_or_training(spark):
    schema = "doc_id string, text string, held_out int, chunk int"
    assert score_texts(spark.createDataFrame([], schema), F.lit(False)).collect() == []
    rows = [(None, "a b", 1, 2), ("x", None, None, None), ("x", None, None, None)]
    got = score_texts(spark.createDataFrame(rows, schema), F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got) == [(1, 0, 0, 0.0, 0.0)] * 2 + [(3, 0, 0, 0.0, 0.0)]
