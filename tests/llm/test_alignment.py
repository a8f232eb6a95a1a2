"""Token alignment against whole texts encoded by both libraries and compared token by token."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from odd_rows import ODD_TEXTS

from insightframe.llm import alignment
from insightframe.llm.alignment import Incidence, align_tokens
from insightframe.llm.pieces import byte_alphabet, load_tokenizer, tokenizer_json

MORE = ["a b", "  two  spaces ", " ", "  ", "tab\tand \n line ", "lower ▁ block", "日本語 テキスト です", "naïve café's x", "a b c　 d", "don't  stop-me now!!", "x" + " " * 12_000 + "y"]
TEXTS = [*ODD_TEXTS[:12], *MORE, *MORE[:3]]


@pytest.fixture(scope="module")
def models():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return tokenizer_json("byte_bpe_50k.json"), file.read()


def spans(text, models):
    """(id, start, end) of all tokens of both tokenizers, or None where B changes the text."""
    from sentencepiece import SentencePieceProcessor

    a, b = load_tokenizer(models[0]), SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    alphabet = byte_alphabet()
    tokens_a = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    names = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    tokens_b = [(i, bytes([int(x[3:5], 16)]) if len(x) == 6 and x.startswith("<0x") else x.replace("▁", " ").encode()) for i, x in names]
    result = []
    for tokens in (tokens_a, tokens_b):
        if b"".join(x for _, x in tokens) != (" " + text).encode():
            return None
        ends = np.cumsum([len(x) for _, x in tokens]).tolist()
        result.append([(i, end - len(x), end) for (i, x), end in zip(tokens, ends, strict=True)])
    return result


def expected(texts, models):
    rows, held = [], Counter()
    for text in texts:
        found = spans(text, models) if text else None
        a, b = found or ([], [])
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        held.update(set(links))
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append([[i for i, _, e in side if start < e <= cut] for side in (a, b)])
            start = cut
        rows.append((len(a), len(b), links, groups))
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(len(x) * len(y) for x, y in groups), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links),
         ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups))
        for n_a, n_b, links, groups in rows
    ]


def test_equals_whole_texts_compared_token_by_token(spark, models, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 100)  # several chunks, which need each other's counts
    docs = spark.createDataFrame([(str(i), text, 0) for i, text in enumerate(TEXTS)], "doc_id string, text string, n_a int").coalesce(2)
    got = {int(r.doc_id): tuple(r)[1:] for r in align_tokens(docs, *models).collect()}
    want = expected(TEXTS, models)
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i] == want[i], text


def test_long_texts_and_digests(spark, odd_docs, models):
    import hashlib

    texts = {r.doc_id: r.groups for r in align_tokens(odd_docs, *models).collect()}
    digests = {r.doc_id: r.groups for r in align_tokens(odd_docs, *models, digest=True).collect()}
    assert digests == {i: hashlib.sha256(x.encode()).hexdigest() if x else "" for i, x in texts.items()}
    for i in (12, 13):
        a, b = spans(ODD_TEXTS[i], models)
        groups = [group.split("|") for group in texts[i].split(";")]
        assert [int(x) for side, _ in groups for x in side.split(",")] == [x for x, *_ in a]
        assert [int(x) for _, side in groups for x in side.split(",")] == [x for x, *_ in b]


def test_products_equal_dense_matrices():
    random = np.random.default_rng(1)
    x, y = random.integers(0, 2, (7, 5)), random.integers(0, 2, (6, 5))
    sparse = [Incidence(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1], m.shape[1]) for m in (x, y)]
    product = np.zeros((7, 6), int)
    rows, columns, values = sparse[0].times(sparse[1].transposed())
    product[rows, columns] = values
    assert (product == x @ y.T).all()
    assert (sparse[0].product_sizes(sparse[1].transposed()) == (x @ y.T).sum(axis=1)).all()


def test_empty_table(spark, odd_docs, models):
    assert align_tokens(odd_docs.limit(0), *models).collect() == []
    nothing = align_tokens(odd_docs.limit(3).where("doc_id < 2"), *models).collect()
    assert [tuple(r)[1:] for r in nothing] == [(0,) * 7 + ("",)] * 2
