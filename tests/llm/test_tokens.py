"""Token ids, counts and decoded texts against the tokenizers library on whole texts."""

from __future__ import annotations

import pytest
from odd_rows import ODD_TEXTS

from insightframe.llm import bpe_lexicon
from insightframe.llm.pieces import ByteLevelEncoder, WordEncoder, load_tokenizer, packed, tokenizer_json
from insightframe.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def words_json():
    return tokenizer_json("word_bpe_49k.json")


def test_counts_equal_the_tokenizer(spark, odd_docs, words_json):
    tokenizer = load_tokenizer(words_json)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(odd_docs, words_json).collect()}
    for i, text in enumerate(ODD_TEXTS):
        text = text or ""
        assert got[i] == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)), i


def test_lexicon_ids_and_decoding_equal_the_tokenizer(spark, odd_docs, words_json):
    tokenizer = load_tokenizer(words_json)
    name = bpe_lexicon.share_lexicon(spark, bpe_lexicon.build_lexicon(odd_docs, words_json))
    encoded = bpe_lexicon.encode(odd_docs, words_json, name)
    got = {r.doc_id: r for r in bpe_lexicon.decode(encoded, words_json).collect()}
    assert {r.doc_id: r for r in bpe_lexicon.encode(odd_docs, words_json, name, decoded=True).collect()} == got
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[i].ids) == packed(ids), i
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False), i


def test_lexicon_finds_exactly_its_words():
    words = {w.encode(): [n, n * n] for n, w in enumerate(["", "a", "ab", "tap", "taps", "top", "tops", "é"])}
    lexicon = bpe_lexicon.Lexicon.compile(words)
    assert lexicon.find(list(words)) == [packed(ids) for ids in words.values()]
    unknown = [b"t", b"to", b"b", b"topsy", b"\xc3", b"\xff"]
    assert lexicon.find(unknown) == [None] * len(unknown)
    assert lexicon.find([]) == []
    assert bpe_lexicon.Lexicon.compile({}).find([b"a", b""]) == [None, None]
    assert len(lexicon.final) < sum(len(w) for w in words)  # "tap(s)" and "top(s)" share their ends


def test_byte_level_encoder_equals_the_tokenizer():
    definition = tokenizer_json("byte_bpe_50k.json")
    tokenizer = load_tokenizer(definition)
    encoder = ByteLevelEncoder(definition)
    runs = ["a" + " " * 50_000 + "b", "\n" * 2_000_000, "a<|endoftext|> b"]
    every_kind = ["".join(map(chr, range(first, first + 1000))) for first in range(0, 0xD000, 1000)]
    for text in [*(text or "" for text in ODD_TEXTS), *runs, *every_kind]:
        assert encoder.encode(text) == packed(tokenizer.encode(text, add_special_tokens=False).ids), text[:40]


def test_word_encoder_equals_the_tokenizer(words_json):
    tokenizer = load_tokenizer(words_json)
    known = [token.removesuffix("</w>") for token in tokenizer.get_vocab()]
    odd = ["it's", "'S", "we'LL've", "a1b22", "x\0y", "\x1c", "</w>", "<|endoftext|>a", "É", "ΑΣ", "...'t", "A" * 5000]
    words = [*odd, *known, *(a + b for a, b in zip(known, reversed(known), strict=True))]
    words = [word for word in words if word and not set(word) & set(" \n\t")]
    expected = [packed(x.ids) for x in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert WordEncoder(words_json).encode(words) == expected
    assert WordEncoder(words_json).encode(["é"]) == [packed(tokenizer.encode("é", add_special_tokens=False).ids)]


def test_empty_table(spark, odd_docs, words_json):
    assert token_counts(odd_docs.limit(0), words_json).collect() == []
