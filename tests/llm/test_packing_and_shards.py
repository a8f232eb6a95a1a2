"""Packing and sharding: whole inputs, exact places, and few or even results."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from odd_rows import ODD_TEXTS

from insightframe.llm import packing, sharding
from insightframe.llm.pieces import load_tokenizer, packed, tokenizer_json


def check_sequences(rows, context):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= context
    return len(sequences)


def test_packed_pieces_hold_the_exact_ids(spark, odd_docs):
    definition = tokenizer_json("byte_bpe_50k.json")
    tokenizer = load_tokenizer(definition)
    rows = packing.pack(packing.token_pieces(odd_docs, definition, context=64), context=64).collect()
    check_sequences(rows, 64)
    by_doc = defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
    for i, text in enumerate(ODD_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert len(pieces) == -(-len(ids) // 64)
        assert all(p.length == 64 for p in pieces[1:])
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(packed(ids[p.start : p.start + p.length]))
        assert sum(p.length for p in pieces) == len(ids)


def test_best_fit_equals_placing_one_by_one(spark):
    lengths = random.Random(5).choices(range(1, 51), k=700)
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").selectExpr("*", "0 AS piece")
    used = check_sequences(packing.pack(pieces, 50).collect(), 50)
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        best = min(fitting) if fitting else 50
        if fitting:
            gaps.remove(best)
        gaps.append(best - length)
    assert used == len(gaps)


def smallest_largest_shard(sizes, shards):
    low, high = max(sizes), sum(sizes)
    while low < high:
        capacity, used, fill = (low + high) // 2, 1, 0
        for size in sizes:
            used, fill = (used, fill + size) if fill + size <= capacity else (used + 1, size)
        low, high = (low, capacity) if used <= shards else (capacity + 1, high)
    return low


def test_shards_are_whole_and_minimal(spark):
    rng = random.Random(3)
    texts = ["x" * rng.randint(0, 400) + str(rng.randint(0, 150)) for _ in range(600)] + ["copy"] * 900 + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.shard_by_size(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards, of_text = defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text.encode()))
        shards[r.shard].append(r)
        of_text[text].add(r.shard)
    assert all(len(s) == 1 for s in of_text.values())
    assert set(shards) <= set(range(8))
    ordered, last = [], None
    for _, part in sorted(shards.items()):
        part.sort(key=lambda r: r.slot)
        assert [r.slot for r in part] == list(range(len(part)))
        for r in part:
            text = texts[r.doc_id] or ""
            if text == last:
                ordered[-1] += r.size
            else:
                ordered.append(r.size)
            last = text
    assert max(sum(r.size for r in part) for part in shards.values()) == smallest_largest_shard(ordered, 8)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert sharding.shard_by_size(none).collect() == []
    assert packing.pack(packing.token_pieces(none, tokenizer_json("byte_bpe_50k.json"))).collect() == []
    assert len(sharding.shard_by_size(odd_docs).collect()) == len(ODD_TEXTS)
