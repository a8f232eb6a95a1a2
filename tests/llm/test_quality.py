"""Text statistics against a plain count, and verdicts on made-up clean and junk texts."""

from __future__ import annotations

import random
import re

from odd_rows import ODD_TEXTS

from insightframe.llm import quality


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    seen, covered = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            covered.update(i + k for i in places for k in range(8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_plain_count(spark, odd_docs):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) + rng.choice(["", "\nx\nx", "\n \n", " #|é<>"]) for _ in range(200)]
    more = spark.createDataFrame([(1000 + i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    wanted = {**dict(enumerate(map(plain_statistics, ODD_TEXTS))), **{1000 + i: plain_statistics(t) for i, t in enumerate(texts)}}
    rows = quality.judge(odd_docs.select(more.columns).union(more)).collect()
    assert len(rows) == len(wanted)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted[r.doc_id], r.doc_id
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_outliers_go_and_clean_texts_stay(spark):
    rng = random.Random(2)
    syllables = "an ber co del est fi gor hu im jo ka lu".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3))))
    clean = [" ".join(word() for _ in range(rng.randint(30, 600))) for _ in range(300)]
    junk = [" ".join(f"{word()}$$$" for _ in range(200)) for _ in range(60)] + [" ".join(word() * 4 for _ in range(200)) for _ in range(30)]
    rows = [(i, t, "en", f"site{i % 2}") for i, t in enumerate(clean + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == set(range(len(clean)))


def test_rare_sources_are_judged_by_their_whole_language(spark):
    rng = random.Random(3)
    syllables = "an ber co del est fi gor hu im jo ka lu".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3))))
    clean = [" ".join(word() for _ in range(rng.randint(100, 600))) for _ in range(202)]
    junk = [" ".join(f"{word()}$$$" for _ in range(200)) for _ in range(3)]  # made up, alone in its source
    rows = [(i, t, "en", "large" if i < 200 else "rare") for i, t in enumerate(clean)] + [(1000 + i, t, "en", "junk") for i, t in enumerate(junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(len(clean)))


def test_short_junk_goes(spark):
    rng = random.Random(4)
    syllables = "an ber co del est fi gor hu im jo ka lu".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3))))
    clean = [" ".join(word() for _ in range(rng.choice((28, 100, 400)))) for _ in range(200)]
    junk = [" ".join(word() + "&" * (i % 2) for i in range(28)) for _ in range(3)]  # made-up leftovers of markup
    docs = spark.createDataFrame([(i, t, "en", "site") for i, t in enumerate(clean + junk)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(len(clean)))


def test_statistics_are_taken_once_where_rows_are_judged(odd_docs):
    plan = quality.keep_good(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1


def test_empty_table(spark, odd_docs):
    assert quality.judge(odd_docs.limit(0)).collect() == []
    assert quality.keep_good(odd_docs).columns == odd_docs.columns
