"""Collocations against counts of every phrase in plain Python."""

import collections
import re

import numpy as np
import pytest

from postflow.llm import collocations

_random = np.random.default_rng(23)


def _prose(n):
    """Few words and many marks, so that phrases of all kinds repeat."""
    words = _random.choice(["a", "B", "the", "new", "York", "city", "of", "é", "x\x1cy", "q9"], n)
    marks = _random.choice([" ", "  ", " \t", ", ", ".", "\n", "; ", " ", " ", " ", " "], n)
    return "".join(w + m for w, m in zip(words, marks, strict=True))


DOCS = [
    (None, "en"), ("", "en"), (" ., ", None), ("new york city " * 12, None), ("New York City", "und"), ("solo", "xx"),
    *[(_prose(int(n)), str(_random.choice(["en", "de"]))) for n in _random.integers(1, 120, 120)],
    *[("in spite of the rain", "fr")] * 11, *[("in spite of it", "fr")] * 4, (_prose(5000), "en"),
]


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def _expected(docs, top=2000):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        gone = {p[i : i + 2] for p, a in chosen.items() if len(p) == 3 for i in (0, 1) if 100 * a >= 50 * f[p[i : i + 2]]}
        rows = []
        for p, a in chosen.items():
            if p not in gone:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _found(spark, docs, parts=6, **options):
    rows = spark.createDataFrame([(t, x, "z", 1) for t, x in docs], "text string, lang string, phrase string, n int")
    found = collocations.collocations(rows.repartition(parts), **options)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, found.collect()))


def test_collocations_match_plain_counts(spark):
    expected = _expected(DOCS)
    assert len(expected) > 100 and {x[0] for x in expected} == {"en", "de", "fr", "und"}
    assert _found(spark, DOCS) == expected
    assert _found(spark, DOCS, top=7) == _expected(DOCS, top=7)


def test_a_full_map_loses_nothing(spark, monkeypatch):
    """One bit for many pairs lets rare phrases through to the exact count."""
    monkeypatch.setattr(collocations, "MAP_BITS", 1 << 15)
    docs = [*DOCS, *((" ".join(f"w{_random.integers(300)}" for _ in range(400)), "en") for _ in range(200))]
    assert _found(spark, docs) == _expected(docs)


def test_the_stream_may_be_cut_anywhere(spark):
    """Many small ranges begin amid the phrases of one word."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        assert _found(spark, DOCS) == _expected(DOCS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


@pytest.mark.parametrize("docs", [[], [(None, None)], [("a b", "en")] * 9])
def test_no_frequent_phrases(spark, docs):
    assert _found(spark, docs, parts=2) == []


def test_large_counts_stay_exact(spark):
    row = spark.createDataFrame([(900_000_000_000_001, 900_000_000_000_002, 900_000_000_000_003)], "a bigint, l bigint, r bigint")
    a, left, right = row.first()
    assert row.select(collocations._score("a", "l", "r")).first()[0] == 10**6 * a * a // (left * right)
