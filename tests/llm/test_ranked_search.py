"""Ranked search against a plain scoring of every document for every item."""

import collections
import math
import re

import numpy as np
import pytest

from postflow.llm import ranked_search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_random = np.random.default_rng(11)
_WORDS = ["the", "of", "rain", "Sun", "été", "42", "x", *(f"w{i}" for i in range(40))]


def _prose(n):
    weights = 1 / np.arange(1, len(_WORDS) + 1)
    return " ".join(_random.choice(_WORDS, n, p=weights / weights.sum()))


COPY = _prose(30)
TEXTS = [None, "", " ,.", "THE the", *[COPY] * 30, *[_prose(int(n)) for n in _random.integers(1, 90, 150)], _prose(20_000)]
ITEMS = [
    (1, "The rain of été"), (1, "w39, w38; w39"), (2, None), (3, "--"), (4, "never seen"), (5, COPY), (5, COPY), (None, "Sun"),
    *[(10 + i, _prose(12)) for i in range(30)],
]


def _terms(text):
    return _TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items, top=20):
    counts = [(doc_id, collections.Counter(_terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    held_by = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in set(items):
        found = []
        for doc_id, count in counts:
            m = 100 - 25 + 25 * count.total() * n_docs // n_terms if n_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m))
                for t in _terms(text) if count[t]
            )
            if score:
                found.append((-score, doc_id is None, doc_id))
        out += [(item_id, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(found)[:top])]
    return sorted(out, key=repr)


def _ranked(spark, docs, items, **options):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, item_id string, score int")
    searches = spark.createDataFrame([(i, t, 7) for i, t in items], "item_id int, text string, rank int")
    found = ranked_search.rank(rows.repartition(5), searches, **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=repr)


def test_best_documents_match_plain_scoring(spark):
    docs = [(1000 - i, t) for i, t in enumerate(TEXTS)] + [(None, "rain Sun"), (None, None)]
    assert _ranked(spark, docs, ITEMS) == _expected(docs, ITEMS)
    assert _ranked(spark, docs, ITEMS, top=3) == _expected(docs, ITEMS, top=3)


def test_many_items_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "INDEXED_TERMS", 100)
    docs = list(enumerate(TEXTS))
    assert _ranked(spark, docs, ITEMS) == _expected(docs, ITEMS)


@pytest.mark.parametrize(("docs", "items"), [([], ITEMS), (list(enumerate(TEXTS)), []), ([(1, None)], [(1, None)])])
def test_nothing_to_find(spark, docs, items):
    assert _ranked(spark, docs, items) == []


def test_full_heaps_keep_the_smallest_ids_among_equal_scores():
    heaps = ranked_search.Heaps(2, 3)
    heaps._limit = 4
    for ids in ([9, 8, 7], [6, 5, 1], [4, 3, 2]):
        heaps.add(np.array([[5, 0], [5, 2], [5, 0]]), np.array(ids))
    assert heaps.best().T.tolist() == [[0, 5, 1], [0, 5, 2], [0, 5, 3], [1, 2, 3], [1, 2, 5], [1, 2, 8]]
