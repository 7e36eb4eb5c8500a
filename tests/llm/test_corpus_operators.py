"""Corpus operators against brute-force models, on small rows that include odd ones."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from postflow.llm import (
    decontamination,
    html_extraction,
    line_dedup,
    lm_scoring,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
_random = np.random.default_rng(5)
_SYLLABLES = ["ba", "ko", "li", "mu", "ne", "ro", "sy", "té", "vu", "zo"]


def _prose(n: int) -> str:
    return " ".join("".join(_random.choice(_SYLLABLES, _random.integers(1, 4))) for _ in range(n))


_SHARED, _LEAK = _prose(60), _prose(24)
TEXTS = [
    None, "", " \n\t ", "one", "One TWO", _SHARED, _SHARED, f"{_prose(30)} {_SHARED} {_prose(9)}",
    f"{_prose(15)}\n{_LEAK.upper()}\n{_prose(15)}", "x" * 700, "ab" * 90, "é" * 120, f"{_prose(200)}\n\n{_prose(3)}",
    *[f"{_prose(12)} {_LEAK[:70]} {_prose(12)}" for _ in range(4)], *[_prose(80) for _ in range(12)], _prose(6000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a column named like a result, and one row that is there twice."""
    rows = [(i, t, f"s{i % 2}", True, "x") for i, t in enumerate(TEXTS)]
    schema = "doc_id bigint, text string, source string, kept boolean, `row` string"
    return spark.createDataFrame([*rows, rows[5]], schema).repartition(3)


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _without_repeats(items, window):
    """Mark every symbol in a window that also starts earlier."""
    seen, out = set(), []
    for symbols in items:
        gone = [False] * len(symbols)
        for i in range(len(symbols) - window + 1):
            own = symbols[i : i + window]
            if own in seen:
                gone[i : i + window] = [True] * window
            seen.add(own)
        out.append(gone)
    return out


def test_repeated_bytes_match_brute_force(docs):
    texts = [(t or "").encode() for t in TEXTS]
    got = {r.doc_id: r for r in substring_dedup.without_repeated_bytes(docs).collect()}
    for i, (text, gone) in enumerate(zip(texts, _without_repeats(texts, 100), strict=True)):
        kept = bytes(b for b, x in zip(text, gone, strict=True) if not x)
        runs = sum(x and not (j and gone[j - 1]) for j, x in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(text), sum(gone), runs, kept)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert got[6].n_removed == len(_SHARED.encode())


def test_repeated_words_match_brute_force(docs):
    texts = [tuple(SPACED.findall(t or "")) for t in TEXTS]
    got = {r.doc_id: r for r in substring_dedup.without_repeated_words(docs).collect()}
    for i, (words, gone) in enumerate(zip(texts, _without_repeats(texts, 20), strict=True)):
        kept = " ".join(w for w, x in zip(words, gone, strict=True) if not x)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), sum(gone), kept)


def test_fingerprints_and_groups_match_brute_force(docs):
    bits = []
    for text in TEXTS:
        words = SPACED.findall(_lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(bits)))
    for _ in bits:
        for i, a in enumerate(bits):
            group[i] = min(group[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 2)
    for row in simhash.near_duplicates(docs).collect():
        assert (row.fingerprint % (1 << 64), row.component_id) == (bits[row.doc_id], group[row.doc_id])
    kept = simhash.deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_codewords_are_shared_within_two_bits():
    one = _random.integers(0, 1 << 23, 300)
    other = one ^ (1 << _random.integers(0, 23, 300)) ^ (1 << _random.integers(0, 23, 300))
    near = zip(simhash.nearby_codewords(one), simhash.nearby_codewords(other), strict=True)
    assert all(set(a) & set(b) for a, b in near)


def test_links_follow_chains_without_pairs(spark):
    chain = [0]
    for i in range(40):
        chain.append(chain[-1] ^ (3 << (i % 62)))
    chain = [c - (1 << 64) if c >> 63 else c for c in dict.fromkeys(chain)]
    links = simhash.links(spark.createDataFrame([(c,) for c in chain], "fingerprint bigint"))
    found = simhash.components(links).collect()
    assert {r.component for r in found} == {min(chain)}


def test_quality_counts_match_brute_force(docs, spark):
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(len(TEXTS))], "doc_id bigint, good boolean")
    judged = quality_rules.judge(docs, quality_rules.fit(docs, labels)).collect()
    for row in judged:
        text = TEXTS[row.row.doc_id] or ""
        words = SPACED.findall(text)
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    unlabelled = quality_rules.judge(docs, quality_rules.fit(docs, labels.limit(0)))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_quality_model_separates_held_out_texts(spark):
    rude = [f"{_prose(70)} blockhead {_prose(20)} blockhead" for _ in range(150)]
    rows = list(enumerate([*rude, *[_prose(92) for _ in range(450)]]))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.where("doc_id % 3 > 0").select("doc_id", (F.col("doc_id") >= 150).alias("good"))
    kept = quality_rules.judge(docs, quality_rules.fit(docs, labels)).where("kept AND row.doc_id % 3 = 0")
    ids = [r[0] for r in kept.select("row.doc_id").collect()]
    assert sum(i >= 150 for i in ids) > 135 and sum(i < 150 for i in ids) < 5


def test_quality_model_tells_texts_by_their_word_order(spark):
    pairs = [_prose(2).split() for _ in range(40)]
    rows = []
    for i in range(300):
        chosen = [pairs[k] for k in _random.integers(0, len(pairs), 40)]
        rows.append((i, " ".join(" ".join(pair if i % 2 else pair[::-1]) for pair in chosen)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 1).alias("good"))
    kept = quality_rules.judge(docs, quality_rules.fit(docs, labels)).where("kept").select("row.doc_id").collect()
    assert len(kept) > 130 and all(r.doc_id % 2 for r in kept)


def test_benchmark_passages_match_brute_force(docs, spark):
    items = [(1, _LEAK), (2, "One two"), (3, None), (4, "!?"), (10, _prose(12)), (1, _LEAK)]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in found:
        words, hit, matched = word.findall(_lower(TEXTS[row.doc_id])), set(), set()
        for item_id, text in items:
            asked = word.findall(_lower(text))
            n = min(10, len(asked))
            for i in range(len(asked) - n + 1 if asked else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == asked[i : i + n]:
                        hit |= set(range(j, j + n))
                        matched.add(str(item_id))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(matched))


def test_reordered_benchmark_words_are_a_proximity_match(spark):
    words = _prose(10).split()
    docs = spark.createDataFrame([(1, " ".join(reversed(words)))], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id bigint, text string")
    _, passages = decontamination.search(docs, items)
    assert {(r.item_id, r.exact) for r in passages.collect()} == {("7", False)}


def test_packing_is_an_exact_partition_of_the_tokens(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=200)
    single = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack(single, folder, limits, loss_share=0.5).toPandas()
    for i, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, packing.SEPARATOR])
        assert np.array_equal(np.concatenate(own.ids.tolist()), ids)
        assert all(zlib.crc32(np.asarray(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in own.itertuples())
    for _, held in pieces.groupby("sequence_id"):
        total = held.length.sum()
        assert len(held) <= 4 and total <= 256
        assert held.sort_values("offset").offset.tolist() == [0, *held.sort_values("offset").length.cumsum()[:-1]]


def test_site_boilerplate_goes_and_copies_do_not_count(spark):
    pages = [(i, f"Menu  \n{_prose(5)}\n\nend {i}", "a") for i in range(30)]
    pages += [(100 + i, "the same page\nof one text", "a") for i in range(30)]
    pages += [(200, "Menu\nkept on a small site", "b"), (201, None, None), (202, "", None)]
    docs = spark.createDataFrame(pages, "doc_id bigint, text string, source string")
    got = {r.row.doc_id: r for r in line_dedup.without_boilerplate(docs).collect()}
    for doc_id, text, _ in pages:
        expected = "\n".join(text.split("\n")[1:]) if doc_id < 30 else text
        assert (got[doc_id].text, got[doc_id].n_removed) == (expected, int(doc_id < 30))


def test_small_sites_lose_their_boilerplate(spark):
    pages = [(i, f"Menu\nown line {i}", "small") for i in range(5)]
    pages += [(10 + i, f"{'Menu' if i < 9 else 'Other'}\nown line {i}", "medium") for i in range(60)]
    docs = spark.createDataFrame(pages, "doc_id bigint, text string, source string")
    got = {r.row.doc_id: r.text for r in line_dedup.without_boilerplate(docs).collect()}
    assert got == {doc_id: text.split("\n")[1] for doc_id, text, _ in pages}


def test_main_text_of_pages(spark):
    menu = "<div>Top stories</div><div>All topics</div>"
    rows = [
        (1, "http://h.org/a/1", f"<body>{menu}<div>First &amp;\n <b>own</b> line</div></body>"),
        (2, "http://h.org/a/2", f"<body>{menu}<div>Second own line</div></body>"),
        (3, "http://x.org/", "<nav><p>menu</p></nav><article><h1>T</h1><p>a<p>b<script>1<2</script>"
            "<div class='user comments'>c</div></article><footer>f</footer>"),
        (4, None, None),
        (5, "no url", "&lt;tag&gt; and <!-- gone --> text"),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r.page_id: r.text for r in html_extraction.extract(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {1: "First & own line", 2: "Second own line", 3: "T\na\nb", 4: "", 5: "<tag> and text"}


def test_lines_beside_an_article_are_compared(spark):
    menu = "<div>Top stories</div><div>All topics</div>"
    rows = [
        (i, f"http://h.org/{i}", f"{menu}<article>Same teaser</article><div>Body {i}</div>") for i in range(2)
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in html_extraction.extract(pages).collect()}
    assert got == {0: "Same teaser\nBody 0", 1: "Same teaser\nBody 1"}


@pytest.mark.parametrize("n_parts", [1, 8])
def test_copies_of_a_page_get_one_text_in_any_partitioning(spark, n_parts):
    def page(i):
        return f"<div>Top stories</div><div>Body {i}</div><div>Imprint</div>"

    rows = [(i, f"http://h.org/a?from={i}", page("a")) for i in range(30)]
    rows += [(30 + i, f"http://h.org/b/{i}", page(i)) for i in range(30)]
    rows += [(60, "http://h.org/z", page("a")), (61, "http://other.org/a", page("a"))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    spark.conf.set("spark.sql.shuffle.partitions", str(n_parts))
    try:
        got = {r.page_id: r.text for r in html_extraction.extract(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    bodies = ["Body a"] * 30 + [f"Body {i}" for i in range(30)] + ["Body a", "Top stories\nBody a\nImprint"]
    assert got == dict(enumerate(bodies))


def test_language_model_scores_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT", 1)
    texts = [SPACED.findall(_lower(t)) for t in TEXTS]
    words = collections.Counter(w for t in texts for w in t)
    pairs = collections.Counter(p for t in texts for p in zip(t, t[1:]))
    for row in lm_scoring.score(docs.dropDuplicates(["doc_id"])).collect():
        own = list(zip(texts[row.doc_id], texts[row.doc_id][1:]))
        mine, total = collections.Counter(own), 0.0
        for a, b in own:
            others = pairs[a, b] - mine[a, b]
            total += math.log(others / words[a] if others else 0.4 * words[b] / words.total())
        assert row.n_scored == len(own)
        assert (row.score is None) if not own else row.score == pytest.approx(total / len(own))


def test_rare_words_do_not_get_the_counts_of_frequent_ones(spark, monkeypatch):
    words = [f"rare{i}" for i in range(20_000)] + [f"often{i % 200}" for i in range(4000)]
    words = [words[i] for i in np.random.default_rng(3).permutation(len(words))]
    rows = [(i, " ".join(words[i::20])) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score(docs).collect()}
    monkeypatch.setattr(lm_scoring, "FREQUENT", 1)
    assert got == pytest.approx({r.doc_id: r.score for r in lm_scoring.score(docs).collect()}, rel=1e-9)


def test_secrets_are_told_from_numbers(spark):
    # The credentials are made up for this test.
    digits = _random.integers(0, 16, (120, 40))
    keys = ["".join("0123456789abcdef"[x] for x in row) for row in digits]
    rows = [(i, f'{_prose(9)} token = "{key}" {_prose(3)}', "app/conf") for i, key in enumerate(keys)]
    rows += [(200 + i, f"{_prose(6)} {10**15 + i * 7919} {_prose(6)}", "docs/a") for i in range(120)]
    rows += [(900, None, None), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    labelled = secret_scan.candidates(docs).where("doc_id % 2 = 0").select(
        "doc_id", "value", (F.col("doc_id") < 200).alias("is_secret")
    )
    held_out = secret_scan.scan(docs, labelled).where("doc_id % 2 = 1").collect()
    assert len(held_out) == 120
    assert sum(r.is_secret == (r.doc_id < 200) for r in held_out) >= 114
    assert secret_scan.scan(docs, labelled.limit(0)).where("probability IS NOT NULL").count() == 0


def test_repeated_values_are_judged_at_every_place(spark):
    # The credential is made up for this test.
    key = "0123456789abcdef0123"
    text = f'We saw {key} in prose.\nLater token = "{key}"'
    docs = spark.createDataFrame([(1, text, "a")], "doc_id bigint, text string, source string")
    found = {(r.value, r.before, r.n_found) for r in secret_scan.candidates(docs).collect()}
    assert found == {(key, "We saw ", 2), (key, text[:-21][-40:], 2)}
    none = spark.createDataFrame([], "doc_id bigint, value string, is_secret boolean")
    assert secret_scan.scan(docs, none).count() == 1


def test_values_of_key_words_are_candidates(spark):
    # The credentials are made up for this test.
    rows = [(1, 'password = "Tr0ub4dor&3"'), (2, "pwd: hunter, then"), (3, '{"api_key": "only letters"}')]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id bigint, text string, source string")
    values = {(r.doc_id, r.value) for r in secret_scan.candidates(docs).collect()}
    assert values == {(1, "Tr0ub4dor&3"), (2, "hunter"), (3, "only letters")}


def test_places_are_counted_once(spark):
    # The credentials are made up for this test.
    key = "abcdefab12345678abcd"
    rows = [(1, f'api_token = {key} and api_token = {key} and api_token = {key}'), (2, 'secret key: "a b", secret key: "a b"')]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id bigint, text string, source string")
    found = {(r.doc_id, r.value, r.n_found) for r in secret_scan.candidates(docs).collect()}
    assert found == {(1, key, 3), (2, "a b", 2)}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, good boolean")
    items = spark.createDataFrame([], "item_id bigint, text string")
    findings = spark.createDataFrame([], "doc_id bigint, value string, is_secret boolean")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    results = [
        substring_dedup.without_repeated_bytes(none), substring_dedup.without_repeated_words(none),
        simhash.near_duplicates(none), simhash.deduplicated(none), line_dedup.without_boilerplate(none),
        quality_rules.judge(none, quality_rules.fit(none, labels)), decontamination.contamination(none, items),
        packing.pack(none, os.environ["TOKENIZER_DIR"]), lm_scoring.score(none), secret_scan.scan(none, findings),
        html_extraction.extract(pages),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontamination.decontaminated(docs, items).count() == docs.count()
