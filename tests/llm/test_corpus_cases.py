"""Markup, sites, ids and special tokens as they occur in practice, and the whole pipeline."""

import collections
import os
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postflow.llm import components, decontamination, html_extraction, line_dedup, packing, simhash

BODY = "<p>The text of the article is what a reader came for.</p>"
TEXT = "The text of the article is what a reader came for."


@pytest.mark.parametrize(
    "page",
    [
        f'<div style="overflow:hidden">{BODY}</div>',
        f'<div aria-hidden="false">{BODY}</div>',
        f'<div class="layout no-sidebar"><article>{BODY}</article></div>',
        f'<main class="has-sidebar">{BODY}</main><aside>Menu</aside>',
        f'<form id="aspnetForm"><nav>Menu</nav><article>{BODY}</article></form>',
        f'<form action="/"><nav>Menu</nav><div>{BODY}</div><footer>f</footer></form>',
        f'<div class="widget"><main>{BODY}</main><div class="comments">Great!</div></div>',
        f'<div hidden>gone</div><div style="display: none">gone</div><p aria-hidden=true>gone</p>{BODY}',
        f'<article>{BODY}</article><section id="comments"><article class="comment">I think so too, and at great length as well.</article></section>',
        f'<a title="a > b" href=x"></a>{BODY}',
    ],
)
def test_common_markup_keeps_the_article(page):
    assert html_extraction.main_text(html_extraction.page_lines(page), []) == TEXT


def test_a_header_inside_an_article_keeps_its_title():
    page = f'<header>Site</header><article><header class="entry-header"><h1>Title</h1></header>{BODY}</article>'
    assert html_extraction.main_text(html_extraction.page_lines(page), []) == f"Title\n{TEXT}"


@pytest.mark.parametrize("part", ['<a "', "<a b='", "<a ", "<!-- ", "<script ", "<! ", '<a b="'])
def test_markup_that_never_ends_is_read_once(part):
    start = time.perf_counter()
    html_extraction.page_lines(part * 200_000)
    assert time.perf_counter() - start < 20


def _without_boilerplate(pages):
    """Plain Python: lines on three or more and over a tenth of a site's distinct pages go."""
    sites = collections.defaultdict(set)
    for _, text, site in pages:
        if text is not None:
            sites[site].add(text)
    out = []
    for doc_id, text, site in pages:
        if text is not None:
            held = collections.Counter(line for page in sites[site] for line in {x.strip(" \t\r") for x in page.split("\n")})
            kept = [x for x in text.split("\n") if not x.strip(" \t\r") or not (held[x.strip(" \t\r")] > max(2, 0.1 * len(sites[site])))]
            text = "\n".join(kept)
        out.append((doc_id, text))
    return sorted(out, key=str)


def test_site_lines_match_plain_counts(spark):
    random = np.random.default_rng(2)
    lines = [*(f"line {i}" for i in range(60)), "", " line 1\t", "line 2\r"]
    pages = [(i, "\n".join(random.choice(lines, random.integers(0, 9))), str(random.choice(["a", "b", "c"], p=[0.8, 0.15, 0.05]))) for i in range(200)]
    pages += [(900, None, "a"), (901, "line 1", None), *[(i, "copy\nline 3", "b") for i in range(910, 940)]]
    docs = spark.createDataFrame(pages, "doc_id bigint, text string, source string")
    got = line_dedup.without_boilerplate(docs).select("row.doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == _without_boilerplate(pages)


def test_two_versions_of_an_article_stay_on_a_small_site(spark):
    article = "\n".join(f"sentence {i}" for i in range(20))
    pages = [(0, article, "s"), (1, f"{article}\nupdated", "s"), *[(i, f"page {i}", "s") for i in range(2, 10)]]
    docs = spark.createDataFrame(pages, "doc_id bigint, text string, source string")
    assert line_dedup.without_boilerplate(docs).where("n_removed > 0").isEmpty()


def test_documents_without_an_id_get_their_own_hits(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(None, f"a {passage} b"), (None, "clean"), (3, passage), (3, passage)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, passage)], "item_id bigint, text string")
    found = sorted((r.n_words, r.n_hit) for r in decontamination.contamination(docs, items).collect())
    assert found == [(1, 0), (12, 12), (12, 12), (14, 12)]
    assert [r.text for r in decontamination.decontaminated(docs, items).collect()] == ["clean"]


def test_special_tokens_in_a_text_get_the_vocabularys_ids():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext>", "x  <|endoftext|>\n y"):
        assert packing.Tokenizer(folder).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pipeline_stage_by_stage(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    docs = docs.unionByName(docs.where("doc_id < 20"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, columns = docs, docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        kept[name] = docs.count()
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= before.count()
            assert docs.join(before, "doc_id", "left_anti").where("doc_id IS NOT NULL").isEmpty()
    assert kept["line dedup"] == kept["quality rules"] > kept["near-duplicates"]
    pieces, texts = docs.collect(), {r.doc_id: r.text or "" for r in before.collect()}
    whole = collections.defaultdict(list)
    for r in sorted(pieces, key=lambda r: r.start):
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        whole[r.doc_id] += r.ids
    tokenizer = packing.Tokenizer(os.environ["TOKENIZER_DIR"])
    assert {k: v for k, v in whole.items()} == {k: [*tokenizer.encode(t).tolist(), packing.SEPARATOR] for k, t in texts.items()}


def _sends_a_side_to_every_task(df):
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups_never_pass_whole_through_one_machine(spark):
    docs = spark.createDataFrame([(i, f"text number {i % 3}") for i in range(6)], "doc_id long, text string")
    assert not _sends_a_side_to_every_task(simhash.near_duplicates(docs))
    assert not _sends_a_side_to_every_task(simhash.links(spark.createDataFrame([(1,), (3,)], "fingerprint long")))
    edges = spark.createDataFrame([(2, 1), (3, 1)], "u long, v long")
    for larger in (True, False):
        assert not _sends_a_side_to_every_task(components._star(edges, larger))


def test_one_document_of_each_group_is_kept_without_sending_ids_to_every_task(spark):
    docs = spark.createDataFrame([(i, f"text number {i % 3}") for i in range(6)], "doc_id long, text string")
    kept = simhash.deduplicated(docs)
    assert not _sends_a_side_to_every_task(kept)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}
