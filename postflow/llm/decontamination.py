"""Find benchmark passages in a corpus through a positional inverted index.

Each window of ten benchmark words is looked up by its rarest word, counted over
the whole corpus. The index holds the postings of those rare words: document,
position, and the nine words on either side. Lists are intersected at the offset
between corpus and benchmark position, so one posting confirms every window
through its word. Besides exact phrases, places where most of the words around
the rare one appear in another order are reported as proximity matches.

Benchmarks are read in blocks of bounded size, so the vocabulary sent to the
executors never grows with the benchmark. A null text has no words and matches
nothing; repeated items count once; an item shorter than ten words is one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm import text as T
from postflow.llm.storage import stored
from postflow.llm.words import Vocabulary, word_hashes

WINDOW_WORDS = 10
#: Share of the benchmark words around a rare word that a proximity match needs.
NEARBY_SHARE = 0.8
ITEMS_PER_BLOCK = 20_000
#: Words of an item that go to the executors at once; longer items span several rows.
_REACH = WINDOW_WORDS - 1


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in T.blocks(batch["text"]):
            terms, first = word_hashes(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"][start:end], pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(terms))],
                names=["item_id", "terms"],
            )


def term_counts(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the sorted, distinct ``terms`` occurs in all of ``docs``."""
    vocabulary = Vocabulary(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.terms), np.int64)
        for batch in batches:
            for _, _, data, offsets in T.blocks(batch["text"]):
                _, place = vocabulary.find(word_hashes(data, offsets)[0])
                counts += np.bincount(place, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place bigint, n bigint")
    rows = counted.groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(vocabulary.terms), np.int64)
    out[rows["place"]] = rows["n"]
    return out


def rarest_positions(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of an item that hold the rarest word of at least one window."""
    width = min(WINDOW_WORDS, len(terms))
    windows = np.lib.stride_tricks.sliding_window_view(counts, width)
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def _document(docs: DataFrame) -> Column:
    """Hash of id and text: equal documents share it, and their findings."""
    return F.xxhash64(docs["doc_id"], docs["text"].cast("string"))


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc, doc_id, n_words, postings) for every document, postings of ``terms`` only.

    ``doc`` tells documents apart, also those without a doc_id.
    A posting is (term, position, around): ``around`` holds the words from nine
    before the term to nine after it, null beyond the text's ends.
    """
    vocabulary = Vocabulary(terms)
    span = np.arange(-_REACH, _REACH + 1)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in T.blocks(batch["text"]):
                found, first = word_hashes(data, offsets)
                at, _ = vocabulary.find(found)
                text_of = np.searchsorted(first, at, "right") - 1
                near = at[:, None] + span
                outside = (near < first[text_of][:, None]) | (near >= first[text_of + 1][:, None])
                around = pa.array(found[np.where(outside, 0, near)].ravel(), mask=outside.ravel())
                postings = pa.StructArray.from_arrays(
                    [
                        pa.array(found[at]),
                        pa.array(at - first[text_of]),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(at) + 1) * len(span), pa.int32()), around
                        ),
                    ],
                    names=["term", "position", "around"],
                )
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first), pa.int32()), postings)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"][start:end], batch["doc_id"][start:end], pa.array(np.diff(first)), lists],
                    names=["doc", "doc_id", "n_words", "postings"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    posting = "struct<term: bigint, position: bigint, around: array<bigint>>"
    texts = docs.select(_document(docs).alias("doc"), "doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(post, f"doc bigint, doc_id {kind}, n_words bigint, postings array<{posting}>")


def _run(step: int) -> Column:
    """Words next to the rare one that agree without a gap, before (-1) or after (1) it."""
    order = f"sequence({_REACH + 1 + step}, {1 if step < 0 else 2 * _REACH + 1}, {step})"
    return F.expr(
        f"aggregate({order}, 0, (n, i) -> if(n = abs(i - {_REACH + 1}) - 1 "
        "AND element_at(around, i) = element_at(expected, i), n + 1, n))"
    )


def _lookups(spark, items: list, counts: dict[int, int]) -> DataFrame:
    """(item_id, term, expected, needed): what the index is asked, one row per rare position."""
    rows = []
    for item_id, terms in items:
        terms = np.array(terms, np.int64)
        rare = rarest_positions(terms, np.array([counts[t] for t in terms.tolist()]))
        padded = [*[None] * _REACH, *terms.tolist(), *[None] * _REACH]
        needed = min(WINDOW_WORDS, len(terms))
        rows += [(item_id, int(terms[p]), padded[p : p + 2 * _REACH + 1], needed) for p in rare.tolist()]
    return spark.createDataFrame(
        rows, "item_id string, term bigint, expected array<bigint>, needed int"
    ).distinct()


def find_passages(index: DataFrame, lookups: DataFrame) -> DataFrame:
    """(doc, item_id, first, last, exact): places where benchmark words occur.

    An exact match is a run of at least ``needed`` equal words, at word positions
    first to last. Any other is a proximity match around one rare word.
    """
    postings = index.select("doc", F.explode("postings").alias("p")).select("doc", "p.*")
    compared = postings.join(lookups, "term").select(
        "doc", "item_id", "position", "needed", _run(-1).alias("before"), _run(1).alias("after"),
        F.expr("size(array_intersect(array_compact(around), array_compact(expected)))").alias("near"),
        F.expr("size(array_distinct(array_compact(expected)))").alias("most"),
    )
    exact = F.col("before") + F.col("after") + 1 >= F.col("needed")
    return (
        compared.withColumn("exact", exact)
        .where(F.col("exact") | (F.col("near") >= NEARBY_SHARE * F.col("most")))
        .select(
            "doc",
            "item_id",
            F.when(F.col("exact"), F.col("position") - F.col("before")).otherwise(F.col("position")).alias("first"),
            F.when(F.col("exact"), F.col("position") + F.col("after")).otherwise(F.col("position")).alias("last"),
            "exact",
        )
    )


def search(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(word count of every document, passages found in them) for all of ``benchmark``."""
    spark = docs.sparkSession
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = stored(texts.mapInArrow(_split, "item_id string, terms array<bigint>").where("size(terms) > 0"), "benchmark")
    n_blocks = -(-items.count() // ITEMS_PER_BLOCK)
    sizes = passages = None
    for block in range(max(n_blocks, 1)):
        own = items.where(F.pmod(F.xxhash64("terms"), F.lit(max(n_blocks, 1))) == block).collect()
        terms = np.unique(np.array([t for _, ts in own for t in ts], np.int64))
        counts = dict(zip(terms.tolist(), term_counts(docs, terms).tolist(), strict=True)) if own else {}
        lookups = _lookups(spark, own, counts)
        rare = np.array([r["term"] for r in lookups.select("term").distinct().collect()], np.int64)
        index = stored(build_index(docs, rare), "postings")
        sizes = sizes or index.select("doc", "doc_id", "n_words")
        found = find_passages(index, lookups)
        passages = found if passages is None else passages.unionByName(found)
    return sizes, passages


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every document.

    ``n_hit`` counts words inside an exact match, ``items`` are the matched items.
    """
    sizes, passages = search(docs, benchmark)
    hits = (
        passages.where("exact")
        .groupBy("doc")
        .agg(
            F.collect_set(F.struct("first", "last")).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
        .select(
            "doc",
            F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s.first, s.last)))))")
            .cast("long").alias("n_hit"),
            "items",
        )
    )
    return sizes.join(hits, "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.expr("array()").cast("array<string>")).alias("items"),
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    _, passages = search(docs, benchmark)
    found = passages.where("exact").select("doc").distinct()
    return docs.join(found, _document(docs) == found["doc"], "left_anti")
