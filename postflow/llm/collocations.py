"""Find word sequences that occur together more often than their parts would suggest.

Phrases of one to three words are counted within the pieces between punctuation marks.
The counts are then a stream in the order of their words, where every phrase follows
its own beginnings: one pass in step with the stream gives each phrase the counts of
its first word and first two words. The same stream in the order of the reversed words
gives the counts of its last words. No count is looked up by key, and no task holds
more of the stream than one batch, however many phrases begin or end with one word.

A phrase of three words can only be frequent if both pairs of words in it are. So the
pairs are counted first, by hash, and a bitmap of fixed size tells where frequent ones
may stand; only phrases made of these are counted as text. The bitmap lets some rare
phrases through, which the exact count then drops, but never loses a frequent one.

A null text has no words and a null language is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm import text as T
from postflow.llm.hashing import BYTE_CODES, RunHashes, mix
from postflow.llm.storage import stored

MIN_COUNT = 10
#: A phrase goes if a longer one holds this share of its occurrences.
ABSORBED = 0.5
TOP = 2000
#: Bits of the map of frequent pairs that every task receives.
MAP_BITS = 1 << 27
_BUCKET_BITS = 1 << 15
#: Pairs that a task counts at once, and phrases whose text it builds at once.
_PAIRS = 1 << 20
_TEXTS = 1 << 18

_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_IN_WORDS = (~_BREAKS & ~np.isin(np.arange(256), [0x20, 0x09])).astype(np.uint8)
_PAIR, _TRIPLE = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


class _Words:
    """The words of a block of texts that all end with a line break."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        data = T.LOWER[data]
        starts, ends, first = T.runs(data, offsets, _IN_WORDS)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        #: Hash of each word and its text's language.
        self.hashes = RunHashes(BYTE_CODES[data]).of(starts, ends) + languages[self.text]
        piece = np.cumsum(_BREAKS[data])[starts]
        #: Words that are followed by another in their piece, and the hashes of these pairs.
        self.pairs = np.flatnonzero(piece[1:] == piece[:-1])
        self.pair_hashes = mix(self.hashes[self.pairs] * _PAIR + self.hashes[self.pairs + 1])
        # All words with one space after each, and where each begins there.
        data[ends] = 0x20
        kept = np.zeros(len(data) + 1, np.int8)
        kept[starts] += 1
        kept[ends + 1] -= 1
        self._joined = data[np.cumsum(kept[:-1], dtype=np.int8) > 0]
        self._begins = np.concatenate(([0], np.cumsum(ends - starts + 1)))

    def phrases(self, first: np.ndarray, n_words: int) -> pa.Array:
        """Text of the phrases of ``n_words`` that begin at these words."""
        starts, ends = self._begins[first], self._begins[first + n_words] - 1
        offsets = np.concatenate(([0], np.cumsum(ends - starts)))
        at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self._joined[at])]
        return pa.Array.from_buffers(pa.string(), len(first), buffers)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, _Words]]:
    """(language of each text, words) of the batch, block by block."""
    named = batch["lang"].dictionary_encode()
    names = [name.encode() for name in named.dictionary.to_pylist()]
    ends = np.cumsum([0, *map(len, names)])
    codes = RunHashes(BYTE_CODES[np.frombuffer(b"".join(names), np.uint8)]).of(ends[:-1], ends[1:])
    codes = codes[named.indices.to_numpy()]
    for start, end, data, offsets in T.blocks(batch["text"]):
        yield batch["lang"][start:end], _Words(data, offsets, codes[start:end])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]).view(np.int64), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    for batch in batches:
        for _, words in _blocks(batch):
            held.append(words.pair_hashes)
            if sum(map(len, held)) > _PAIRS:
                yield counted()
    yield counted()


def _map_of_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap of the hashes of all pairs that occur at least ``min_count`` times."""
    # Tasks have summed up what they read, so the pairs are dealt out before Spark adds them.
    counted = texts.mapInArrow(_count_pairs, "pair bigint, n bigint").repartition("pair")
    frequent = counted.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    place = F.col("pair").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros((MAP_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for part, bits in parts.collect():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _count_phrases(pair_map) -> Callable:
    """Counts of all words, and of the phrases whose pairs are all on the map.

    An empty phrase stands for the number of words in the language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, names = pair_map.value, ["lang", "phrase", "n"]
        for batch in batches:
            for languages, words in _blocks(batch):
                place = (words.pair_hashes & np.uint64(MAP_BITS - 1)).view(np.int64)
                on_map = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
                pairs, hashes = words.pairs[on_map], words.pair_hashes[on_map]
                longer = np.flatnonzero(pairs[1:] == pairs[:-1] + 1)
                triples = mix(hashes[longer] * _TRIPLE + hashes[longer + 1])
                every = np.arange(len(words.hashes))
                for n_words, first, own in ((1, every, words.hashes), (2, pairs, hashes), (3, pairs[longer], triples)):
                    _, at, n = np.unique(own, return_index=True, return_counts=True)
                    for start in range(0, len(at), _TEXTS):
                        some = first[at[start : start + _TEXTS]]
                        yield pa.RecordBatch.from_arrays(
                            [
                                languages.take(pa.array(words.text[some])),
                                words.phrases(some, n_words),
                                pa.array(n[start : start + _TEXTS]),
                            ],
                            names=names,
                        )
                total = np.bincount(words.text, minlength=len(languages))
                yield pa.RecordBatch.from_arrays([languages, pa.array([""] * len(total)), pa.array(total)], names=names)

    return count


def count_phrases(docs: DataFrame, lang: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n) of every phrase of up to three words with ``min_count`` occurrences.

    The empty phrase has the number of all words in the language.
    """
    texts = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
        F.concat(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("\n")).alias("text"),
    )
    pair_map = docs.sparkSession.sparkContext.broadcast(_map_of_pairs(texts, min_count))
    counts = texts.mapInArrow(_count_phrases(pair_map), "lang string, phrase string, n bigint")
    counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrase-counts")


def _keep_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each phrase of a sorted range the last one-word and the last two-word count before it."""
    part = TaskContext.get().partitionId()
    last: list[int | None] = [None, None]
    for batch in batches:
        size, n = batch["size"].to_numpy(), batch["n"].to_numpy()
        for i, name in enumerate(("one", "two")):
            place = np.maximum.accumulate(np.where(size == i + 1, np.arange(len(n)), -1))
            known = n[place] if last[i] is None else np.where(place < 0, last[i], n[place])
            batch = batch.append_column(name, pa.array(known, mask=(place < 0) & (last[i] is None)))
            if len(n) and (place[-1] >= 0):
                last[i] = int(n[place[-1]])
        yield batch.append_column("part", pa.array(np.full(len(n), part, np.int32)))


def in_step(phrases: DataFrame, order: str, one: str, two: str) -> DataFrame:
    """Add the counts of the first word (``one``) and first two words (``two``) of each phrase.

    ``order`` is the column with the phrase's words, first to last or last to first. The
    phrases are sorted by it, so that beginnings come before what they begin. A range
    that starts amid the phrases of one word gets the counts from the ranges before it.
    """
    stream = phrases.repartitionByRange("lang", order).sortWithinPartitions("lang", order)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in phrases.dtypes)
    passed = stored(stream.mapInArrow(_keep_step, f"{schema}, one bigint, two bigint, part int"), "phrase-stream")

    def latest(size: int) -> Column:
        return F.max_by(F.when(F.col("size") == size, F.col("n")), F.when(F.col("size") == size, F.struct("lang", order)))

    # One row for each range: few enough for a single window group.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = passed.groupBy("part").agg(latest(1).alias("n1"), latest(2).alias("n2")).select(
        "part", F.last("n1", True).over(before).alias("n1"), F.last("n2", True).over(before).alias("n2")
    )
    return passed.join(F.broadcast(ends), "part").select(
        *phrases.columns, F.coalesce("one", "n1").alias(one), F.coalesce("two", "n2").alias(two)
    )


def _score(a: str, left: str, right: str) -> Column:
    """1,000,000 a^2 / (left right), rounded down; products are decimals, so none overflows."""
    a, left, right = (f"cast({x} AS decimal(15, 0))" for x in (a, left, right))
    return F.expr(f"(cast(1000000 AS decimal(7, 0)) * ({a} * {a})) div ({left} * {right})")


def collocations(
    docs: DataFrame, lang: str = "lang", min_count: int = MIN_COUNT, absorbed: float = ABSORBED, top: int = TOP
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two or three words.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest cut, ``n``
    all words of the language.
    """
    counts = count_phrases(docs, lang, min_count)
    words = F.split("phrase", " ")
    phrases = counts.where("phrase != ''").select("lang", "n", F.size(words).alias("size"), words.alias("words"))
    phrases = in_step(phrases, "words", "first", "first_two")
    phrases = phrases.withColumn("reversed", F.reverse("words"))
    phrases = in_step(phrases, "reversed", "last", "last_two").where("size > 1").drop("reversed")

    longest = phrases.where("size = 3")
    held = longest.where(F.col("n") >= absorbed * F.col("first_two")).select("lang", F.slice("words", 1, 2).alias("words"))
    held = held.unionByName(
        longest.where(F.col("n") >= absorbed * F.col("last_two")).select("lang", F.slice("words", 2, 2).alias("words"))
    )

    def cut(after: int, left: str, right: str) -> Column:
        score = _score("n", left, right).alias("score")
        return F.struct(score, F.lit(after).alias("after"), F.col(left).alias("l"), F.col(right).alias("r"))

    cuts = F.when(F.col("size") == 2, F.array(cut(1, "first", "last"))).otherwise(
        F.array(cut(1, "first", "last_two"), cut(2, "first_two", "last"))
    )
    scored = phrases.join(held, ["lang", "words"], "left_anti").select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.array_min(cuts).alias("cut")
    )
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
