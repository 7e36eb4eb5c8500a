"""Keep documents whose words look like a trusted sample rather than the raw crawl.

The score is an importance weight: hashed n-grams are counted once over every
document (the raw corpus) and once over trusted documents, both counts become
multinomials, and a document's score is the mean log-likelihood ratio of its
n-grams. One threshold, set on labelled documents that the trusted
counts never saw, decides for every document. Plain length and repetition rules
come first.

A null text has no words. Documents without words fail the length rule. With no
usable labels every document that passes the plain rules is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import text as T
from postflow.llm.hashing import BYTE_CODES, RunHashes, mix

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Longest n-gram counted: words and pairs of neighbouring words.
MAX_ORDER = 2
#: For each length of n-gram: the many pairs never blur the counts of single words.
BUCKETS_PER_ORDER = 1 << 18
BUCKETS = MAX_ORDER * BUCKETS_PER_ORDER
#: Added to every bucket's counts, by length of n-gram, so that rare n-grams say little.
#: Pairs are many and rare: each needs more evidence before it counts.
PRIORS = (5.0, 25.0)
#: How many wrongly kept documents weigh as much as one wrongly dropped.
DROP_COST = 3.0
#: Labelled documents used, at most: half for the trusted counts, half for the threshold.
LABELLED_SAMPLE = 40_000
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_RULE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratio of each n-gram bucket, and the least mean to keep."""

    weights: np.ndarray
    threshold: float


def _repeats(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(occurs twice or more in its group, occurred before) for each hash."""
    keys = hashes ^ mix(group.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    twice, before = np.empty(len(keys), bool), np.empty(len(keys), bool)
    twice[order], before[order] = same[:-1] | same[1:], same[:-1]
    return twice, before


def rule_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The plain counts of each text, in the order of ``_RULE_COLUMNS``."""
    n = len(offsets) - 1
    hashes = RunHashes(BYTE_CODES[data])
    starts, ends, first = T.runs(data, offsets, T.NOT_SPACE)
    text_of = np.repeat(np.arange(n), np.diff(first))
    characters = (data & 0xC0) != 0x80
    characters &= T.NOT_SPACE[data] > 0

    breaks = data == 0x0A
    line_starts = np.unique(np.concatenate((offsets[:-1], np.flatnonzero(breaks) + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = np.append(line_starts[1:], len(data))
    line_ends -= breaks[np.maximum(line_ends - 1, 0)] & (line_ends > line_starts)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[worded], line_ends[worded], line_text[worded]
    _, seen = _repeats(line_text, hashes.of(line_starts, line_ends))

    covered = np.zeros(len(starts) + 1, dtype=np.int64)
    if len(starts) > 2:
        word = hashes.of(starts, ends)
        a, b, c = (np.uint64(x) for x in (3, 5, 7))
        windows = mix(mix(mix(word[:-2] * a) + word[1:-1] * b) + word[2:] * c)
        inside = text_of[:-2] == text_of[2:]
        at = np.flatnonzero(inside)
        at = at[_repeats(text_of[at], windows[at])[0]]
        np.add.at(covered, at, 1)
        np.add.at(covered, np.minimum(at + 3, len(starts)), -1)
    return [
        np.diff(first),
        T.per_text_sum(characters, offsets),
        T.per_text_sum(_SYMBOLS[data], offsets),
        np.bincount(line_text[seen], minlength=n),
        T.per_text_sum(np.cumsum(covered[:-1]) > 0, first),
    ]


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every n-gram, text it is in): runs of letters and runs of signs are its words."""
    data = T.LOWER[data]
    starts, ends, first = T.runs(data, offsets, T.WORDS_AND_SIGNS)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    word = RunHashes(BYTE_CODES[data]).of(starts, ends)
    size = np.uint64(BUCKETS_PER_ORDER)
    grams, buckets, owners = word, [word % size], [text_of]
    for n in range(2, MAX_ORDER + 1):
        grams = mix(grams[:-1] * np.uint64(3) + word[n - 1 :])
        inside = text_of[: len(grams)] == text_of[n - 1 :]
        buckets.append(grams[inside] % size + np.uint64(n - 1) * size)
        owners.append(text_of[: len(grams)][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def _scores(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    buckets, text_of = ngram_buckets(data, offsets)
    n = len(offsets) - 1
    total = np.bincount(text_of, weights[buckets], minlength=n)
    return total / np.maximum(np.bincount(text_of, minlength=n), 1)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        trusted = batch["trusted"].fill_null(False).to_numpy(zero_copy_only=False)
        for start, end, data, offsets in T.blocks(batch["text"]):
            buckets, text_of = ngram_buckets(data, offsets)
            counts[0] += np.bincount(buckets, minlength=BUCKETS)
            counts[1] += np.bincount(buckets[trusted[start:end][text_of]], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])],
        names=["bucket", "n_raw", "n_trusted"],
    )


def fit(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> QualityModel:
    """Count n-grams over all of ``docs`` and set the threshold on labelled ones.

    ``labels`` has doc_id and good (boolean). At most ``sample`` labelled
    documents are used, chosen by the hash of their id. What reaches the driver
    is one number per bucket and one score per sampled document.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("good").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
        .withColumn("fits", F.xxhash64("doc_id", F.lit("half")) % 2 == 0)
    )
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    trusted = F.broadcast(chosen.where("good AND fits").select("doc_id", F.lit(True).alias("trusted")))
    counted = (
        texts.join(trusted, "doc_id", "left")
        .select("text", "trusted")
        .mapInArrow(_count_buckets, "bucket bigint, n_raw bigint, n_trusted bigint")
        .groupBy("bucket")
        .agg(F.sum("n_raw").alias("n_raw"), F.sum("n_trusted").alias("n_trusted"))
        .toPandas()
    )
    raw, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counted["bucket"]], good[counted["bucket"]] = counted["n_raw"], counted["n_trusted"]
    if not good.any():
        return QualityModel(np.zeros(BUCKETS, np.float32), -np.inf)
    prior = np.repeat(PRIORS, BUCKETS_PER_ORDER)
    weights = np.log((good + prior) / (good.sum() * raw / raw.sum() + prior)).astype(np.float32)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in T.blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["good"][start:end], pa.array(_scores(weights, data, offsets))],
                    names=["good", "score"],
                )

    judged = F.broadcast(chosen.where("NOT fits").select("doc_id", "good"))
    held_out = texts.join(judged, "doc_id").select("text", "good").mapInArrow(
        scored, "good boolean, score double"
    ).toPandas()
    return QualityModel(weights, best_threshold(held_out["score"].to_numpy(), held_out["good"].to_numpy()))


def best_threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The least score to keep: drops most bad texts for the fewest good ones."""
    good = good.astype(bool)
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(scores, kind="stable")
    dropped_good = np.concatenate(([0], np.cumsum(good[order]))) / good.sum()
    dropped_bad = np.concatenate(([0], np.cumsum(~good[order]))) / (~good).sum()
    edges = np.concatenate(([-np.inf], (scores[order][1:] + scores[order][:-1]) / 2, [np.inf]))
    return float(edges[np.argmax(dropped_bad - DROP_COST * dropped_good)])


def judge(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(row, the plain counts, score, base_failed, kept) for every document.

    ``row`` holds the document's own columns.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in T.blocks(batch["text"]):
                counts = rule_counts(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"][start:end],
                        *(pa.array(x.astype(np.int64)) for x in counts),
                        pa.array(_scores(model.weights, data, offsets)),
                    ],
                    names=["row", *_RULE_COLUMNS, "score"],
                )

    rows = T.as_rows(docs)
    counted = ", ".join(f"{name} bigint" for name in _RULE_COLUMNS)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        rows.mapInArrow(judged, f"row {rows.schema['row'].dataType.simpleString()}, {counted}, score double")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("score") >= model.threshold))
    )
