"""Near-duplicate documents by SimHash, searched with Golay-code fuzzy hashing.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most two. The fingerprint is cut into three segments, so at least one segment of
a linked pair is free of errors and any other has at most two. A segment with
errors is hashed by the binary Golay code: decoding the segment and all its
one-bit neighbours gives one to six codewords, and two segments within two bits
always share one. An exact segment with a codeword of the next one is a key.

Only fingerprints that share a key with another one go on to verification. There
each is filed under every value within one bit of it; fingerprints that meet are
within two bits, and all of them are tied to the least. So a dense group costs
rows in proportion to its size, never one per pair.

Every table here may grow with the corpus, however small its files are, so all joins
merge sorted rows instead of sending one side to every task.

Null and empty texts have no words: their fingerprint is zero, linked like any
other. Repeated rows have equal fingerprints and are linked. A null doc_id is
never a component's id unless the component has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import text as T
from postflow.llm.components import components
from postflow.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the [23, 12, 7] Golay code.
_GENERATOR = 0b101011100011


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The 64-bit fingerprint of each text: the majority of its shingles' hash bits."""
    data = T.LOWER[data]
    starts, ends, first = T.runs(data, offsets, T.NOT_SPACE)
    # Words of the whole block with one space after each, so a shingle is a slice.
    lengths = ends - starts + 1
    at = np.cumsum(lengths) - lengths
    joined = np.full(int(lengths.sum()), 0x20, np.uint8)
    inside = np.ones(len(joined), bool)
    inside[at + lengths - 1] = False
    joined[inside] = data[T.NOT_SPACE[data] > 0]
    joined = joined.tobytes()

    counts = np.diff(first)
    taken = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(taken)))
    begin = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], taken)
    last = np.minimum(begin + SHINGLE_WORDS, np.repeat(first[1:], taken)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (
            digest(joined[a:b], _SEED)
            for a, b in zip(at[begin].tolist(), (at[last] + lengths[last] - 1).tolist(), strict=True)
        ),
        np.uint64,
        len(begin),
    )
    out = np.zeros(len(counts), np.uint64)
    for i in np.flatnonzero(taken):
        own = hashes[bounds[i] : bounds[i + 1]]
        ones = np.zeros(64, np.int64)
        for k in range(0, len(own), 1 << 16):
            part = own[k : k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
        bits = np.packbits(2 * ones > len(own), bitorder="little")
        out[i] = bits.view("<u8")[0]
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in T.blocks(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][start:end], pa.array(fingerprints(data, offsets).view(np.int64))],
                names=["doc_id", "fingerprint"],
            )


def _syndrome(vectors: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit vector by the generator."""
    rest = vectors.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where((rest >> bit) & 1, _GENERATOR << (bit - 11), 0)
    return rest


def _error_patterns() -> np.ndarray:
    """The error of at most three bits behind each of the 2,048 syndromes."""
    single = [0, *(1 << i for i in range(23))]
    errors = np.unique([a ^ b ^ c for a in single for b in single for c in single])
    errors = errors[np.argsort(np.bitwise_count(errors), kind="stable")[::-1]]
    table = np.zeros(2048, np.int64)
    table[_syndrome(errors)] = errors
    return table


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Codeword index (12 bits) of each segment and of its 23 one-bit neighbours."""
    around = segments[:, None] ^ np.array([0, *(1 << i for i in range(23))], np.int64)
    return (around ^ _error_patterns()[_syndrome(around)]) >> 11


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the fingerprint, key) for every distinct key of each fingerprint."""
    parts = [
        ((fingerprints >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64)
        for at, size in _SEGMENTS
    ]
    rows, keys = [], []
    for i, exact in enumerate(parts):
        codes = np.sort(nearby_codewords(parts[(i + 1) % 3]), axis=1)
        new = np.ones(codes.shape, bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((i << 34) | (exact[row] << 12) | codes[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch["fingerprint"].to_numpy()
        row, key = search_keys(own.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(key)], names=["fingerprint", "key"])


def links(distinct: DataFrame) -> DataFrame:
    """(a, b): edges that connect every two of the distinct fingerprints within two bits."""
    keys = distinct.select("fingerprint").mapInArrow(_file, "fingerprint bigint, key bigint")
    shared = keys.groupBy("key").agg(F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other"))
    candidates = (
        keys.join(shared.where("one < other").select("key").hint("merge"), "key", "left_semi")
        .select("fingerprint")
        .distinct()
    )
    near = F.expr(
        "transform(sequence(0, 64), i -> if(i = 64, fingerprint, fingerprint ^ shiftleft(1L, i)))"
    )
    filed = candidates.select("fingerprint", F.explode(near).alias("centre"))
    least = filed.groupBy("centre").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("top"))
    return (
        filed.join(least.where("b < top").hint("merge"), "centre")
        .where(F.expr(f"fingerprint > b AND bit_count(fingerprint ^ b) <= {MAX_DISTANCE}"))
        .select(F.col("fingerprint").alias("a"), "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that links lead to, itself included.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(_sign, f"doc_id {kind}, fingerprint bigint"), "fingerprints")
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = components(links(distinct)).withColumnRenamed("node", "fingerprint")
    root = F.coalesce("component", "fingerprint")
    rooted = distinct.join(found.hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first", root.alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = (
        rooted.select("fingerprint", "root")
        .join(smallest.hint("merge"), "root")
        .select("fingerprint", "component_id")
    )
    return signed.join(members.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest doc_id.

    Rows without a doc_id cannot be told apart and are all kept.
    """
    groups = near_duplicates(docs.where("doc_id IS NOT NULL"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))
