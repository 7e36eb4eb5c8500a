"""Pack tokenised documents into training sequences of a fixed length.

Vector bin packing: a sequence has room for so many tokens, segments and
loss-bearing tokens at once. While it is open, the waiting piece whose demands
point most nearly where room is left (the largest dot product) goes in next. When
none fits whole, one is cut to fill the rest. Each task packs what it reads, so no
token is shuffled. The last, partly filled sequence of a task is split at powers
of two, lengths that need no padding.

A null text is an empty one; every document ends with one separator token, so an
empty one has length 1.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = 1
_VOCABULARY = "byte_bpe_50k.tiktoken"
#: The vocabulary's special token, which may stand in a text, and its id.
_SPECIAL, _SPECIAL_ID = "<|endoftext|>", np.array([50256], "<u4").tobytes()
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids are remembered, and pieces that wait for a place, at most.
_REMEMBERED = 300_000
_POOL = 512


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Tokenizer(dict):
    """Ids of whole texts as little-endian 32-bit numbers; repeated words are looked up."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, _VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._words = regex.compile(_PATTERN)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = np.array(self._encoding.encode_ordinary(word), "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        parts = (b"".join(map(self.__getitem__, self._words.findall(part))) for part in text.split(_SPECIAL))
        return np.frombuffer(_SPECIAL_ID.join(parts), "<u4")


@dataclass
class _Sequence:
    """An open sequence: (piece, start, length) in order, and the room left."""

    room: np.ndarray
    held: list = field(default_factory=list)


class Packer:
    """Places pieces into sequences; yields the finished ones."""

    def __init__(self, limits: Limits):
        self._capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self._open = _Sequence(self._capacity.copy())

    def pack(self, lengths: np.ndarray, losses: np.ndarray, owners: list) -> Iterator[list]:
        """Sequences filled by these examples; the last loss tokens of each bear loss."""
        starts = np.zeros(len(lengths), np.int64)
        left = np.ones(len(lengths), bool)
        scale = 1 / self._capacity
        while left.any():
            room = self._open.room
            rest = lengths - starts
            demand = np.stack([rest, np.ones(len(rest)), np.minimum(losses, rest)], axis=1)
            fits = left & (demand <= room).all(axis=1)
            score = (demand * scale) @ (room * scale)
            if fits.any():
                at = int(np.argmax(np.where(fits, score, -1)))
                taken = int(rest[at])
            else:
                at = int(np.argmax(np.where(left, score, -1)))
                free = int(rest[at] - min(losses[at], rest[at]))
                taken = int(min(room[0], free + room[2], rest[at]))
            if taken and room[1] >= 1:
                bearing = max(0, taken - int(rest[at] - min(losses[at], rest[at])))
                self._open.held.append((owners[at], int(starts[at]), taken))
                self._open.room = room - (taken, 1, bearing)
                starts[at] += taken
                left[at] = starts[at] < lengths[at]
            if not taken or (self._open.room < 1).any():
                yield from self.close()

    def close(self) -> Iterator[list]:
        """The open sequence; if not full, split into lengths that are powers of two."""
        held, capacity = self._open.held, int(self._capacity[0])
        self._open = _Sequence(self._capacity.copy())
        total = sum(length for _, _, length in held)
        while total:
            room = capacity if total >= capacity else 1 << (total.bit_length() - 1)
            total -= room
            part = []
            while room:
                owner, start, length = held[0]
                taken = min(length, room)
                part.append((owner, start, taken))
                room -= taken
                held[0] = (owner, start + taken, length - taken)
                if taken == length:
                    held.pop(0)
            yield part


def pack(
    docs: DataFrame,
    tokenizer_folder: str,
    limits: Limits = Limits(),
    loss_share: float = 1.0,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: whose it is, where in its document and where in which sequence.

    ``loss_share`` is the part of each document, counted from its end, whose tokens
    bear loss. ``with_ids`` adds the piece's token ids.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = Tokenizer(tokenizer_folder), Packer(limits)
        number = TaskContext.get().partitionId() << 36
        waiting: dict[int, tuple] = {}
        next_id = 0

        def rows(sequences: Iterator[list]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            out, tokens = [], []
            for sequence in sequences:
                offset = 0
                for owner, start, length in sequence:
                    doc_id, ids = waiting[owner]
                    own = ids[start : start + length]
                    out.append((doc_id, start, length, zlib.crc32(own), len(ids), number, offset))
                    tokens.append(own)
                    offset += length
                number += 1
            if out:
                columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)]
                if with_ids:
                    ends = np.cumsum([0, *map(len, tokens)])
                    joined = pa.array(np.concatenate(tokens).view(np.int32))
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), joined))
                yield pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            kinds = [batch["doc_id"].type, *[pa.int64()] * 6]
            for first in range(0, len(batch), _POOL):
                part = batch.slice(first, _POOL)
                open_owners = {owner for owner, _, _ in packer._open.held}
                waiting = {k: v for k, v in waiting.items() if k in open_owners}
                owners = list(range(next_id, next_id + len(part)))
                next_id += len(part)
                for owner, doc_id, text in zip(owners, part["doc_id"].to_pylist(), part["text"], strict=True):
                    waiting[owner] = (doc_id, np.append(tokenizer.encode(text.as_py() or ""), np.uint32(SEPARATOR)))
                lengths = np.array([len(waiting[o][1]) for o in owners], np.int64)
                losses = np.ceil(lengths * loss_share).astype(np.int64)
                yield from rows(packer.pack(lengths, losses, owners))
        yield from rows(packer.close())

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = {"doc_id": kind} | {
        k: "bigint" for k in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    }
    if with_ids:
        columns["ids"] = "array<int>"
    names = list(columns)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(packed, ", ".join(f"`{k}` {v}" for k, v in columns.items()))
