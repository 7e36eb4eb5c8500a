"""Token ids of a corpus in files that give any token without decoding its neighbours.

An id is cut into chunks of bits, lowest first, and stored over several levels (directly
addressable codes). Level 0 has the first chunk of every id. A bitmap marks the ids that
go on, and their next chunks stand side by side in level 1, and so on. A directory counts
the marks before every thousandth bit, so the place of a token's next chunk takes one
lookup. The widths of the chunks are chosen for each file to make it smallest.

A file begins with ``DACTOKEN``, its place in the corpus (two numbers) and its count of
tokens, all numbers of 8 bytes, highest byte first. Then comes a series of little-endian
arrays, each padded to 8 bytes: how many follow and their byte lengths, the ids of the
documents, where each document's tokens end, the widths, and for each level its chunks,
marks and directory. Anything that reads byte ranges can serve single tokens.

Documents stand in ascending order of doc_id (one without an id comes first, equal ids
in the order of a hash of their texts), and each ends with a separator token. A null text
is an empty one. Files hold whole documents, so a file is as large as its longest text
at least.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.packed import ids as id_numbers

SEPARATOR = 1
TOKENS_PER_FILE = 1 << 22
_MAGIC = b"DACTOKEN"
_MARKS_PER_COUNT = 1024
_VOCABULARY = "word_bpe_49k.json"
#: Stretches of text and words whose ids are remembered, and characters of a text that are split at once.
_STRETCHES, _WORDS = 1 << 19, 1 << 21
_PIECE = 1 << 20
#: Anything but white space, printable ASCII and accented letters.
_OTHER = re.compile("[^\t-\r !-~À-ÖØ-öø-ÿ]")
#: What the vocabulary takes as one word in text without these: an English ending, letters, a digit or signs.
_WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")


# Python also splits at four control characters, which have ids of their own.
_SPACE, _SEPARATORS = re.compile("[\t-\r ]+"), re.compile("[\x1c-\x1f]")


class _Remembered(dict):
    """Results of a function of short strings, so many at most."""

    def __init__(self, of: Callable[[str], bytes], most: int):
        self._of, self._most = of, most

    def __missing__(self, text: str) -> bytes:
        if len(self) >= self._most:
            self.clear()
        ids = self._of(text)
        if len(text) <= 64:
            self[text] = ids
        return ids


class WordTokenizer:
    """Ids of whole texts; what occurs again is looked up.

    The vocabulary never joins what white space separates, and drops it.
    """

    _known: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}
        self._words, self._stretches = _Remembered(self._word, _WORDS), _Remembered(self._stretch, _STRETCHES)

    @classmethod
    def of(cls, path: str) -> WordTokenizer:
        """The worker's tokenizer for this file; it serves all tasks of the worker."""
        if path not in cls._known:
            cls._known[path] = cls(path)
        return cls._known[path]

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        tokens = self._tokenizer.model.tokenize(word.translate(self._letters))
        return np.array([x.id for x in tokens], "<u4").tobytes()

    def _stretch(self, text: str) -> bytes:
        """Ids of text without white space."""
        if _OTHER.search(text):
            return self._encode(text)
        return b"".join([self._words[word] for word in _WORD.findall(text.lower())])

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, little-endian 32-bit numbers."""
        parts, start = [], 0
        while start < len(text):
            end = text.find(" ", start + _PIECE)
            piece = text[start:] if end < 0 else text[start:end]
            start += len(piece)
            if "<|" in piece:  # may be the name of a special token
                parts.append(self._encode(piece))
            else:
                parts += map(self._stretches.__getitem__, _SPACE.split(piece) if _SEPARATORS.search(piece) else piece.split())
        return np.frombuffer(b"".join(parts), "<u4")


def _widths(ids: np.ndarray) -> list[int]:
    """Even chunk widths up to 16 with which these ids take the fewest bits, marks included.

    A further level takes time to read, so it must save a quarter of a bit per token.
    """
    longer = [int(np.count_nonzero(ids >> np.uint32(bits))) for bits in range(0, 32, 2)] + [0]
    longest = max(2 * longer.index(0), 2)
    best: dict[int, tuple[int, list[int]]] = {longest: (0, [])}
    for start in range(longest - 2, -1, -2):
        held = longer[start // 2] if start else len(ids)
        options = []
        for end in range(start + 2, min(longest, start + 16) + 1, 2):
            cost, rest = best[end]
            options.append((cost + held * (end - start + (end < longest)) + len(ids) // 4, [end - start, *rest]))
        best[start] = min(options)
    return best[0][1]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value, one after the other; four values fill whole bytes."""
    fours = np.zeros((-(-len(values) // 4), 4), "<u8")
    fours.ravel()[: len(values)] = values & np.uint32((1 << width) - 1)
    joined = np.bitwise_or.reduce(fours << np.arange(0, 4 * width, width, dtype="<u8"), axis=1)
    return joined.view(np.uint8).reshape(-1, 8)[:, : width // 2].ravel()


def _unpack(chunks: np.ndarray, width: int, start: int, end: int) -> np.ndarray:
    """The values from ``start`` up to ``end`` that were packed with this width."""
    first, last = start // 4, -(-end // 4)
    fours = np.zeros((last - first, 8), np.uint8)
    fours[:, : width // 2] = chunks[first * width // 2 : last * width // 2].reshape(-1, width // 2)
    values = fours.view("<u8") >> np.arange(0, 4 * width, width, dtype="<u8") & np.uint64((1 << width) - 1)
    return values.astype("<u4").ravel()[start - 4 * first : end - 4 * first]


def to_bytes(place: tuple[int, int], doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """A file of documents; ``place`` orders the files of a corpus."""
    widths = _widths(ids)
    head = _MAGIC + np.array([*place, len(ids)], ">i8").tobytes()
    arrays = [doc_ids.astype("<i8"), ends.astype("<i8"), np.array(widths, np.uint8)]
    for width in widths:
        goes_on = ids >> np.uint32(width) > 0
        marks = np.packbits(goes_on, bitorder="little")
        counts = np.add.reduceat(goes_on, np.arange(0, len(ids), _MARKS_PER_COUNT), dtype="<u4") if len(ids) else marks
        arrays += [_pack(ids, width), marks, np.cumsum(counts, dtype="<u4") - counts]
        ids = ids[goes_on] >> np.uint32(width)
    sizes = np.array([len(arrays), *(x.nbytes for x in arrays)], "<i8")
    return b"".join([head, sizes.tobytes(), *(x.tobytes() + bytes(-x.nbytes % 8) for x in arrays)])


class TokenFile:
    """The tokens of one file; reads only the bytes that an answer needs.

    ``buffer`` may be bytes or a memory map.
    """

    def __init__(self, buffer):
        if bytes(buffer[:8]) != _MAGIC:
            raise ValueError("not a token file")
        *place, self._length = np.frombuffer(buffer, ">i8", 3, 8).tolist()
        n = int(np.frombuffer(buffer, "<i8", 1, 32)[0])
        sizes = np.frombuffer(buffer, "<i8", n, 40)
        starts = 40 + 8 * n + np.concatenate(([0], np.cumsum(sizes + -sizes % 8)))

        def array(i: int, kind: str) -> np.ndarray:
            kind = np.dtype(kind)
            return np.frombuffer(buffer, kind, int(sizes[i]) // kind.itemsize, int(starts[i]))

        self.place = tuple(place)
        self.doc_ids, self.ends, self._widths = array(0, "<i8"), array(1, "<i8"), array(2, "u1").tolist()
        self._levels = [(array(i, "u1"), array(i + 1, "u1"), array(i + 2, "<u4")) for i in range(3, n, 3)]

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, place: int) -> int:
        """The token at ``place``."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        return int(self.tokens(place, place + 1)[0])

    def document(self, number: int) -> np.ndarray:
        """The tokens of the file's document ``number``, its separator included."""
        return self.tokens(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The tokens from ``start`` up to ``end``. Those that go on stand side by side in the next level."""
        out = np.zeros(end - start, "<u4")
        at, shift = np.arange(end - start), 0
        for width, (chunks, marks, counts) in zip(self._widths, self._levels, strict=True):
            if start == end:
                break
            out[at] |= _unpack(chunks, width, start, end) << np.uint32(shift)
            shift += width
            goes_on = np.unpackbits(marks[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start]
            block = start // _MARKS_PER_COUNT
            before = marks[block * _MARKS_PER_COUNT // 8 : -(-start // 8)]
            before = np.unpackbits(before, bitorder="little")[: start % _MARKS_PER_COUNT]
            start = int(counts[block]) + int(np.count_nonzero(before))
            at = at[goes_on > 0]
            end = start + len(at)
        return out


def write(docs: DataFrame, folder: str, tokenizer_folder: str, tokens_per_file: int = TOKENS_PER_FILE) -> None:
    """Write the tokens of all ``docs`` (whole number doc_id, text) as files in a new ``folder``."""
    path = os.path.join(tokenizer_folder, _VOCABULARY)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = WordTokenizer.of(path), TaskContext.get().partitionId()
        owners, tokens, held, number = [], [], 0, 0

        def file() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in tokens])
            content = to_bytes((part, number), np.array(owners, np.int64), ends, np.concatenate(tokens))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in batches:
            for doc_id, text in zip(id_numbers(batch).tolist(), batch["text"], strict=True):
                owners.append(doc_id)
                tokens.append(np.append(tokenizer.encode(text.as_py() or ""), np.uint32(SEPARATOR)))
                held += len(tokens[-1])
                if held >= tokens_per_file:
                    yield file()
                    owners, tokens, held, number = [], [], 0, number + 1
        if owners:
            yield file()

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    files = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, "content binary")
    # The text writer puts a row's bytes into the file as they are; one row makes one file.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _documents(with_ids: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content.as_buffer())
                ids, n = file.tokens(0, len(file)), len(file.ends)
                starts = np.concatenate(([0], file.ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), file.ends.tolist(), strict=True)]
                columns = [pa.array(np.full(n, x)) for x in file.place]
                columns += [file.doc_ids, starts, file.ends - starts, np.array(sums, np.int64)]
                if with_ids:
                    ends = pa.array(np.append(starts, len(ids)).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(ids.view("<i4"))))
                names = ["part", "number", "doc_id", "start", "n_tokens", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names[: len(columns)])

    return decode


def read(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the files of ``folder``.

    ``start`` counts the tokens of all documents before it.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    # One row for each file: few enough for a single window group.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    heads = [F.conv(F.hex(F.substring("content", 9 + 8 * i, 8)), 16, 10).cast("bigint") for i in range(3)]
    sizes = files.select(*[head.alias(name) for head, name in zip(heads, ("part", "number", "tokens"), strict=True)]).select(
        "part", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")
    )
    schema = "part bigint, number bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    documents = files.mapInArrow(_documents(with_ids), schema + (", ids array<int>" if with_ids else ""))
    no_id = F.lit(np.iinfo(np.int64).min)
    return documents.join(sizes, ["part", "number"]).select(
        F.nullif("doc_id", no_id).alias("doc_id"),
        (F.col("start") + F.col("before")).alias("start"),
        *documents.columns[4:],
    )
