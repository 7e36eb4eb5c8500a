"""Token files: exact round trips, random access, and ids equal to the tokenizer's own."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postflow.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " \t\n", "One two, THREE's 1234 we'LL!?", "Ça coûte 5 € à Straße", "ΟΔΟΣ İstanbul ſ's", "東京 é \x00\x1c\x7f x",
    "before<|endoftext|>after <|startoftext|> <|no|>", "a b c ́d", "x" * 5000, "word " * 3000, "'s 's's ''s it's",
]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_texts_get_the_tokenizers_ids(plain, monkeypatch):
    monkeypatch.setattr(token_files, "_PIECE", 50)
    own = token_files.WordTokenizer(PATH)
    for text in TEXTS[1:]:
        assert own.encode(text).tolist() == plain(text)[:-1], text


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("'sStTlLrRe <|>AéÉß́\t\n")), max_size=40))
def test_any_text_gets_the_tokenizers_ids(text):
    own = token_files.WordTokenizer.of(PATH)
    assert own.encode(text).tolist() == own._tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("highest", [1, 2, 200, 50_000, 1 << 32])
def test_every_token_and_range_can_be_read_alone(highest):
    random = np.random.default_rng(3)
    ids = (highest * random.random(5000) ** 4).astype("<u4")
    file = token_files.TokenFile(token_files.to_bytes((2, 7), np.array([5, 6]), np.array([4000, 5000]), ids))
    assert (file.place, file.doc_ids.tolist(), len(file)) == ((2, 7), [5, 6], 5000)
    assert [file[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    for start, end in random.integers(0, 5001, (200, 2)):
        assert file.tokens(start, max(start, end)).tolist() == ids[start : max(start, end)].tolist()
    assert file.document(0).tolist() == ids[:4000].tolist()
    assert file.document(1).tolist() == ids[4000:].tolist()
    with pytest.raises(IndexError):
        file[5000]


def test_a_token_is_read_from_a_memory_map(tmp_path):
    ids = np.arange(100_000, dtype="<u4")
    path = tmp_path / "tokens"
    path.write_bytes(token_files.to_bytes((0, 0), np.array([1]), np.array([len(ids)]), ids) + b"\n")
    file = token_files.TokenFile(np.memmap(path, np.uint8))
    assert [file[i] for i in (0, 1023, 1024, 70_001, 99_999)] == [0, 1023, 1024, 70_001, 99_999]


def test_files_are_smaller_than_16_bits_a_token():
    ids = (50_000 * np.random.default_rng(1).random(100_000) ** 6).astype("<u4")
    assert len(token_files.to_bytes((0, 0), np.array([1]), np.array([len(ids)]), ids)) < 1.75 * len(ids)


@pytest.mark.parametrize("tokens_per_file", [50, 1 << 22])
def test_documents_come_back_in_order(spark, tmp_path, plain, tokens_per_file):
    docs = [(90 - 3 * i, t) for i, t in enumerate(TEXTS)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id int, text string, content string").repartition(4)
    folder = str(tmp_path / "tokens")
    token_files.write(rows, folder, os.environ["TOKENIZER_DIR"], tokens_per_file)
    got = [tuple(r) for r in token_files.read(spark, folder).orderBy("doc_id").collect()]
    expected, start = [], 0
    for doc_id, text in sorted(docs):
        ids = plain(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    assert got == expected


def test_missing_and_repeated_ids_and_no_documents(spark, tmp_path):
    rows = spark.createDataFrame([(None, "a"), (3, "b c"), (3, "b c"), (3, None)], "doc_id bigint, text string")
    token_files.write(rows, str(tmp_path / "some"), os.environ["TOKENIZER_DIR"])
    got = token_files.read(spark, str(tmp_path / "some"), with_ids=False).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 3, 3, 3]
    assert sorted(r.n_tokens for r in got) == [1, 2, 3, 3]
    token_files.write(rows.limit(0), str(tmp_path / "none"), os.environ["TOKENIZER_DIR"])
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0
