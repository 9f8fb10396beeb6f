"""Encoding against the tokenizers library, and token files against their input."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketspark.llm import bpe, tokenfiles


@pytest.fixture(scope="module")
def library(spec):
    return Tokenizer.from_str(spec)


def test_random_texts(spec, library):
    words, draw = bpe.Vocabulary(spec), random.Random(4)
    for letters in ("ab", "aeiou", "the in an er", "0123a", "'stre ", "éèá ", "!!..--a", "\x1c ͸Σa"):
        for _ in range(300):
            text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 40)))
            assert np.frombuffer(words.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_words_of_random_texts(spec, library):
    words, draw = tokenfiles.WordIds(spec, "<u4"), random.Random(5)
    marks = "".join(map(chr, [0x130, 0x327, 0x307, 0x301, 0x323, 0xDF, 0x3A3, 0x1E9E, 0x200D, 0xFB01, 0xAC00, 0x11A8]))
    for letters in ("ab ", "aeiou ", "0123a.", "'stre ", "é èá!", marks, marks + "aIi ", "\x1c ͸Σa", "<|endoftx>/s "):
        texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(500)]
        for text, ids in zip(texts, words.encode(texts, 2), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], ascii(text)


def test_pieces_are_encoded_once(spec, library, monkeypatch):
    words, asked = tokenfiles.WordIds(spec, "<u4"), []
    ask = tokenfiles.WordIds._library
    monkeypatch.setattr(tokenfiles.WordIds, "_library", lambda self, text, *more: asked.append(text) or ask(self, text, *more))
    text = "heedes, Heedes HEEDES! (heedes) heedes... Heedes"
    assert np.frombuffer(next(words.encode([text], 2)), "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]
    assert "".join(asked).lower().count("heedes") == 1


def test_pieces_that_change_as_words(spec, library):
    # Lower case leaves these marks in an order that a word of its own would not keep.
    word = "\u0130\u0327"
    for texts in ([word, word.lower()], [word.lower(), word]):
        words = tokenfiles.WordIds(spec, "<u4")
        for text in texts:
            ids = np.frombuffer(next(words.encode([text], 2)), "<u4").tolist()
            assert ids == [*library.encode(text, add_special_tokens=False).ids, 2], ascii(text)


def test_encode_and_decode(docs, rows, empty, spec, library):
    coded = docs.select("doc_id", bpe.encode(F.col("text"), spec).alias("ids"))
    got = [(r.doc_id, r.ids, r.text) for r in coded.withColumn("text", bpe.decode(F.col("ids"), spec)).collect()]
    ids = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert sorted(got, key=repr) == sorted(((i, x, library.decode(x, skip_special_tokens=False)) for i, x in ids), key=repr)
    assert empty.select(bpe.encode(F.col("text"), spec)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("high", [200, 60_000, 2**31])
def test_any_slice_of_the_codes(n, high):
    draw = np.random.default_rng(n)
    ids = draw.integers(0, high, n).astype(np.uint32)
    codes = tokenfiles.Codes(tokenfiles.write_codes(ids))
    for a, b in np.sort(draw.integers(0, n + 1, (30, 2))).tolist():
        assert (codes.slice(a, b) == ids[a:b]).all()


def test_token_files(spark, docs, rows, empty, spec, library, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenfiles, "FILE_TOKENS", 100)
    tokenfiles.write_token_files(docs, str(tmp_path / "files"), spec, 2)
    got = sorted(tokenfiles.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    want = [(i, library.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows]
    assert sorted(((r.doc_id, np.frombuffer(r.tokens, "<u4").tolist()) for r in got), key=repr) == sorted(want, key=repr)
    assert [r.start for r in got] == np.cumsum([0, *(len(r.tokens) // 4 for r in got[:-1])]).tolist()
    tokenfiles.write_token_files(empty, str(tmp_path / "none"), spec, 2)
    assert tokenfiles.read_token_files(spark, str(tmp_path / "none")).count() == 0
