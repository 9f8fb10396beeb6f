"""Byte-pair encoding and decoding with a published vocabulary.

A text is encoded by dynamic programming over its prefixes.  Under fixed merge
ranks each prefix of a word has exactly one valid last token: the one token
ending there that may follow the last token of the prefix before it.  An
Aho-Corasick automaton lists the tokens ending at each position, a test on the
two tokens' merge trees decides whether one may follow the other, and
following the stored tokens backwards gives the ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

WORD_END = "￿"
"""Stands for the end-of-word suffix while matching, so that it is one character."""

KEPT_WORDS = 800_000
KEPT_PAIRS = 1_000_000
"""Entries a worker remembers before it starts afresh; they bound memory, not results."""

NEVER = 1 << 60

SEPARATORS = re.compile("[\x1c-\x1f]")
WORDS_WITH_SEPARATORS = re.compile(r"(?:\S|[\x1c-\x1f])+")
"""Python splits at these four control characters; the tokenizer takes them as symbols."""

START = -1
"""Stands before the first token of a piece; any token may follow it."""


def split_words(text: str) -> list[str]:
    """The words of a text between white space, as the tokenizer sees it."""
    return WORDS_WITH_SEPARATORS.findall(text) if SEPARATORS.search(text) else text.split()


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from code point 256 on, in byte order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Edge(dict):
    """Token id -> the tokens that touched its left (0) or right (1) edge while it
    was merged, each with the rank of the merge that used it up."""

    def __init__(self, parts, side: int):
        super().__init__()
        self.parts, self.side = parts, side

    def __missing__(self, token: int):
        found, part, used_up = [], token, NEVER
        while part is not None:
            found.append((part, used_up))
            *halves, used_up = self.parts.get(part, (None, None, None))
            part = halves[self.side]
        self[token] = found
        return found


class Followers(dict):
    """Right token id -> whether it may directly follow the token these belong to."""

    def __init__(self, pairs: PairTable, left: int):
        super().__init__()
        self.pairs, self.edge = pairs, pairs.right[left]

    def __missing__(self, token: int) -> bool:
        """It may unless some merge across the border would have come first."""
        self.pairs.make_room()
        rank, after = self.pairs.rank, self.pairs.left[token]
        fits = True
        for x, x_until in self.edge:
            for y, y_until in after:
                merge = rank((x, y))
                # Equal ranks are merged from left to right.
                if merge is not None and merge < x_until and merge <= y_until:
                    fits = False
        self[token] = fits
        return fits


class PairTable(dict):
    """Left token id -> the tokens that may follow it, worked out on first use."""

    def __init__(self, parts, ranks):
        super().__init__()
        self.left, self.right, self.rank = Edge(parts, 0), Edge(parts, 1), ranks.get
        self.known = 0

    def make_room(self) -> None:
        self.known += 1
        if self.known > KEPT_PAIRS:
            self.known = 0
            for row in self.values():
                row.clear()

    def __missing__(self, left: int) -> Followers:
        self[left] = row = Followers(self, left)
        return row


class Pieces:
    """Cuts a word into the pieces that a tokenizer merges on their own, in lower case."""

    def __init__(self, spec: dict):
        steps = spec["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.find = regex.compile(pattern).findall
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])

    def __call__(self, word: str) -> list[str]:
        if word.isascii() and word.isalpha():
            return [word.lower()]  # letters stay together
        # Lower case goes letter by letter, without the Greek rule for a final sigma.
        plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        if plain.isprintable():
            return self.find(plain)
        # Unassigned characters: only the tokenizer's own tables know their class.
        return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))]


class Vocabulary(dict):
    """White-space separated word -> its token ids as 32-bit integers, worked out on first use."""

    def __init__(self, spec: str):
        super().__init__()
        spec = json.loads(spec)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        names = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.names = pa.array(map(names.get, range(max(names) + 1)), pa.string())
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = Pieces(spec)
        self.letters = dict(enumerate(byte_letters()))
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ranks, parts = {}, {}
        for rank, (left, right) in enumerate(merges):
            pair = ids[left], ids[right]
            ranks[pair] = rank
            parts.setdefault(ids[left + right], (*pair, rank))
        self.fits = PairTable(parts, ranks)
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            # A merged token whose halves do not rest in its own text never occurs.
            ending = token.endswith(suffix) and token != suffix
            text = token[: -len(suffix)] + WORD_END if ending else token
            base = len(text) - ending == 1
            if base or i in parts:
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece of text, a word end included."""
        word = piece.encode().decode("latin-1").translate(self.letters) + WORD_END
        # By the place of a prefix's last letter; the empty prefix lies at -1, the end of the list.
        followers = [None] * (len(word) + 1)
        followers[-1] = self.fits[START]
        last = [None] * len(word)
        for end, token in self.automaton.iter(word):
            if last[end] is None:
                i, length = token
                before = followers[end - length]
                if before is not None and before[i]:
                    last[end], followers[end] = token, self.fits[i]
        ids, end = [], len(word) - 1
        while end >= 0:
            i, length = last[end]
            ids.append(i)
            end -= length
        return array("i", ids[::-1]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
        found = b"".join([self.get(piece) or self.remember(piece, self.encode_piece(piece)) for piece in self.pieces(word)])
        return self.remember(word, found)

    def remember(self, word: str, ids: bytes) -> bytes:
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text; special tokens written in it count as such."""
        if "<" in text and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return b"".join([self.special.get(p) or self.encode(p) for p in parts])
        return b"".join(map(self.__getitem__, split_words(text)))


@lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    """The worker's own vocabulary, built once and kept with its words."""
    return Vocabulary(spec)


def read_spec(path: str) -> str:
    """A tokenizer file's content, which tasks receive with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(text: Column, spec: str) -> Column:
    """The token ids (array of int) of each whole text.

    ``spec`` is the content of a tokenizer file with word ends (``read_spec``).
    A null text is taken as empty and gives an empty array.
    """

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        words = vocabulary(spec)
        found = [words.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return ids_of(text)


def decode(ids: Column, spec: str) -> Column:
    """The text the ids stand for: the tokens as the vocabulary writes them,
    special ones included, with one space between.  Null ids give an empty text."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        tokens = vocabulary(spec).names.take(rows.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ")

    return text_of(ids)
