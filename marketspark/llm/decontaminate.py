"""Finding benchmark passages in training documents.

Rare word pairs of the benchmark items are looked up in every document.  Where
enough pairs of one item meet, the text around them is aligned with the item
(Smith-Waterman), so copies with changed, missing or added words are found as
well as exact ones.

No passage is missed for want of a seed.  An alignment with m equal words and e
edits scores m - e, and its equal words lie in at most e + 1 unbroken runs, so it
holds at least its score less one of the item's pairs.  The most common pairs of
an item can thus be left out, as long as it is known how many of the others must
be there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LEAST_WORDS = 3
ITEMS_AT_ONCE = 5000
BYTES_AT_ONCE = 32_000_000
KEPT_WORDS = 1_000_000
EDGES = re.compile(r"^\W+|\W+$")


class Items(dict):
    """A block of benchmark items as numbered words, with their rare word pairs.

    Maps a word as written in a text to its number, 0 if no item has it.  Case
    and punctuation around a word do not count.
    """

    def __init__(self, items: list[tuple[int, str]], least_score: float, least_words: int):
        super().__init__()
        self.numbers: dict[str, int] = {}
        self.item_ids, self.words = [], []
        for item_id, text in items:
            words = [w for w in (EDGES.sub("", w.lower()) for w in text.split()) if w]
            if len(words) >= LEAST_WORDS:
                self.item_ids.append(item_id)
                self.words.append(np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64))
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        # What an alignment must score, and how many edits it may then have.
        self.least = np.maximum(np.ceil(np.minimum(least_score * self.lengths, least_words)), LEAST_WORDS).astype(np.int64)
        self.spare = self.lengths - self.least
        # How many of an item's seeds an alignment must hold: half of the pairs it has.  Of
        # the item's other pairs, as many may be left out.
        self.needed = self.least // 2
        pairs = [self.pairs(w) for w in self.words]
        owner = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
        place = np.concatenate([np.arange(len(p)) for p in pairs] or [np.empty(0, np.int64)])
        flat = np.concatenate(pairs or [np.empty(0, np.int64)])
        _, kind, times = np.unique(flat, return_inverse=True, return_counts=True)
        common = np.lexsort((-times[kind], owner))
        rank = np.empty(len(flat), np.int64)
        rank[common] = place
        rare = np.flatnonzero(rank >= (self.least - 1 - self.needed)[owner])
        order = rare[np.argsort(flat[rare], kind="stable")]
        self.owner, self.place = owner[order], place[order]
        self.seeds, self.first = np.unique(flat[order], return_index=True)
        self.last = np.append(self.first[1:], len(order))

    def __missing__(self, word: str) -> int:
        plain = word.lower()
        if not plain.isalnum():
            plain = EDGES.sub("", plain)
        number = self.numbers.get(plain, 0) if plain else -1
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = number
        return number

    def pairs(self, numbers: np.ndarray) -> np.ndarray:
        """A key for each two words in a row, 0 if one of them is in no item."""
        a, b = numbers[:-1], numbers[1:]
        return np.where((a > 0) & (b > 0), (a << 31) | b, 0)

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text's word numbers, and the places of those words among all that it is split into."""
        words = text.split()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        places = np.flatnonzero(numbers >= 0)
        return numbers[places], places

    def hits(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, place where it would begin) for each seed in a text, in this order, where
        as many of the item's seeds as an alignment needs lie close enough together."""
        keys = self.pairs(numbers)
        places = np.flatnonzero(keys)
        if not len(places) or not len(self.seeds):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        seeds = np.searchsorted(self.seeds, keys[places])
        seeds[seeds == len(self.seeds)] = 0
        found = self.seeds[seeds] == keys[places]
        places, seeds = places[found], seeds[found]
        # Each seed with every item that has it.
        many = self.last[seeds] - self.first[seeds]
        entry = np.repeat(self.first[seeds] - np.cumsum(many) + many, many) + np.arange(many.sum())
        begin, owner = np.repeat(places, many) - self.place[entry], self.owner[entry]
        order = np.lexsort((begin, owner))
        begin, owner = begin[order], owner[order]
        # Each edit moves the place where the item would begin by one word at most.
        end = np.arange(len(begin)) + self.needed[owner] - 1
        start = np.flatnonzero(end < len(begin))
        end = end[start]
        start_owner = owner[start]
        near = (owner[end] == start_owner) & (begin[end] - begin[start] <= self.spare[start_owner])
        covered = np.zeros(len(begin) + 1, np.int64)
        np.add.at(covered, start[near], 1)
        np.add.at(covered, end[near] + 1, -1)
        near = np.cumsum(covered[:-1]) > 0
        return owner[near], begin[near]


def align(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Best score of a local alignment ending before each place in ``text``: 1 for an equal
    word, -1 for a changed, missing or added one.  Words in no item (0) equal nothing."""
    row, steps = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    best = row
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps
        best = np.maximum(best, row)
    return best


def aligned(item: np.ndarray, text: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
    """(score, start, end) of passages in ``text`` that score ``least`` or more.  None overlap:
    after the best one, the text before it and the text after it are aligned again."""
    words, there = np.unique(item, return_counts=True)
    parts = [(0, len(text))]
    while parts:
        low, high = parts.pop()
        part = text[low:high]
        # No alignment scores more than the words that the two share.
        found, here = np.unique(part[np.isin(part, words)], return_counts=True)
        if np.minimum(here, there[np.searchsorted(words, found)]).sum() < least:
            continue
        scores = align(item, part)
        score = scores.max()
        if score >= least:
            # Of equal copies the middle one, so that many are found in few steps.
            ends = np.flatnonzero(scores == score)
            end = ends[(len(ends) - 1) // 2]
            start = end - align(item[::-1], part[max(0, end - 2 * len(item)) : end][::-1]).argmax()
            yield int(score), int(low + start), int(low + end)
            parts += [(low, low + start), (low + end, high)]


def passages(items: Items, text: str) -> Iterator[tuple[int, float, int, int]]:
    """(item, score, first word, end word) of each passage aligned well enough with an item."""
    numbers, written = items.read(text)
    owner, begin = items.hits(numbers)
    if not len(owner):
        return
    # Hits of an item whose surroundings meet are looked at together.
    new = np.ones(len(begin), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (begin[1:] - begin[:-1] > (items.lengths + 2 * items.spare)[owner[1:]])
    starts = np.flatnonzero(new)
    for a, b in zip(starts, np.append(starts[1:], len(begin))):
        item, spare = items.words[owner[a]], items.spare[owner[a]]
        low, high = max(0, begin[a] - spare), begin[b - 1] + len(item) + spare
        for score, start, end in aligned(item, numbers[low:high], items.least[owner[a]]):
            yield items.item_ids[owner[a]], score / len(item), int(written[low + start]), int(written[low + end - 1] + 1)


def find_passages(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, least_words: int = 13) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    A passage counts if its aligned words less edits are ``least_score`` of the
    item's words or more, or ``least_words`` or more: a long quote is a leak
    however much longer the item is.  Fewer than three never count.

    Returns doc_id, item_id, score (aligned words less edits, as a share of the
    item's words), and the passage's first and end word in the document's white
    space separated words.  Documents without a passage give no row, nor do
    null texts and items of fewer than three words.  The benchmark is read in
    blocks of about ``ITEMS_AT_ONCE`` items or ``BYTES_AT_ONCE``, whichever is
    less, each held against all documents.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    known = benchmark.select("item_id", "text").where("text is not null").distinct()
    n_items, n_bytes = known.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-n_items // ITEMS_AT_ONCE), -(-n_bytes // BYTES_AT_ONCE), 1)
    schema = StructType([docs.schema["doc_id"], benchmark.schema["item_id"]])
    schema = schema.add("score", "double").add("first_word", "integer").add("end_word", "integer")
    layout = to_arrow_schema(schema)
    found = None
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        texts = sorted((tuple(r) for r in part.collect()), key=lambda r: (r[0] is not None, r))

        def search(batches: Iterator[pa.RecordBatch], texts=texts) -> Iterator[pa.RecordBatch]:
            items = Items(texts, least_score, least_words)
            for batch in batches:
                got = [
                    (doc_id, *hit)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for hit in passages(items, text.as_py() or "")
                ]
                columns = zip(*got) if got else [()] * len(layout)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, layout)], schema=layout)

        hits = rows.mapInArrow(search, schema)
        found = hits if found is None else found.union(hits)
    return found
