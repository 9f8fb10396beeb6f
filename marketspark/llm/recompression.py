"""Removal of word sequences that occur twice or more in a corpus, by recompression.

Rounds replace runs of one symbol, and pairs of neighbours, by new symbols.
The new name is a hash of what it replaces, so all tasks give equal runs and
pairs the same name without asking each other.  Whether two symbols join
depends on nothing but them and their neighbours; so equal passages have the
same symbols except near their borders.  A symbol that occurs once in the
corpus rules out every passage around it, and the few passages whose symbols
all occur again are compared word for word by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketspark.llm.shards import BYTE_VALUES, Hashes, compare, cover, in_several, join_answers, mix, pack, removed_runs, unpack

ROUNDS = ("runs", "pairs", "pairs", "runs", "pairs", "pairs")
"""A symbol of the last round spans three words on average, and some twenty decide about it."""

SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
PAIR = np.uint64(0xA0761D6478BD642F)


def words_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of each word in a shard."""
    starts, stops, owner = removed_runs(~SPACE[data], ends)
    return starts, stops, owner


def symbols(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after all rounds, and the words [low, high) that decide about each.

    No symbol crosses a document's border.  There the missing neighbour counts
    as deciding, since the same words elsewhere may have one.
    """
    name, low, high = values, np.arange(len(values)), np.arange(1, len(values) + 1)
    first = low
    for kind in ROUNDS:
        if len(name) < 2:
            break
        together = owner[1:] == owner[:-1]
        before = np.concatenate([[first[0] - 1], np.where(together, low[:-1], first[1:] - 1)])
        last = np.append(first[1:], len(values))
        after = np.append(np.where(together, high[1:], last[:-1] + 1), last[-1] + 1)
        if kind == "runs":
            joined = together & (name[1:] == name[:-1])
        else:  # each symbol is a left or a right one
            right = name >> np.uint64(63) > 0
            joined = together & ~right[:-1] & right[1:]
        heads = np.flatnonzero(np.append(True, ~joined))
        tails = np.append(heads[1:], len(name)) - 1
        size = tails - heads
        new = mix(name[heads] * PAIR + (size.astype(np.uint64) if kind == "runs" else name[tails]))
        name = np.where(size > 0, new, name[heads])
        first, owner, low, high = first[heads], owner[heads], before[heads], after[tails]
    return name, low, high


class Shard:
    """A shard's words, the names of its symbols, and its passages of ``size`` words."""

    def __init__(self, row: dict, size: int):
        self.data, self.ends = unpack(row)
        self.starts, self.stops, self.owner = words_of(self.data, self.ends)
        self.size = size
        self.values = Hashes(BYTE_VALUES[self.data]).stretches(self.starts, self.stops)
        self.names, self.low, self.high = symbols(self.values, self.owner)
        self.distinct, self.number, self.counts = np.unique(self.names, return_inverse=True, return_counts=True)

    def passages(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of the passages that may repeat, given which symbols other shards have."""
        n = len(self.values) - self.size + 1
        if n < 1:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        once = ~((answers > 0) | (self.counts > 1))[self.number]
        # A passage holds a symbol safely if it holds all the words that decide about it.
        start, stop = np.maximum(self.high[once] - self.size, 0), np.minimum(self.low[once] + 1, n)
        ruled_out = cover(n, start[start < stop], stop[start < stop])
        whole = self.owner[self.size - 1 :] == self.owner[:n]
        places = np.flatnonzero(whole & ~ruled_out)
        return places, Hashes(self.values).windows(self.size)[places]


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """``docs`` (doc_id, text) less each word in a passage of ``size`` words that also starts elsewhere.

    Words lie between ASCII white space and must agree in every byte.  Returns
    doc_id, n_words, removed (array of the maximal removed runs, in words:
    start, length) and kept (the other words, joined by one space).  All copies
    go, the first one too; copies may overlap and lie in one document.  A null
    text has no words.  Every row gives a row.
    """
    shards = pack(docs)
    named = shards.join(compare(shards, lambda row: Shard(row, size).distinct, 1, in_several), "shard", "left")

    def passage_keys(row: dict) -> np.ndarray:
        return np.unique(Shard(row, size).passages(join_answers(row["answers"]))[1])

    repeated = compare(named, passage_keys, 1, in_several).withColumnRenamed("answers", "repeated")

    run = "array<struct<start:bigint,length:bigint>>"
    schema = StructType([docs.schema["doc_id"]]).add("n_words", "long")
    schema = schema.add("removed", docs.sparkSession.createDataFrame([], f"r {run}").schema["r"].dataType).add("kept", "string")
    layout = to_arrow_schema(schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, size)
                places, keys = shard.passages(join_answers(row["answers"]))
                _, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
                if len(places):
                    places = places[((join_answers(row["repeated"]) > 0) | (counts > 1))[number]]
                yield cut_words(row, shard, cover(len(shard.values), places, places + size), layout)

    return named.join(repeated, "shard", "left").mapInArrow(finish, schema)


def cut_words(row: dict, shard: Shard, gone: np.ndarray, layout: pa.Schema) -> pa.RecordBatch:
    """A row for each document of a shard, without the words that are ``gone``."""
    n_docs = len(shard.ends)
    n_words = np.bincount(shard.owner, minlength=n_docs)
    starts, stops, owner = removed_runs(gone, np.cumsum(n_words))
    begins = np.cumsum(n_words) - n_words
    # Documents without words end where others do, so runs take their words' document.
    owner = shard.owner[starts] if len(starts) else owner
    runs = pa.StructArray.from_arrays([pa.array(starts - begins[owner]), pa.array(stops - starts)], names=["start", "length"])
    cuts = np.append(0, np.cumsum(np.bincount(owner, minlength=n_docs))).astype(np.int32)
    left = np.flatnonzero(~gone)
    followed = np.append(shard.owner[left][1:] == shard.owner[left][:-1], False)[: len(left)]
    # The white space after a kept word becomes the space before the next one.
    bytes_kept = cover(len(shard.data), shard.starts[left], shard.stops[left] + followed)
    text = np.where(SPACE[shard.data], 32, shard.data).astype(np.uint8)[bytes_kept]
    offsets = np.append(0, np.append(0, np.cumsum(bytes_kept))[shard.ends]).astype(np.int32)
    kept = pa.Array.from_buffers(pa.string(), n_docs, [None, pa.py_buffer(offsets), pa.py_buffer(text.tobytes())])
    arrays = [pa.array(row["doc_ids"], layout.types[0]), pa.array(n_words), pa.ListArray.from_arrays(pa.array(cuts), runs), kept]
    return pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, layout)], schema=layout)
