"""Whole texts packed into shards, and keys compared across shards.

A shard is one row: a few megabytes of text with the ids and sizes of its
documents.  What a shard needs to know of the others is asked with sorted keys:
they are cut into ranges, each range is compared in one task, and one byte
comes back for each key.  A key goes out once for each shard however often it
occurs there, so no range gets more than one for each shard and key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from marketspark.llm.staging import staged

SHARD_BYTES = 4 << 20
KEYS_PER_RANGE = 1 << 20

FACTOR = 0x9E3779B97F4A7C15
BLOCK = 1 << 18
"""Positions hashed at once; they stay in the processor's cache."""


def pack(docs: DataFrame) -> DataFrame:
    """Write ``docs`` (doc_id, text) as shards: shard, doc_ids, sizes, data.

    ``data`` holds the UTF-8 texts one after another, compressed; ``sizes`` are
    their lengths in bytes.  A null text is taken as empty.  A document is
    never cut, so the largest one must fit a task.
    """
    schema = StructType().add("shard", "long").add("doc_ids", ArrayType(docs.schema["doc_id"].dataType))
    schema = schema.add("sizes", ArrayType(StructType().add("n", "long")["n"].dataType)).add("data", "binary")
    layout = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, press = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=3)
        ids, texts, size = [], [], 0

        def full() -> pa.RecordBatch:
            row = (shard, ids, [len(t) for t in texts], press.compress(b"".join(texts)))
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, layout)], schema=layout)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= SHARD_BYTES:
                    yield full()
                    shard, ids, texts, size = shard + 1, [], [], 0
        if ids:
            yield full()

    return staged(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema), "shards")


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A shard's bytes, and the place where each of its documents ends."""
    return np.frombuffer(zstandard.decompress(row["data"]), np.uint8), np.cumsum(np.array(row["sizes"], np.int64))


def compare(shards: DataFrame, keys_of: Callable[[dict], np.ndarray], width: int, judge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Compare keys across shards: (shard, answers), one byte for each key.

    ``keys_of(row)`` gives a shard's distinct keys, sorted, as rows of ``width``
    unsigned 64-bit numbers, the first of them evenly spread.  ``judge(keys,
    shard)`` gets the keys of one range from all shards.  ``answers`` holds the
    ranges' bytes in order, to be put together with ``join_answers``.
    """
    spark = shards.sparkSession
    text_bytes = shards.select(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).agg(F.sum("n")).first()[0] or 0
    # At most about a key for every four bytes of text.
    ranges = max(text_bytes / 4 / KEYS_PER_RANGE, int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    bits = math.ceil(math.log2(ranges))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.ascontiguousarray(keys_of(row)).reshape(-1, width)
                cuts = np.searchsorted(keys[:, 0], np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
                parts = [(k, p.tobytes()) for k, p in enumerate(np.split(keys, cuts)) if len(p)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in parts], pa.int32()), pa.array([row["shard"]] * len(parts), pa.int64()), pa.array([p for _, p in parts], pa.binary())],
                    names=["range", "shard", "keys"],
                )

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(k, np.uint64).reshape(-1, width) for k in rows["keys"]]
        sizes = [len(p) for p in parts]
        found = judge(np.concatenate(parts), np.repeat(np.arange(len(parts)), sizes)).astype(np.uint8)
        return pd.DataFrame({"shard": rows["shard"], "range": rows["range"], "answers": [a.tobytes() for a in np.split(found, np.cumsum(sizes)[:-1])]})

    dealt = shards.mapInArrow(split, "range int, shard bigint, keys binary")
    answers = dealt.groupBy("range").applyInPandas(answer, "shard bigint, range int, answers binary")
    return answers.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("range", "answers"))).getField("answers").alias("answers"))


def join_answers(answers: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(answers or []), np.uint8)


def in_several(keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Which keys more than one shard has: found by binary search among those that occur twice."""
    ordered = np.sort(keys[:, 0])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys[:, 0]), len(twice) - 1)] == keys[:, 0]


class Powers:
    """Powers of an odd factor and of its inverse, modulo 2**64, as far as asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, f, np.uint64)])) for f in (FACTOR, pow(FACTOR, -1, 1 << 64))
            )
        return self.up[:n], self.down[:n]


powers = Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of a sequence of 64-bit numbers, from running sums."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers.get(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """The hash of each stretch of ``size`` items, by its start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each stretch, its length included."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))
"""A number for each byte, so that sums over similar texts differ in all bits."""


def removed_runs(covered: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal covered runs that cross no end: start, end and number of the document."""
    edges = np.zeros(len(covered) + 1, np.int8)
    edges[: len(covered)] = covered
    edges[1:] -= covered
    bounds = np.flatnonzero(edges)
    inner = ends[(ends > 0) & (ends < len(covered))]
    inner = np.unique(inner[covered[inner] & covered[inner - 1]])
    starts, stops = (np.sort(np.concatenate([b, inner])) for b in (bounds[edges[bounds] > 0], bounds[edges[bounds] < 0]))
    return starts, stops, np.searchsorted(ends, starts, side="right")


def cover(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the stretches."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0
