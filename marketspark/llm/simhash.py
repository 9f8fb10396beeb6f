"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked.  The links
are found by joining a binary trie of the fingerprints with itself: pairs of
nodes go down together, add up the bits in which their paths differ, and are
dropped as soon as there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from marketspark.llm.components import connected_components, spanning_labels
from marketspark.llm.staging import staged

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text, over all its word shingles with repeats.

    A-Z count as a-z; words lie between ASCII white space.  A text of fewer
    words than a shingle has one shingle, the whole sequence; a text without
    words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    counts, n = np.zeros(64, np.int64), len(words) - size + 1
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + size - 1]
        hashes = b"".join([xxh64_digest(b" ".join(s), SEED) for s in zip(*(part[k:] for k in range(size)))])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Each whole text's fingerprint, as a signed 64-bit integer (null text: 0)."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return of(text.cast("binary"))


def trie_links(keys: np.ndarray, shared_bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted, distinct 64-bit keys that share their first
    ``shared_bits`` bits and differ in at most ``max_bits`` of the others.

    A node is a range of keys with a common prefix.  Waiting pairs are taken
    from the deepest level first and in blocks, which bounds memory.
    """
    prefix = keys >> np.uint64(64 - shared_bits)
    starts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    ends = np.append(starts[1:], len(keys))
    several = ends - starts > 1
    nothing = np.zeros(several.sum(), np.int64)
    waiting = [(shared_bits, starts[several], ends[several], starts[several], ends[several], nothing)]
    while waiting:
        depth, a0, a1, b0, b1, bits = waiting.pop()
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            waiting += [(depth, *(x[:half] for x in (a0, a1, b0, b1, bits))), (depth, *(x[half:] for x in (a0, a1, b0, b1, bits)))]
            continue
        # Pairs of single keys need no further levels.
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        near = np.bitwise_count(keys[i] ^ keys[j]) <= max_bits
        yield i[near & (i != j)], j[near & (i != j)]
        a0, a1, b0, b1, bits = (x[~single] for x in (a0, a1, b0, b1, bits))
        if not len(a0) or depth == 64:
            continue
        bit = np.uint64(1 << (63 - depth))
        # Where the keys of a node turn from 0 to 1 in the next bit.
        low = np.uint64(int(bit) - 1)
        a_mid = np.clip(np.searchsorted(keys, (keys[a0] | bit) & ~low), a0, a1)
        b_mid = np.clip(np.searchsorted(keys, (keys[b0] | bit) & ~low), b0, b1)
        same = a0 == b0
        found = [
            (a0, a_mid, b0, b_mid, bits), (a_mid, a1, b_mid, b1, bits), (a0, a_mid, b_mid, b1, bits + 1),
            tuple(x[~same] for x in (a_mid, a1, b0, b_mid, bits + 1)),
        ]
        a0, a1, b0, b1, bits = (np.concatenate(x) for x in zip(*found))
        alive = (a1 > a0) & (b1 > b0) & (bits <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        if alive.any():
            waiting.append((depth + 1, *(x[alive] for x in (a0, a1, b0, b1, bits))))


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    The 64 bits are cut into ``max_bits + 1`` blocks.  Two near fingerprints
    agree in one of them, so a trie that starts with that block has them below
    one node.  Each task joins the tries of its share of the nodes and returns
    a spanning forest: no more links than it has fingerprints.
    """
    cuts = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    value = F.col("fingerprint")
    turned = F.array(*[
        F.struct(
            F.lit(k).alias("turn"),
            # The fingerprint turned left, so that the block comes first.
            (F.shiftleft(value, a).bitwiseOR(F.shiftrightunsigned(value, 64 - a)) if a else value).alias("key"),
            F.shiftrightunsigned(F.shiftleft(value, a), 64 - b + a).alias("block"),
        )
        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ])
    dealt = fingerprints.select(F.explode(turned).alias("t")).select("t.*").repartition("turn", "block").select("turn", "key")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not got:
            return
        turns, rows = (np.concatenate(x) for x in zip(*got))
        for k in np.unique(turns).tolist():
            keys = np.sort(rows[turns == k].view(np.uint64))
            label = np.arange(len(keys))
            for i, j in trie_links(keys, cuts[k + 1] - cuts[k], max_bits):
                label = spanning_labels(len(keys), np.concatenate([np.arange(len(keys)), i]), np.concatenate([label, j])) if len(i) else label
            linked = np.flatnonzero(label != np.arange(len(keys)))
            if cuts[k]:
                a = np.uint64(cuts[k])
                keys = (keys >> a) | (keys << (np.uint64(64) - a))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[linked].view(np.int64)), pa.array(keys[label[linked]].view(np.int64))], names=["a", "b"]
            )

    return dealt.mapInArrow(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and component (doc_id, fingerprint, component_id).

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; a component is all that links connect, named by its
    smallest doc_id.  Empty and null texts share the fingerprint 0.  Every row
    of ``docs`` gives a row, repeated and null ids included; a component whose
    ids are all null is null.
    """
    prints = staged(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    classes = staged(classes, "fingerprint-classes")
    # A component is first named by a fingerprint, then by its smallest document.
    parts = connected_components(near_fingerprints(classes.select("fingerprint"), max_bits))
    named = classes.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
