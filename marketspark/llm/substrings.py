"""Removal of byte strings that occur twice or more in a corpus.

Texts are packed into shards.  A shard's suffix array is refined by prefix
doubling within groups of equal suffixes (Larsson and Sadakane), and common
prefixes of neighbours carry over from one position to the next (Kasai); both
tell which strings the shard has twice.  Strings that several shards have are
found by merging the shards' sorted keys with binary search.

To keep out what cannot repeat, every start is assigned to an anchor: the
short string with the smallest hash within the start's long one.  Equal long
strings have equal anchors, so only text around repeated anchors goes into the
arrays.  Starts that lie side by side and share an anchor form a region; a
region that two shards have whole is settled by one key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketspark.llm.shards import BLOCK, BYTE_VALUES, Hashes, compare, cover, in_several, join_answers, pack, removed_runs, unpack
from marketspark.llm.staging import staged

SHARED, SENT = 1, 2


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def regions(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor and hash of each region of a shard."""
    short = max(1, size // 4)
    found = []
    for low in range(0, len(data) - size + 1, BLOCK):
        part = data[low : low + BLOCK + size - 1]
        n = len(part) - size + 1
        hashes = Hashes(BYTE_VALUES[part])
        keys = hashes.windows(short)
        places = np.uint64((1 << 20) - 1)
        # Of equal hashes the leftmost counts.
        anchor = (sliding_least((keys & ~places) | np.arange(len(keys), dtype=np.uint64), size - short + 1) & places).astype(np.int64)
        # A string that runs on into the next document is none.
        inner = ends[np.searchsorted(ends, low, side="right") : np.searchsorted(ends, low + len(part), side="left")] - low
        whole = ~cover(n, np.clip(inner - size + 1, 0, n), np.minimum(inner, n))
        new = np.ones(n, bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, n))
        starts, counts = starts[whole[starts]], counts[whole[starts]]
        found.append((starts + low, counts, keys[anchor[starts]], hashes.stretches(starts, starts + counts + size - 1)))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def distinct_pairs(anchors: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (anchor, hash) pairs in order, and the number of each region's pair."""
    order = np.lexsort((hashes, anchors))
    pairs = np.stack([anchors[order], hashes[order]], 1)
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]).any(1)
    number = np.empty(len(pairs), np.int64)
    number[order] = np.cumsum(new) - 1
    return pairs[new], number


def judge_regions(keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """SHARED: several shards have the region.  SENT: its anchor also lies in other
    regions of other shards, and this shard is the one to compare its strings."""
    order = np.lexsort((shard, keys[:, 1], keys[:, 0]))
    anchor, region, owner = keys[order, 0], keys[order, 1], shard[order]
    new_anchor, new = np.ones(len(order), bool), np.ones(len(order), bool)
    new_anchor[1:] = anchor[1:] != anchor[:-1]
    new[1:] = new_anchor[1:] | (region[1:] != region[:-1])
    heads = np.flatnonzero(new_anchor)
    group = np.cumsum(new_anchor) - 1
    several = (np.add.reduceat(new, heads, dtype=np.int64) > 1) & (np.minimum.reduceat(owner, heads) != np.maximum.reduceat(owner, heads))
    found = np.zeros(len(order), np.uint8)
    sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
    found[order] = SHARED * (np.repeat(sizes, sizes) > 1) | SENT * (new & several[group])
    return found


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in order of their first ``depth`` bytes, then of place."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key, known = np.zeros(n, np.uint64), min(4, depth)
    for k in range(known):
        key = (key << np.uint64(8)) | padded[k : k + n]
    packed = np.sort((key << np.uint64(32)) | np.arange(n, dtype=np.uint64))
    order, key = (packed & np.uint64(0xFFFFFFFF)).astype(np.int64), packed >> np.uint64(32)
    rank = np.zeros(n + depth + 1, np.int64)  # what lies past the end ranks lowest
    slots, new = np.arange(n), np.ones(n, bool)
    new[1:] = key[1:] != key[:-1]
    while True:
        heads = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = heads + 1
        # Groups of one are in place.
        alone = new & np.append(new[1:], True)
        slots, heads = slots[~alone], heads[~alone]
        if known >= depth or not len(slots):
            return order
        step = min(known, depth - known)
        known += step
        own = order[slots]
        key = (heads << 32) | rank[own + step]
        by = np.argsort(key, kind="stable")
        order[slots], key = own[by], key[by]
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, as far as ``depth`` tells.

    If two neighbours' successors are neighbours again, these share one byte
    less; only where such a chain begins are texts compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    head = np.ones(n, bool)
    head[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] < 0)
    heads = np.flatnonzero(head)
    chain = np.diff(np.append(heads, n))
    shared, left = np.zeros(len(heads), np.int64), np.flatnonzero(before[heads] >= 0)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray((n + 1,), "<u8", padded, strides=(1,))
    while len(left):
        a = heads[left] + shared[left]
        b = before[heads[left]] + shared[left]
        inside = np.maximum(a, b) < n
        left, a, b = left[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) >> 3).astype(np.int64)
        shared[left] += np.minimum(same, n - np.maximum(a, b))
        left = left[(same == 8) & (shared[left] < chain[left] + depth)]
    number = np.cumsum(head) - 1
    carried = np.maximum(shared[number] - (np.arange(n) - heads[number]), 0)
    return carried[order]


def search_shard(row: dict, size: int) -> dict:
    """What a shard finds out about its strings, given the answers about its regions.

    Returns the runs of starts known to repeat, the distinct keys to compare
    with other shards, and the starts that wait for the answers.
    """
    data, ends = unpack(row)
    starts, counts, anchors, hashes = regions(data, ends, size)
    pairs, number = distinct_pairs(anchors, hashes)
    answers = join_answers(row["answers"])[number]
    own = np.unique(pairs[number, 0], return_inverse=True, return_counts=True)
    twice = own[2][own[1]] > 1 if len(number) else np.zeros(0, bool)
    chosen = twice | (answers & SENT > 0)
    n = len(data)
    known = cover(n, starts[answers & SHARED > 0], (starts + counts)[answers & SHARED > 0])
    wanted = cover(n, starts[chosen], (starts + counts)[chosen])
    places = np.flatnonzero(cover(n, starts[chosen], (starts + counts)[chosen] + size - 1))
    keys, waiting, number = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    if len(places):
        text = data[places]
        order = suffix_array(text, size)
        group = np.cumsum(common_prefixes(text, order, size) < size)
        real = wanted[places[order]]
        group, order = group[real], order[real]
        members = np.bincount(group)
        known[places[order[members[group] > 1]]] = True
        sent = cover(n, starts[answers & SENT > 0], (starts + counts)[answers & SENT > 0])[places[order]]
        group, order = group[sent], order[sent]
        # One key for each group of equal strings.
        first = np.unique(group, return_index=True, return_inverse=True)
        keys, position = np.unique(window_keys(text, order[first[1]], size), return_inverse=True)
        open_ = ~known[places[order]]
        waiting, number = places[order[open_]], position[first[2]][open_]
        by = np.argsort(waiting)
        waiting, number = waiting[by], number[by]
    first, last, _ = removed_runs(known, np.array([n]))
    press = zstandard.ZstdCompressor(level=1).compress
    small = {"known": np.stack([first, last - first]), "waiting": np.diff(waiting, prepend=0), "numbers": number}
    return {k: press(v.astype("<u4").tobytes()) for k, v in small.items()} | {"keys": keys.tobytes()}


def window_keys(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each start."""
    keys = np.empty(len(starts), np.uint64)
    for low in range(0, len(text), BLOCK):
        here = (starts >= low) & (starts < low + BLOCK)
        if here.any():
            keys[here] = Hashes(BYTE_VALUES[text[low : low + BLOCK + size - 1]]).windows(size)[starts[here] - low]
    return keys


def remove_repeated_strings(docs: DataFrame, size: int = 200) -> DataFrame:
    """``docs`` (doc_id, text) less each byte in a string of ``size`` bytes that also starts elsewhere.

    Returns doc_id, n_bytes, removed (array of the maximal removed runs: start,
    length) and kept (the other bytes; they may cut a character).  All copies
    go, the first one too; copies may overlap and lie in one document, and
    none crosses the end of a text.  A null text is taken as empty.  Every row
    gives a row.  Strings in different shards are compared by 64-bit hashes.
    """
    shards = pack(docs)

    def region_keys(row: dict) -> np.ndarray:
        return distinct_pairs(*regions(*unpack(row), size)[2:])[0]

    answered = shards.join(compare(shards, region_keys, 2, judge_regions), "shard", "left")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = search_shard(row, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]], pa.int64()), pa.array([[len(found["keys"]) // 8]], pa.list_(pa.int64())), *(pa.array([v], pa.binary()) for v in found.values())],
                    names=["shard", "sizes", *found],
                )

    marks = staged(answered.mapInArrow(search, "shard bigint, sizes array<bigint>, known binary, waiting binary, numbers binary, keys binary"), "string-marks")
    answers = compare(marks.select("shard", "sizes", "keys"), lambda row: np.frombuffer(row["keys"], np.uint64), 1, in_several)
    marked = marks.drop("keys", "sizes").join(answers, "shard", "left")

    run = "array<struct<start:bigint,length:bigint>>"
    schema = StructType([docs.schema["doc_id"]]).add("n_bytes", "long")
    schema = schema.add("removed", docs.sparkSession.createDataFrame([], f"r {run}").schema["r"].dataType).add("kept", "binary")
    layout = to_arrow_schema(schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, ends = unpack(row)
                known, waiting, number = (np.frombuffer(zstandard.decompress(row[k]), "<u4").astype(np.int64) for k in ("known", "waiting", "numbers"))
                first, length = known.reshape(2, -1)
                more = np.cumsum(waiting)[join_answers(row["answers"])[number] > 0] if len(number) else waiting
                gone = cover(len(data), np.concatenate([first, more]), np.concatenate([first + length - 1, more]) + size)
                yield cut_documents(row, data, ends, gone, layout)

    return shards.join(marked, "shard").mapInArrow(finish, schema)


def cut_documents(row: dict, data: np.ndarray, ends: np.ndarray, gone: np.ndarray, layout: pa.Schema) -> pa.RecordBatch:
    """A row for each document of a shard, without the bytes that are ``gone``."""
    starts, stops, owner = removed_runs(gone, ends)
    begins = ends - np.array(row["sizes"], np.int64)
    runs = pa.StructArray.from_arrays([pa.array(starts - begins[owner]), pa.array(stops - starts)], names=["start", "length"])
    cuts = np.append(0, np.cumsum(np.bincount(owner, minlength=len(ends)))).astype(np.int32)
    lengths = np.append(0, np.cumsum(~gone))
    kept = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, lengths[ends]).astype(np.int32)), pa.py_buffer(data[~gone].tobytes())])
    arrays = [pa.array(row["doc_ids"], layout.types[0]), pa.array(row["sizes"], pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), runs), kept]
    return pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, layout)], schema=layout)
