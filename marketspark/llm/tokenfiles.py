"""Token files with random access to any token.

A file holds the ids of many documents one after another as directly
addressable codes.  Every id is cut into 8-bit chunks, lowest first, and all
chunks of one level lie together.  A bitmap per level says which ids go on to
the next level, and a rank directory counts its set bits up to every 512th, so
the chunks of any id, or run of ids, are found without decoding others.

Layout, all numbers little-endian unsigned 32-bit: the number of levels; per
level its number of entries; then per level its chunks, bitmap and directory.
The last level has neither bitmap nor directory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from marketspark.llm.bpe import Pieces, byte_letters, split_words
from marketspark.llm.staging import staged

BLOCK_BITS = 512
FILE_TOKENS = 1 << 20
KEPT_WORDS = 600_000
GROUP_CHARACTERS = 1 << 20
BROADCAST_FILES = 1_000_000
LATIN_WORD = re.compile("[!-~\xa1-\xac\xae-\u012f\u0131-\u02ff]+")
"""Words without combining marks, before or after lower-casing, so that normalising them only lowers their letters."""

FILE_SCHEMA = "part int, file int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, codes binary"


def write_codes(ids: np.ndarray) -> bytes:
    """Lay out ids (unsigned, below 2**32) as directly addressable codes."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        chunks = (rest & 255).astype(np.uint8)
        more = rest > 255
        levels.append((chunks, more))
        if not more.any():
            break
        rest = rest[more] >> 8
    parts = [np.array([len(levels), *(len(c) for c, _ in levels)], "<u4").tobytes()]
    for chunks, more in levels[:-1]:
        bitmap = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.int64)
        parts += [chunks.tobytes(), bitmap.tobytes(), (np.cumsum(counts) - counts).astype("<u4").tobytes()]
    return b"".join([*parts, levels[-1][0].tobytes()])


class Codes:
    """Random access to the ids in a token file."""

    def __init__(self, data: bytes):
        n_levels = int(np.frombuffer(data, "<u4", 1)[0])
        sizes = np.frombuffer(data, "<u4", n_levels, 4).tolist()
        at, self.levels = 4 + 4 * n_levels, []
        for k, n in enumerate(sizes):
            chunks = np.frombuffer(data, np.uint8, n, at)
            at += n
            bitmap = directory = None
            if k < n_levels - 1:
                bitmap = np.frombuffer(data, np.uint8, -(-n // 8), at)
                at += len(bitmap)
                directory = np.frombuffer(data, "<u4", -(-n // BLOCK_BITS), at)
                at += 4 * len(directory)
            self.levels.append((chunks, bitmap, directory))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to, not including, ``stop``."""
        ids = np.zeros(max(0, stop - start), np.uint32)
        places = slice(None)
        for k, (chunks, bitmap, directory) in enumerate(self.levels):
            if start >= stop:
                break
            ids[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * k)
            if bitmap is None:
                break
            block = start // BLOCK_BITS
            bits = np.unpackbits(bitmap[block * BLOCK_BITS // 8 : -(-stop // 8)], bitorder="little")
            before, more = np.split(bits[: stop - block * BLOCK_BITS], [start - block * BLOCK_BITS])
            more = np.flatnonzero(more)
            places = more if k == 0 else places[more]
            start = int(directory[block]) + int(before.sum())
            stop = start + len(more)
        return ids

    def __getitem__(self, place: int) -> int:
        return int(self.slice(place, place + 1)[0])


class WordIds:
    """White-space separated word -> token ids, asked of the tokenizers library.

    The vocabulary must drop white space; then a text's ids are those of its
    words, and each word is encoded once.  Many words differ only in capitals
    or punctuation, so a lower-casing vocabulary with word ends is asked only for
    the pieces of new Latin words that it merges on their own.  Ids are kept as
    little-endian unsigned integers of type ``kind``.
    """

    def __init__(self, spec: str, kind: str):
        self.kind = np.dtype(kind)
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        # The library cuts a text at a token like this before anything else, so words beside it are encoded on their own.
        self.border, self.between = next((i, t.content) for i, t in added.items() if not (t.lstrip or t.rstrip or t.single_word or t.normalized))

        layout = json.loads(spec)
        suffix = layout["model"].get("end_of_word_suffix")
        steps = [step["type"] for step in (layout["normalizer"] or {}).get("normalizers", [])]
        self.pieces = Pieces(layout) if suffix and steps == ["NFC", "Replace", "Lowercase"] else None
        if self.pieces:
            # Pieces are normalised already; what is left to the library is to merge them.
            self.merger = Tokenizer(self.tokenizer.model)
            self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self.letters = dict(enumerate(byte_letters()))
            names = layout["model"]["vocab"]
            self.ends_piece = np.zeros(max(names.values()) + 1, bool)
            self.ends_piece[[i for token, i in names.items() if token.endswith(suffix)]] = True

    def _library(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        return np.array((tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _remember(self, texts: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        width, ids = self.kind.itemsize, ids.tobytes()
        spans = zip((width * starts).tolist(), (width * ends).tolist(), strict=True)
        self.known.update(zip(texts, [ids[a:b] for a, b in spans], strict=True))

    def learn(self, words: set[str]) -> None:
        """Encode words, many as one text."""
        latin = set(filter(LATIN_WORD.fullmatch, words)) if self.pieces else set()
        self._learn_pieces({word: self.pieces(word) for word in latin})
        if new := list(words - latin):
            ids = self._library(self.between.join([*new, ""]))
            ends = np.flatnonzero(ids == self.border)
            self._remember(new, ids, np.concatenate([[0], ends[:-1] + 1]), ends)

    def _learn_pieces(self, cut: dict[str, list[str]]) -> None:
        """Encode the pieces not met before as one text, and put the words together."""
        known = self.known
        if new := list(set(chain.from_iterable(cut.values())).difference(known)):
            letters = [p if p.isascii() else p.encode().decode("latin-1").translate(self.letters) for p in new]
            ids = self._library(" ".join(letters), self.merger)
            ends = np.flatnonzero(self.ends_piece[ids]) + 1
            self._remember(new, ids, np.concatenate([[0], ends[:-1]]), ends)
        for word, pieces in cut.items():
            known[word] = known[pieces[0]] if len(pieces) == 1 else b"".join([known[piece] for piece in pieces])

    def encode(self, texts: list[str], end_id: int) -> Iterator[bytes]:
        """The ids of each text, followed by ``end_id``.  New words are learned for many texts at once."""
        end = np.array(end_id, self.kind).tobytes()
        size, group = 0, []
        for text in texts:
            # A text that names a special token goes to the library whole.
            special = "<" in text and any(s in text for s in self.special)
            group.append(text if special else split_words(text))
            size += len(text)
            if size >= GROUP_CHARACTERS:
                yield from self._encode_group(group, end)
                size, group = 0, []
        yield from self._encode_group(group, end)

    def _encode_group(self, group: list[str | list[str]], end: bytes) -> Iterator[bytes]:
        words = set(chain.from_iterable(part for part in group if isinstance(part, list)))
        if new := words.difference(self.known):
            if len(self.known) + len(new) > KEPT_WORDS:
                self.known.clear()
                new = words
            self.learn(new)
        for part in group:
            ids = b"".join(map(self.known.__getitem__, part)) if isinstance(part, list) else self._library(part).tobytes()
            yield ids + end


@lru_cache(maxsize=1)
def word_ids(spec: str, kind: str) -> WordIds:
    """The worker's own words, kept from batch to batch."""
    return WordIds(spec, kind)


def narrowest_kind(spec: str, end_id: int) -> str:
    """Two bytes for each id where the vocabulary allows it, else four."""
    layout = json.loads(spec)
    highest = max(end_id, *layout["model"]["vocab"].values(), *(t["id"] for t in layout["added_tokens"]))
    return "<u2" if highest < 1 << 16 else "<u4"


def token_bytes(text: Column, spec: str, end_id: int, kind: str) -> Column:
    """Each whole text's ids and the end id, as little-endian unsigned integers
    of type ``kind``.  A null text is taken as empty."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        found = word_ids(spec, kind).encode([t or "" for t in texts.to_pylist()], end_id)
        return pa.array(list(found), pa.binary())

    return encode(text)


def write_token_files(docs: DataFrame, path: str, spec: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write its token files in ascending doc_id order.

    Documents without an id come first; those that share an id lie next to
    each other, ordered by their ids.  The files are the rows of a Parquet
    table, so any storage that Spark writes can hold them and a failed task
    leaves none behind.  ``part`` and ``file`` give their order.
    """
    kind = narrowest_kind(spec, end_id)
    width = np.dtype(kind).itemsize
    coded = staged(docs.select("doc_id", token_bytes(F.col("text"), spec, end_id, kind).alias("tokens")), "tokens", "zstd")
    ordered = coded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "tokens")

    def to_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids.cache_clear()  # all texts are encoded; the worker's memory is needed for the files
        part, file = TaskContext.get().partitionId(), 0
        doc_ids, tokens, size = [], [], 0

        def full() -> pa.RecordBatch:
            lengths = [len(t) // width for t in tokens]
            row = (part, file, doc_ids, lengths, sum(lengths), write_codes(np.frombuffer(b"".join(tokens), kind)))
            types = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            names = ("part", "file", "doc_ids", "lengths", "n_tokens", "codes")
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names=names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                tokens.append(ids.as_py())
                size += len(tokens[-1]) // width
                if size >= FILE_TOKENS:
                    yield full()
                    doc_ids, tokens, size, file = [], [], 0, file + 1
        if doc_ids:
            yield full()

    ordered.mapInArrow(to_files, FILE_SCHEMA).write.parquet(path, compression="zstd")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids, read from the token files by their place.

    Returns doc_id, start (ids of all documents before it) and tokens
    (little-endian unsigned 32-bit integers).
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each file of about a million tokens.
    starts = files.select("part", "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = Codes(row["codes"])
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                tokens = [codes.slice(a, b).astype("<u4").tobytes() for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                n = len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["file"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(begins, pa.int64()), pa.array(tokens, pa.binary())],
                    names=["part", "file", "doc_id", "offset", "tokens"],
                )

    documents = files.select("part", "file", "doc_ids", "lengths", "codes").mapInArrow(
        to_documents, "part int, file int, doc_id bigint, offset bigint, tokens binary"
    )
    if starts.count() <= BROADCAST_FILES:  # else the join deals both sides out
        starts = F.broadcast(starts)
    return documents.join(starts, ["part", "file"]).select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "tokens"
    )
