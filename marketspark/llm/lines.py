"""Removal of repeated runs of lines across documents.

The corpus is taken as one long sequence of lines.  Prefix doubling gives all
places whose next 1, 2, 4, ... lines are the same one name: the suffixes with
one name form an interval of the suffix array whose common prefix is at least
that long.  Only places in an interval of two or more go on to the next round,
so the rounds end at the longest repeated run.  In each interval the first
place keeps its lines, and the later ones lose theirs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from marketspark.llm.staging import staged

PLACE = ("doc_id", "row", "line")
WORD = r"[^ \t-\r]+"


def name_runs(runs: DataFrame, keys: list[str], *more: str) -> DataFrame:
    """Keep the runs whose ``keys`` occur twice or more, with the first of their places as ``first``."""
    names = runs.groupBy(*keys).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Read from files, the names no longer hinder Spark from splitting a very common line's places over tasks.
    return runs.join(staged(names.drop("n"), "line-names"), keys).select(*PLACE, "n_words", "first", *more)


def repeated_runs(lines: DataFrame) -> DataFrame:
    """All runs of 1, 2, 4, ... ``lines`` (doc_id, row, line, n_words, keys ...) that occur twice or more.

    Returns doc_id, row, line, n_words, first (the earliest place with the same
    lines) and length.
    """
    keys = [c for c in lines.columns if c not in (*PLACE, "n_words")]
    length, level = 1, staged(name_runs(lines, keys), "line-runs")
    found = level.withColumn("length", F.lit(1))
    while not level.isEmpty():
        after = level.select("row", (F.col("line") - length).alias("line"), F.col("n_words").alias("more"), F.col("first").alias("next"))
        longer = level.join(after, ["row", "line"]).withColumn("n_words", F.col("n_words") + F.col("more"))
        longer = longer.select(*PLACE, "n_words", F.col("first").alias("start"), "next")
        length, level = 2 * length, staged(name_runs(longer, ["start", "next"]), "line-runs")
        found = found.union(level.withColumn("length", F.lit(length)))
    return found


def least_runs(min_words: int) -> Callable[[Column], Column]:
    """A function of the word counts of a text's lines: the shortest runs of two lines or
    more with ``min_words`` words that begin or end at a line with fewer.  ``power`` is the
    largest power of two up to a run's length.

    A line lies in a repeated run with so many words just if it has them itself,
    or one of these runs around it is repeated: the run goes on far enough
    either before the line or after it.
    """

    @F.arrow_udf(ArrayType(StructType().add("line", LongType()).add("length", LongType()).add("power", LongType())))
    def find(counts: pa.Array) -> pa.Array:
        found = []
        for words in counts:
            words = words.values.to_numpy(zero_copy_only=False) if words.is_valid else np.empty(0, np.int64)
            before = np.concatenate([[0], np.cumsum(words)])
            short = np.flatnonzero(words < min_words)
            ends = np.searchsorted(before, before[short] + min_words)
            starts = np.searchsorted(before, before[short + 1] - min_words, "right") - 1
            runs = [(a, b - a) for a, b in zip(short.tolist(), ends.tolist()) if b < len(before)]
            runs += [(a, b + 1 - a) for a, b in zip(starts.tolist(), short.tolist()) if a >= 0]
            found.append([{"line": a, "length": n, "power": 1 << n.bit_length() - 1} for a, n in sorted(set(runs))])
        return pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in ("line", "length", "power")])))

    return find


def repeated_least_runs(whole: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """Those of the ``least_runs`` of all texts that occur twice or more, as ``repeated_runs`` returns them."""
    counts = F.transform(F.split("doc.text", "\n"), lambda line: F.regexp_count(line, F.lit(WORD)))
    least = whole.select(F.col("doc.doc_id").alias("doc_id"), "row", F.explode(least_runs(min_words)(counts)).alias("run"))
    least = least.select("doc_id", "row", "run.*", F.lit(min_words).alias("n_words"))
    # The name of the run's first lines, and that of its last ones.
    named = runs.select("row", F.col("line").alias("at"), F.col("length").alias("power"), F.col("first").alias("name"))
    for key, at in (("start", F.col("line")), ("next", F.col("line") + F.col("length") - F.col("power"))):
        least = least.withColumn("at", at).join(named.withColumnRenamed("name", key), ["row", "at", "power"]).drop("at")
    least = staged(least, "least-line-runs")
    return name_runs(least.withColumn("size", F.col("length")), ["size", "power", "start", "next"], "length")


@F.arrow_udf(StructType().add("text", StringType()).add("removed", LongType()))
def without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text less the lines in its runs (line, length), and how many those were."""
    kept, gone = [], []
    for text, runs in zip(texts, removed, strict=True):
        text, n = text.as_py(), 0
        if runs.is_valid and text is not None:
            lines = text.split("\n")
            ends = np.zeros(len(lines) + 1, np.int64)
            for run in runs.as_py():
                ends[run["line"]] += 1
                ends[run["line"] + run["length"]] -= 1
            covered = np.cumsum(ends)[:-1] > 0
            text, n = "\n".join(line for line, c in zip(lines, covered) if not c), int(covered.sum())
        kept.append(text)
        gone.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(gone, pa.int64())], names=["text", "removed"])


def remove_repeated_lines(docs: DataFrame, min_words: int = 3) -> DataFrame:
    """``docs`` (doc_id, text, any more columns) with later copies of repeated lines removed.

    A run of lines goes, whole, if it has at least ``min_words`` words and occurs
    earlier: in a document with a smaller doc_id (null first), or further up.
    Lines must agree in every byte.  The column ``removed_lines`` tells how many
    went.  All rows stay; a text that loses every line becomes empty, and a
    null text stays null.
    """
    whole = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    whole = staged(whole, "line-documents")
    lines = whole.select(F.col("doc.doc_id").alias("doc_id"), "row", F.posexplode(F.split("doc.text", "\n")).alias("line", "text"))
    keyed = lines.select(
        *PLACE,
        F.regexp_count("text", F.lit(WORD)).alias("n_words"),
        F.xxhash64("text").alias("hash"), F.hash("text").alias("check"), F.octet_length("text").alias("size"),
    )
    runs = repeated_runs(keyed)
    runs = runs.unionByName(repeated_least_runs(whole, runs, min_words))
    later = runs.where(F.col("first") < F.struct(*PLACE)).where(F.col("n_words") >= min_words)
    removed = later.groupBy("row").agg(F.collect_list(F.struct("line", "length")).alias("runs"))
    new = whole.join(removed, "row", "left").withColumn("new", without_lines(F.col("doc.text"), F.col("runs")))
    columns = [F.col("new.text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return new.select(*columns, F.col("new.removed").alias("removed_lines"))
