"""Language identification by the nearest centroid.

A text becomes a vector of its letter trigrams, weighted by TF-IDF and scaled
to length one.  Each language has several centroids, found by clustering its
sample.  A text takes the language of the centroid with the highest cosine;
one that lies too far from all of them is marked as rejected.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.staging import staged

BUCKETS = 1 << 13
UNKNOWN = "und"
BROADCAST_LANGUAGES = 100_000
LETTERS_AT_ONCE = 1 << 20


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed trigrams of a text's lower-case words, word borders included."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), LETTERS_AT_ONCE):
        part = text[max(0, at - 2) : at + LETTERS_AT_ONCE].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(letters()[codes], codes, 0)
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        mixed = (a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77)) ^ (c * np.uint32(0xC2B2AE3D))
        mixed = (mixed ^ (mixed >> 15)) * np.uint32(0x27D4EB2F)
        counts += np.bincount((mixed >> 19)[b > 0], minlength=BUCKETS)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one, by row; all zero where a row has no letter."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of at most ``k`` clusters by cosine; each start is the row farthest from those before."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, 1)
        sums = np.stack([vectors[nearest == c].sum(0) for c in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit(docs: DataFrame, sample_docs: int = 400, clusters: int = 3, far_quantile: float = 0.001) -> dict:
    """Learn centroids from labelled documents (doc_id, text, lang).

    At most ``sample_docs`` documents of each language are used, those whose
    ids hash lowest.  ``far_quantile`` of a language's sample lies beyond the
    distance at which a text counts as rejected.  Rows without lang or without
    a letter teach nothing.
    """
    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    order = F.xxhash64("doc_id")
    sizes = staged(labelled.groupBy("lang").agg(F.count("*").alias("n")), "language-sizes")
    if sizes.count() <= BROADCAST_LANGUAGES:  # else whole texts are dealt out by language
        sizes = F.broadcast(sizes)
    # Twice the wanted share of ids passes first, so that few whole texts are ordered.
    share = F.greatest(F.lit(2.0 * sample_docs), F.lit(sample_docs + 100.0)) / F.col("n")
    passing = labelled.join(sizes, "lang").where(F.pmod(order, F.lit(1_000_003)) < share * 1_000_003)
    by_hash = Window.partitionBy("lang").orderBy(F.pmod(order, F.lit(1_000_003)), order, "text")
    chosen = passing.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample_docs)
    sample = staged(chosen.select("lang", "text"), "language-sample")

    def document_counts(key, rows: pd.DataFrame) -> pd.DataFrame:
        found = sum((trigram_counts(t) > 0).astype(np.int64) for t in rows["text"])
        return pd.DataFrame({"lang": [key[0]], "n": [len(rows)], "counts": [found]})

    known = sample.groupBy("lang").applyInPandas(document_counts, "lang string, n bigint, counts array<bigint>").collect()
    n = sum(r["n"] for r in known)
    idf = np.log((1 + n) / (1 + np.sum([r["counts"] for r in known] or [np.zeros(BUCKETS)], axis=0))) + 0.1

    def centroids(key, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = weighted(np.stack([trigram_counts(t) for t in rows["text"]]), idf)
        vectors = vectors[vectors.any(1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centres = cluster(vectors, clusters)
        least = float(np.quantile((vectors @ centres.T).max(1), far_quantile))
        return pd.DataFrame({"lang": key[0], "centroid": list(centres), "least": least})

    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<double>, least double").collect()
    found.sort(key=lambda r: (r["lang"], r["centroid"]))
    return {
        "idf": idf,
        "langs": [r["lang"] for r in found],
        "centroids": np.array([r["centroid"] for r in found]).reshape(-1, BUCKETS),
        "least": np.array([r["least"] for r in found]),
    }


def identify(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add the column ``language`` (in place of one so called): a struct of lang, score and rejected.

    ``score`` is the cosine to the nearest centroid.  ``rejected`` tells that
    it is lower than that of nearly all of the language's sample.  A null text,
    or one without a letter, has the language ``und`` and the score 0, as has
    every text if nothing was learned.
    """

    @F.arrow_udf("struct<lang string, score double, rejected boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores, far = [], [], []
        for value in texts:
            counts = trigram_counts(value.as_py() or "")
            if not model["langs"] or not counts.any():
                langs.append(UNKNOWN), scores.append(0.0), far.append(True)
                continue
            cosines = model["centroids"] @ weighted(counts, model["idf"])
            best = int(np.argmax(cosines))
            langs.append(model["langs"][best])
            scores.append(float(np.clip(cosines[best], 0, 1)))
            far.append(bool(cosines[best] < model["least"][best]))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(far, pa.bool_())],
            names=["lang", "score", "rejected"],
        )

    return docs.withColumn("language", nearest(F.col(text)))
