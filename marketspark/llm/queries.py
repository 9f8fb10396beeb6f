"""The corpus jobs with their production settings: (spark, root) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import bpe, decontaminate, langid, lines, manifest, quality, recompression, simhash, substrings, tokenfiles, toxicity, whitening
from marketspark.session import fresh_path

END_ID = 2


def tokenizer_spec() -> str:
    return bpe.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and give a digest of both."""
    spec = tokenizer_spec()
    ids = documents(spark, root).select("doc_id", bpe.encode(F.col("text"), spec).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), spec).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and its component of near-duplicates."""
    found = simhash.near_duplicates(documents(spark, root), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, and read each document's ids back by place."""
    path = fresh_path(spark, "token-files")
    tokenfiles.write_token_files(documents(spark, root), path, tokenizer_spec(), END_ID)
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id",
        F.col("start").cast("long").alias("start"),
        F.expr("octet_length(tokens) div 4").cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language, learned from two thirds of the labelled ones."""
    docs = documents(spark, root)
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    model = langid.fit(docs.where(third != 1))
    return langid.identify(docs, model).select(
        "doc_id",
        F.coalesce(third == 1, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text statistics, and whether the quality rules keep it."""
    return quality.judge(documents(spark, root)).drop("lang", "source")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the lines that earlier ones have, and how many went."""
    return lines.remove_repeated_lines(documents(spark, root)).select("doc_id", "removed_lines", "text")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold passages of benchmark items, exact or edited."""
    return decontaminate.find_passages(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def lengths(runs: str) -> Column:
    return F.aggregate(runs, F.lit(0).cast("long"), lambda total, run: total + run["length"])


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each document less the 200-byte strings that occur elsewhere too."""
    return substrings.remove_repeated_strings(documents(spark, root), size=200).select(
        "doc_id", "n_bytes", lengths("removed").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document less the 35-word passages that occur elsewhere too."""
    return recompression.remove_repeated_passages(documents(spark, root), size=35).select(
        "doc_id", "n_words", lengths("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance of being toxic, learned from three quarters of the labelled ones."""
    docs = documents(spark, root)
    quarter = F.crc32(F.col("doc_id").cast("string")) % 4
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels.where(quarter != 2), "doc_id"))
    scored = docs.select("doc_id", F.coalesce(quarter == 2, F.lit(False)).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's first 16 whitened components, one row for each."""
    found = whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"), components=16)
    parts = found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error",
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digests and proofs of all documents, checked against texts of which every fifth was altered."""

    def leaf(text: Column) -> Column:
        return manifest.digest(*(manifest.field(c) for c in (*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)))

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf(F.translate("text", letters, letters.lower())))
    docs = documents(spark, root).select("doc_id", "source", leaf(F.col("text")).alias("leaf"), altered.alias("altered"))
    found = manifest.build(docs, group="source", order="doc_id", carried=["altered"])
    again = manifest.folded(F.coalesce("altered", "leaf"), F.col("path"))
    return found.select("doc_id", "leaf", "subroot", "root", manifest.proof(F.col("path")).alias("proof_sha256"), again.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
