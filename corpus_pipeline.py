"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last
keep the columns of ``documents``.  Rows are told apart by their place in the
files, so repeated and null ids are judged one by one, and stages that only drop
documents neither copy nor shuffle texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import bpe, decontaminate, lines, quality, simhash
from marketspark.llm.queries import documents, tokenizer_spec
from marketspark.llm.staging import staged


BROADCAST_ROWS = 5_000_000


def stored(docs: DataFrame) -> DataFrame:
    """Documents as they lie in files; those that do not are written to some."""
    return docs if docs.inputFiles() else staged(docs, "documents")


def keyed(docs: DataFrame) -> DataFrame:
    """The documents, with their id and the place of their row in ``doc_id``."""
    key = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.withColumn("doc_id", key)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose keys are not in ``rejected``."""
    places = staged(rejected.select("doc_id.file", "doc_id.row").distinct(), "rejected-documents")
    if places.count() <= BROADCAST_ROWS:  # else they are joined by sorting
        places = F.broadcast(places)
    return keyed(docs).join(
        places.select(F.col("file").alias("_file"), F.col("row").alias("_row")),
        (F.col("doc_id.file") == F.col("_file")) & (F.col("doc_id.row") == F.col("_row")), "left_anti",
    ).withColumn("doc_id", F.col("doc_id.doc_id"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    docs = stored(docs)
    return without(docs, quality.judge(keyed(docs)).where("not kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that occur earlier in the corpus; every document stays."""
    return lines.remove_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    docs = stored(docs)
    groups = simhash.near_duplicates(keyed(docs), shingle_words=3, max_bits=3)
    return without(docs, groups.where("doc_id != component_id"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    docs = stored(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, decontaminate.find_passages(keyed(docs), benchmark))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and decode the ids again."""
    spec = tokenizer_spec()
    coded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), spec).alias("ids"))
    return coded.withColumn("decoded", bpe.decode(F.col("ids"), spec))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("simhash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("bpe encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing the result of each."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
