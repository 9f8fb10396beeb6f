import os

import pytest

from marketspark.llm import bpe, shards

# Rows made up for the tests: copies, ties, nulls, one very long text and odd white space.
LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(20_000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TEXTS = [
    None, "", " \t\n", "one", "one", "a a a a a a a a a a a a " * 40, LONG, LONG + " end", f"before {PASSAGE} after\nline two here\nline two here",
    f"other words first {PASSAGE}", PASSAGE, "Ünïcödé ñandú ß ΑΣ x <|endoftext|> \x1c !!", "line two here\nnew", "a b c d\r\ne f",
]


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text) with null and repeated ids."""
    return [(None if i in (3, 9) else i // 2 * 2 if i < 6 else i, t) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as documents, with more columns whose names the operators use inside."""
    found = [(i, t, "en" if k % 3 else None, "src", k, "x") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(found, "doc_id long, text string, lang string, source string, shard long, answers string").repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def spec():
    return bpe.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 2000)
