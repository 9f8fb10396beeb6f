"""Which documents each stage of the corpus pipeline keeps."""

import random

import corpus_pipeline as pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(4)


def prose(n):
    return " ".join("".join(RNG.choices("aeiourstln", k=RNG.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: (doc_id, text), with null and repeated ids."""
    plain = [(i, prose(60)) for i in range(30)]
    return plain + [(100, None), (100, ""), (None, "few words"), (None, plain[3][1]), (101, plain[3][1]), (101, prose(70))]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.mark.parametrize("in_files", [True, False])
def test_stages_drop_just_what_they_reject(spark, texts, tmp_path, in_files):
    docs = frame(spark, texts)
    if in_files:
        docs.repartition(3).write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    assert kept(pipeline.quality_rules(spark, docs, "")) == sorted((t for t in texts if len((t[1] or "").split()) >= 10), key=str)

    # Of three equal texts the one without an id comes first; so does one of the two empty ones.
    rest = kept(pipeline.near_dedup(spark, docs, ""))
    assert [i for i, t in rest if t == texts[3][1]] == [None]
    assert len(rest) == len(texts) - 3 and len([t for _, t in rest if not t]) == 1

    item = prose(40)
    frame(spark, [(1, item)]).selectExpr("doc_id as item_id", "text").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaked = frame(spark, [*texts, (7, f"{prose(20)} {item} {prose(5)}")])
    assert kept(pipeline.decontamination(spark, leaked, str(tmp_path))) == sorted(texts, key=str)


def test_line_dedup_keeps_every_document(spark):
    line = prose(12)
    rows = [(1, f"{line}\nfirst of all lines"), (2, f"second of all lines\n{line}"), (None, None)]
    found = kept(pipeline.line_dedup(spark, frame(spark, rows), ""))
    assert found == sorted([(1, rows[0][1]), (2, "second of all lines"), (None, None)], key=str)


def test_encoding_decodes_to_the_text(spark, texts):
    found = pipeline.encoding(spark, frame(spark, texts), "").collect()
    assert len(found) == len(texts)
    assert sorted(r.decoded.replace("</w>", "").replace(" ", "") for r in found) == sorted((t or "").replace(" ", "") for _, t in texts)


def test_dropping_documents_shuffles_no_text(spark, texts, tmp_path):
    frame(spark, texts).write.parquet(str(tmp_path / "docs"))
    docs = pipeline.near_dedup(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
