import hashlib

import pytest
from pyspark.sql import functions as F

from marketspark.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of a list of nodes, and each one's siblings from the lowest level up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
    root, above = climb([sha(*run) for run in runs])
    return root, [["".join(run[:i] + run[i + 1 :])] + above[k] for k, run in enumerate(runs) for i in range(len(run))]


def expected(rows):
    """{(source, doc_id, leaf): (subroot, root, proof)} by plain recursion."""
    sources = {}
    for source, doc_id, leaf in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf for *_, leaf in sorted(sources[s])]) for s in names}
    root, tops = climb([trees[s][0] for s in names])
    return sorted(
        (str(source), str(row[1] if row[0] else None), row[2], trees[source][0], root, sha(*path, *top))
        for source, top in zip(names, tops)
        for row, path in zip(sorted(sources[source]), trees[source][1])
    )


# Groups of one, of a full run, of one more than that, and of three levels.
SIZES = {None: 3, "": 1, "a": 16, "b": 17, "Z": 33, "ß": 700, "é": 256, **{f"s{k}": 1 for k in range(20)}}


@pytest.mark.parametrize("sizes", [SIZES, {"only": 1}, {None: 40}])
def test_equals_plain_recursion(spark, sizes):
    rows = [(source, None if i == 2 else i // 2 * 2 if i < 6 else i * 7 % 1009, sha(str(source), str(i // 2))) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("tree", F.lit("x")).repartition(7)
    found = manifest.build(docs, "source", "doc_id", carried=["source"])
    got = found.select("source", "doc_id", "leaf", "subroot", "root", manifest.proof(F.col("path")), manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:6]) for r in got) == expected(rows)
    assert all(r[6] == r.root for r in got)
    forged = found.select(manifest.folded(F.sha2("leaf", 256), F.col("path")).alias("f"), "root").where("f = root")
    assert forged.count() == 0


def test_no_rows(spark):
    assert manifest.build(spark.createDataFrame([], "source string, doc_id long, leaf string"), "source", "doc_id").count() == 0


def test_fields_cannot_run_into_each_other(spark):
    row = spark.createDataFrame([("ß1", None, 12)], "a string, b string, c long").select(*(manifest.field(F.col(c)) for c in "abc")).first()
    assert tuple(row) == ("3:ß1", "-", "2:12")
