"""Repeated strings, passages and lines against counting every window."""

from collections import Counter

import numpy as np
import pytest

from marketspark.llm import lines, recompression, shards, substrings


def covered(texts, size):
    counts = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    found = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - size + 1):
            if counts[t[i : i + size]] > 1:
                gone[i : i + size] = True
        found.append(gone)
    return found


def in_order(found):
    return sorted(found, key=repr)


@pytest.mark.parametrize("size", [20, 200])
def test_strings(docs, rows, small_shards, size):
    assert shards.pack(docs).count() > 4
    got = [(r.doc_id, r.n_bytes, sum(x.length for x in r.removed), bytes(r.kept)) for r in substrings.remove_repeated_strings(docs, size).collect()]
    texts = [(t or "").encode() for _, t in rows]
    want = [
        (i, len(t), int(gone.sum()), bytes(b for b, g in zip(t, gone) if not g)) for (i, _), t, gone in zip(rows, texts, covered(texts, size))
    ]
    assert in_order(got) == in_order(want)


@pytest.mark.parametrize("size", [3, 35])
def test_passages(docs, rows, small_shards, size):
    got = [(r.doc_id, r.n_words, sum(x.length for x in r.removed), r.kept) for r in recompression.remove_repeated_passages(docs, size).collect()]
    texts = [tuple((t or "").encode().split()) for _, t in rows]
    want = [
        (i, len(t), int(gone.sum()), b" ".join(w for w, g in zip(t, gone) if not g).decode()) for (i, _), t, gone in zip(rows, texts, covered(texts, size))
    ]
    assert in_order(got) == in_order(want)


@pytest.mark.parametrize("text", [b"abracadabra" * 5, b"a" * 30, bytes(np.random.default_rng(1).integers(97, 99, 300).tolist()), b"ab"])
@pytest.mark.parametrize("depth", [3, 8, 20])
def test_suffix_array_and_common_prefixes(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = substrings.suffix_array(data, depth)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: (text[i : i + depth], i))
    for k, shared in enumerate(substrings.common_prefixes(data, order, depth)[1:], start=1):
        a, b = text[order[k - 1] :], text[order[k] :]
        real = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert min(shared, depth) == min(real, depth)


def test_later_lines_go(spark):
    texts = [(2, "x y z\nfoo bar baz\nown"), (1, "foo bar baz\na b c\na b c"), (3, None), (4, "p\nq r"), (5, "p\nq r\nlast"), (6, ""), (7, "foo bar baz\n")]
    docs = spark.createDataFrame([(i, t, i) for i, t in texts], "doc_id long, text string, row long")
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.remove_repeated_lines(docs).collect()}
    assert got == {1: ("foo bar baz\na b c", 1), 2: ("x y z\nown", 1), 3: (None, 0), 4: ("p\nq r", 0), 5: ("last", 2), 6: ("", 0), 7: ("", 1)}


def without_later_runs(texts, min_words):
    """Each text less every line of a run that has enough words and begins earlier, too."""
    seen, left = set(), []
    for text in texts:
        split, gone = text.split("\n"), set()
        for a in range(len(split)):
            runs = [tuple(split[a:b]) for b in range(a + 1, len(split) + 1)]
            for run in runs:
                if run in seen and len(" ".join(run).split()) >= min_words:
                    gone |= set(range(a, a + len(run)))
            seen.update(runs)
        left.append(("\n".join(x for i, x in enumerate(split) if i not in gone), len(gone)))
    return left


@pytest.mark.parametrize("min_words", [1, 3, 6])
def test_maximal_runs_of_lines_go_whole(spark, min_words):
    rng = np.random.default_rng(min_words)
    choice = ["", "", "yes", "no", "a b", "alpha beta gamma", "one two three four", *(f"own{i}" for i in range(8))]
    texts = ["alpha beta gamma\nYes\nNo", "alpha beta gamma\nYes\nNo", "No\n\n\n\n\n\nalpha beta", "No\n\n\n\n\n\nalpha beta\n"]
    texts += ["\n".join(rng.choice(choice, rng.integers(1, 14))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.remove_repeated_lines(docs, min_words).collect()}
    assert got == dict(enumerate(without_later_runs(texts, min_words)))


def test_odd_rows_and_empty_tables(docs, empty):
    assert lines.remove_repeated_lines(docs).count() == docs.count()
    assert lines.remove_repeated_lines(empty).count() == 0
    assert substrings.remove_repeated_strings(empty).count() == recompression.remove_repeated_passages(empty).count() == 0
