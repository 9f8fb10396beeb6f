import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketspark.llm import toxicity

# Stand-ins for insults, made up for these tests.
INSULTS = ["grobbel", "snarfink", "quozzit", "blemtard"]


def plain_sum(word, weights):
    """The weighted sum over a word's letter triples, by its definition."""
    text = f" {word} "
    total = 0.0
    for i, j, k in itertools.combinations(range(len(text)), 3):
        if k - i <= toxicity.REACH:
            total += toxicity.DECAY ** (k - i) * weights.get(text[i] + text[j] + text[k], 0.0)
    return total


def triples_of(word):
    text, found = f" {word} ", {}
    for i, j, k in itertools.combinations(range(len(text)), 3):
        if k - i <= toxicity.REACH:
            key = text[i] + text[j] + text[k]
            found[key] = found.get(key, 0.0) + toxicity.DECAY ** (k - i)
    return found


def test_kernel_equals_its_definition():
    words = ["a", "idle", "addle", "papaya", "ß", "x" * 300, "idle"]
    marks = ["idle", "papa", "xxxx"]
    got = toxicity.likeness(pa.array(words), pa.array(marks), toxicity.in_letters(pa.array(words)))
    sizes = toxicity.lengths(pa.array(words + marks))
    for (i, w), (j, m) in itertools.product(enumerate(words), enumerate(marks)):
        expected = plain_sum(w, triples_of(m)) / sizes[i] / sizes[len(words) + j]
        assert np.isclose(got[i, j], expected), (w, m)


def test_long_words_are_read_in_parts(monkeypatch):
    words = pa.array(["abcdefgh" * 40, "", "bcd", "hgfedcba" * 30])
    letter = toxicity.in_letters(pa.array(["abcdefgh"]))
    whole = toxicity.likeness(words, words, letter)
    monkeypatch.setattr(toxicity, "LETTERS_AT_ONCE", 37)
    assert np.allclose(toxicity.likeness(words, words, letter), whole)


def corpus(n, seed):
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfklmnprst" for b in "aeiou"]
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words += rng.choices(INSULTS, k=3)
            rng.shuffle(words)
        yield i, " ".join(words), toxic


def test_toxic_texts_are_found_and_clean_ones_left_alone(spark):
    examples = spark.createDataFrame(list(corpus(1500, 1)), "doc_id long, text string, toxic int")
    model = toxicity.fit(examples, landmarks=64)
    unseen = list(corpus(600, 2))
    odd = [(None, None, 0), (None, "", 0), (7, " \t\n", 0), (7, "k" * 200_000, 0), (8, "Ünïcödé ß 漢字", 0), (8, "tala some bani G*ROB*BEL snarf-ink qu_ozzit Blem.tard", 1)]
    docs = spark.createDataFrame(unseen + odd, "doc_id long, text string, toxic int")
    rows = docs.select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert len(rows) == len(unseen) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    found = [r.toxic for r in rows if r.score >= 0.3]
    assert sum(found) >= 0.95 * sum(r.toxic for r in rows)
    assert sum(found) >= 0.95 * len(found)
    assert [r.score >= 0.3 for r in rows[-len(odd):]] == [bool(o[2]) for o in odd]


def test_without_both_labels_all_scores_are_low(spark):
    for rows in ([], [(1, "some words", 0), (2, None, 1), (3, "x", None)]):
        model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
        texts = spark.createDataFrame([("anything",), (None,)], "text string")
        assert all(r.score < 0.3 for r in texts.select(toxicity.toxicity(F.col("text"), model).alias("score")).collect())
        assert texts.limit(0).select(toxicity.toxicity(F.col("text"), model)).count() == 0
