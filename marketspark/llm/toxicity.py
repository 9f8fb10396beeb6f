"""Toxicity scores by a support vector machine over a subsequence string kernel.

Two words are alike in as far as they share letters in the same order, gaps
allowed: each three letters count less the further they lie apart.  An insult
with characters put in between (``i.d.i*ot``) so stays close to the plain one.
The kernel is approximated by the words' likeness to a few landmark words
(Nyström), in which a linear machine is trained.

Labels hold for whole texts, and the kernel of a long sentence would drown its
one insult, so the machine judges words.  Training begins with the text's label
for each word.  After that, only the words of a toxic text that look worst
stand for it, against all words of the clean texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.staging import staged

REACH = 5
"""How many places after the first of three letters the third may stand."""
DECAY = 0.75
PLACES = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]
LETTERS = 96
LETTERS_AT_ONCE = 1 << 16
TEXT_AT_ONCE = 1 << 23
ROWS_AT_ONCE = 4096


def triples(words: pa.Array, letter: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """All ordered letter triples of the words: number of the word, code of the triple, weight.

    ``letter`` gives each code point a number below ``LETTERS``; 0 stands for
    all others.  A word begins and ends with a space.  Long arrays come in
    parts, so memory is bounded even for a text without white space.
    """
    codes = np.frombuffer("".join(f" {w} " for w in words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    numbers = letter[codes].astype(np.int32)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), pc.add(pc.utf8_length(words), 2).to_numpy())
    for at in range(0, len(codes), LETTERS_AT_ONCE):
        part, of = numbers[at : at + LETTERS_AT_ONCE + REACH], owner[at : at + LETTERS_AT_ONCE + REACH]
        for a, b in PLACES:
            n = min(LETTERS_AT_ONCE, len(part) - b)
            if n > 0:
                same = np.flatnonzero(of[:n] == of[b : b + n])
                yield of[same], (part[same] * LETTERS + part[same + a]) * LETTERS + part[same + b], DECAY**b


def lengths(words: pa.Array) -> np.ndarray:
    """What the words' sums over triples are divided by, to make words of any length comparable."""
    size = pc.add(pc.utf8_length(words), 2).to_numpy()
    return np.sqrt(sum(np.maximum(size - b, 0) * (b - 1) * DECAY ** (2 * b) for b in range(2, REACH + 1)) + 1e-9)


def likeness(words: pa.Array, landmarks: pa.Array, letter: np.ndarray) -> np.ndarray:
    """The kernel between words and landmarks, by row and column."""
    found = [(o, c, np.full(len(o), w)) for o, c, w in triples(landmarks, letter)]
    mark, code, weight = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(code, kind="stable")
    mark, weight = mark[order], weight[order] / lengths(landmarks)[mark[order]]
    held = np.bincount(code, minlength=LETTERS**3)
    begin = np.cumsum(held) - held
    kernel = np.zeros(len(words) * len(landmarks), np.float32)
    for owner, code, share in triples(words, letter):
        # Each triple of a word meets all equal ones of the landmarks.
        n = held[code]
        place = np.arange(n.sum()) + np.repeat(begin[code] - np.cumsum(n) + n, n)
        first = int(owner[0]) if len(owner) else 0
        met = np.bincount(np.repeat(owner - first, n) * len(landmarks) + mark[place], share * weight[place])
        kernel[first * len(landmarks) : first * len(landmarks) + len(met)] += met
    kernel = kernel.reshape(len(words), len(landmarks))
    kernel /= lengths(words)[:, None]
    return kernel


def machine(features: np.ndarray, toxic: np.ndarray, clean: np.ndarray, cost: float) -> np.ndarray:
    """Weights (the last is the constant) of a linear machine with squared hinge loss, by Newton steps.

    Each row stands for ``toxic`` examples of label 1 and ``clean`` ones of label 0.
    """
    w = np.zeros(features.shape[1] + 1)
    for _ in range(10):
        curve, pull = np.eye(len(w)), np.zeros(len(w))
        for start in range(0, len(features), ROWS_AT_ONCE):
            rows = slice(start, start + ROWS_AT_ONCE)
            x = np.insert(features[rows].astype(float), len(w) - 1, 1, axis=1)
            margin = x @ w
            up, down = toxic[rows] * (margin < 1) * cost, clean[rows] * (margin > -1) * cost
            curve += (x * (up + down)[:, None]).T @ x
            pull += x.T @ (up - down)
        following = np.linalg.solve(curve, pull)
        if np.abs(following - w).max() < 1e-3 * np.abs(following).max():
            break
        w = following
    return w


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, and for each text and word in it one pair of places."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary
    keep = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
    pair = pc.list_parent_indices(split).to_numpy()[keep].astype(np.int64) * max(len(words), 1) + coded.indices.to_numpy()[keep]
    pair.sort()
    return words, *np.divmod(pair[np.diff(pair, prepend=-1) > 0], max(len(words), 1))


def margins(words: pa.Array, model: dict) -> np.ndarray:
    """How far each word lies on the toxic side."""
    total = np.zeros(len(words))
    for owner, code, weight in triples(words, model["letter"]):
        if len(owner):
            sums = np.bincount(owner - owner[0], model["weights"][code])
            total[owner[0] : owner[0] + len(sums)] += weight * sums
    return total / lengths(words) + model["constant"]


def parts(texts: pa.Array) -> Iterator[pa.Array]:
    """An array of texts in parts of bounded size, each text whole."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    ends = np.unique(np.searchsorted(sizes, np.arange(TEXT_AT_ONCE, sizes[-1] if len(sizes) else 0, TEXT_AT_ONCE)) + 1)
    for start, end in zip([0, *ends], [*ends, len(texts)]):
        yield texts[start:end]


def toxic_weight(text: Column, model: dict) -> Column:
    """The margins of a whole text's toxic words added up, over the logarithm of its number of words."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        found = []
        for part in parts(texts):
            words, owner, word = cut(part)
            total = np.bincount(owner, np.maximum(margins(words, model), 0)[word], len(part))
            found.append(total / np.log(10 + np.bincount(owner, minlength=len(part))))
        return pa.array(np.concatenate(found))

    return of(text)


def worst_words(text: Column, model: dict, k: int) -> Column:
    """The ``k`` words of a whole text with the highest margins."""

    @F.arrow_udf("array<string>")
    def of(texts: pa.Array) -> pa.Array:
        found = []
        for part in parts(texts):
            words, owner, word = cut(part)
            order = np.lexsort((word, -margins(words, model)[word], owner))
            owner, word = owner[order], word[order]
            first = np.searchsorted(owner, np.arange(len(part) + 1))
            found += [words.take(pa.array(word[a : min(a + k, b)])).to_pylist() for a, b in zip(first, first[1:])]
        return pa.array(found, pa.list_(pa.string()))

    return of(text)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and constant that turn ``x`` into the chance that ``y`` is 1."""
    rate = (y.sum() + 0.5) / (len(y) + 5)
    a, b = 0.0, float(np.log(rate / (1 - rate)))
    if not 0 < y.sum() < len(y):
        return a, b
    for _ in range(50):
        p = 1 / (1 + np.exp(-(a * x + b)))
        q = p * (1 - p)
        curve = np.array([[q @ (x * x) + 0.01, q @ x], [q @ x, q.sum() + 0.01]])
        step = np.linalg.solve(curve, [(y - p) @ x - 0.01 * a, (y - p).sum()])
        step *= min(1.0, 2 / np.abs(step).max())
        a, b = a + step[0], b + step[1]
    return a, b


def in_letters(marks: pa.Array) -> np.ndarray:
    """Numbers for the code points that are most frequent in the landmarks."""
    text = np.frombuffer("".join(marks.to_pylist()).encode("utf-32-le", "surrogatepass") + " ".encode("utf-32-le") * 1000, np.uint32)
    common, n = np.unique(text, return_counts=True)
    common = common[np.argsort(-n, kind="stable")][: LETTERS - 1]
    letter = np.zeros(0x110000, np.uint8)
    letter[common] = np.arange(1, len(common) + 1)
    return letter


def fit(examples: DataFrame, sample_docs: int = 12_000, sample_words: int = 40_000, landmarks: int = 384, witnesses: int = 3) -> dict:
    """Learn from labelled texts (doc_id, text, toxic).

    About ``sample_docs`` of them are used, those whose ids hash lowest, and of
    the clean ones' words the ``sample_words`` most frequent.  Two thirds teach
    the machine, the others turn its margins into chances.  Half of the
    landmarks are the words most bound to toxic texts, half any others.  Rows
    without text or label teach nothing; without both labels, all texts get
    the same low score.
    """
    known = examples.where("text is not null and toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_docs / max(known.count(), 1))
    sample = staged(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003), "toxicity-sample")
    calibrates = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(3)), F.lit(0)) == 0
    teaching = sample.where(~calibrates)
    words = teaching.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    known = counts.orderBy(F.desc(F.col("toxic") + F.col("clean")), F.xxhash64("word"), "word").limit(sample_words).toPandas()
    model = {"letter": np.zeros(0x110000, np.uint8), "weights": np.zeros(LETTERS**3, np.float32), "constant": -1.0, "slope": 0.0, "chance": -3.0}
    toxic, clean = known["toxic"].to_numpy(float), known["clean"].to_numpy(float)
    if toxic.sum() and clean.sum():
        seen = pa.array(known["word"], pa.string())
        bound = (toxic - toxic.sum() / (toxic + clean).sum() * (toxic + clean)) / np.sqrt(toxic + clean)
        order = np.argsort(-bound, kind="stable")
        others = order[landmarks // 2 :]
        marks = seen.take(pa.array(np.concatenate([order[: landmarks // 2], others[:: max(1, 2 * len(others) // landmarks)]])))
        letter = in_letters(marks)
        values, vectors = np.linalg.eigh(likeness(marks, marks, letter).astype(float))
        strong = values > 1e-4 * values.max()
        to_features = (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)
        features = likeness(seen, marks, letter) @ to_features

        def model_of(w: np.ndarray) -> dict:
            # Being linear, the machine comes down to one weight for each triple of letters.
            share = to_features @ w[:-1] / lengths(marks)
            weights = np.zeros(LETTERS**3)
            for owner, code, weight in triples(marks, letter):
                np.add.at(weights, code, weight * share[owner])
            return model | {"letter": letter, "weights": weights.astype(np.float32), "constant": float(w[-1])}

        rarer = 1 / np.sqrt(toxic + clean)
        model = model_of(machine(features, toxic * rarer, clean * rarer, cost=1.0))
        for _ in range(2):
            worst = teaching.where("toxic = 1").select(F.explode(worst_words(F.col("text"), model, witnesses)).alias("word"))
            standing = worst.groupBy("word").count().orderBy("word").toPandas()
            n = standing["count"].to_numpy(float)
            rows = np.vstack([features, likeness(pa.array(standing["word"], pa.string()), marks, letter) @ to_features])
            positive = np.concatenate([np.zeros(len(clean)), 0.1 * clean.sum() / n.sum() * n])
            model = model_of(machine(rows, positive, np.concatenate([clean, np.zeros(len(n))]), cost=10.0))
    judged = sample.where(calibrates).select("toxic", toxic_weight(F.col("text"), model).alias("weight")).toPandas()
    model["slope"], model["chance"] = logistic(judged["weight"].to_numpy(float), judged["toxic"].to_numpy(float))
    return model


def toxicity(text: Column, model: dict) -> Column:
    """The chance that a whole text is toxic; null and empty texts get that of a text without toxic words."""
    return 1 / (1 + F.exp(-(F.lit(model["slope"]) * toxic_weight(text, model) + F.lit(model["chance"]))))
