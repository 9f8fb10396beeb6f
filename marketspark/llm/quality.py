"""Document quality by text statistics and robust outlier detection.

Every document gets counts that plain rules test, and a vector of transformed
statistics.  For each language and source the centre and covariance of the
least scattered part of the vectors are estimated (minimum covariance
determinant), and a document far from its group's centre, by Mahalanobis
distance, is rejected.  Everything is made of built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.staging import staged

WINDOW = 5
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

STATISTICS = ("x0", "x1", "x2", "x3")
SCALE_FLOOR = 0.05
"""Smallest spread a statistic is taken to have, so that groups of very similar
documents do not reject each other over trifles."""

CHI2_MEDIAN = 3.357
"""Median of the chi-square distribution with four degrees of freedom."""


def count_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of five that occur twice or more in ``words``."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    )

    def covered(keys: Column) -> Column:
        pairs = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.transform(F.array(pairs), lambda p: F.transform(F.array(F.sort_array(F.transform(
            F.filter(p, lambda x, k: F.coalesce(x.h == F.get(p, k - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(p, k + 1).h, F.lit(False))),
            lambda x: x.i,
        ))), lambda starts: F.aggregate(
            F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b,
        ))[0])[0]

    # An array of one value serves as a variable: each value is worked out once.
    found = F.transform(F.array(hashes), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))[0]
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_capitals
    (long) to ``docs``, counted over each whole text.  A null text has none of anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    found = docs.withColumns({"_words": words, "_lines": lines}).withColumns({
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": count_of(text, SYMBOLS),
        "n_capitals": count_of(text, CAPITALS),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_words")),
    })
    names = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words")
    return found.drop("_words", "_lines").withColumns({c: F.col(c).cast("long") for c in names})


def vectors() -> dict[str, Column]:
    """The transformed statistics.  Shares are damped, so that a short text is not far off by chance."""
    n = F.col("n_words") + 20.0
    return {
        "x0": F.log((F.col("word_chars") + 100.0) / n),
        "x1": F.sqrt(F.col("n_symbols") / n),
        "x2": F.sqrt(F.col("n_capitals") / (F.col("word_chars") + 100.0)),
        "x3": F.sqrt(F.col("n_repeat_words") / n),
    }


def strata(rows: DataFrame, min_docs: int) -> DataFrame:
    """The group each (lang, source) is judged in: itself, or, where it has too few
    documents for a covariance, its language's other small ones, or all such."""
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = sizes.where(F.col("n") < min_docs).groupBy("lang").agg(F.sum("n").alias("pooled"))
    lang = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    return sizes.join(small.withColumnRenamed("lang", "small_lang"), F.col("lang").eqNullSafe(F.col("small_lang")), "left").select(
        "lang", "source",
        F.when(F.col("n") >= min_docs, F.to_json(F.array(lang, source)))
        .when(F.col("pooled") >= min_docs, F.to_json(F.array(lang))).otherwise("[]").alias("stratum"),
    )


def eliminated() -> tuple[Column, Column]:
    """Squared Mahalanobis distance of x0..x3 from m0..m3 under covariance c00..c33, and
    the logarithm of the covariance's determinant.

    Cholesky elimination written out as expressions: each statistic is taken
    less what the earlier ones tell of it, and divided by what spread is left.
    """
    p = len(STATISTICS)
    cov = {(i, j): F.col(f"c{min(i, j)}{max(i, j)}") + (SCALE_FLOOR**2 if i == j else 0.0) for i in range(p) for j in range(p)}
    rest = [F.col(x) - F.col(f"m{i}") for i, x in enumerate(STATISTICS)]
    total, determinant = F.lit(0.0), F.lit(0.0)
    for k in range(p):
        total = total + rest[k] * rest[k] / cov[k, k]
        determinant = determinant + F.log(cov[k, k])
        for i in range(k + 1, p):
            rest[i] = rest[i] - cov[i, k] / cov[k, k] * rest[k]
        cov |= {(i, j): cov[i, j] - cov[i, k] * cov[k, j] / cov[k, k] for i in range(k + 1, p) for j in range(k + 1, p)}
    return total, determinant


def distance() -> Column:
    return eliminated()[0]


def robust_fit(rows: DataFrame, core: float = 0.51, least_gain: float = 0.001) -> DataFrame:
    """Centre (m0..m3), covariance (c00..c33) and scale of each stratum's core.

    The core is just over half of the rows, so that outliers of one kind cannot
    widen the covariance until they are nearly half themselves.  It starts as
    the rows nearest the medians.  Each round takes the centre and covariance of
    the core and makes the nearest rows the new core, which never raises the
    determinant.  The rounds end when no stratum's determinant falls by a share
    of ``least_gain``.  ``scale`` brings the median distance to that of a normal
    distribution.
    """
    medians = rows.groupBy("stratum").agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(STATISTICS)))
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS))]
    start = {f"c{i}{j}": F.lit(0.0) for i, j in pairs} | {"determinant": F.lit(float("inf")), "better": F.lit(True)}
    fit = staged(medians.withColumns(start), "quality-fit")
    names = [c for c in fit.columns if c not in ("stratum", "better")]
    while not fit.where("better").isEmpty():
        measured = rows.join(fit, "stratum").withColumn("d2", distance()).select("stratum", "d2", *STATISTICS)
        limit = measured.groupBy("stratum").agg(F.percentile_approx("d2", core, 1000).alias("limit"))
        kept = measured.join(limit, "stratum").where("d2 <= limit")
        new = kept.groupBy("stratum").agg(
            *(F.avg(x).alias(f"m{i}") for i, x in enumerate(STATISTICS)),
            *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs),
        ).withColumn("determinant", eliminated()[1])
        both = fit.select("stratum", F.struct(*names).alias("old")).join(new.select("stratum", F.struct(*names).alias("new")), "stratum")
        both = both.withColumn("better", F.col("new.determinant") < F.col("old.determinant") - least_gain)
        best = both.select("stratum", "better", F.when(F.col("better"), F.col("new")).otherwise(F.col("old")).alias("best"))
        fit = staged(best.select("stratum", "best.*", "better"), "quality-fit")
    middle = rows.join(fit, "stratum").groupBy("stratum").agg(F.percentile_approx(distance(), 0.5, 1000).alias("middle"))
    return fit.join(middle, "stratum").withColumn("scale", F.greatest(F.col("middle") / CHI2_MEDIAN, F.lit(1.0)))


def judge(docs: DataFrame, max_distance: float = 10.0, min_docs: int = 200) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, lang, source) with its counts and verdict.

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated
    windows.  ``kept``: not failed, and within ``max_distance`` robust standard
    deviations of its group.  Null languages and sources form groups of their own.
    """
    counted = statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = staged(counted.withColumn("base_failed", failed), "quality-counts")
    groups = strata(counted, min_docs).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    grouped = staged(counted.join(groups, same, "left").drop("_lang", "_source").withColumns(vectors()), "quality-vectors")
    fit = robust_fit(grouped.where("not base_failed").select("stratum", *STATISTICS))
    # A group all of whose documents failed has no fit.
    measured = grouped.join(fit, "stratum", "left").withColumn("distance", F.sqrt(distance() / F.col("scale")))
    return measured.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))).alias("kept"), "distance",
    )
