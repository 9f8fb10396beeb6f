"""As-of lookups: for each question, the latest row before it with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    asked: DataFrame, rows: DataFrame, keys: Sequence[str], ties: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """``asked`` with the ``values`` of the latest of ``rows`` at or before its time ``at``.

    Both sides have ``keys`` and ``at``; of rows with equal times the greatest
    ``ties`` counts.  Questions without an earlier row are left out, as are
    those with a null key.

    Keys are cut by day, so that a frequent one spreads over many tasks.  What
    a day starts with comes from the last rows of the days before it, of which
    each key has one a day.
    """
    day = F.to_date("at").alias("_day")
    found = F.struct("at", *ties, F.struct(*values).alias("values")).alias("_row")
    known = rows.select(*keys, "at", day, found)
    closing = known.groupBy(*keys, "_day").agg(F.max_by("_row", F.struct("_row.at", *(f"_row.{t}" for t in ties))).alias("_row"))
    carried = [c for c in asked.columns if c not in (*keys, "at")]
    questions = asked.dropna(subset=list(keys)).select(*keys, "at", day, F.struct(*carried).alias("_asked"))
    # Rows at a question's own time come before it.
    order = ["at", F.col("_asked").isNotNull(), *(F.col("_row")[t] for t in ties)]
    same_day = F.last("_row", ignorenulls=True).over(Window.partitionBy(*keys, "_day").orderBy(*order))
    events = known.unionByName(questions, allowMissingColumns=True)
    answered = events.withColumn("_row", same_day).where(F.col("_asked").isNotNull())
    days = answered.where("_row is null").select(*keys, "_day").distinct()
    # A day's own last row comes after the question what the day starts with.
    by_day = Window.partitionBy(*keys).orderBy("_day", F.col("_closes").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    openings = closing.withColumn("_closes", F.lit(True)).unionByName(days, allowMissingColumns=True)
    openings = openings.withColumn("_earlier", F.last("_row", ignorenulls=True).over(by_day)).where("_closes is null")
    both = answered.join(openings.select(*keys, "_day", "_earlier"), [*keys, "_day"], "left")
    both = both.withColumn("_row", F.coalesce("_row", "_earlier")).where("_row is not null")
    return both.select(*keys, "at", "_asked.*", "_row.values.*")
